"""Bit-level text prediction with online logistic mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

1. Each predictor hashes its context (the preceding bytes) to a slot of counts and outputs their log-odds.
2. A mixer computes a weighted sum. A gate selects the weights by how many predictors have seen their context.
3. An adaptive map calibrates the sum based on the past errors of sums of similar magnitude.

The counts come from the training corpus. The weights and map are reset for each text and updated online, so a
text's code length is independent of the other texts being scored. Many texts are processed in parallel lanes.

A slot covers one nibble and has one count cell for each of its 16 values. Only the log-odds at the nodes of its
binary tree are stored, as two branches, each holding the root and the seven nodes under one first bit. A branch
is one 64-bit word, so a nibble costs one lookup per predictor, in the same format used for storage and transfer.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ebbwatch.llm.words import HASH_MULTIPLIER, WHITE_SPACE, sliding_uint64_view

# Lengths of the fixed-order contexts. One extra predictor uses the current word prefix, limited by the window size.
CONTEXT_ORDERS = (1, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
MAX_CONTEXT_BYTES = 7

END_OF_TEXT = b"\n"
BRANCH_DTYPE = np.dtype("<u8")
CELLS_PER_BRANCH = 8
PRIOR_COUNT = 0.25
# Log-odds are quantized with this step size and stored as one signed byte per node.
LOG_ODDS_STEP = 1 / 10
# Log-odds are clipped to this bound so the eight bit probabilities of a byte can be multiplied in single precision.
MAX_LOG_ODDS = 11.0
# The adaptive map is piecewise linear, with knots at these log-odds and their negatives.
MAP_KNOTS = (1.0, 3.0)
# Per-block weight updates are clipped so that a repeated misprediction cannot make learning oscillate.
MAX_UPDATE_STEP = 0.05

_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()
_BITS_BELOW_LAST_BREAK = np.array(
    [8 * (break_mask % 128 >> 1).bit_length() for break_mask in range(256)], np.uint64
)
# Indexed by nibble, bit and byte: the offset of the bit's node within its branch, and the bit's value as a sign.
_HALVES = np.array(divmod(np.arange(256), 16))[:, None]
_DEPTHS = np.arange(4)[:, None]
_NODE_SHIFTS = (8 * ((8 | _HALVES) >> 4 - _DEPTHS)).astype(np.uint64)
_BIT_SIGNS = np.where(_HALVES >> 3 - _DEPTHS & 1, 1, -1).astype(np.int8)
_GATE_INDICES = np.arange(NUM_PREDICTORS + 1, dtype=np.int32)
_CODING_BATCH_SIZE = 8192
_COUNTING_BATCH_SIZE = 8192


class LearningConfig(NamedTuple):
    """Learning rates for the mixer weights and adaptive map, which are updated every `update_bytes` bytes."""

    mixer_rate: float = 0.001
    map_rate: float = 0.001
    update_bytes: int = 128


class Spelled(NamedTuple):
    """Concatenated texts as sliding 8-byte windows. Each window's last byte is its most significant."""

    windows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def encode_texts(texts: pa.Array, padding: int = 0) -> Spelled:
    """Encode texts for the model: lowercase A-Z, normalize whitespace and append `END_OF_TEXT`.

    Extra `END_OF_TEXT` bytes, which are not predicted, stop contexts from crossing text boundaries.
    """
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    normalized = [
        b" ".join(text.split()) if b"  " in text else text for text in normalized
    ]
    data = (END_OF_TEXT * (MAX_CONTEXT_BYTES + 1)).join(
        [b"", *normalized, END_OF_TEXT * padding]
    )
    lengths = np.fromiter(map(len, normalized), np.int64, len(normalized)) + 1
    starts = (
        np.cumulative_sum(lengths + MAX_CONTEXT_BYTES, include_initial=True)[:-1] + 1
    )
    return Spelled(sliding_uint64_view(data), starts, lengths)


def _count_bits_before_word(windows: np.ndarray) -> np.ndarray:
    """Count each window's low bits before the space or `END_OF_TEXT` that precedes its last byte's word."""
    codes = windows.view(np.uint8)
    return _BITS_BELOW_LAST_BREAK.take(
        np.packbits(
            (codes == ord(" ")) | (codes == ord(END_OF_TEXT)), bitorder="little"
        )
    )


class TableLayout:
    """Layout of the predictors' hash tables in one flat array. Longer contexts get `2 ** slot_bits` slots each."""

    def __init__(self, slot_bits: int):
        bits = np.minimum(
            [11 + 3 * order for order in (*CONTEXT_ORDERS, MAX_CONTEXT_BYTES)],
            slot_bits,
        )
        # The 16 slots for a byte's low nibble directly follow the slot for its high nibble.
        bounds = np.cumulative_sum(16 * ((1 << bits) + 16), include_initial=True)
        self.size = int(bounds[-1])
        self._layout = list(zip(bounds.tolist(), bits.tolist(), strict=False))

    def cells(self, windows: np.ndarray) -> np.ndarray:
        """Return the cell index of each 8-byte window's last byte, per predictor and nibble."""
        context = windows << 8
        byte = (windows >> 56).view(np.int64)
        offsets = np.array([byte >> 4, 16 + byte])
        cells = np.empty((NUM_PREDICTORS, 2, len(windows)), np.int64)
        unused_bits = [
            *(64 - 8 * order for order in CONTEXT_ORDERS),
            8 + _count_bits_before_word(windows),
        ]
        for predictor_cells, shift, (start, bits) in zip(
            cells, unused_bits, self._layout, strict=True
        ):
            slots = context >> shift
            slots *= HASH_MULTIPLIER
            slots >>= 64 - bits
            slots <<= 4
            slots += start
            np.add(slots.view(np.int64), offsets, out=predictor_cells)
        return cells


def iter_cell_counts(
    tables: TableLayout, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (cell indices, counts) covering every byte of the texts. Cell indices may repeat.

    Windows that are equivalent for all predictors are deduplicated first, as sorting is cheaper than cell access.
    """
    encoded = encode_texts(texts)
    extents = zip(encoded.starts.tolist(), encoded.lengths.tolist(), strict=True)
    windows = np.concatenate(
        [encoded.windows[start : start + length] for start, length in extents]
    )
    for batch in np.split(
        windows, range(_COUNTING_BATCH_SIZE, len(windows), _COUNTING_BATCH_SIZE)
    ):
        unused_bits = np.minimum(
            _count_bits_before_word(batch),
            8 * (MAX_CONTEXT_BYTES - max(CONTEXT_ORDERS)),
        )
        batch >>= unused_bits
        batch <<= unused_bits
    windows.sort()
    run_starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    counts = np.diff(run_starts, append=len(windows)).astype(np.uint32)
    for start in range(0, len(run_starts), _COUNTING_BATCH_SIZE):
        batch = slice(start, start + _COUNTING_BATCH_SIZE)
        yield tables.cells(windows[run_starts[batch]]).ravel(), np.tile(
            counts[batch], 2 * NUM_PREDICTORS
        )


def compute_node_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert the counts of whole slots to the quantized log-odds of a 1 bit at each branch node, in level order.

    A root's value is odd if its slot has any nonzero count.
    """
    log_odds = np.empty((len(counts) // 16, 2, CELLS_PER_BRANCH), np.int8)
    for level_start in (4, 2, 1, 0):
        zeros, ones = counts[::2], counts[1::2]
        scaled = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)) / LOG_ODDS_STEP
        quantized = np.rint(scaled).clip(-127, 127).astype(np.int8)
        counts = zeros + ones
        if level_start:
            log_odds[..., level_start : 2 * level_start] = quantized.reshape(
                -1, 2, level_start
            )
        else:
            log_odds[..., 0] = (quantized | (counts > 0))[:, None]
    return log_odds.ravel()


def compute_bit_log_odds(
    tables: TableLayout, branches: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the log-odds of the observed bits of each window's last byte, indexed by predictor, bit and window."""
    selected_branches = branches.take(
        tables.cells(windows) // CELLS_PER_BRANCH, mode="wrap"
    )
    byte = (windows >> 56).view(np.int64)
    log_odds = np.empty((NUM_PREDICTORS, 2, 4, len(windows)), np.int8)
    np.right_shift(
        selected_branches[:, :, None],
        _NODE_SHIFTS.take(byte, axis=2),
        out=log_odds,
        casting="unsafe",
    )
    log_odds *= _BIT_SIGNS.take(byte, axis=2)
    return log_odds.reshape(NUM_PREDICTORS, 8, -1)


def compute_code_lengths(
    texts: pa.Array, tables: TableLayout, branches: np.ndarray, config: LearningConfig
) -> tuple[np.ndarray, ...]:
    """Return the number of predicted bytes and the code length in bits for each text.

    Each lane processes one text at a time and takes the longest pending text as soon as it is free.
    """
    width = config.update_bytes
    encoded = encode_texts(texts, width)
    offsets = np.arange(width)
    windows = sliding_window_view(encoded.windows, width)
    bits = np.zeros(len(texts))
    pending = np.argsort(encoded.lengths).tolist()
    active = np.array(
        [
            pending.pop()
            for _ in range(min(len(pending), _CODING_BATCH_SIZE // width + 1))
        ],
        int,
    )
    positions = encoded.starts[active]
    remaining = encoded.lengths[active]
    mixers = _Mixers(len(active), config)
    while len(active):
        bits[active] += mixers.code(
            compute_bit_log_odds(tables, branches, windows[positions].ravel()),
            offsets < remaining[:, None],
        )
        positions = positions + width
        remaining = remaining - width
        for lane in np.flatnonzero(remaining <= 0)[: len(pending)].tolist():
            active[lane] = text_index = pending.pop()
            positions[lane], remaining[lane] = (
                encoded.starts[text_index],
                encoded.lengths[text_index],
            )
            mixers.restart(lane)
        if not (unfinished := remaining > 0).all():
            active = active[unfinished]
            positions = positions[unfinished]
            remaining = remaining[unfinished]
            mixers.keep(unfinished)
    return encoded.lengths, bits


class _Mixers:
    """Per-lane gated mixer weights and adaptive maps."""

    # A predictor outputs 0 for an unseen context, so the initial weights average the remaining predictors.
    _EVEN = 1 / np.maximum(_GATE_INDICES, 1).astype(np.float32)

    def __init__(self, num_lanes: int, config: LearningConfig):
        self._weights = np.tile(self._EVEN, (num_lanes, NUM_PREDICTORS, 1))
        self._map = np.zeros((len(MAP_KNOTS), num_lanes), np.float32)
        self._learning = config

    def restart(self, lane: int) -> None:
        """Reset a lane's weights and map to their initial values."""
        self._weights[lane], self._map[:, lane] = self._EVEN, 0

    def keep(self, lane_mask: np.ndarray) -> None:
        """Keep only the selected lanes."""
        self._weights, self._map = self._weights[lane_mask], self._map[:, lane_mask]

    def code(self, log_odds: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Return the code length of each lane's next block and update the model, using only bytes in `valid_mask`."""
        (num_lanes, width), size = valid_mask.shape, valid_mask.size
        num_seen_contexts = np.add.reduce(log_odds[:, 0] & 1, dtype=np.int32)
        gates = (
            num_seen_contexts.reshape(num_lanes, 1, width) == _GATE_INDICES[:, None]
        ).astype(np.float32)
        weights = (
            (LOG_ODDS_STEP * self._weights @ gates)
            .swapaxes(0, 1)
            .reshape(NUM_PREDICTORS, size)
        )
        inputs = log_odds.astype(np.float32)
        mixed = np.einsum("pbn,pn->bn", inputs, weights)
        ramps = [mixed.clip(-knot, knot) for knot in MAP_KNOTS]
        for ramp, slopes in zip(ramps, self._map.repeat(width, axis=1), strict=True):
            mixed += ramp * slopes

        errors = np.exp(-mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=mixed), out=mixed)
        errors *= valid_mask.ravel().astype(np.float32)
        inverse_probs = 1 + errors
        errors /= inverse_probs

        gradients = (
            np.einsum("pbn,bn->pn", inputs, errors)
            .reshape(NUM_PREDICTORS, num_lanes, width)
            .swapaxes(0, 1)
            @ gates.mT
        )
        self._weights += (self._learning.mixer_rate * LOG_ODDS_STEP * gradients).clip(
            -MAX_UPDATE_STEP, MAX_UPDATE_STEP
        )
        gradients = (
            np.array([np.einsum("bn,bn->n", ramp, errors) for ramp in ramps])
            .reshape(-1, num_lanes, width)
            .sum(axis=2)
        )
        self._map += (self._learning.map_rate * gradients).clip(
            -MAX_UPDATE_STEP, MAX_UPDATE_STEP
        )
        return np.log2(inverse_probs.prod(axis=0)).reshape(num_lanes, width).sum(axis=1)
