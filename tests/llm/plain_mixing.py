"""Bit-by-bit reference implementation of the context-mixing model, using dictionaries for its tables."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from ebbwatch.llm import context_mixing as model
from tests.llm.plain import lowercase_words


def _clip(value: float, limit: float) -> float:
    return max(-limit, min(limit, value))


def _bytes_with_slots(
    text: str | None, slot_bits: int
) -> Iterator[tuple[int, list[int]]]:
    history = b"\n" * 7
    for byte in " ".join(lowercase_words(text)).encode() + b"\n":
        word = history[max(history.rfind(b" "), history.rfind(b"\n"), 0) :]
        contexts = [
            *((order, history[-order:]) for order in model.CONTEXT_ORDERS),
            (7, word),
        ]
        hashes = [
            (
                order,
                int.from_bytes(context, "little") * int(model.HASH_MULTIPLIER) % 2**64,
            )
            for order, context in contexts
        ]
        yield byte, [
            value >> 64 - min(11 + 3 * order, slot_bits) for order, value in hashes
        ]
        history = history[1:] + bytes([byte])


def _bits_with_counters(
    byte: int, slots: list[int]
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each bit of the byte with its counter key for every predictor."""
    for offset, nibble in (
        (0, f"{byte >> 4:04b}"),
        (1 + (byte >> 4), f"{byte & 15:04b}"),
    ):
        for bit_index, bit in enumerate(nibble):
            yield bit, [
                (predictor, slot + offset, nibble[:bit_index])
                for predictor, slot in enumerate(slots)
            ]


def count_bits(texts: list[str | None], slot_bits: int) -> Counter:
    steps = (step for text in texts for step in _bytes_with_slots(text, slot_bits))
    return Counter(
        (counter, bit)
        for step in steps
        for bit, counters in _bits_with_counters(*step)
        for counter in counters
    )


def _log_odds(counts: Counter, counter: tuple) -> float:
    zeros = counts[counter, "0"]
    ones = counts[counter, "1"]
    quantized = _clip(
        round(
            math.log((ones + model.PRIOR_COUNT) / (zeros + model.PRIOR_COUNT))
            / model.LOG_ODDS_STEP
        ),
        127,
    )
    return model.LOG_ODDS_STEP * (quantized | (counter[2] == "" and zeros + ones > 0))


def code_length(
    text: str | None, counts: Counter, slot_bits: int, learning: model.LearningConfig
) -> float:
    """Return the text's code length in bits. Mixer weights are keyed by (gate, predictor), map weights by knot."""
    weights = {
        (gate, i): 1 / max(gate, 1)
        for gate in range(model.NUM_PREDICTORS + 1)
        for i in range(model.NUM_PREDICTORS)
    }
    weights |= dict.fromkeys(model.MAP_KNOTS, 0.0)
    total_bits = 0.0
    pending_updates = defaultdict(float)
    for position, (byte, slots) in enumerate(_bytes_with_slots(text, slot_bits), 1):
        gate = sum(
            counts[(i, slot, ""), "0"] + counts[(i, slot, ""), "1"] > 0
            for i, slot in enumerate(slots)
        )
        for bit, counters in _bits_with_counters(byte, slots):
            inputs = [_log_odds(counts, counter) for counter in counters]
            mixed = sum(weights[gate, i] * value for i, value in enumerate(inputs))
            refined = mixed + sum(
                weights[knot] * _clip(mixed, knot) for knot in model.MAP_KNOTS
            )
            error = int(bit) - 1 / (1 + math.exp(-_clip(refined, model.MAX_LOG_ODDS)))
            total_bits -= math.log2(1 - abs(error))
            for i, value in enumerate(inputs):
                pending_updates[gate, i] += learning.mixer_rate * error * value
            for knot in model.MAP_KNOTS:
                pending_updates[knot] += learning.map_rate * error * _clip(mixed, knot)
        if position % learning.update_bytes == 0:
            weights = {
                key: value + _clip(pending_updates.pop(key, 0), model.MAX_UPDATE_STEP)
                for key, value in weights.items()
            }
    return total_bits
