"""Vectorized tokenization of text batches into NumPy arrays of word offsets and hashes."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a word delimited by WHITE_SPACE bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Translation table that maps NON_ALPHANUMERIC bytes to spaces.
NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VECTORISED_BYTES = 128


class TokenizedTexts(NamedTuple):
    """Texts concatenated in `data`, with the byte range of every word.

    Text i starts at byte `text_starts[i]` and contains the words from `first[i]` up to `first[i + 1]` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids. Two words share an id only if they are identical."""
        return self.spellings().dictionary_encode().indices.to_numpy()

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by text."""
        return np.diff(
            np.cumulative_sum(values, dtype=np.int64, include_initial=True)[self.first]
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts on runs of separators, optionally ASCII-lowercasing them first. A null text has no words."""
    data, text_starts = concat_texts(texts)
    data = data.lower() if lower else data
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_starts, np.searchsorted(starts, text_starts), starts, ends
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space before each and eight after the last. Return the bytes and start offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy() + 1
    return (
        b" ".join([b"", *encoded.to_pylist(), b" " * 7]),
        np.cumulative_sum(sizes, include_initial=True) + 1,
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view in which element i is the little-endian uint64 at byte offset i."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. At least eight bytes must follow the last range."""
    lanes = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (lengths + (seed << 40)).astype(np.uint64) * HASH_MULTIPLIER
    hashes = mix64(hashes ^ (lanes[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : ends[index]], seed
        )
    return hashes


def iter_ngram_hashes(word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position for n = 1, 2, 3, ..., including n-grams that span texts."""
    ngram_hashes, length = word_hashes, 1
    while True:
        yield ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]
        length = length + 1


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words at every position, including n-grams that span texts."""
    return next(islice(iter_ngram_hashes(word_hashes), length - 1, None))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each pair of start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def to_character_spans(
    words: TokenizedTexts, text_index: int, word_spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert a text's sorted, disjoint word spans to code point spans."""
    first_word = words.first[text_index]
    byte_offset = words.text_starts[text_index]
    char_offset = 0
    char_spans = []
    for start, end in word_spans:
        byte_start = words.starts[first_word + start]
        byte_end = words.ends[first_word + end - 1]
        char_start = char_offset + len(words.data[byte_offset:byte_start].decode())
        byte_offset = byte_end
        char_offset = char_start + len(words.data[byte_start:byte_end].decode())
        char_spans.append((char_start, char_offset))
    return char_spans


def remove_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Remove sorted, disjoint code point spans from the text."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
