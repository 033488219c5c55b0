"""Text profiling statistics: word counts, repetition, character classes and frequent words."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    TokenizedTexts,
    mix64,
    split_words,
    hash_ngrams,
)

CHARACTER_CLASSES = (
    "lower case",
    "upper case",
    "other letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
REPEAT_WINDOW = 5

_SYMBOLS = "#*$%&|<>"
_UNICODE_CATEGORY_TO_CLASS = {
    "Ll": "lower case",
    "Lu": "upper case",
    "L": "other letter",
    "M": "other letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent statistics, keyed by name. `classes` has a row of character class counts per text.

    `family` is the MinHash of a text's word n-grams, shared by exact duplicates and by most near-duplicates.
    """
    words = split_words(texts)
    char_counts = _count_characters(words)
    code_to_class = [
        *(_get_char_class(chr(code)) for code in range(128)),
        *range(len(CHARACTER_CLASSES)),
    ]
    starts = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    ngram_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)[starts]
    text_indices = words.owners()[starts]
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, text_indices, ngram_hashes)
    return {
        "n_words": words.counts,
        "word_chars": char_counts.sum(1) - char_counts[:, list(WHITE_SPACE)].sum(1),
        "n_symbols": char_counts[:, list(_SYMBOLS.encode())].sum(1),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        "n_repeat_words": _count_repeated_words(
            words, starts, ngram_hashes ^ mix64(text_indices.astype(np.uint64))
        ),
        "family": min_hashes.view(np.int64),
        "classes": char_counts
        @ np.eye(len(CHARACTER_CLASSES), dtype=np.int64)[code_to_class],
    }


def count_frequent_words(
    texts: pa.Array, min_fraction: float
) -> Iterator[tuple[str | None, int]]:
    """Yield `(None, total word count)`, then `(word, count)` for each word with at least `min_fraction` of the total."""
    words = _split_alphanumeric_words(texts)
    _, first_indices, counts = np.unique(
        words.hashes(), return_index=True, return_counts=True
    )
    yield None, len(words.starts)
    for i in np.flatnonzero(counts >= min_fraction * len(words.starts)):
        yield words.data[
            words.starts[first_indices[i]] : words.ends[first_indices[i]]
        ].decode(), int(counts[i])


def word_histograms(texts: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    """Count each vocabulary word per text, with a final bin for out-of-vocabulary words."""
    words = _split_alphanumeric_words(texts)
    num_bins = len(vocabulary) + 1
    vocab_hashes = pa.array(
        _split_alphanumeric_words(pa.array(vocabulary, pa.string())).hashes()
    )
    bins = pc.index_in(words.hashes(), vocab_hashes).fill_null(num_bins - 1).to_numpy()
    return np.bincount(
        words.owners() * num_bins + bins, minlength=len(texts) * num_bins
    ).reshape(-1, num_bins)


def _split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def _get_char_class(character: str) -> int:
    category = (
        "Z"
        if character.isspace()
        else "S" if character in _SYMBOLS else unicodedata.category(character)
    )
    return CHARACTER_CLASSES.index(
        _UNICODE_CATEGORY_TO_CLASS.get(category)
        or _UNICODE_CATEGORY_TO_CLASS[category[0]]
    )


def _count_characters(words: TokenizedTexts) -> np.ndarray:
    """Return a histogram per text: one bin per ASCII character, then one per class of non-ASCII characters."""
    codes = np.frombuffer(words.data, np.uint8).copy()
    num_bins = 128 + len(CHARACTER_CLASSES)
    non_ascii = np.flatnonzero(codes >= 0x80)
    code_points = np.frombuffer(
        codes[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    lead_bytes = non_ascii[codes[non_ascii] >= 0xC0]
    codes[non_ascii] = num_bins
    codes[lead_bytes] = np.array(
        [128 + _get_char_class(chr(code_point)) for code_point in unique_code_points],
        np.uint8,
    )[inverse]
    bounds = zip(words.text_starts[:-1], words.text_starts[1:] - 1, strict=True)
    return np.array(
        [
            np.bincount(codes[start:end], minlength=num_bins)[:num_bins]
            for start, end in bounds
        ]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: TokenizedTexts, starts: np.ndarray, ngram_hashes: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram whose hash occurs more than once."""
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return words.total(covered)
