"""Vectorised routines for a word-level sparse suffix array: sampling suffixes and matching sorted ones.

A seed is a short word n-gram, and a window's minimiser is the position of its seed with the smallest hash.
It depends only on the window's content, so identical windows have their minimiser at the same offset and only
suffixes that start at minimisers need to be kept (Roberts et al., 2004; Grabowski and Raniszewski, 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ebbwatch.llm.words import TokenizedTexts, mix64, split_words, hash_ngrams

MATCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("version", pa.int32()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("later", pa.bool_()),
        ("digest_high", pa.int64()),
        ("digest_low", pa.int64()),
    ]
)


def find_minimizers(
    words: TokenizedTexts, window_size: int, seed_words: int
) -> dict[str, np.ndarray]:
    """Find the minimisers of all windows, returning each one's `text` index, word `position` and `seed` hash.

    The windows that share a minimiser cover `before` words to its left and `after` words starting at it.
    """
    starts = np.flatnonzero(words.room() >= window_size)
    seeds = mix64(hash_ngrams(words.hashes(), seed_words))
    rolling_min = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - seed_words + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    minimizers = (rolling_min[starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    run_ends = np.flatnonzero(np.diff(minimizers, append=-1))
    positions = minimizers[run_starts]
    text_indices = np.searchsorted(words.first, positions, "right") - 1
    extents = {
        "position": positions - words.first[text_indices],
        "before": positions - starts[run_starts],
        "after": starts[run_ends] + window_size - positions,
    }
    return {"text": text_indices, "seed": seeds[positions].view(np.int64)} | {
        name: values.astype(np.int32) for name, values in extents.items()
    }


def match_adjacent_suffixes(
    batch: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated windows as `MATCH_SCHEMA` rows, given complete buckets sorted by `bucket` and `suffix`.

    The longest common prefix (LCP) of adjacent suffixes gives how far a match extends to the right, and the LCP
    of the reversed `prefix` gives how far it extends to the left. Two suffixes share the window starting `offset`
    words to their left if every LCP between them is long enough in both sort orders. This finds all repeats
    without pairwise comparison, even when the adjacent suffix is not the one with the longest overall match.

    Each span is emitted once as repeated, and again with `later` set for the part that has an earlier occurrence.
    A bucket that holds only some of its seed's suffixes (flagged by `split`) also emits the first occurrence of
    every window with a digest, for comparison with the seed's other buckets.
    """
    positions, buckets = (batch[name].to_numpy() for name in ("position", "bucket"))
    doc_keys, (corpus_order, ranks) = batch.select(
        ["doc_id", "version"]
    ), _rank_by_corpus_order(batch)
    right, right_lengths = _build_word_hash_matrix(batch["suffix"], window_size)
    left, left_lengths = _build_word_hash_matrix(batch["prefix"], window_size)
    left_order = np.argsort(
        np.column_stack([buckets.view(np.uint64), left])
        .view(f"V{8 * (window_size + 1)}")
        .ravel()
    )
    right_lcp = _common_prefix_lengths(right, buckets)
    left_lcp = _common_prefix_lengths(left[left_order], buckets[left_order])
    left_ranks = np.argsort(left_order)
    is_split = batch["split"].to_numpy(zero_copy_only=False)
    hash_multipliers = (
        mix64(np.arange(1, 2 * window_size + 1, dtype=np.uint64)).reshape(
            window_size, 2
        )
        | 1
    )

    repeated_mask, later_mask = np.zeros((2, len(batch), window_size), bool)
    for offset in range(left_lengths.max() + 1):
        rows = corpus_order[
            ((left_lengths >= offset) & (right_lengths >= window_size - offset))[
                corpus_order
            ]
        ]
        run_ids = (
            np.cumsum(right_lcp < window_size - offset)[rows],
            np.cumsum(left_lcp < offset)[left_ranks[rows]],
        )
        _, first_indices, group_ids = np.unique(
            run_ids[0] * (len(batch) + 1) + run_ids[1],
            return_index=True,
            return_inverse=True,
        )
        first_rows = rows[first_indices]
        is_later = ranks[rows] != ranks[first_rows][group_ids]
        later_mask[rows, offset], repeated_mask[rows, offset] = (
            is_later,
            np.bincount(group_ids, is_later)[group_ids] > 0,
        )
        if len(unresolved_rows := first_rows[is_split[first_rows]]):
            word_hashes = np.hstack(
                [
                    left[unresolved_rows, :offset][:, ::-1],
                    right[unresolved_rows, : window_size - offset],
                ]
            )
            starts = positions[unresolved_rows] - offset
            digests = (word_hashes @ hash_multipliers).view(np.int64).T
            yield _build_match_batch(
                doc_keys.take(unresolved_rows),
                starts,
                starts + window_size,
                False,
                digests,
            )

    for is_later, mask in ((False, repeated_mask), (True, later_mask)):
        # All windows of a suffix contain its seed, so they overlap and merge into a single span.
        rows = np.flatnonzero(mask.any(1))
        min_offset = mask[rows].argmax(1)
        max_offset = window_size - 1 - mask[rows, ::-1].argmax(1)
        yield _build_match_batch(
            doc_keys.take(rows),
            positions[rows] - max_offset,
            positions[rows] - min_offset + window_size,
            is_later,
        )


def _rank_by_corpus_order(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort suffixes into corpus order, and their dense ranks. Duplicate rows share a rank."""
    sort_keys = np.stack(
        [batch[name].to_numpy() for name in ("position", "version", "doc_id")]
    )
    order = np.lexsort(sort_keys)
    ranks = np.zeros(len(batch), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(0))
    return order, ranks


def _build_word_hash_matrix(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word hashes with one row per text, and each text's word count."""
    words = split_words(texts)
    matrix = np.zeros((len(texts), width), np.uint64)
    matrix[np.arange(width) < words.counts[:, None]] = words.hashes()
    return matrix, words.counts


def _common_prefix_lengths(matrix: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return each row's LCP length in words with the previous row, or -1 for the first row of a bucket."""
    lcp = np.logical_and.accumulate(matrix[1:] == matrix[:-1], 1).sum(1)
    return np.insert(np.where(buckets[1:] == buckets[:-1], lcp, -1), 0, -1)


def _build_match_batch(
    doc_keys: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    is_later: bool,
    digests=None,
) -> pa.RecordBatch:
    digests = [pa.nulls(len(doc_keys), pa.int64())] * 2 if digests is None else digests
    return pa.record_batch(
        [*doc_keys.columns, starts, ends, np.full(len(doc_keys), is_later), *digests],
        MATCH_SCHEMA,
    )
