"""Input features for the text classifier: whole words and their character n-grams.

Character n-grams are sequences of three to six bytes of the word, padded with a space on each side. They let the
classifier recognise inflected, compound and misspelled forms that do not appear in the training data.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.batches import slice_by_size
from ebbwatch.llm.words import (
    LOW_BYTE_MASKS,
    NON_ALPHANUMERIC,
    HASH_MULTIPLIER,
    NON_ALPHANUMERIC_TO_SPACE,
    sliding_uint64_view,
    expand_ranges,
    split_words,
)

_CHAR_NGRAM_SIZES = (3, 4, 5, 6)
_CHUNK_BYTES = 1 << 18
_SLOT_BITS = 18
# Number of standard errors subtracted from a feature's positive rate, to avoid selecting features by chance.
_CONFIDENCE_MARGIN = 3.5


class Spelled(NamedTuple):
    """Texts dictionary-encoded as word ids. The ids of text i are `words[first[i]:first[i + 1]]`.

    Distinct word j has the hash `hashes[j]` and the bytes `data[starts[j]:ends[j]]`.
    """

    words: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelled":
        """Lowercase the texts, split them into words and dictionary-encode the words."""
        tokens = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
        encoded = pa.array(tokens.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        occurrence_indices = np.zeros(len(encoded.dictionary), np.int64)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        spans = tokens.starts[occurrence_indices], tokens.ends[occurrence_indices]
        return cls(
            word_ids,
            tokens.first,
            encoded.dictionary.to_numpy(),
            *spans,
            tokens.data.translate(NON_ALPHANUMERIC_TO_SPACE),
        )

    def sequences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the character n-grams of the distinct words in batches of (word ids, n-grams packed as integers)."""
        lengths = self.ends - self.starts
        for chunk in slice_by_size(lengths, _CHUNK_BYTES):
            word_ids = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), lengths[chunk]
            )
            positions = expand_ranges(self.starts[chunk] - 1, lengths[chunk])
            values = sliding_uint64_view(self.data)[positions]
            remaining_bytes = self.ends[word_ids] + 1 - positions
            for size in _CHAR_NGRAM_SIZES:
                valid_indices = np.flatnonzero(remaining_bytes >= size)
                yield word_ids[valid_indices], values[valid_indices] & LOW_BYTE_MASKS[
                    size
                ]


class Vocabulary(NamedTuple):
    """A hash table mapping features to embedding rows. Row 0 is reserved for out-of-vocabulary features.

    `evidence` is a conservative estimate of how much each feature raises the log-odds of the positive class.
    """

    features: np.ndarray
    evidence: np.ndarray
    slots: np.ndarray

    @classmethod
    def fit(cls, counts: pa.Table, n_frequent: int, n_predictive: int) -> "Vocabulary":
        """Select the most frequent and the most predictive features from their `positive` and `total` counts."""
        features, positive, total = (
            counts[name].to_numpy() for name in ("feature", "positive", "total")
        )
        base_rate = (positive.sum() + 1) / (total.sum() + 2)
        margin = _CONFIDENCE_MARGIN * np.sqrt(
            positive * (1 - positive / total) + _CONFIDENCE_MARGIN**2 / 4
        )
        lower_bound = np.maximum(
            (positive + _CONFIDENCE_MARGIN**2 / 2 - margin)
            / (total + _CONFIDENCE_MARGIN**2),
            base_rate,
        )
        evidence = np.log(lower_bound / (1 - lower_bound)) - np.log(
            base_rate / (1 - base_rate)
        )

        most_predictive = np.lexsort((features, -evidence))[
            : min(n_predictive, np.count_nonzero(evidence))
        ]
        selected = np.union1d(
            np.lexsort((features, -total))[:n_frequent], most_predictive
        )
        selected = selected[np.lexsort((features[selected], -evidence[selected]))]
        occupied_slots, first_indices = np.unique(
            _hash_to_slot(features[selected]), return_index=True
        )
        selected = selected[first_indices]
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[occupied_slots] = np.arange(1, len(selected) + 1)
        return cls(
            np.insert(features[selected], 0, 0),
            np.insert(evidence[selected], 0, 0),
            slots,
        )

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Look up the embedding row of each feature."""
        rows = self.slots.take(_hash_to_slot(features))
        return rows * (self.features.take(rows) == features)


class Inputs(NamedTuple):
    """Embedding rows of distinct words: one row per word, plus (word id, row) pairs for its character n-grams."""

    word_rows: np.ndarray
    owners: np.ndarray
    character_rows: np.ndarray

    @classmethod
    def of(
        cls, encoded_texts: Spelled, word_vocab: Vocabulary, ngram_vocab: Vocabulary
    ) -> "Inputs":
        """Look up the embedding rows for all distinct words in the texts."""
        pairs = [np.zeros((2, 0), np.int32)]
        for word_ids, ngrams in encoded_texts.sequences():
            in_vocab = np.flatnonzero(rows := ngram_vocab.rows(ngrams))
            pairs.append(np.stack([word_ids[in_vocab], rows[in_vocab]]))
        return cls(word_vocab.rows(encoded_texts.hashes), *np.hstack(pairs))

    def only(self, word_ids: np.ndarray) -> "Inputs":
        """Return the inputs for a subset of the words, reindexed in the given order."""
        id_map = np.full(len(self.word_rows), -1, np.int32)
        id_map[word_ids] = np.arange(len(word_ids))
        selected = np.flatnonzero((remapped_ids := id_map.take(self.owners)) >= 0)
        return Inputs(
            self.word_rows[word_ids],
            remapped_ids[selected],
            self.character_rows[selected],
        )


def fit_vocabularies(
    encoded_texts: Spelled, labels: np.ndarray, n_frequent: int, n_predictive: int
) -> tuple[Vocabulary, Vocabulary]:
    """Fit the word and character n-gram vocabularies. A word is counted once per text that contains it."""
    n_words = max(len(encoded_texts.hashes), 1)
    text_ids, word_ids = np.divmod(
        np.unique(
            np.repeat(np.arange(len(labels)), np.diff(encoded_texts.first)) * n_words
            + encoded_texts.words
        ),
        n_words,
    )
    positive, total = (
        np.bincount(word_ids, weights, len(encoded_texts.hashes)).astype(np.int64)
        for weights in (labels[text_ids], None)
    )

    def build_count_table(
        source_word_ids: np.ndarray, features: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "feature": features,
                "positive": positive[source_word_ids],
                "total": total[source_word_ids],
            }
        )

    def sum_by_feature(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("feature", use_threads=False).aggregate(
            [("positive", "sum"), ("total", "sum")]
        )
        return sums.rename_columns({"positive_sum": "positive", "total_sum": "total"})

    word_counts = build_count_table(
        np.arange(len(encoded_texts.hashes)), encoded_texts.hashes
    )
    partial_counts = [
        sum_by_feature(build_count_table(*batch)) for batch in encoded_texts.sequences()
    ]
    ngram_counts = sum_by_feature(pa.concat_tables(partial_counts or [word_counts]))
    return Vocabulary.fit(word_counts, n_frequent, n_predictive), Vocabulary.fit(
        ngram_counts, n_frequent, n_predictive
    )


def _hash_to_slot(features: np.ndarray) -> np.ndarray:
    return (features * HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(np.int64)
