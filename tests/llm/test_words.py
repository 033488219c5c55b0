"""Tests for text tokenization, n-gram hashing and batching."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.batches import slice_by_size, rebatch_by_key
from ebbwatch.llm.words import to_character_spans, split_words, hash_ngrams
from tests.llm import plain

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\x00é😀", max_size=40)
    | st.sampled_from(["a" * 200, "a" * 199 + "b"]),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_match_reference_tokenizer(texts):
    words = split_words(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        spans = to_character_spans(
            words, row_index, [(i, i + 1) for i in range(words.counts[row_index])]
        )
        assert [text[start:end] for start, end in spans] == plain.split_on_whitespace(
            text
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    hashes = hash_ngrams(
        split_words(pa.array(texts, pa.string())).hashes(), length
    ).tolist()
    ngrams = plain.windows(
        [word for text in texts for word in plain.split_on_whitespace(text)], length
    )
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_slices_cover_input_and_end_once_target_size_is_reached():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([], [-3, 1, 1], [1], [1, 2], [2, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [-3],
        [1, 1, 1, 1],
        [2, 2],
        [5],
    ]
