"""Tests for the sparse suffix array against a brute-force comparison of all windows."""

import random
import re

import pytest
from pyspark.sql.functions import expr, lit

from ebbwatch.llm import repeats as repeats_module
from ebbwatch.llm.repeats import RepeatConfig, remove_repeats
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)


def word_indices_in_spans(text, spans):
    starts = [match.start() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
    return {
        i
        for i, start in enumerate(starts)
        if any(span["start"] <= start < span["end"] for span in spans)
    }


def assert_matches_reference(spark, texts, config):
    rows = collect_sorted_by_id(
        remove_repeats(
            with_conflicting_columns(
                make_documents(spark, texts), "spans", "outcome", "n_words"
            ),
            config,
        )
    )
    for text, row, (repeated, removed) in zip(
        texts, rows, plain.find_repeated_words(texts, config.min_words), strict=True
    ):
        words = plain.split_on_whitespace(text)
        assert (row["n_words"], row["n_repeated_words"], row["n_removed_words"]) == (
            len(words),
            len(repeated),
            len(removed),
        )
        assert (
            word_indices_in_spans(text, row["repeated_spans"]),
            word_indices_in_spans(text, row["removed_spans"]),
        ) == (repeated, removed)
        assert plain.split_on_whitespace(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["text"] == text
        assert (row["n_chars"], row["spans"]) == (len(row["text"] or ""), "mine")
    return rows


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    texts = [
        f"A {prose(1, 50)} B {prose(2, 49)} C",
        f"D {prose(2, 49)} E\n{prose(1, 50).replace(' ', '  ')}\nF",
        f"{prose(3, 170_000)} G {prose(1, 50)}",
        f"{prose(4, 70)} H {prose(4, 70)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_reference(spark, texts, RepeatConfig())
    assert [row["n_removed_words"] for row in rows[:4]] == [0, 50, 50, 70]


@pytest.mark.parametrize(
    "repeats",
    [RepeatConfig(12, 3, 1000), RepeatConfig(12, 3, 5)],
    ids=["whole seeds", "split seeds"],
)
def test_matches_reference_on_two_word_vocabulary(spark, repeats):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randint(5, 60))) for _ in range(60)]
    assert_matches_reference(spark, texts + texts[:1] * 30, repeats)


def test_duplicate_rows_and_null_ids_do_not_count_as_repeats(spark):
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, [prose(1, 80)] * 3, [1, 1, None]))
    )
    assert [(row["text"], row["n_repeated_words"]) for row in rows] == [
        (prose(1, 80), 0)
    ] * 3


@pytest.mark.parametrize(
    "repeats",
    [RepeatConfig(), RepeatConfig(bucket_suffixes=1)],
    ids=["whole seeds", "split seeds"],
)
def test_different_texts_with_same_id_are_separate_documents(spark, repeats):
    texts = [
        prose(1, 80),
        prose(1, 80),
        prose(2, 90),
        f"A {prose(3, 60)}",
        f"B {prose(3, 60)}",
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts, [1, 2, 2, 3, 3]), "version"
    )
    result_df = remove_repeats(df, repeats).select(
        "doc_id", "n_words", "n_repeated_words", "n_removed_words", "version"
    )
    expected = [
        (1, 80, 80, 0),
        (2, 80, 80, 80),
        (2, 90, 0, 0),
        (3, 61, 60, 0),
        (3, 61, 60, 60),
    ]
    assert sorted(result_df.collect()) == [(*row, "mine") for row in expected]


def test_duplicate_rows_do_not_skew_buckets(spark, monkeypatch):
    bucket_sizes = []
    original_match = repeats_module._match

    def spy_match(suffixes, window):
        bucket_sizes.extend(
            row["count"] for row in suffixes.groupBy("bucket").count().collect()
        )
        return original_match(suffixes, window)

    monkeypatch.setattr(repeats_module, "_match", spy_match)
    df = spark.range(100_001).select(
        expr("if(id = 0, 2L, 1L) AS doc_id"), lit(prose(1, 52)).alias("text")
    )
    counts_df = (
        remove_repeats(df)
        .groupBy("doc_id", "n_repeated_words", "n_removed_words")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 52, 0, 100_000), (2, 52, 52, 1)]
    assert max(bucket_sizes) <= 2


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
