"""Test base quality counts and distance-based filtering against naive reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from ebbwatch.llm.quality import assess_quality, jensen_shannon_distance
from tests.llm import plain, plain_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

CLEAN_TEXTS = [prose(seed, 20 + 4 * seed) for seed in range(100)]
# Deliberately low-quality samples: all caps, symbol noise, a keyword list and a table of numbers.
JUNK_TEXTS = [
    prose(200, 150).upper(),
    "$$$ ".join(words(201, 150)),
    " ".join(word for word in words(202, 600) if len(word) > 4),
    " ".join(str(number**3) for number in range(150)),
]


def test_distance_is_zero_for_equal_distributions_and_one_for_disjoint_distributions():
    distances = jensen_shannon_distance(
        np.array([[5, 5, 0], [0, 0, 7], [1, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_counts_match_reference(spark):
    five_gram = "a b c d e"
    texts = [f"{five_gram} X {five_gram} {prose(1, count)}" for count in (38, 39)]
    texts += [
        "a\n\n \n \na\na\r\nb #*<|>\nb #*<|>",
        five_gram,
        five_gram,
        prose(2, 9),
        prose(2, 10),
        prose(3, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    results = collect_sorted_by_id(
        assess_quality(
            with_conflicting_columns(
                make_documents(spark, texts), "words", "kept", "family"
            )
        )
    )
    for text, row in zip(texts, results, strict=True):
        assert row == row | plain.quality_counts(text)
        assert not (row["base_failed"] and row["kept"])
    assert [row["base_failed"] for row in results[:2]] == [True, False]


def test_rejects_junk_and_keeps_prose_when_duplicate_junk_dominates_corpus(spark):
    results = collect_sorted_by_id(
        assess_quality(
            make_documents(spark, CLEAN_TEXTS + JUNK_TEXTS + JUNK_TEXTS[2:3] * 200)
        )
    )
    assert [row["kept"] for row in results] == [True] * len(CLEAN_TEXTS) + [False] * 204
    assert not any(row["base_failed"] for row in results)


def test_skips_short_texts_but_scores_rare_languages_and_unspaced_scripts(spark):
    rng = random.Random(4)
    unspaced_texts = [
        " ".join(
            "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=9)))
            for _ in range(40)
        )
        for _ in CLEAN_TEXTS
    ]
    texts_by_language = {
        None: (["A B C D E F G H I J", *CLEAN_TEXTS], JUNK_TEXTS[:1]),
        "rare": (CLEAN_TEXTS[-2:], JUNK_TEXTS[:1]),
        "only junk": ([], JUNK_TEXTS[3:]),
        "unspaced": (
            unspaced_texts,
            [" ".join(f"$$${number}###" for number in range(100, 140))],
        ),
        "rare and unspaced": (unspaced_texts[:1], []),
    }
    rows = [
        (lang, text, should_keep)
        for lang, groups in texts_by_language.items()
        for should_keep in (1, 0)
        for text in groups[1 - should_keep]
    ]
    lang_col = get(lit([row[0] for row in rows]), col("doc_id").cast("int"))
    results = collect_sorted_by_id(
        assess_quality(
            make_documents(spark, [row[1] for row in rows]).withColumn("lang", lang_col)
        )
    )
    assert [row["kept"] for row in results] == [row[2] for row in rows]
    assert [
        (row["character_distance"] is None, row["word_distance"] is None)
        for row in results
    ] == [(len(text) < 250, len(text.split()) < 30) for _, text, _ in rows]


def test_distances_and_verdicts_match_reference(spark):
    texts = CLEAN_TEXTS + JUNK_TEXTS + JUNK_TEXTS[1:2] * 5 + EDGE_CASE_TEXTS
    results = collect_sorted_by_id(assess_quality(make_documents(spark, texts)))
    expected = [
        pytest.approx(verdict) for verdict in plain_quality.quality_verdicts(texts)
    ]
    assert [
        (row["kept"], row["character_distance"], row["word_distance"])
        for row in results
    ] == expected


def test_distances_are_independent_of_partitioning(spark):
    docs_df = make_documents(spark, CLEAN_TEXTS + JUNK_TEXTS)
    single_partition, multi_partition = (
        collect_sorted_by_id(assess_quality(docs_df.repartition(n_partitions)))
        for n_partitions in (1, 7)
    )
    assert [row["word_distance"] for row in multi_partition] == pytest.approx(
        [row["word_distance"] for row in single_partition]
    )


def test_empty_table(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []
