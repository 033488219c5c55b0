"""Tests for benchmark decontamination, checked against a naive n-gram matching reference."""

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.decontamination import (
    ContaminationConfig,
    WindowSet,
    decontaminate,
    find_contamination,
)
from ebbwatch.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from ebbwatch.sources.scratch import literal_frame
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

LONG_ITEM_WORDS = words(1, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[5:20])),
    (9, " ".join(LONG_ITEM_WORDS[5:20])),
    (2, "Short ÉTÉ item"),
    (None, "nameless question"),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    ", ".join(LONG_ITEM_WORDS).title(),
    f"{prose(2, 20)} {' '.join(LONG_ITEM_WORDS[:13])} {prose(3, 227)}",
    f"{prose(2, 20)} {' '.join(LONG_ITEM_WORDS[:13])} {prose(3, 228)}",
    " ".join(LONG_ITEM_WORDS[:12]),
    " ".join(LONG_ITEM_WORDS[12:24]),
    "é SHORT-ÉTÉ_item; short été item; a nameless question. Short ÉTÉ item",
    f"{prose(4, 200_000)} {' '.join(LONG_ITEM_WORDS[4:])}",
    *EDGE_CASE_TEXTS,
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_frame(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 260])
def test_counts_and_items_match_reference(spark, broadcast_bytes):
    df = with_conflicting_columns(
        make_documents(spark, TEXTS), "findings", "digest", "n_hit", "result"
    )
    actual = collect_sorted_by_id(
        find_contamination(
            df,
            make_benchmark(spark),
            ContaminationConfig(max_broadcast_bytes=broadcast_bytes),
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["items"]) for row in actual
    ] == plain.contamination(TEXTS, BENCHMARK_ITEMS)
    assert [row["contaminated"] for row in actual[1:5]] == [True, False, False, False]
    assert [TEXTS[5][span["start"] : span["end"]] for span in actual[5]["spans"]] == [
        "SHORT-ÉTÉ_item",
        "nameless question. Short ÉTÉ item",
    ]
    assert {(row["findings"], row["digest"], row["result"]) for row in actual} == {
        ("mine",) * 3
    }


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.ones(len(self.starts), np.uint64)
    )
    windows = WindowSet.of(["a", "b"], pa.array(["one two", "three four"]), 13)
    matches = windows.occurrences(
        split_words(pa.array(["five six three, four"]), NON_ALPHANUMERIC)
    )
    assert list(matches) == [(2, 2, {"b"})]


@pytest.mark.parametrize("remove", ["documents", "spans", "both"])
def test_removal_modes(spark, remove):
    clean_text = prose(5, 100)
    texts = [
        "é short ÉTÉ item!",
        f"é short ÉTÉ item {clean_text}",
        None,
        clean_text,
        clean_text,
    ]
    df = make_documents(spark, texts, [0, 1, 2, None, None])
    expected = {
        "documents": texts[1:],
        "spans": ["é !", f"é  {clean_text}", *texts[2:]],
        "both": [f"é  {clean_text}", *texts[2:]],
    }
    result_df = decontaminate(df, make_benchmark(spark), remove)
    assert result_df.columns == df.columns
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(result_df)
    ] == [(text, len(text or "")) for text in expected[remove]]


def test_empty_tables(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert not any(
        row["n_hit"]
        for row in collect_sorted_by_id(
            find_contamination(
                make_documents(spark, TEXTS[:3]), make_benchmark(spark, [])
            )
        )
    )


def test_handles_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    df = spark.sql("SELECT concat(string(x'FF20'), 'nameless question') AS text")
    assert find_contamination(df, make_benchmark(spark)).first().spans == [(2, 19)]
