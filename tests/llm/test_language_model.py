"""Test the context-mixing and unigram models against naive reference implementations. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import language_model, unigrams
from ebbwatch.llm.context_mixing import (
    BRANCH_DTYPE,
    LearningConfig,
    TableLayout,
    _Mixers,
    compute_bit_log_odds,
    compute_code_lengths,
    encode_texts,
    iter_cell_counts,
)
from ebbwatch.llm.language_model import (
    score_texts,
    choose_table_layout,
    train_language_model,
)
from ebbwatch.llm.stretches import SegmentedTable, group_by_segment, decode_offsets
from tests.llm import plain, plain_mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    *(prose(seed, 150) for seed in range(12)),
    prose(0, 150),
    "The\tEND ",
    *EDGE_CASE_TEXTS[:-1],
]
SCORING_TEXTS = [
    prose(50, 200),
    prose(3, 150),
    " the  End",
    "zq" * 64,
    "zq" * 63 + "z",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(spark, [prose(seed, 400) for seed in range(150)])
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 30])
def test_scores_match_bitwise_mixing_reference(spark, max_broadcast_bytes):
    small_model = train_language_model(
        make_documents(spark, TRAINING_TEXTS), max_broadcast_bytes
    )
    assert isinstance(small_model.nodes, SegmentedTable) == (max_broadcast_bytes == 0)
    assert small_model.tables.size == TableLayout(12).size
    counts = plain_mixing.count_bits(TRAINING_TEXTS, 12)
    docs_df = with_conflicting_columns(
        make_documents(spark, SCORING_TEXTS * 2, [*range(len(SCORING_TEXTS))] * 2),
        "score",
        "result",
    )
    scored = collect_sorted_by_id(score_texts(docs_df, small_model))
    assert scored[::2] == scored[1::2] and scored[0]["result"] == "mine"
    for text, row in zip(SCORING_TEXTS, scored[::2], strict=True):
        bits = plain_mixing.code_length(text, counts, 12, LearningConfig())
        n_bytes = len(" ".join(plain.split_on_whitespace(text)).encode()) + 1
        expected = n_bytes, -bits * math.log10(2), bits / n_bytes
        assert (row["n_bytes"], row["score"], row["bits_per_byte"]) == pytest.approx(
            expected, rel=1e-4
        )


def test_next_byte_probabilities_sum_to_one_after_online_learning(model):
    encoded = encode_texts(pa.array([prose(999, 12)]))
    mixers = _Mixers(256, LearningConfig(update_bytes=1))
    *prefix_positions, last_position = range(encoded.starts[0], encoded.starts[0] + 40)

    def code_windows(windows: np.ndarray) -> np.ndarray:
        return mixers.code(
            compute_bit_log_odds(model.tables, model.nodes.view(BRANCH_DTYPE), windows),
            np.ones((256, 1), bool),
        )

    for position in prefix_positions:
        code_windows(encoded.windows[[position] * 256])
    bits = code_windows(
        encoded.windows[last_position] << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
    )
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_prose_compresses_better_than_shuffled_text_and_online_learning_helps(
    model,
):
    text = prose(1000, 20_000)
    texts = pa.array([text, "".join(random.Random(1).sample(text, len(text)))])
    layout = model.tables
    log_odds = model.nodes.view(BRANCH_DTYPE)
    lengths, bits = compute_code_lengths(texts, layout, log_odds, LearningConfig())
    assert bits[0] / lengths[0] < 2.2 and bits[1] / lengths[1] > 4
    assert all(
        bits < compute_code_lengths(texts, layout, log_odds, LearningConfig(0, 0))[1]
    )


def test_table_size_strictly_increases_with_corpus_size(model):
    assert model.tables.size == TableLayout(15).size
    sizes = [choose_table_layout(10**exponent).size for exponent in range(5, 16)]
    assert sizes == sorted(set(sizes))


def test_segmented_model_matches_broadcast_model_across_blocks_and_duplicates(
    spark, model
):
    segmented_model = train_language_model(
        make_documents(spark, [prose(seed, 400) for seed in range(150)]).repartition(3),
        0,
    )
    texts = [
        *(prose(seed, 20 * seed) for seed in range(130, 170)),
        *[prose(7, 50)] * 500,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "digest", "cost", "block"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        actual = collect_sorted_by_id(score_texts(docs_df, segmented_model))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = collect_sorted_by_id(score_texts(docs_df, model))
    assert actual == [pytest.approx(row) for row in expected] and list(
        actual[0]
    ) == list(expected[0])


@pytest.mark.parametrize(
    "tally, slot_bits",
    [
        (language_model._count_cells_dense, 12),
        *((language_model._count_cells_sparse, bits) for bits in (12, 30)),
    ],
)
def test_early_flush_preserves_cell_counts(monkeypatch, tally, slot_bits):
    for name, value in {
        "_BYTES_PER_TALLY": 6000,
        "_SORTED_BYTES": 500,
        "_CELLS_PER_TALLY": 3000,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    layout = TableLayout(slot_bits)
    texts = pa.array([prose(seed, 150) for seed in range(20)])
    expected, actual = Counter(), Counter()
    for cells, counts in iter_cell_counts(layout, texts):
        expected.update(cells.repeat(counts).tolist())
    batches = list(tally([pa.record_batch({"text": texts})], layout, 1 << slot_bits))
    for row in (row for batch in batches for row in batch.to_pylist()):
        actual.update(
            (row["start"] + decode_offsets(row["gaps"]))
            .repeat(np.frombuffer(row["counts"], np.uint32))
            .tolist()
        )
    assert len(batches) > 1 and actual == expected
    assert language_model._find_required_branches(layout, texts).tolist() == sorted(
        {cell - cell % 8 for cell in expected}
    )


def test_boundary_cells_are_assigned_to_correct_segment():
    rows = group_by_segment(np.array([16, 31, 32, 80]), 16).to_pylist()
    assert [(row["start"], decode_offsets(row["gaps"]).tolist()) for row in rows] == [
        (16, [0, 15]),
        (32, [0]),
        (80, [0]),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 300, 1 << 20])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, max_broadcast_bytes):
    vocabulary = unigrams.count_tokens(
        make_documents(spark, TRAINING_TEXTS), max_broadcast_bytes
    )
    assert (
        sum(len(word.encode()) + 12 for word in vocabulary.frequent["word"].to_pylist())
        <= max_broadcast_bytes
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, SCORING_TEXTS * 2, [*range(len(SCORING_TEXTS))] * 2),
        "row",
        "found",
        "kept",
    )
    scored = collect_sorted_by_id(
        unigrams.score_unigrams(docs_df, vocabulary, ["doc_id", "row"])
    )
    expected = [
        pytest.approx(("mine", *scores))
        for scores in plain.unigram_scores(SCORING_TEXTS, TRAINING_TEXTS)
        for _ in range(2)
    ]
    assert [tuple(row.values())[1:] for row in scored] == expected


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 30])
def test_empty_tables(spark, max_broadcast_bytes):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, ["ab"])
    untrained_model = train_language_model(empty_df, max_broadcast_bytes)
    vocabulary = unigrams.count_tokens(empty_df)
    assert (
        score_texts(empty_df, untrained_model).collect()
        == unigrams.score_unigrams(empty_df, vocabulary).collect()
        == []
    )
    assert score_texts(single_doc_df, untrained_model).first().bits_per_byte == 8
    assert unigrams.score_unigrams(single_doc_df, vocabulary).collect() == [
        (0, 2, 0, 0.0)
    ]
