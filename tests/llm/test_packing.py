"""Test best-fit packing against a brute-force bin search and verify that tokens round-trip."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm.packing import (
    BestFitPacker,
    TokenizerConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    assign_sequences,
    estimate_shard_count,
)
from ebbwatch.llm.queries import load_word_tokenizer_config
from ebbwatch.sources.scratch import literal_frame
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_packer_selects_best_fit_bin(case):
    capacity, lengths = case
    packer, loads = BestFitPacker(capacity), Counter()
    for length in lengths:
        sequence_id, offset = packer.place(length)
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads.values()) == plain.best_fit_loads(lengths, capacity)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    tokenizer_config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary),
        0,
        vocabulary.startswith("word"),
    )
    texts = [
        "a " * 63,
        "a " * 64,
        "It's ΟΔΟΣ e\u0301 \u0301x<|endoftext|> 12 \x1c\x85",
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
    ]
    texts += [*(prose(seed, seed) for seed in range(30)), "x^2 ^ ^^ y^", prose(99, 300)]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents(spark, texts), "ids", "offset"),
        tokenizer_config,
        capacity=64,
    )
    pieces = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = [[] for _ in texts]
    tokenizer = Tokenizer.from_file(tokenizer_config.path)
    for row in pieces:
        assert row.start == len(restored_ids[row.doc_id]) == 64 * row.piece
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    lengths = sorted((row.length for row in pieces), reverse=True)
    assert sorted(map(len, sequences.values())) == plain.best_fit_loads(lengths, 64)


def test_sequences_are_disjoint_across_shards_and_independent_of_partitioning(spark):
    rows = [(i // 2 or None, 0, 1 + i // 2 % 100) for i in range(3000)]
    pieces_df = literal_frame(spark, rows, "doc_id bigint, piece int, length bigint")
    assignments = assign_sequences(pieces_df, shards=3, capacity=100).collect()
    assert Counter(assignments) == Counter(
        assign_sequences(pieces_df.repartition(5), shards=3, capacity=100).collect()
    )
    loads = Counter()
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert (
        len(assignments) == 3000
        and max(loads.values()) == 100
        and len(loads) < 1.03 * loads.total() / 100
    )


def test_shard_count_scales_with_text_size_with_one_partition_per_shard(spark):
    corpora = [], ["a"] * 10, [None] * 100, ["a" * 936] * 10, ["é" * 968] * 10
    assert [
        estimate_shard_count(make_documents(spark, texts), bytes_per_shard=1000)
        for texts in corpora
    ] == [1, 1, 7, 10, 20]
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 100 AS length"
    )
    partition_shards_df = assign_sequences(
        pieces_df, shards=20, capacity=100
    ).selectExpr("spark_partition_id()", "sequence_id % 20")
    assert set(partition_shards_df.collect()) == {(shard, shard) for shard in range(20)}


def test_null_text_yields_only_eos_token_and_empty_table_yields_no_pieces(spark):
    assert tokenize_and_split(
        make_documents(spark, [None]), load_word_tokenizer_config()
    ).collect() == [(0, 0, 0, 1, bytes(4))]
    assert (
        pack_documents(
            make_documents(spark, []), load_word_tokenizer_config()
        ).collect()
        == []
    )
