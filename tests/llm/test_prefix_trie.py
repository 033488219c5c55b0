"""Test the prefix trie against a brute-force enumeration of all prefixes. All chat turns are synthetic."""

import random

import pytest

from ebbwatch.llm import prefix_trie, queries
from ebbwatch.sources.scratch import literal_frame, materialize
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns

NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def make_turns(spark, rows: list[tuple]):
    return literal_frame(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def make_branching_conversations(seed: int, count: int) -> list[tuple]:
    """Generate conversations from a few texts so that many share a prefix, are a prefix of another, or are identical."""
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            "user",
            rng.choices(["go on", "yes", "no, not that"], [6, 2, 1])[0],
        )
        for conv_id in rng.sample(range(-(1 << 18), 1 << 18), count)
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13]))
    ]


@pytest.mark.parametrize(("fan_in", "block_bytes"), [(256, 1 << 20), (2, 700), (3, 1)])
def test_trie_is_independent_of_partitioning_fan_in_and_block_size(
    spark, fan_in, block_bytes
):
    rows = make_branching_conversations(fan_in, 400)
    nodes_df = prefix_trie.build_prefix_trie(
        prefix_trie.build_conversation_paths(make_turns(spark, rows)),
        fan_in,
        block_bytes,
    )
    expected = plain.trie_report(plain.group_conversations(rows))
    assert sorted(nodes_df.select(*NODE_COLUMNS).collect()) == [
        node[: len(NODE_COLUMNS)] for node in expected
    ]


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate(
            [*EDGE_CASE_TEXTS, prose(1, 40_000), prose(1, 40_000)], 20
        )
    ]
    rows += [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -2, "tool", "c d"),
        (2, 0, "", ""),
        (2, 1, "tool", "c d"),
        (2, 2, "user", "a"),
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_conflicting_columns(
        make_turns(spark, rows), "path", "digest", "opening", "depth"
    )
    paths_df = prefix_trie.build_conversation_paths(turns_df)
    conversations_by_id = plain.group_conversations(rows)
    assert sorted(queries.build_prefix_report(paths_df).collect()) == plain.trie_report(
        conversations_by_id
    )
    for node in prefix_trie.with_last_turn(
        prefix_trie.build_prefix_trie(paths_df), turns_df
    ).collect():
        assert (node.role, node.text) == (
            conversations_by_id[node.conv_id][node.depth - 1]
            if node.depth
            else (None, None)
        )


def test_skewed_conversation_is_split_across_tasks_and_ids_are_hashed_in_order(
    spark, monkeypatch
):
    rows = make_branching_conversations(5, 60) + [
        (1000 * i + 1, turn, "user", "hi")
        for i in range(-900, 900)
        for turn in range(2)
    ]
    materialized_dfs = []
    monkeypatch.setattr(
        prefix_trie,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    report_df = queries.build_prefix_report(
        prefix_trie.build_conversation_paths(make_turns(spark, rows))
    )
    assert sorted(report_df.collect()) == plain.trie_report(
        plain.group_conversations(rows)
    )
    assert materialized_dfs[0].selectExpr("max(n_convs)").first()[0] < 600


def test_deep_conversations_require_no_extra_passes(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role"
    )
    turns_df = turns_df.selectExpr(
        "*", "concat('step ', turn, if(turn = 15000, conv_id, 0)) AS text"
    )
    nodes_df = prefix_trie.build_prefix_trie(
        prefix_trie.build_conversation_paths(turns_df)
    )
    assert nodes_df.count() == 1 + 15_000 + 2 * 5000
    assert sorted(
        nodes_df.filter("depth IN (0, 15000, 15001)").select(*NODE_COLUMNS).collect()
    ) == [
        (0, 0, None, 2, 1, 2, 30_000),
        (0, 15_000, 0, 2, 2, 2, 2),
        (0, 15_001, 0, 1, 1, 1, 0),
        (1, 15_001, 0, 1, 1, 1, 0),
    ]


def test_empty_table_has_no_root_and_empty_conversations_end_at_root(spark):
    assert (
        queries.build_prefix_report(
            prefix_trie.build_conversation_paths(make_turns(spark, []))
        ).collect()
        == []
    )
    empty_paths_df = literal_frame(
        spark, [(7, b""), (10, b"")], "conv_id bigint, path binary"
    )
    assert queries.build_prefix_report(empty_paths_df).collect() == plain.trie_report(
        {7: [], 10: []}
    )
