"""Tests for SimHash fingerprints, the trie join and connected components against brute-force pairwise comparison."""

import io
import random
from collections import Counter
from contextlib import redirect_stdout

import numpy as np
import pytest

from ebbwatch.llm.components import find_connected_components
from ebbwatch.llm.hamming_trie import find_near_leaf_pairs, find_near_duplicate_edges
from ebbwatch.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from ebbwatch.sources.scratch import literal_frame
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)


def make_clustered_hashes(count: int, max_bit_flips: int) -> list[int]:
    """Generate distinct signed 64-bit hashes, most within a small Hamming distance of another."""
    rng, hashes = random.Random(count), [0, 2**64 - 1]
    for _ in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        hashes.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(hashes) ^ flip_mask
        )
    return np.unique(np.array(hashes, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_two_tries_find_exactly_the_pairs_within_hamming_distance(distance):
    hashes = make_clustered_hashes(600, distance + 2)
    pairs = set()
    leaves = np.array(hashes).view(np.uint64)
    for rotated in (leaves, leaves << 32 | leaves >> 32):
        order = np.argsort(rotated)
        for a, b in find_near_leaf_pairs(
            rotated[order], np.array([[0], [len(hashes)]] * 2), distance
        ):
            pairs |= {
                tuple(sorted(pair))
                for pair in zip(order[a].tolist(), order[b].tolist(), strict=True)
            }
    assert pairs == set(plain.find_near_pairs(hashes, distance))


def test_splitting_oversized_nodes_preserves_connectivity(spark):
    hashes = make_clustered_hashes(1200, 5)
    df = literal_frame(spark, [(value,) for value in hashes], "fingerprint bigint")
    edges = [
        tuple(edge)
        for edge in find_near_duplicate_edges(df, 3, leaves_per_node=25).collect()
    ]
    expected = [(hashes[a], hashes[b]) for a, b in plain.find_near_pairs(hashes, 3)]
    assert plain.connected_components(hashes, edges) == plain.connected_components(
        hashes, expected
    )


def test_connected_components_handle_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, spoke) for spoke in range(500, 1000)),
        (200, 201),
        (201, 200),
    ]
    components_df = find_connected_components(
        literal_frame(spark, [*edges, (None, 300)], "a bigint, b bigint")
    )
    expected = plain.connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_clusters_match_reference(spark):
    base = prose(1, 3000)
    texts = [
        prose(2, 50),
        f"{base} end",
        base.upper().lower(),
        base.replace(" the ", "\tTHE\n"),
        "a b",
        "A  b",
        "a b c d",
    ]
    texts += [prose(3, 20_000), *EDGE_CASE_TEXTS]
    fingerprints = [plain.fingerprint(text) for text in texts]
    expected = plain.connected_components(
        list(range(len(texts))), plain.find_near_pairs(fingerprints, 3)
    )
    rows = collect_sorted_by_id(
        cluster_near_duplicates(
            with_conflicting_columns(
                make_documents(spark, texts), "fingerprint", "root"
            )
        )
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert expected[3] == 1 and expected[5] == 4


def test_keeps_one_document_per_cluster(spark):
    texts = [prose(1, 40)] * 4 + [prose(2, 40), None, ""]
    df = with_conflicting_columns(
        make_documents(spark, texts, [5, 3, 3, None, 9, 8, 7]),
        "component_id",
        "identity",
        "first",
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [
        (row["doc_id"], row["identity"]) for row in collect_sorted_by_id(deduped_df)
    ] == [(3, "mine"), (7, "mine"), (9, "mine")]


def test_texts_with_shared_or_null_ids_are_deduplicated_individually(spark):
    rows = [(1, 1), (2, 1), (2, 2), (2, 3), (None, 3), (None, 4), (None, 4), (None, 5)]
    deduped_df = drop_near_duplicates(
        make_documents(
            spark, [prose(seed, 40) for _, seed in rows], [doc_id for doc_id, _ in rows]
        )
    )
    expected = [
        (doc_id, prose(seed, 40))
        for doc_id, seed in [(1, 1), (2, 2), (2, 3), (None, 4), (None, 5)]
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_each_join_side_is_shuffled_once_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with redirect_stdout(io.StringIO()) as plan:
        drop_near_duplicates(
            make_documents(session, [prose(1, 40), prose(2, 40)])
        ).explain("formatted")
    assert (
        sum(
            "hashpartitioning" in line and "identity" in line
            for line in plan.getvalue().splitlines()
        )
        == 2
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
