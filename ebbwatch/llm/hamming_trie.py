"""Link 64-bit fingerprints within a Hamming distance using a self-join on their binary trie.

The trie is traversed in node pairs. Each pair tracks the Hamming distance between its two paths and is pruned
once that exceeds the error budget. One half of a matching pair contains at most half of its errors, so two
tries are traversed, the second with the halves of every fingerprint swapped. Each allows only half the budget
in its upper half, where a trie is dense (after Mihov and Schulz, Computational Linguistics 30, 2004). No match
is missed, and at distance 3 a node is paired with one other node per level above it instead of thousands.

Spark traverses the upper levels as joins on node tables. Once both nodes of a pair have few enough leaves, a
single task finishes the traversal locally. Dense regions stay in the distributed traversal for more levels,
so the number of leaves per task is bounded regardless of how similar the fingerprints are.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from ebbwatch.llm.batches import slice_by_size
from ebbwatch.llm.frames import prepare_for_skew_join
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import literal_frame, materialize

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2
_LEVELS_PER_JOIN = 4
_LEAF_BATCH_SIZE = 50_000
_PAIR_BATCH_SIZE = 100_000


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_node: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the near-duplicate graph.

    The vertices are the distinct `fingerprint` values. Each task reduces its pairs to a spanning forest, so
    the number of edges for a dense cluster is linear in its size rather than quadratic.
    """
    spark = fingerprints.sparkSession
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, _HALF_BITS).bitwiseOR(
        shiftrightunsigned(fingerprint, _HALF_BITS)
    )
    leaves = fingerprints.select(
        posexplode(array(fingerprint, swapped)).alias("trie", "leaf")
    )
    oversized_pairs = literal_frame(
        spark, [(0, 0, 0), (1, 0, 0)], "trie int, a bigint, b bigint"
    )
    subtree_dfs = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        pairs = _expand_child_pairs(oversized_pairs, leaves, depth, max_distance)
        pairs = materialize(
            pairs.select(
                "trie", "a", "b", (col("size") > leaves_per_node).alias("crowded")
            )
        )
        oversized_flags = {
            row.crowded for row in pairs.select("crowded").distinct().collect()
        }
        oversized_pairs = pairs.filter("crowded").drop("crowded")
        if oversized_flags != {True}:
            subtree_dfs.append(
                _collect_pair_leaves(pairs.filter("NOT crowded"), leaves, depth)
            )
        if True not in oversized_flags:
            break
        if False in oversized_flags:
            leaves = materialize(
                _select_leaves_under_pairs(oversized_pairs, leaves, depth).drop("node")
            )
    subtrees = reduce(DataFrame.union, subtree_dfs).repartition(
        get_shuffle_partitions(spark), "trie", "a", "b"
    )
    leaf_aggs = (
        expr(f"any_value(leaves) FILTER (WHERE node = {side}) AS leaves_{side}")
        for side in "ab"
    )
    subtree_pairs = subtrees.groupBy("trie", "a", "b").agg(*leaf_aggs)
    return subtree_pairs.mapInArrow(
        partial(_link_subtree_pairs, max_distance=max_distance), "a bigint, b bigint"
    )


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the first `depth` bits of two paths."""
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _path_prefix(depth: int, path_col: str) -> Column:
    """Return the node id at `depth`: the first `depth` bits of the path, padded with zeros."""
    return col(path_col).bitwiseAND(
        lit(-(1 << (FINGERPRINT_BITS - depth)) if depth else 0).cast("bigint")
    )


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Return the descendant pairs at `depth` within the error budget, with the larger node's leaf count as `size`."""
    nodes = leaves.groupBy("trie", _path_prefix(depth, "leaf").alias("node")).count()
    parent = _path_prefix(depth - _LEVELS_PER_JOIN, "node")
    for side in "ab":
        child = nodes.select(
            "trie", parent.alias(side), struct("node", "count").alias(f"child_{side}")
        )
        pairs = pairs.join(child, ["trie", side])
    pairs = pairs.selectExpr(
        "trie",
        "child_a.node AS a",
        "child_b.node AS b",
        "greatest(child_a.count, child_b.count) AS size",
    )
    return pairs.filter(
        f"a <= b AND bit_count(a ^ b) <= {error_budget(depth, max_distance)}"
    )


def _select_leaves_under_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int
) -> DataFrame:
    nodes = pairs.select("trie", explode(array("a", "b")).alias("node")).distinct()
    keyed_leaves = leaves.withColumn("node", _path_prefix(depth, "leaf"))
    return keyed_leaves.join(
        prepare_for_skew_join(nodes, "node"), ["trie", "node"], "left_semi"
    )


def _collect_pair_leaves(pairs: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    """Return one row per `node` of each pair, with its sorted `leaves`. Expects nodes with few leaves."""
    pair_leaves = prepare_for_skew_join(
        _select_leaves_under_pairs(pairs, leaves, depth), "node"
    )
    subtrees = pair_leaves.groupBy("trie", "node").agg(
        sort_array(collect_list("leaf")).alias("leaves")
    )
    nodes = pairs.selectExpr(
        "trie", "a", "b", "explode(array_distinct(array(a, b))) AS node"
    )
    return nodes.join(subtrees, ["trie", "node"])


def _link_subtree_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Traverse subtree pairs in batches and yield a spanning forest of the matching fingerprints."""
    for batch in batches:
        sizes = np.stack(
            [
                batch[side].value_lengths().to_numpy()
                for side in ("leaves_a", "leaves_b")
            ]
        )
        for row_slice in slice_by_size(sizes.sum(0), _LEAF_BATCH_SIZE):
            pairs, counts = batch[row_slice], sizes[:, row_slice]
            leaves = np.concatenate(
                [pairs[side].flatten() for side in ("leaves_a", "leaves_b")]
            ).view(np.uint64)
            ends = np.cumsum(counts).reshape(counts.shape)
            a_ranges, b_ranges = np.stack([ends - counts, ends], 1)
            b_ranges = np.where(
                pairs["a"].to_numpy() == pairs["b"].to_numpy(), a_ranges, b_ranges
            )

            is_swapped = (
                np.repeat(np.tile(pairs["trie"].to_numpy(), 2), counts.ravel()) == 1
            )
            fingerprints = np.where(
                is_swapped, leaves << _HALF_BITS | leaves >> _HALF_BITS, leaves
            ).view(np.int64)
            fingerprints, vertex_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(fingerprints))
            for a, b in find_near_leaf_pairs(
                leaves, np.concatenate([a_ranges, b_ranges]), max_distance
            ):
                roots = _union_components(roots, vertex_ids[a], vertex_ids[b])
            has_parent = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
            )


def find_near_leaf_pairs(
    leaves: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within `max_distance` under the given node pairs, in bounded batches.

    A node is a sorted range of `leaves`, and each column of `pairs` holds the start and end of two nodes. A
    node's two children are the subranges whose next bit is 0 and 1.
    """
    bit_prefix_sums: dict[int, np.ndarray] = {}
    stack = [(0, np.vstack([pairs, np.zeros_like(pairs[:1])]).astype(np.int32))]
    while stack:
        depth, frontier = stack.pop()
        # When both nodes hold a single leaf the trie no longer branches, so compare the remaining bits directly.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        a = frontier[0, is_leaf_pair]
        b = frontier[2, is_leaf_pair]
        if (
            is_match := (a != b)
            & (np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance)
        ).any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        if depth not in bit_prefix_sums:
            bits = (leaves >> (FINGERPRINT_BITS - 1 - depth)) & 1
            bit_prefix_sums[depth] = np.cumulative_sum(
                bits, dtype=np.int32, include_initial=True
            )
        ones, (a_start, a_end, b_start, b_end, errors) = bit_prefix_sums[
            depth
        ], frontier.compress(~is_leaf_pair, 1)
        a_middle = a_end - (ones[a_end] - ones[a_start])
        b_middle = b_end - (ones[b_end] - ones[b_start])
        may_differ = errors < error_budget(depth + 1, max_distance)
        children = []
        for child, allowed in (
            ((a_start, a_middle, b_start, b_middle, errors), True),
            ((a_middle, a_end, b_middle, b_end, errors), True),
            ((a_start, a_middle, b_middle, b_end, errors + 1), may_differ),
            (
                (a_middle, a_end, b_start, b_middle, errors + 1),
                may_differ & (a_start != b_start),
            ),
        ):
            children.append(
                np.compress(
                    allowed & (child[0] < child[1]) & (child[2] < child[3]), child, 1
                )
            )
        frontier = np.hstack(children)
        stack += [
            (depth + 1, frontier[:, offset : offset + _PAIR_BATCH_SIZE])
            for offset in range(0, frontier.shape[1], _PAIR_BATCH_SIZE)
        ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each `a` with its `b` and return the smallest vertex id in each vertex's connected component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
