"""Bottom-up prefix trie construction (truncation peeling) for one sorted range partition. Runs inside a task.

Processing starts at the maximum depth. At each depth, the conversations that end there are combined with the nodes
carried up from deeper levels, and rows with the same path are merged into one node with final aggregates. The node's
last turn is then truncated, and it is carried up as a child of the next node it merges into. Depths where nothing
ends or merges are skipped in a single step, so the number of steps does not depend on conversation length.

A node on the path of the partition's first or last row may have members in other partitions. Such a node is left
*open*: it is emitted with its partial aggregates, in the same row format as a conversation.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ebbwatch.llm.batches import iter_text_slices
from ebbwatch.llm.lyndon import longest_common_extensions
from ebbwatch.llm.words import expand_ranges

# Each turn is encoded as a digest of its role and text, followed by a four-byte word count.
TURN_BYTES = 16

# Aggregates that a row carries for the node at the end of its path, in addition to the minimum `conv_id`.
AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
ROW_SCHEMA = pa.schema(
    [
        ("path", pa.binary()),
        *((name, pa.int64()) for name in ("conv_id", *AGGREGATE_COLUMNS)),
    ]
)
# Open nodes have a `path`. A finished node with an open parent stores the parent's digest in `waits_for`.
PEELED_SCHEMA = pa.schema(
    [
        *ROW_SCHEMA,
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("path_id", pa.binary()),
        ("waits_for", pa.binary()),
    ]
)

ColumnArrays = dict[str, np.ndarray]
_NO_MEMBER = np.iinfo(np.int64).max


def peel_range(
    batches: Iterator[pa.RecordBatch], whole: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the trie nodes for rows sorted by path. With `whole`, no other rows remain, so no node is left open.

    Rows are processed in blocks, and each block's open nodes are carried over to the next.
    """
    open_nodes = pa.RecordBatch.from_pylist([], ROW_SCHEMA)
    n_leading = int(not whole)
    for batch in batches:
        for rows in iter_text_slices(batch["path"], block_bytes):
            nodes, open_nodes, n_leading = _SortedBlock(
                pa.concat_batches([open_nodes, batch[rows].cast(ROW_SCHEMA)])
            ).peel(n_leading, True)
            yield nodes
    if len(open_nodes):
        yield (
            _SortedBlock(open_nodes).peel(0, False)[0]
            if whole
            else _to_peeled_batch(dict(zip(ROW_SCHEMA.names, open_nodes.columns)))
        )


class _SortedBlock:
    """A block of sorted rows, with each row's longest common prefix (LCP) with the previous row, in turns."""

    def __init__(self, rows: pa.RecordBatch):
        self._rows = rows
        self._paths = rows["path"].to_pylist()
        self._lengths = np.fromiter(map(len, self._paths), np.int64) // TURN_BYTES
        self._first = np.cumsum(self._lengths) - self._lengths
        turn_halves = np.frombuffer(b"".join(self._paths), ">i8")
        self._words_before = np.cumulative_sum(
            turn_halves[1::2] & 0xFFFFFFFF, include_initial=True
        )
        offsets = 2 * self._first
        sizes = 2 * self._lengths
        lcp = longest_common_extensions(
            turn_halves, offsets[:-1], sizes[:-1], np.minimum(sizes[:-1], sizes[1:]), 1
        )
        self._shared = np.append(-1, lcp // 2)

    def peel(
        self, n_leading: int, open_end: bool
    ) -> tuple[pa.RecordBatch, pa.RecordBatch, int]:
        """Return the finished nodes, the sorted open nodes, and the open node count on the partition's first path.

        The first `n_leading` rows lie on that path. `open_end` means that more rows may follow this block.
        """
        row_indices = np.arange(len(self._rows))
        is_boundary = (row_indices < n_leading) | (
            open_end & (row_indices == row_indices[-1])
        )
        rows = {
            name: self._rows[name].to_numpy()
            for name in ("conv_id", *AGGREGATE_COLUMNS)
        }
        nodes = self._descend(
            rows
            | {
                "row": row_indices,
                "edges": is_boundary.astype(np.int64),
                "own": np.ones_like(row_indices),
            }
        )

        open_nodes = _take_rows(nodes, (nodes["edges"] > 0) & (nodes["n_convs"] > 0))
        open_nodes = _take_rows(
            open_nodes, np.lexsort((open_nodes["depth"], open_nodes["row"]))
        )
        paths = list(map(self._prefix, open_nodes["row"], open_nodes["depth"]))
        open_batch = pa.record_batch(
            [paths, *(open_nodes[name] for name in ROW_SCHEMA.names[1:])], ROW_SCHEMA
        )
        return (
            self._finished(nodes),
            open_batch,
            np.count_nonzero(open_nodes["row"] < n_leading),
        )

    def _descend(self, rows: ColumnArrays) -> ColumnArrays:
        """Build the nodes at each depth where paths end or merge. Each represents the chain up to its `parent`."""
        length_order = np.argsort(self._lengths)
        lengths = self._lengths[length_order]
        depths = np.unique(np.concatenate([lengths, self._shared, [0]]))[::-1].tolist()
        children = _take_rows(rows, slice(0))
        levels = []
        n_nodes = 0
        for depth, parent_depth in pairwise(depths):
            terminal_rows = _take_rows(
                rows, length_order[slice(*np.searchsorted(lengths, [depth, depth + 1]))]
            )
            nodes, node_indices = self._regroup(
                _concat_columns([children, terminal_rows]), depth
            )
            if levels:
                levels[-1]["parent"] = n_nodes + node_indices[: len(children["row"])]
            children, level_size = self._stripped(
                nodes, depth, max(parent_depth, 0)
            ), len(nodes["row"])
            level_fields = {"depth": depth, "chain": depth - parent_depth, "parent": -1}
            levels.append(
                nodes
                | {
                    name: np.full(level_size, value)
                    for name, value in level_fields.items()
                }
            )
            n_nodes += level_size
        return _concat_columns(levels)

    def _regroup(
        self, partials: ColumnArrays, depth: int
    ) -> tuple[ColumnArrays, np.ndarray]:
        """Merge partial aggregates that share their first `depth` turns. Also return each input's node index."""
        order = np.argsort(partials["row"], kind="stable")
        is_group_start = self._shared[partials["row"][order]] < depth
        group_starts = np.flatnonzero(is_group_start)
        node_indices = np.empty_like(order)
        node_indices[order] = np.cumsum(is_group_start) - 1
        reducers = {"row": np.minimum, "conv_id": np.minimum}
        return {
            name: reducers.get(name, np.add).reduceat(
                partials[name][order], group_starts
            )
            for name in partials
        }, node_indices

    def _stripped(
        self, nodes: ColumnArrays, depth: int, ancestor_depth: int
    ) -> ColumnArrays:
        """Return each node's contribution to its ancestor at `ancestor_depth`. Open nodes contribute nothing yet."""
        is_finished = (nodes["edges"] == 0).astype(np.int64)
        zeros = np.zeros_like(nodes["row"])
        return nodes | {
            "conv_id": np.where(is_finished, nodes["conv_id"], _NO_MEMBER),
            "n_convs": is_finished * nodes["n_convs"],
            "n_children": is_finished,
            "n_leaves": is_finished * np.maximum(nodes["n_leaves"], 1),
            "saved_tokens": is_finished * self._saved(nodes, depth, ancestor_depth),
            "n_ends": zeros,
            "own": zeros,
        }

    def _saved(
        self,
        nodes: ColumnArrays,
        depth: np.ndarray | int,
        ancestor_depth: np.ndarray | int,
    ) -> np.ndarray:
        """Return the tokens saved below each node, plus those saved on its turns back to `ancestor_depth`."""
        offsets = self._first[nodes["row"]]
        n_words = (
            self._words_before[offsets + depth]
            - self._words_before[offsets + ancestor_depth]
        )
        return nodes["saved_tokens"] + (nodes["n_convs"] - 1) * n_words

    def _finished(self, nodes: ColumnArrays) -> pa.RecordBatch:
        """Expand the compressed chain of each finished node into one output row per trie node."""
        finished_indices = np.flatnonzero(nodes["edges"] == 0)
        expanded = _take_rows(
            nodes, np.repeat(finished_indices, nodes["chain"][finished_indices])
        )
        chain_offset = expand_ranges(
            np.zeros_like(finished_indices), nodes["chain"][finished_indices]
        )
        depth = expanded["depth"] - chain_offset
        parent = expanded["parent"]
        is_bottom = chain_offset == 0
        is_top = chain_offset == expanded["chain"] - 1
        has_open_parent = is_top & (nodes["edges"][parent] > 0)
        parent_conv_id = np.where(is_top, nodes["conv_id"][parent], expanded["conv_id"])
        return _to_peeled_batch(
            {
                "conv_id": expanded["conv_id"],
                "n_convs": expanded["n_convs"],
                "n_children": np.where(is_bottom, expanded["n_children"], 1),
                "n_leaves": np.maximum(expanded["n_leaves"], 1),
                "saved_tokens": self._saved(
                    expanded, expanded["depth"], np.maximum(depth - 1, 0)
                ),
                "n_ends": is_bottom * expanded["n_ends"],
                "depth": depth,
                "parent_conv_id": pa.array(
                    parent_conv_id, mask=has_open_parent | (depth == 0)
                ),
                "path_id": self._digests(
                    expanded["row"], depth, is_bottom & (expanded["own"] > 0)
                ),
                "waits_for": self._digests(expanded["row"], depth - 1, has_open_parent),
            }
        )

    def _prefix(self, row: int, depth: int) -> bytes:
        return self._paths[row][: depth * TURN_BYTES]

    def _digests(
        self, rows: np.ndarray, depths: np.ndarray, selected: np.ndarray
    ) -> pa.Array:
        digests = [
            hashlib.sha256(path).digest()
            for path in map(self._prefix, rows[selected], depths[selected])
        ]
        return pa.array(digests, pa.binary()).take(
            pa.array(np.cumsum(selected) - 1, mask=~selected)
        )


def _take_rows(columns: ColumnArrays, rows: np.ndarray | slice) -> ColumnArrays:
    return {name: values[rows] for name, values in columns.items()}


def _concat_columns(parts: list[ColumnArrays]) -> ColumnArrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _to_peeled_batch(columns: dict) -> pa.RecordBatch:
    n_rows = len(columns["conv_id"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in PEELED_SCHEMA
        ],
        PEELED_SCHEMA,
    )
