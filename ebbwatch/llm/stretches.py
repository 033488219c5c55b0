"""A distributed lookup table of cells, split into segments of one row each so that no task holds all of it.

Texts are processed in blocks. Each block sends one request per segment for the distinct branches it needs, and the
responses are shuffled back to it. Cells are hashed and texts are deduplicated, so neither frequent contexts nor
frequent texts cause skew. A task holds one segment or one block in memory at a time.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ebbwatch.llm.batches import iter_batch_rows, iter_text_slices
from ebbwatch.llm.context_mixing import BRANCH_DTYPE, CELLS_PER_BRANCH
from ebbwatch.llm.frames import materialize_and_clean_shuffle
from ebbwatch.sources.scratch import checkpointed

_BLOCK_BYTES = 8 << 20


class SegmentedTable(NamedTuple):
    """Materialised segment `rows`, each a `start` cell and the `nodes` of `length` cells. Unused segments are omitted."""

    rows: DataFrame
    length: int


class SparseTableView:
    """A subset of a table's branches that can be read like the dense array. Missing branches read as zero."""

    def __init__(self, responses: Iterable[tuple[int, bytes, bytes]]):
        cells = [np.array([-1])]
        values = [np.zeros(1, BRANCH_DTYPE)]
        for start, deltas, value_bytes in responses:
            cells.append(start + decode_offsets(deltas))
            values.append(np.frombuffer(value_bytes, BRANCH_DTYPE))
        self._branches = pd.Index(np.concatenate(cells) // CELLS_PER_BRANCH)
        self._values = np.concatenate(values)

    def take(self, branches: np.ndarray, mode: str) -> np.ndarray:
        """Look up the given branches, returning their values in an array of the same shape."""
        indices = self._branches.get_indexer(branches.ravel()).clip(0)
        return self._values.take(indices, mode=mode).reshape(branches.shape)


def group_by_segment(
    cells: np.ndarray, length: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted cells into one row per segment: its `start`, delta-encoded offsets as `gaps`, and any extra columns."""
    starts = np.arange(cells[0] - cells[0] % length, cells[-1] + length + 1, length)
    bounds = np.searchsorted(cells, starts)
    segments = {
        start: slice(*ends)
        for start, ends in zip(starts.tolist(), pairwise(bounds))
        if ends[0] < ends[1]
    }
    columns = {
        "start": list(segments),
        "gaps": [_gaps(cells[segment] - start) for start, segment in segments.items()],
    }
    columns |= {
        name: [values[segment].tobytes() for segment in segments.values()]
        for name, values in extra_columns.items()
    }
    return pa.record_batch(columns)


def decode_offsets(deltas: bytes) -> np.ndarray:
    """Decode a row's delta-encoded `gaps` into cell offsets within its segment."""
    return np.frombuffer(deltas, "<u4").cumsum(dtype=np.int64)


def map_texts(
    texts: DataFrame,
    table: SegmentedTable,
    needed: Callable[[pa.Array], np.ndarray],
    compute: Callable[[pa.Array, SparseTableView], pa.Array],
    return_type: str,
) -> DataFrame:
    """Apply `compute` to each distinct `text` using the table, returning its SHA-256 `digest` and the `result`.

    `needed` returns the branches that a block of texts reads, each identified by its first cell.
    """
    blocks = (
        texts.select("text")
        .distinct()
        .mapInArrow(_build_text_blocks, "texts array<string>")
    )
    blocks = materialize_and_clean_shuffle(
        blocks.select(monotonically_increasing_id().alias("block"), "texts"),
        checkpointed,
    )
    build_requests = partial(_build_lookup_requests, needed=needed, length=table.length)
    requests = blocks.mapInArrow(
        build_requests, "start bigint, gaps binary, block bigint"
    )
    responses = _interleave_by_key(table.rows, requests, "start", "block").mapInArrow(
        _serve_lookup_requests, "block bigint, start bigint, gaps binary, values binary"
    )
    return _interleave_by_key(blocks, responses, "block", "start").mapInArrow(
        partial(_compute_block_results, compute=compute),
        f"digest binary, result {return_type}",
    )


def _gaps(sorted_offsets: np.ndarray) -> bytes:
    return np.diff(sorted_offsets, prepend=0).astype("<u4").tobytes()


def _interleave_by_key(
    large_rows: DataFrame, small_rows: DataFrame, key_col: str, sort_col: str
) -> DataFrame:
    """Co-partition and sort so each large row precedes the small rows with its key. A join would copy it per match."""
    return (
        large_rows.unionByName(small_rows, allowMissingColumns=True)
        .repartition(key_col)
        .sortWithinPartitions(key_col, sort_col)
    )


def _build_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], _BLOCK_BYTES)
    ):
        yield pa.record_batch(
            {"texts": pa.ListArray.from_arrays([0, len(texts)], texts)}
        )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    needed: Callable[[pa.Array], np.ndarray],
    length: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, texts in zip(batch["block"], batch["texts"], strict=True):
            requests = group_by_segment(needed(texts.values), length)
            yield requests.append_column("block", pa.repeat(block_id, len(requests)))


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segment_start, segment = None, None
    for start, nodes, deltas, block_id in (
        row for batch in batches for row in iter_batch_rows(batch)
    ):
        if block_id is None:
            segment_start = start
            segment = np.frombuffer(nodes, BRANCH_DTYPE)
        elif start == segment_start:
            offsets = decode_offsets(deltas)
            values = segment[offsets // CELLS_PER_BRANCH]
            nonzero = values != 0
            response = {
                "block": block_id,
                "start": start,
                "gaps": _gaps(offsets[nonzero]),
                "values": values[nonzero].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([response])


def _compute_block_results(
    batches: Iterator[pa.RecordBatch],
    compute: Callable[[pa.Array, SparseTableView], pa.Array],
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(
        (row for batch in batches for row in iter_batch_rows(batch)), itemgetter(0)
    ):
        texts = next(rows)[1]
        result = compute(pa.array(texts), SparseTableView(row[2:] for row in rows))
        yield pa.record_batch(
            {
                "digest": [hashlib.sha256(text.encode()).digest() for text in texts],
                "result": result,
            }
        )
