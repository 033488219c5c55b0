"""Score texts by how well a context-mixing model trained on the corpus compresses them.

Training counts every byte of every training text in each of its contexts. Tasks pre-aggregate locally and shuffle
only their partial counts. Each table segment is summed by one task, so frequent contexts do not cause skew.

The tables grow with the corpus. Tables within the size limit are broadcast, and no text is shuffled. Larger tables
stay distributed, and only the branches each text needs are fetched. Both strategies give the same scores.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex

from ebbwatch.llm.batches import (
    iter_batch_rows,
    iter_text_slices,
    make_text_udf,
    sanitize_text,
)
from ebbwatch.llm.context_mixing import (
    BRANCH_DTYPE,
    CELLS_PER_BRANCH,
    LearningConfig,
    TableLayout,
    compute_code_lengths,
    compute_node_log_odds,
    iter_cell_counts,
)
from ebbwatch.llm.frames import (
    materialize_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from ebbwatch.llm.stretches import (
    SparseTableView,
    SegmentedTable,
    group_by_segment,
    map_texts,
    decode_offsets,
)
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import checkpointed

_BYTES_PER_SLOT = 16
_LINEAR_GROWTH_SLOTS = 1 << 17
_SQRT_GROWTH_FACTOR = 16
_MIN_SLOT_BITS = 12
_MAX_SEGMENT_LENGTH = 1 << 20
# Large chunks contain enough short texts to keep the other lanes busy while the longest text is processed.
_CHUNK_BYTES = 8 << 20
_SORTED_BYTES = 4 << 20
# Flush a task's 32-bit counters before any of them can overflow.
_BYTES_PER_TALLY = 1 << 30
# Maximum number of cells for which a task uses a dense counter array.
_MAX_DENSE_COUNTERS = 1 << 26
# Sparse counting holds about this many merged counters, plus as many buffered entries awaiting a merge.
_CELLS_PER_TALLY = 1 << 21
_PARTIAL_COUNTS_SCHEMA = "start bigint, gaps binary, counts binary"
_SCORE_SCHEMA = "struct<n_bytes: bigint, score: double, bits_per_byte: double>"

CellCounts = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Trained log-odds for each node of the predictors' hash tables, as a local array or a distributed table."""

    tables: TableLayout
    nodes: np.ndarray | SegmentedTable


def choose_table_layout(n_bytes: int) -> TableLayout:
    """Size the tables for a corpus. Distinct contexts grow linearly with its size at first, then as the square root."""
    n_slots = min(
        n_bytes // _BYTES_PER_SLOT,
        _LINEAR_GROWTH_SLOTS + _SQRT_GROWTH_FACTOR * math.isqrt(n_bytes),
    )
    return TableLayout(max(n_slots.bit_length(), _MIN_SLOT_BITS))


def train_language_model(
    documents: DataFrame, max_broadcast_bytes: int = 128 << 20
) -> LanguageModel:
    """Train a model by counting the contexts in each full `text`. Duplicates all count, and nulls are treated as empty.

    Tables larger than `max_broadcast_bytes` are never fully loaded by a task or the driver, which is slower but
    does not affect scores. A model trained on an empty DataFrame costs eight bits per byte.
    """
    texts_df = documents.select(sanitize_text("text").alias("text"))
    tables = choose_table_layout(
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    segment_length = min(
        16
        * math.ceil(tables.size / 16 / get_shuffle_partitions(documents.sparkSession)),
        _MAX_SEGMENT_LENGTH,
    )
    can_broadcast = tables.size <= max_broadcast_bytes

    count_cells = (
        _count_cells_dense
        if can_broadcast and tables.size <= _MAX_DENSE_COUNTERS
        else _count_cells_sparse
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(count_cells, tables=tables, stretch=segment_length),
        _PARTIAL_COUNTS_SCHEMA,
    )
    sorted_df = partial_counts_df.repartition("start").sortWithinPartitions("start")
    segments_df = sorted_df.mapInArrow(
        partial(_sum_partial_counts, stretch=segment_length),
        "start bigint, nodes binary",
    )
    if not can_broadcast:
        return LanguageModel(
            tables,
            SegmentedTable(
                materialize_and_clean_shuffle(segments_df, checkpointed), segment_length
            ),
        )
    nodes = np.zeros(tables.size + segment_length, np.int8)
    for start, segment in segments_df.collect():
        nodes[start : start + segment_length] = np.frombuffer(segment, np.int8)
    return LanguageModel(tables, nodes[: tables.size])


def compute_text_scores(
    documents: DataFrame,
    model: LanguageModel,
    learning_config: LearningConfig = LearningConfig(),
) -> tuple[DataFrame, Column]:
    """Return the rows and a struct column with each `text`'s `n_bytes` (bytes predicted), `score` and `bits_per_byte`.

    The DataFrame may include a temporary column. The struct is returned separately so that callers can evaluate it
    in the same pass as other functions of the text.
    """
    tables = model.tables

    def score_batch(
        texts: pa.Array, branches: np.ndarray | SparseTableView
    ) -> pa.Array:
        lengths, bits = compute_code_lengths(texts, tables, branches, learning_config)
        columns = {
            "n_bytes": lengths,
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / lengths,
        }
        return pa.record_batch(columns).to_struct_array()

    if not isinstance(model.nodes, SegmentedTable):
        broadcast_branches = documents.sparkSession.sparkContext.broadcast(
            model.nodes.view(BRANCH_DTYPE)
        )
        return documents, make_text_udf(
            lambda texts: score_batch(texts, broadcast_branches.value),
            _SCORE_SCHEMA,
            _CHUNK_BYTES,
        )("text")

    text = sanitize_text("text")
    digest_col = unique_column_name(documents, "digest")
    result_col = unique_column_name(documents, "cost")
    scores_df = map_texts(
        documents.select(text.alias("text")),
        model.nodes,
        partial(_find_required_branches, tables),
        score_batch,
        _SCORE_SCHEMA,
    )
    keyed_df = documents.withColumn(digest_col, unhex(sha2(text, 256)))
    return keyed_df.join(
        materialize_and_clean_shuffle(scores_df).toDF(digest_col, result_col),
        digest_col,
    ).drop(digest_col), col(result_col)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    learning_config: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Add the log10 probability of each `text` as `score`, along with `n_bytes` and `bits_per_byte`.

    The model reads the text's words, with A to Z lowercased and separated by single spaces, followed by one
    end-of-text byte. A null or empty text costs only that byte. Long texts are encoded in full, block by block.
    Identical texts get identical scores, and empty input gives empty output. Existing columns with these three
    names are replaced, and all others are preserved.
    """
    df, score_struct = compute_text_scores(documents, model, learning_config)
    return with_struct_fields(df, score_struct).drop(
        *set(df.columns) - set(documents.columns)
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.Array]]:
    """Split the texts into chunks, in groups small enough to count without overflowing the counters."""
    bytes_seen = 0

    def assign_group(texts: pa.Array) -> int:
        nonlocal bytes_seen
        return (bytes_seen := bytes_seen + texts.nbytes) // _BYTES_PER_TALLY

    chunks = (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _SORTED_BYTES)
    )
    return map(itemgetter(1), groupby(chunks, assign_group))


def _count_cells_dense(
    batches: Iterator[pa.RecordBatch], tables: TableLayout, stretch: int
) -> Iterator[pa.RecordBatch]:
    for chunk_group in _chunks(batches):
        counts = np.zeros(tables.size, np.uint32)
        for cells, increments in (
            cell_counts
            for texts in chunk_group
            for cell_counts in iter_cell_counts(tables, texts)
        ):
            np.add.at(counts, cells, increments)
        for start in range(0, tables.size, stretch):
            if len(
                nonzero_cells := start
                + np.flatnonzero(counts[start : start + stretch] > 0)
            ):
                yield group_by_segment(
                    nonzero_cells, stretch, counts=counts[nonzero_cells]
                )


def _count_cells_sparse(
    batches: Iterator[pa.RecordBatch], tables: TableLayout, stretch: int
) -> Iterator[pa.RecordBatch]:
    for chunk_group in _chunks(batches):
        for cells, counts in _merge_cell_counts(
            cell_counts
            for texts in chunk_group
            for cell_counts in iter_cell_counts(tables, texts)
        ):
            yield group_by_segment(cells, stretch, counts=counts)


def _merge_cell_counts(cell_counts: Iterable[CellCounts]) -> Iterator[CellCounts]:
    """Sum counts by cell, yielding partial results as needed to bound memory. Each result is sorted by cell."""

    def sum_by_cell(parts: list[CellCounts]) -> CellCounts:
        cells, counts = map(np.concatenate, zip(*parts, strict=True))
        # Pack each entry's index into the low bits to allow a plain sort, which is much faster than argsort.
        index_bits = len(cells).bit_length()
        keys = np.sort(cells << index_bits | np.arange(len(cells)))
        group_starts = np.flatnonzero(np.diff(keys >> index_bits, prepend=-1))
        return keys[group_starts] >> index_bits, np.add.reduceat(
            counts[keys & (1 << index_bits) - 1], group_starts, dtype=np.uint32
        )

    buffer, n_unmerged = [], 0
    for part in cell_counts:
        buffer.append(part)
        if (n_unmerged := n_unmerged + len(part[0])) > _CELLS_PER_TALLY:
            buffer, n_unmerged = [sum_by_cell(buffer)], 0
            if len(buffer[0][0]) > _CELLS_PER_TALLY:
                yield buffer.pop()
    if buffer:
        yield sum_by_cell(buffer)


def _find_required_branches(tables: TableLayout, texts: pa.Array) -> np.ndarray:
    """Return the first cell of each distinct branch needed to encode the texts, in ascending order."""
    buffer, n_unmerged = [], 0
    for cells, _ in iter_cell_counts(tables, texts):
        buffer.append(cells & -CELLS_PER_BRANCH)
        if (n_unmerged := n_unmerged + len(cells)) > max(
            _CELLS_PER_TALLY, len(buffer[0])
        ):
            buffer, n_unmerged = [_sorted_unique(buffer)], 0
    return _sorted_unique(buffer)


def _sorted_unique(parts: list[np.ndarray]) -> np.ndarray:
    cells = np.sort(np.concatenate(parts))
    return cells[np.append(True, cells[1:] != cells[:-1])]


def _sum_partial_counts(
    batches: Iterator[pa.RecordBatch], stretch: int
) -> Iterator[pa.RecordBatch]:
    for start, partial_counts in groupby(
        (row for batch in batches for row in iter_batch_rows(batch)), itemgetter(0)
    ):
        total = np.zeros(stretch, np.int64)
        for _, gaps, counts in partial_counts:
            total[decode_offsets(gaps)] += np.frombuffer(counts, np.uint32)
        yield pa.record_batch(
            {"start": [start], "nodes": [compute_node_log_odds(total).tobytes()]}
        )
