"""Exact and approximate quantiles for multiple numeric columns.

Spark's exact `percentile` collects all distinct values of a column in one task. This module instead uses a
histogram to locate the bucket containing each target rank, then splits only those buckets into about a million
sub-buckets per pass. Only bucket statistics are shuffled, and two or three passes suffice for any data size.
Each task counts by sorting a bounded batch of each column, which is much cheaper than a row-by-row aggregation.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ebbwatch.sources.scratch import literal_frame

# Low-order bits of a double dropped in the first pass. This leaves 128 buckets between consecutive powers of two.
_BUCKET_SHIFT_BITS = 45
_NUM_SUB_BUCKETS = 1 << 20
_VALUES_PER_CHUNK = 1 << 22
# Number of values a sketch sorts at a time. Sorting dominates its cost unless the input is presorted.
_SKETCH_RUN_SIZE = 50_000


@dataclass(frozen=True)
class _RankSearch:
    """Search state for a column's 0-based rank: the target is at `offset` among the `size` values in [low, high]."""

    column_no: int
    rank: int
    low: float
    high: float
    size: int
    offset: int

    @property
    def found(self) -> float | None:
        if self.offset == 0 or self.low == self.high:
            return self.low
        return self.high if self.offset == self.size - 1 else None


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], parts: int, decimals: int | None = None
) -> dict[str, list[float]]:
    """Return each column's linearly interpolated quantiles at 0, 1/parts, ..., 1, or an empty list if it is all null.

    If `decimals` is set, values are rounded both before and after interpolation. The input is scanned
    several times, so it should be materialized first.
    """
    histogram = (
        _build_histogram(
            rows, dict(enumerate(columns)), _assign_log_buckets, "column_no", "cell"
        )
        .toArrow()
        .to_pandas()
    )
    searches, value_counts = [], {}
    for column_no, buckets in histogram.sort_values("cell").groupby("column_no"):
        cumulative_counts = np.cumsum(buckets["size"].to_numpy())
        value_counts[column_no] = int(cumulative_counts[-1])
        for rank in {
            rank
            for lower_rank, upper_rank, _ in _quantile_positions(
                value_counts[column_no], parts
            )
            for rank in (lower_rank, upper_rank)
        }:
            i = int(np.searchsorted(cumulative_counts, rank, side="right"))
            size, low, high = (
                buckets[name].iloc[i].item() for name in ("size", "low", "high")
            )
            searches.append(
                _RankSearch(
                    int(column_no),
                    rank,
                    low,
                    high,
                    size,
                    rank - int(cumulative_counts[i]) + size,
                )
            )

    rank_values = {}
    while searches:
        rank_values |= {
            (s.column_no, s.rank): s.found for s in searches if s.found is not None
        }
        searches = _narrow_searches(
            rows, columns, [s for s in searches if s.found is None]
        )

    def round_value(value: float) -> float:
        return value if decimals is None else round(value, decimals) + 0.0

    quantiles = {name: [] for name in columns}
    for column_no, size in value_counts.items():
        for lower_rank, upper_rank, fraction in _quantile_positions(size, parts):
            low = round_value(rank_values[column_no, lower_rank])
            high = round_value(rank_values[column_no, upper_rank])
            quantiles[columns[column_no]].append(
                round_value(low + (high - low) * fraction)
            )
    return quantiles


def approx_deciles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate deciles 1 to 9 of each column in one pass using mergeable sketches. Counts are exact."""
    deciles = ", ".join(f"{decile / 10}D" for decile in range(1, 10))
    sketches = (
        _stacked(rows, dict(enumerate(columns)))
        .groupBy("column_no")
        .agg(
            expr("count(value) AS value_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr(
                f"percentile_approx(value, array({deciles}), {int(2 / rank_error)}) AS estimates"
            ),
        )
    )
    feature_names_df = literal_frame(
        rows.sparkSession, enumerate(columns), "column_no int, feature_name string"
    )
    return (
        feature_names_df.join(sketches, "column_no", "left")
        .selectExpr("*", "explode(sequence(1, 9)) AS decile")
        .selectExpr(
            "feature_name",
            "decile",
            "coalesce(value_count, 0) AS value_count",
            "coalesce(null_count, 0) AS null_count",
            "get(estimates, decile - 1) AS estimate",
        )
    )


def _stacked(rows: DataFrame, columns: dict[int, str]) -> DataFrame:
    """Unpivot the indexed columns to one value per row, emitted in sorted runs."""
    sort_fn = partial(_iter_sorted_runs, list(columns))
    runs = map_numeric_in_arrow(
        rows, [], list(columns.values()), sort_fn, "column_no bigint, run array<double>"
    )
    return runs.selectExpr("int(column_no) AS column_no", "explode(run) AS value")


def _iter_sorted_runs(
    column_nos: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_run_batch(column_no: int, values: pa.Array | np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [[column_no], pa.ListArray.from_arrays([0, len(values)], values)],
            ["column_no", "run"],
        )

    buffers = dict.fromkeys(column_nos, np.empty(0))
    for table in coalesce_batches(batches):
        for column_no, column in zip(column_nos, table.columns, strict=True):
            values = np.concatenate([buffers[column_no], column.drop_null().to_numpy()])
            *full_runs, buffers[column_no] = np.split(
                values, range(_SKETCH_RUN_SIZE, len(values), _SKETCH_RUN_SIZE)
            )
            yield from (to_run_batch(column_no, np.sort(run)) for run in full_runs)
            yield to_run_batch(column_no, pa.nulls(column.null_count, pa.float64()))
    yield from (
        to_run_batch(column_no, np.sort(remainder))
        for column_no, remainder in buffers.items()
    )


def _build_histogram(
    rows: DataFrame,
    columns: dict[int, str],
    cut: Callable,
    group_col: str,
    bucket_col: str,
) -> DataFrame:
    """Bucket the finite values of the indexed columns and return each bucket's `size`, `low` and `high`.

    `cut` takes a column index and its sorted values, and yields (group ID, values, ascending bucket IDs) tuples.
    """
    schema = (
        f"{group_col} bigint, {bucket_col} bigint, size bigint, low double, high double"
    )
    count_fn = partial(
        _count_partition_buckets,
        list(columns),
        cut,
        [group_col, bucket_col, "size", "low", "high"],
    )
    partial_counts = map_numeric_in_arrow(
        rows, [], list(columns.values()), count_fn, schema
    )
    agg_exprs = "sum(size) AS size", "min(low) AS low", "max(high) AS high"
    return partial_counts.groupBy(group_col, bucket_col).agg(*map(expr, agg_exprs))


def _count_partition_buckets(
    column_nos: list[int],
    cut: Callable,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        for column_no, column in zip(column_nos, table.columns, strict=True):
            raw_values = column.to_numpy()
            for group_id, values, buckets in cut(
                column_no, np.sort(raw_values[np.isfinite(raw_values)])
            ):
                if len(values):
                    end_indices = np.append(
                        np.flatnonzero(np.diff(buckets)), len(values) - 1
                    )
                    sizes = np.diff(end_indices, prepend=-1)
                    bucket_stats = (
                        np.full(len(end_indices), group_id),
                        buckets[end_indices],
                        sizes,
                        values[end_indices - sizes + 1],
                        values[end_indices],
                    )
                    yield pa.record_batch(list(bucket_stats), names)


def map_numeric_in_arrow(
    rows: DataFrame,
    passthrough_cols: list[str],
    numeric_cols: list[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` to `passthrough_cols` followed by `numeric_cols` cast to double.

    Spark checks the size of every column in a batch after each row, so numeric columns are sent to Python as one array.
    """
    packed_expr = f"CAST(array({', '.join(f'double({name})' for name in numeric_cols)}) AS ARRAY<DOUBLE>) AS numbers"
    return rows.selectExpr(*passthrough_cols, packed_expr).mapInArrow(
        lambda batches: func(_unpack_numeric_columns(numeric_cols, batches)), schema
    )


def _unpack_numeric_columns(
    numeric_cols: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, row_offsets = batch.columns[-1].flatten(), np.arange(len(batch)) * len(
            numeric_cols
        )
        columns = [values.take(row_offsets + i) for i in range(len(numeric_cols))]
        yield pa.RecordBatch.from_arrays(
            batch.columns[:-1] + columns, batch.schema.names[:-1] + numeric_cols
        )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of a few million values each."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * batch.num_columns >= _VALUES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_log_buckets(column_no: int, values: np.ndarray) -> Iterator[tuple]:
    yield column_no, values, np.sign(values).astype(np.int64) * (
        (np.abs(values).view(np.int64) >> _BUCKET_SHIFT_BITS) + 1
    )


def _assign_sub_buckets(
    spans: list[tuple[int, float, float]], column_no: int, values: np.ndarray
) -> Iterator[tuple]:
    for span_id, (span_column_no, low, high) in enumerate(spans):
        if span_column_no == column_no:
            span_values = values[
                values.searchsorted(low) : values.searchsorted(high, "right")
            ]
            yield span_id, span_values, (
                (span_values - low) / (high - low) * _NUM_SUB_BUCKETS
            ).astype(np.int64)


def _quantile_positions(size: int, parts: int) -> list[tuple[int, int, float]]:
    """Return the lower rank, upper rank and interpolation fraction of each quantile."""
    positions = (divmod(step * (size - 1), parts) for step in range(parts + 1))
    return [
        (lower_rank, lower_rank + (remainder > 0), remainder / parts)
        for lower_rank, remainder in positions
    ]


def _narrow_searches(
    rows: DataFrame, columns: Sequence[str], searches: list[_RankSearch]
) -> list[_RankSearch]:
    """Narrow each search interval to the sub-bucket containing its target rank, in a single pass."""
    if not searches:
        return []
    span_ids: dict[tuple, int] = {}
    targets = [
        (
            span_ids.setdefault((s.column_no, s.low, s.high), len(span_ids)),
            search_no,
            s.offset,
        )
        for search_no, s in enumerate(searches)
    ]
    spark = rows.sparkSession
    search_cols = {s.column_no: columns[s.column_no] for s in searches}
    # At most two intervals per quantile are sent to the executors, and at most two rows per quantile are collected.
    matches = (
        _build_histogram(
            rows,
            search_cols,
            partial(_assign_sub_buckets, list(span_ids)),
            "span",
            "part",
        )
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY span ORDER BY part) - size AS start"
        )
        .join(
            broadcast(
                literal_frame(spark, targets, "span int, search_no int, wanted bigint")
            ),
            "span",
        )
        .where("wanted >= start AND wanted < start + size")
        .collect()
    )
    return [
        replace(
            searches[row.search_no],
            low=row.low,
            high=row.high,
            size=row.size,
            offset=row.wanted - row.start,
        )
        for row in matches
    ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
