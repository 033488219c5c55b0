"""Global row numbering without shuffling all rows to a single partition.

Rows are range-partitioned, sorted and materialized with their position in the partition. A row's rank is
that position plus the row counts of all preceding partitions. Range boundaries are sampled, so the sorted
rows must be materialized to keep the two reads consistent if an executor is lost between them.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, row_number

from ebbwatch.sources.scratch import literal_frame, materialize

SortOrder = Sequence[Column | str]
Materializer = Callable[[DataFrame], DataFrame]


def with_rank(
    df: DataFrame,
    order_by: SortOrder,
    rank_col: str,
    total: str | None = None,
    stored: Materializer = materialize,
) -> DataFrame:
    """Add a 1-based rank and, if `total` names a column, the total row count. `order_by` must have no ties.

    If `stored` checkpoints the rows, the result keeps the sort order and can be written without another sort.
    """
    sorted_df = sort_into_ranges(df, order_by, df.columns, stored)
    offsets_df = with_range_offsets(sorted_df, [], {"rows": lit(1)})
    rank_exprs = [
        f"rows_before + slot - first_slot + 1 AS {rank_col}",
        *([f"rows_total AS {total}"] if total else []),
    ]
    return offsets_df.selectExpr(*df.columns, *rank_exprs)


def top_n_with_rank(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows with their rank. Each task emits only its local top `n`."""
    return with_single_partition_rank(
        df.orderBy(*order_by).limit(n), order_by, rank_col
    )


def with_single_partition_rank(
    df: DataFrame, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add row numbers in a single partition. Use only for bounded DataFrames, such as one row per feature."""
    return df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def sort_into_ranges(
    df: DataFrame,
    order_by: SortOrder,
    columns: Sequence[str],
    stored: Materializer = materialize,
) -> DataFrame:
    """Sort and materialize `columns` with the partition ID (`sort_range`) and a sequential `slot` within it.

    Sampling the range boundaries scans the input an extra time, so materialize expensive inputs first.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        *columns,
        "spark_partition_id() AS sort_range",
        "monotonically_increasing_id() AS slot",
    )
    return stored(sorted_df)


def with_range_offsets(
    sorted_df: DataFrame, group_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """Add `first_slot` and each weight's sum over the group's preceding partitions and over the whole group.

    The sums are named `<weight>_before` and `<weight>_total`. The sort order must start with `group_cols`,
    which must have low cardinality, such as snapshot dates. The collected and broadcast table has one row per
    partition that a group spans, so its size is less than the number of groups plus the number of partitions.
    """
    keys = [*group_cols, "sort_range"]
    weight_names = list(weights)
    partition_sums = sorted_df.groupBy(*keys).agg(
        F.min("slot").alias("first_slot"),
        *(F.sum(weight).alias(name) for name, weight in weights.items()),
    )
    ranges = []
    totals = defaultdict(lambda: [0] * len(weight_names))
    for row in sorted(partition_sums.collect(), key=lambda row: row.sort_range):
        group = row[: len(group_cols)]
        ranges.append((group, row.sort_range, row.first_slot, totals[group]))
        totals[group] = [
            total + row[name]
            for total, name in zip(totals[group], weight_names, strict=True)
        ]

    schema_fields = [
        f"{name} {dtype}"
        for name, dtype in partition_sums.dtypes
        if name not in weight_names
    ]
    schema_fields += [
        f"{name}_{suffix} bigint"
        for suffix in ("before", "total")
        for name in weight_names
    ]
    offsets = [
        (*group, partition_id, first_slot, *prefix_sums, *totals[group])
        for group, partition_id, first_slot, prefix_sums in ranges
    ]
    return sorted_df.join(
        broadcast(
            literal_frame(sorted_df.sparkSession, offsets, ", ".join(schema_fields))
        ),
        keys,
    )
