"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from ebbwatch.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_edited_text(documents: DataFrame, edited_text: Column) -> DataFrame:
    """Replace `text` with `edited_text` and update `n_chars` if present. A null value leaves the row unchanged."""
    temp_col = unique_column_name(documents, "edited")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(
            length(temp_col).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    return (
        documents.withColumn(temp_col, edited_text).withColumns(updates).drop(temp_col)
    )


def build_shard_filters(
    df: DataFrame, key: Column, size: Column, limit: int
) -> list[Column]:
    """Return filters that hash-partition the rows by key into shards, each verified to be within the size limit.

    Use this to broadcast a join side one shard at a time when it is too large for a single broadcast.
    """
    sizes = df.groupBy(xxhash64(key).alias("hash")).agg(F.sum(size).alias("size"))
    total_size, max_size = sizes.agg(F.sum("size"), F.max("size")).first()
    if (total_size or 0) <= limit:
        return [lit(True)]
    if max_size > limit:
        raise ValueError(
            f"A single entry has size {max_size}, which is more than the limit of {limit}."
        )
    num_shards = math.ceil(1.1 * total_size / limit)
    while (
        not sizes.groupBy(pmod("hash", lit(num_shards)))
        .sum("size")
        .filter(col("sum(size)") > limit)
        .isEmpty()
    ):
        num_shards *= 2
    return [
        pmod(xxhash64(key), lit(num_shards)) == shard for shard in range(num_shards)
    ]


def materialize_and_clean_shuffle(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and immediately delete its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created, so create a new one.
        return materialize_fn(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def prepare_for_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Enable skew join optimization for a DataFrame that was just aggregated by an integer join key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle.
    This side is already partitioned by the key and would skip its shuffle, so recompute the key to force one.
    """
    return df.withColumn(key, col(key).bitwiseOR(0))
