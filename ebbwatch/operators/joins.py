"""Helpers for many-to-one joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ebbwatch.grains import SERIES_KEYS
from ebbwatch.sources.scratch import literal_frame


def prepare_for_skew_join(rows: DataFrame, string_keys: Sequence[str]) -> DataFrame:
    """Return the same rows in a form that lets adaptive query execution (AQE) split skewed partitions in a join.

    No broadcast hint is set, so Spark broadcasts the rows only if they are under its size threshold.
    Above it, AQE splits a skewed partition only if both sides come directly from a shuffle, and rows
    just aggregated by the join key would skip theirs. Recomputing the key forces that shuffle.
    """
    return rows.selectExpr(
        *(
            f"concat({name}, '') AS {name}" if name in string_keys else name
            for name in rows.columns
        )
    )


def with_sort_code(rows: DataFrame) -> DataFrame:
    """Add `sort_code`, a nearly unique numeric key per series and Monday that sorts a series' rows together.

    Use it as the leading join or grouping key, before the actual keys, so Spark's sort avoids string comparisons.
    """
    sort_code_sql = f"shiftleft(xxhash64({', '.join(SERIES_KEYS)}), 16) | (unix_date(snapshot_dt) & 65535)"
    return rows.selectExpr("*", f"{sort_code_sql} AS sort_code")


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Eagerly collect a narrow DataFrame and mark it for broadcast, or return it unchanged if it exceeds `max_rows`."""
    collected_rows = rows.take(max_rows + 1)
    return (
        rows
        if len(collected_rows) > max_rows
        else broadcast(literal_frame(rows.sparkSession, collected_rows, rows.schema))
    )


def with_bloom_filter_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], max_words: int = 1 << 21
) -> DataFrame:
    """Add `maybe_listed`, which is true for every row whose keys are in `lookup_df`, with possible false positives.

    Broadcasts a single-hash Bloom filter of at most `max_words` 64-bit words, regardless of the size of
    `lookup_df`. This avoids shuffling `rows`, and only the flagged rows need an exact join.
    """
    bit_position_sql = f"pmod(xxhash64({', '.join(keys)}), {64 * max_words})"
    word_index = expr(f"{bit_position_sql} DIV 64 AS bitmap_word")
    bit_mask_sql = f"shiftleft(1L, int({bit_position_sql} % 64))"
    bitmap_df = lookup_df.groupBy(word_index).agg(
        expr(f"bit_or({bit_mask_sql}) AS bitmap")
    )
    joined_df = rows.select("*", word_index).join(
        broadcast(bitmap_df), "bitmap_word", "left"
    )
    return joined_df.selectExpr(
        *rows.columns, f"(coalesce(bitmap, 0) & {bit_mask_sql}) != 0 AS maybe_listed"
    )
