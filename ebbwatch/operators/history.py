"""Maintain the scoring history: one score per series and Monday, merged across runs and reruns."""

from collections.abc import Iterator
from datetime import date
from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ebbwatch.functions.dates import is_monday
from ebbwatch.functions.text import is_filled
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.joins import with_sort_code

HISTORY_COLUMNS = [*SERIES_WEEK_KEYS, "p_14", "scoring_run_id", "rowseq"]
MOVEMENT_TYPES = ("INCREASED", "DECREASED", "NEW", "DROPPED", "NO CHANGE")

# The `rowseq` of internally generated scores, which take precedence over imported scores for the same Monday.
INTERNAL_ROWSEQ = 2**63 - 1

# Probability changes within this tolerance are treated as floating-point noise.
_FLOAT_TOLERANCE = 1e-12


def is_valid_score() -> Column:
    """Return a non-null predicate for rows with complete series keys, a Monday date and a valid probability.

    Internal scores skip the key check: their keys come from the panel, where a blank business unit is valid.
    """
    has_valid_keys = reduce(and_, map(is_filled, SERIES_KEYS)) | expr(
        f"rowseq = {INTERNAL_ROWSEQ}"
    )
    return coalesce(
        is_monday("snapshot_dt") & expr("p_14 BETWEEN 0 AND 1") & has_valid_keys,
        lit(False),
    )


def merge_scores(scores_df: DataFrame, stored_df: DataFrame | None = None) -> DataFrame:
    """Keep the valid row with the highest `rowseq` per series and Monday, preferring `scores_df` to `stored_df` on ties.

    The merge is idempotent, and gives the same result whether a log is merged at once or in batches of any order.
    """
    candidates_df = scores_df.filter(is_valid_score()).selectExpr(
        *HISTORY_COLUMNS, "true AS incoming"
    )
    if stored_df is not None:
        candidates_df = candidates_df.union(
            stored_df.selectExpr(*HISTORY_COLUMNS, "false")
        )
    latest_record = expr(
        "max(struct(rowseq, incoming, p_14, scoring_run_id)) AS newest"
    )
    # Repartition first: duplicates are rare, so partial aggregation before the shuffle would only sort every row twice.
    merged_df = (
        with_sort_code(candidates_df.repartition(*SERIES_KEYS))
        .groupBy("sort_code", *SERIES_WEEK_KEYS)
        .agg(latest_record)
    )
    return merged_df.selectExpr(*SERIES_WEEK_KEYS, "newest.*").select(*HISTORY_COLUMNS)


def filter_new_scores(scores_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the valid scores that would change the history, excluding those already stored or superseded."""
    existing_df = stored_df.selectExpr(
        *SERIES_WEEK_KEYS, "struct(rowseq, p_14, scoring_run_id) AS known"
    )
    is_changed_sql = "known IS NULL OR rowseq >= known.rowseq AND struct(rowseq, p_14, scoring_run_id) != known"
    return (
        scores_df.filter(is_valid_score())
        .join(existing_df, SERIES_WEEK_KEYS, "left")
        .filter(is_changed_sql)
        .select(*HISTORY_COLUMNS)
    )


def to_history_schema(scores_df: DataFrame) -> DataFrame:
    """Convert the output of an internal scoring run to the history schema."""
    return scores_df.selectExpr(*HISTORY_COLUMNS[:-1], f"{INTERNAL_ROWSEQ} AS rowseq")


def list_scored_mondays(scores_df: DataFrame) -> list[date]:
    """Return the Mondays that have a valid score, oldest first."""
    return sorted(
        row[0]
        for row in scores_df.filter(is_valid_score())
        .select("snapshot_dt")
        .distinct()
        .collect()
    )


def iter_scored_mondays_desc(scores_df: DataFrame) -> Iterator[date]:
    """Yield the Mondays that have a valid score, newest first. Each Monday's rows are validated lazily."""
    monday_rows = (
        scores_df.select("snapshot_dt")
        .distinct()
        .filter(is_monday("snapshot_dt"))
        .collect()
    )
    for (monday,) in sorted(monday_rows, reverse=True):
        if not scores_df.filter(
            (col("snapshot_dt") == monday) & is_valid_score()
        ).isEmpty():
            yield monday


def get_latest_scores(scores_df: DataFrame) -> tuple[date | None, DataFrame]:
    """Return the latest scored Monday, or None if there is none, and its deduplicated history rows."""
    monday = next(iter_scored_mondays_desc(scores_df), None)
    return monday, merge_scores(scores_df.filter(col("snapshot_dt") == lit(monday)))


def compute_risk_movement(scores_df: DataFrame) -> DataFrame:
    """Compare each series' risk on the two latest scored Mondays. Accepts a history or a raw score log."""
    mondays = list(islice(iter_scored_mondays_desc(scores_df), 2))
    current_dt, previous_dt = (
        lit(day).cast("date")
        for day in (mondays if len(mondays) == 2 else (None, None))
    )
    snapshot_dt = col("snapshot_dt")
    pairs_df = (
        merge_scores(scores_df.filter(snapshot_dt.isin(previous_dt, current_dt)))
        .groupBy(*SERIES_KEYS)
        .agg(
            previous_dt.alias("previous_dt"),
            current_dt.alias("current_dt"),
            F.max(when(snapshot_dt == previous_dt, col("p_14"))).alias("before"),
            F.max(when(snapshot_dt == current_dt, col("p_14"))).alias("after"),
        )
    )
    return pairs_df.selectExpr(
        "* EXCEPT (before, after)",
        "100 * before AS previous_risk",
        "100 * after AS current_risk",
        "100 * (after - before) AS risk_change",
        f"""CASE WHEN before IS NULL THEN 'NEW' WHEN after IS NULL THEN 'DROPPED'
            WHEN after - before > {_FLOAT_TOLERANCE} THEN 'INCREASED' WHEN before - after > {_FLOAT_TOLERANCE} THEN 'DECREASED'
            ELSE 'NO CHANGE' END AS movement""",
    )


def count_movements(movement_df: DataFrame) -> DataFrame:
    """Count the series in each of the five movement types, including types with a zero count."""
    stack_args = (
        f"'{name}', {sort_order}, count_if(movement = '{name}')"
        for sort_order, name in enumerate(MOVEMENT_TYPES, 1)
    )
    return movement_df.selectExpr(
        f"stack({len(MOVEMENT_TYPES)}, {', '.join(stack_args)}) AS (movement, sort_order, row_count)"
    )
