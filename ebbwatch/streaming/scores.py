"""Track each series' latest risk score and most recent change as scoring runs and reruns are logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ebbwatch.functions.risk import risk_tier
from ebbwatch.grains import SERIES_KEYS
from ebbwatch.operators.history import merge_scores
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.store import Table
from ebbwatch.streaming.sinks import KeyedSink


def score_sink(table: Table) -> KeyedSink:
    """Build a sink of deduplicated scores for each series' two latest Monday snapshots. The table must be Parquet.

    An older snapshot can never re-enter the latest two, so each batch only needs to store its own latest two,
    and any set of stored rows can safely be compacted to its latest two.
    """

    def keep_latest_two(scores: DataFrame) -> DataFrame:
        # merge_scores leaves one row per series and snapshot date.
        snapshots_expr = "sort_array(collect_list(struct(snapshot_dt, p_14, scoring_run_id, rowseq)), false)"
        return (
            merge_scores(scores)
            .groupBy(*SERIES_KEYS)
            .agg(expr(f"slice({snapshots_expr}, 1, 2) AS mondays"))
        )

    def merge(df: DataFrame) -> DataFrame:
        return keep_latest_two(
            df.selectExpr(*SERIES_KEYS, "inline(mondays)")
        ).selectExpr("*", "bigint(NULL) AS batch_no")

    return KeyedSink(table, merge, keep_latest_two)


def get_latest_scores(sink_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each series' latest score and its change from the previous one, given the rows of a `score_sink`."""
    scores = sink_df.selectExpr(
        *SERIES_KEYS, "mondays[0] AS latest", "get(mondays, 1) AS previous"
    )
    return scores.withColumn(
        "risk_tier", risk_tier(col("latest.p_14"), settings)
    ).selectExpr(
        *SERIES_KEYS,
        "latest.snapshot_dt",
        "latest.p_14",
        "risk_tier",
        "latest.scoring_run_id",
        "previous.snapshot_dt AS previous_dt",
        "previous.p_14 AS previous_p_14",
        "100 * latest.p_14 - 100 * previous.p_14 AS risk_change",
    )
