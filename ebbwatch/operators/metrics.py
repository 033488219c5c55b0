"""Exact ranking metrics for model scores, and the promotion checks a model should pass before deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from ebbwatch.grains import SERIES_WEEK_KEYS
from ebbwatch.operators.ranking import sort_into_ranges, with_range_offsets
from ebbwatch.operators.splits import SPLIT_NAMES
from ebbwatch.settings import DEFAULTS, Settings

METRICS = """auc average_precision lift_at_10pct positive_rate
    precision_at_40 recall_at_40 precision_at_20 recall_at_20""".split()
METRICS_SCHEMA = ", ".join(
    ["row_count bigint", *(f"{name} double" for name in METRICS)]
)


def compute_classification_metrics(
    predictions: DataFrame,
    group_col: str,
    tie_break_cols: Sequence[str] = SERIES_WEEK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `row_count` and the `METRICS` of `p_14` against `label` per group, such as a snapshot date or split.

    Large groups are distributed across multiple tasks. Tied scores get half credit in the AUC, and
    are otherwise ordered by `tie_break_cols`. Precision and recall are reported for the High tier (`_at_40`)
    and for High and Medium combined (`_at_20`). Undefined metrics are null.
    """
    sort_keys = [
        group_col,
        desc("p_14"),
        *(name for name in tie_break_cols if name != group_col),
    ]
    ranked = _with_group_rank(
        sort_into_ranges(predictions, sort_keys, [group_col, "label", "p_14"]),
        group_col,
    )
    score_stats = (
        _with_cumulative_positives(ranked, group_col)
        .groupBy(group_col, "p_14")
        .agg(
            expr("count(*) AS size"),
            expr("sum(label) AS positives"),
            expr(
                "any_value(rows_total) + 1 - (min(place) + max(place)) / 2 AS rank_from_lowest"
            ),
            expr("sum(label * hits / place) AS precisions"),
            expr(
                "count_if(label = 1 AND place <= (rows_total + 9) DIV 10) AS top_positives"
            ),
        )
    )
    row_count = "sum(size)"
    positives = "CAST(sum(positives) AS DOUBLE)"
    mann_whitney_u = (
        f"sum(positives * rank_from_lowest) - {positives} * ({positives} + 1) / 2"
    )
    metric_exprs = [
        f"{row_count} AS row_count",
        f"try_divide({mann_whitney_u}, {positives} * ({row_count} - {positives})) AS auc",
        f"try_divide(sum(precisions), {positives}) AS average_precision",
        f"try_divide(sum(top_positives) / (({row_count} + 9) DIV 10), {positives} / {row_count}) AS lift_at_10pct",
        f"{positives} / {row_count} AS positive_rate",
    ]
    for suffix, threshold in (("40", settings.high_risk), ("20", settings.medium_risk)):
        true_positives, predicted_positives = (
            f"sum(if(p_14 >= {threshold}D, {name}, 0))"
            for name in ("positives", "size")
        )
        metric_exprs.append(
            f"try_divide({true_positives}, {predicted_positives}) AS precision_at_{suffix}"
        )
        metric_exprs.append(
            f"try_divide({true_positives}, {positives}) AS recall_at_{suffix}"
        )
    return score_stats.groupBy(group_col).agg(*map(expr, metric_exprs))


def average_precision(
    predictions: DataFrame, group_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Compute only average precision, for many integer-keyed groups such as boosting rounds.

    The result matches that of `compute_classification_metrics`.
    """
    # Spark sorts fastest when the first key decides the order, so it encodes the group and nearly all of the score.
    sort_keys = [expr(f"2 * {group_col} - p_14"), desc("p_14"), *tie_break_cols]
    positives = _with_group_rank(
        sort_into_ranges(predictions, sort_keys, [group_col, "label"]), group_col
    ).filter("label = 1")
    return (
        _with_cumulative_positives(positives, group_col)
        .groupBy(group_col)
        .agg(expr("avg(hits / place) AS average_precision"))
    )


def evaluate_promotion_checks(
    split_metrics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with each split's main metrics and six advisory checks. A null metric fails its checks."""
    metrics_by_alias = {
        "auc": "auc",
        "ap": "average_precision",
        "lift": "lift_at_10pct",
    }
    pivoted = split_metrics.selectExpr(
        *(
            f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{alias}"
            for split in SPLIT_NAMES
            for alias, metric in metrics_by_alias.items()
        )
    )
    checks = {
        "valid_auc_gate": f"valid_auc >= {settings.min_auc}D",
        "valid_ap_gate": f"valid_ap >= {settings.min_average_precision}D",
        "test_auc_gate": f"test_auc >= {settings.min_auc}D",
        "test_ap_gate": f"test_ap >= {settings.min_average_precision}D",
        "auc_overfit_gate": f"auc_gap <= {settings.max_auc_gap}D",
        "metrics_finite": f"{' + '.join(pivoted.columns)} IS NOT NULL",
    }
    return (
        pivoted.selectExpr(
            "*", "train_auc - valid_auc AS auc_gap", "train_ap - valid_ap AS ap_gap"
        )
        .selectExpr(
            "*",
            *(f"({predicate}) IS TRUE AS {name}" for name, predicate in checks.items()),
        )
        .selectExpr("*", f"{' AND '.join(checks)} AS passed")
    )


def _with_group_rank(sorted_df: DataFrame, group_col: str) -> DataFrame:
    """Add `place`, each sorted row's rank within its group, starting at 1 for the highest score."""
    offsets = with_range_offsets(
        sorted_df, [group_col], {"rows": lit(1), "hits": col("label")}
    )
    return offsets.selectExpr("*", "rows_before + slot - first_slot + 1 AS place")


def _with_cumulative_positives(ranked: DataFrame, group_col: str) -> DataFrame:
    """Add `hits`, the number of positives up to and including each row."""
    running_sum_sql = f"sum(label) OVER (PARTITION BY {group_col}, sort_range ORDER BY slot ROWS UNBOUNDED PRECEDING)"
    return ranked.selectExpr("*", f"hits_before + {running_sum_sql} AS hits")
