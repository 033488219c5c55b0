"""Monitor feature and score drift between the scored customers and the training baseline."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from ebbwatch.errors import MissingInputError
from ebbwatch.functions.numbers import denoised, least_reaching
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.joins import with_sort_code
from ebbwatch.operators.purchases import join_by_location
from ebbwatch.operators.quantiles import (
    exact_quantiles,
    coalesce_batches,
    map_numeric_in_arrow,
)
from ebbwatch.operators.ranking import with_single_partition_rank
from ebbwatch.operators.splits import Split
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.scratch import literal_frame

SCORE_FEATURE = "__SCORE_P14__"
OTHER, MISSING = "__OTHER__", "__MISSING__"

# Monitored features. Drift in a critical feature can trigger a retraining recommendation.
NUMERIC_FEATURES = """recency_days median_cycle_days ratio_recency_to_cycle n_gaps_running active_months_12_g
    freq_0_30_g spend_0_30_g spend_logratio_3m_g freq_logratio_3m_g net_price_per_unit_ratio_3m_g
    order_to_invoice_days_3m_g recency_days_all active_months_12_all spend_logratio_3m_all""".split()
CATEGORICAL_FEATURES = ["customergroupname_current", "mgrl1"]
CRITICAL_FEATURES = ["recency_days", "median_cycle_days", "spend_0_30_g"]
MONITORED_FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, SCORE_FEATURE]

PANEL_COLUMNS = [*SERIES_WEEK_KEYS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "label"]
BASELINE_COLUMNS = "feature_name bin_index lower_bound upper_bound category_value row_count proportion".split()


def select_monitored_rows(labelled_df: DataFrame, mondays: Sequence[date]) -> DataFrame:
    """Select the panel rows and columns needed for the baseline and for the given Mondays' observations.

    For other Mondays, only labelled rows are kept. Only the baseline uses them, so their series keys are set to null.
    """
    is_scored_monday = col("snapshot_dt").isin(list(mondays))
    monitored_df = labelled_df.selectExpr(*PANEL_COLUMNS).filter(
        is_scored_monday | isnotnull("label")
    )
    return monitored_df.withColumns(
        {name: when(is_scored_monday, col(name)) for name in SERIES_KEYS}
    )


def build_observations(
    labelled_df: DataFrame, history_df: DataFrame, mondays: Sequence[date]
) -> DataFrame:
    """Inner-join the given Mondays' `p_14` scores to their monitored features and labels in the panel."""
    panel_df = labelled_df.filter(col("snapshot_dt").isin(list(mondays))).selectExpr(
        *PANEL_COLUMNS
    )
    join_inputs = map(
        with_sort_code, (panel_df, history_df.select(*SERIES_WEEK_KEYS, "p_14"))
    )
    return join_by_location(*join_inputs, ["sort_code", *SERIES_WEEK_KEYS]).drop(
        "sort_code"
    )


def is_test_row(splits: Mapping[str, Split]) -> Column:
    """Return a predicate for labelled rows in the test split, which provide the score's reference distribution."""
    return (
        isnotnull("label") & splits["test"].holds() if "test" in splits else lit(False)
    )


def build_baseline(
    labelled_df: DataFrame,
    test_scores_df: DataFrame,
    splits: Mapping[str, Split],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the training-time bins and proportions of every monitored feature, tagged with a `baseline_id`.

    Features come from the labelled rows before the validation split, and the score from the test split's `p_14`.
    Numeric features are binned at their distinct interior quantiles. Both inputs should be materialized.
    """
    is_before_validation = (
        col("snapshot_dt") < splits["valid"].first if "valid" in splits else lit(False)
    )
    features_df = labelled_df.filter(isnotnull("label") & is_before_validation)
    scores_df = test_scores_df.withColumnRenamed("p_14", SCORE_FEATURE)

    numeric_df = features_df.select(*NUMERIC_FEATURES).unionByName(
        scores_df.select(SCORE_FEATURE), allowMissingColumns=True
    )
    quantiles = exact_quantiles(
        numeric_df, numeric_df.columns, settings.drift_bins, decimals=9
    )
    bin_edges = {name: sorted(set(values))[1:-1] for name, values in quantiles.items()}

    fixed_bins = [(name, None, None, None, None, 0) for name in MONITORED_FEATURES]
    fixed_bins += [(name, 1, None, None, None, 0) for name in CATEGORICAL_FEATURES]
    for name, inner_edges in bin_edges.items():
        fixed_bins += [
            (name, i, None, *bounds, 0)
            for i, bounds in enumerate(pairwise([None, *inner_edges, None]))
        ]
    schema = "feature_name string, slot int, level string, lower_bound double, upper_bound double, row_count bigint"
    counts_df = _count_by_bin(
        features_df, [], [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], bin_edges
    ).union(_count_by_bin(scores_df, [], [SCORE_FEATURE], bin_edges))
    bins_df = (
        literal_frame(labelled_df.sparkSession, fixed_bins, schema)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("feature_name", "slot", "level")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("lower_bound", "upper_bound", "row_count")
            )
        )
    )
    trained_through = f"{splits['train'].last:%Y%m%d}" if "train" in splits else "NONE"
    window_sql = (
        "PARTITION BY feature_name ORDER BY slot NULLS LAST, row_count DESC, level"
    )
    return bins_df.selectExpr(
        "feature_name",
        f"row_number() OVER ({window_sql}) - 1 AS bin_index",
        "lower_bound",
        "upper_bound",
        f"""CASE WHEN slot IS NULL THEN '{MISSING}'
            WHEN feature_name IN ({_to_sql_list(CATEGORICAL_FEATURES)}) THEN coalesce(level, '{OTHER}') END AS category_value""",
        "row_count",
        "coalesce(try_divide(row_count, sum(row_count) OVER (PARTITION BY feature_name)), 0) AS proportion",
        f"'H14_TRAIN_REFERENCE_{trained_through}' AS baseline_id",
    )


def distributions(observed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count each Monday's observations in the bins of a stored baseline, including empty bins."""
    edges_df = baseline.groupBy("feature_name").agg(
        sort_array(collect_list("upper_bound"))
    )
    bin_edges = dict(
        edges_df.filter(col("feature_name").isin(MONITORED_FEATURES)).collect()
    )
    if missing_features := [
        name for name in MONITORED_FEATURES if name not in bin_edges
    ]:
        raise MissingInputError(
            f"The drift baseline lacks {', '.join(missing_features)}"
        )

    # Nulls go in a feature's last bin, and unseen categorical levels in the second to last.
    bins_df = baseline.selectExpr(
        "*", "max(bin_index) OVER (PARTITION BY feature_name) AS last_bin"
    )
    levels_df = bins_df.filter("bin_index < last_bin - 1").selectExpr(
        "feature_name", "category_value AS level", "bin_index"
    )
    last_bins_df = bins_df.filter("bin_index = last_bin").select(
        "feature_name", "last_bin"
    )
    bin_index_sql = """CASE WHEN slot IS NULL THEN last_bin WHEN level IS NULL THEN slot
        ELSE coalesce(bin_index, last_bin - 1) END"""
    histograms_df = (
        _count_by_bin(
            observed.withColumnRenamed("p_14", SCORE_FEATURE),
            ["snapshot_dt"],
            MONITORED_FEATURES,
            bin_edges,
        )
        .join(levels_df, ["feature_name", "level"], "left")
        .join(last_bins_df, "feature_name")
        .groupBy("snapshot_dt", "feature_name", expr(f"{bin_index_sql} AS bin_no"))
        .agg(F.sum("row_count").alias("size"))
        .groupBy("snapshot_dt", "feature_name")
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, size))) AS sizes"),
            F.sum("size").alias("total"),
        )
    )
    return histograms_df.join(baseline, "feature_name").selectExpr(
        "snapshot_dt",
        "feature_name",
        "bin_index",
        "category_value",
        "coalesce(sizes[bin_index], 0) AS row_count",
        "coalesce(sizes[bin_index], 0) / total AS proportion",
    )


def stability(
    current: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and Monday from the output of `distributions`."""
    expected_df = baseline.selectExpr(
        "feature_name", "bin_index", "proportion AS expected"
    )
    actual_sql, expected_sql = (
        f"greatest({name}, {settings.psi_floor}D)"
        for name in ("proportion", "expected")
    )
    return (
        current.join(expected_df, ["feature_name", "bin_index"])
        .groupBy("snapshot_dt", "feature_name")
        .agg(
            expr(
                f"sum(({actual_sql} - {expected_sql}) * ln({actual_sql} / {expected_sql})) AS psi"
            )
        )
        .selectExpr(
            "snapshot_dt",
            "feature_name",
            f"if(feature_name IN ({_to_sql_list(CATEGORICAL_FEATURES)}), 'categorical', 'numeric') AS feature_type",
            "psi",
            f"{psi_status_sql('psi', settings)} AS status",
            f"feature_name IN ({_to_sql_list(CRITICAL_FEATURES)}) AS is_critical",
        )
    )


def psi_status_sql(psi_sql: str, settings: Settings = DEFAULTS) -> str:
    """Return SQL that maps a PSI value to its status. A value equal to a threshold gets the more severe status."""
    return f"""CASE WHEN {psi_sql} >= {settings.psi_act}D THEN 'ACT'
        WHEN {psi_sql} >= {settings.psi_watch}D THEN 'WATCH' ELSE 'STABLE' END"""


def summarize_drift(
    psi_df: DataFrame, settings: Settings = DEFAULTS, rollovers: Sequence[date] = ()
) -> DataFrame:
    """Return one row per monitored Monday, with its worst status and retraining recommendation.

    Retraining is recommended when the same critical feature is ACT on `confirming_mondays` consecutive
    monitored Mondays, which need not be a week apart. This function never starts retraining.
    `rollovers` are the Mondays on which a new model was deployed. The streak resets at each rollover.
    """
    required_streak = settings.confirming_mondays
    rollovers_sql = f"CAST(array({_to_sql_list(rollovers)}) AS ARRAY<DATE>)"
    model_partition_sql = f"PARTITION BY feature_name, size(filter({rollovers_sql}, monday -> monday <= snapshot_dt))"
    streak_sql = f"count_if(status = 'ACT') OVER ({model_partition_sql} ORDER BY snapshot_dt ROWS {required_streak - 1} PRECEDING)"

    def build_critical_features_sql(condition: str) -> str:
        matching_features_sql = f"collect_set(feature_name) FILTER (WHERE {condition})"
        return f"array_join(array_intersect(array({_to_sql_list(CRITICAL_FEATURES)}), {matching_features_sql}), '|')"

    agg_exprs = (
        "max(psi) AS max_psi",
        *(
            f"count_if(status = '{status}') AS {status.lower()}_count"
            for status in ("ACT", "WATCH", "STABLE")
        ),
        build_critical_features_sql("status = 'ACT'") + " AS critical_act_features",
        build_critical_features_sql(f"streak = {required_streak}")
        + " AS trigger_features",
    )
    summary_df = (
        psi_df.selectExpr("*", f"{streak_sql} AS streak")
        .groupBy("snapshot_dt")
        .agg(*map(expr, agg_exprs))
    )
    return summary_df.selectExpr(
        "snapshot_dt",
        "CASE WHEN act_count > 0 THEN 'ACT' WHEN watch_count > 0 THEN 'WATCH' ELSE 'STABLE' END AS overall_status",
        "* EXCEPT (snapshot_dt)",
        "trigger_features != '' AS retrain_recommended",
        f"array_contains({rollovers_sql}, snapshot_dt) AS model_changed",
    )


def select_retrain_decisions(summary_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each Monday's retraining decision from a drift summary, along with any `extra_columns`."""
    return summary_df.selectExpr(
        "snapshot_dt",
        "if(retrain_recommended, 'RETRAIN_RECOMMENDED', 'NO_RETRAIN') AS decision",
        "critical_act_features",
        "trigger_features",
        *extra_columns,
    )


def build_model_health(
    psi_df: DataFrame, summary_df: DataFrame, performance_df: DataFrame
) -> DataFrame:
    """Rank the latest Monday's features by PSI, adding its retraining decision and the latest matured metrics, if any."""
    decisions_df = summary_df.join(
        select_retrain_decisions(summary_df).select("snapshot_dt", "decision"),
        "snapshot_dt",
    )
    latest_df = psi_df.join(
        decisions_df.orderBy(desc("snapshot_dt")).limit(1), "snapshot_dt"
    )
    latest_metrics = performance_df.selectExpr(
        "max(struct(snapshot_dt, auc, average_precision))"
    ).scalar()
    ranked_df = with_single_partition_rank(
        latest_df, [denoised("psi").desc(), "feature_name"], "psi_rank"
    )
    return ranked_df.withColumn("quality", latest_metrics).selectExpr(
        "snapshot_dt",
        "psi_rank",
        "feature_name",
        "psi",
        "status",
        "is_critical",
        "overall_status",
        "decision",
        "trigger_features",
        "quality.snapshot_dt AS matured_dt",
        "quality.auc AS matured_auc",
        "quality.average_precision AS matured_average_precision",
    )


def _count_by_bin(
    df: DataFrame,
    groups: list[str],
    features: Sequence[str],
    bin_edges: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Count rows per group, feature and bin in a single pass.

    Numeric values are grouped by `slot`, the number of edges at or below the value. Categorical values have
    slot 0 and are grouped by `level`. For null values, both `slot` and `level` are null.
    """
    cuts = {
        name: [*map(least_reaching, bin_edges.get(name, ()))]
        for name in features
        if name not in CATEGORICAL_FEATURES
    }
    categorical_exprs = [
        f"string({name}) AS {name}" for name in features if name not in cuts
    ]
    schema_fields = [f"{name} {dtype}" for name, dtype in df.select(*groups).dtypes]
    schema_fields.append(
        "feature_name string, slot int, level string, row_count bigint"
    )
    counts_df = map_numeric_in_arrow(
        df,
        groups + categorical_exprs,
        list(cuts),
        partial(_count_partition_bins, groups, cuts),
        ", ".join(schema_fields),
    )
    return counts_df.groupBy(*groups, "feature_name", "slot", "level").agg(
        F.sum("row_count").alias("row_count")
    )


def _count_partition_bins(
    groups: list[str],
    cuts: Mapping[str, Sequence[float]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's bin counts column by column, which avoids exploding to one Spark row per value."""
    for table in coalesce_batches(batches):
        for name in table.column_names[len(groups) :]:
            values = table[name]
            null_mask = table[name].is_null().to_numpy()
            slots = (
                np.searchsorted(cuts[name], values.to_numpy(), "right")
                if name in cuts
                else np.zeros(len(values))
            )
            keys = table.select(groups).append_column(
                "slot", pa.array(slots.astype(np.int32), mask=null_mask)
            )
            keys = keys if name in cuts else keys.append_column("level", values)
            counts = keys.group_by(keys.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            columns = {group: counts[group] for group in groups} | {
                "feature_name": pa.repeat(name, len(counts)),
                "slot": counts["slot"],
                "level": (
                    pa.nulls(len(counts), pa.string())
                    if name in cuts
                    else counts["level"]
                ),
                "row_count": counts["count_all"],
            }
            yield from pa.table(columns).to_batches()


def _to_sql_list(values: Sequence[str | float | date]) -> str:
    return ", ".join(f"'{value}'" for value in values)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
