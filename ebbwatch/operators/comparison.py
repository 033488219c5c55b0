"""Test whether two models differ significantly in how well they rank losses.

An account has one row per category and Monday, and those rows are correlated. Treating them as independent would
understate the variance, so uncertainty is estimated with a cluster bootstrap that resamples whole accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.grains import ACCOUNT_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.bootstrap import compute_bootstrap_aucs
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.scratch import literal_frame, materialize

ALL_CATEGORIES = "__ALL__"

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96
_GROUP_KEYS = ["is_total", "category"]


def pair_scores(retired_df: DataFrame, deployed_df: DataFrame) -> DataFrame:
    """Inner-join both models' `p_14` on series and Monday, keeping rows whose deployed score has a `label`."""
    labelled_df = deployed_df.filter("label IS NOT NULL").selectExpr(
        *SERIES_WEEK_KEYS, "label", "p_14 AS deployed"
    )
    return labelled_df.join(
        retired_df.selectExpr(*SERIES_WEEK_KEYS, "p_14 AS retired"), SERIES_WEEK_KEYS
    )


def compare_models(pairs_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare both models' exact AUC on the output of `pair_scores`, per category and overall.

    `std_error` is the standard deviation of `auc_gain` across bootstrap draws, and the confidence interval is
    `auc_gain` +/- 1.96 standard errors. Both are null if either label occurs in too few accounts. The verdict is BETTER
    or WORSE if the interval excludes 0, otherwise INCONCLUSIVE. The total row is returned even for empty input.
    """
    stacked_df = materialize(pairs_df.drop("snapshot_dt")).selectExpr(
        "* EXCEPT (category)",
        f"stack(2, false, category, true, '{ALL_CATEGORIES}') AS (is_total, category)",
    )
    std_error_sql = f"if(fewer_accounts >= {settings.min_compared_accounts}, spread, NULL) AS std_error"
    margin_sql = f"{_Z_SCORE_95}D * std_error"
    verdict_sql = "CASE WHEN gain_low > 0 THEN 'BETTER' WHEN gain_high < 0 THEN 'WORSE' ELSE 'INCONCLUSIVE' END AS verdict"
    return (
        _compute_group_sizes(stacked_df)
        .join(
            _compute_auc_gains(stacked_df, settings.bootstrap_draws),
            _GROUP_KEYS,
            "left",
        )
        .selectExpr(
            *_GROUP_KEYS,
            "row_count",
            "account_count",
            "retired_auc",
            "deployed_auc",
            "deployed_auc - retired_auc AS auc_gain",
            std_error_sql,
        )
        .selectExpr(
            "*",
            f"auc_gain - {margin_sql} AS gain_low",
            f"auc_gain + {margin_sql} AS gain_high",
        )
        .selectExpr("*", verdict_sql)
    )


def _compute_group_sizes(df: DataFrame) -> DataFrame:
    accounts_df = df.groupBy(*_GROUP_KEYS, *ACCOUNT_KEYS).agg(
        expr("count(*) AS size"), expr("sum(label) AS losses")
    )
    zero_total_df = literal_frame(
        df.sparkSession,
        [(True, ALL_CATEGORIES, 0)],
        accounts_df.select(*_GROUP_KEYS, "size").schema,
    )
    return (
        accounts_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("sum(size) AS row_count"),
            expr("count_if(size > 0) AS account_count"),
            expr(
                "least(count_if(losses > 0), count_if(losses < size)) AS fewer_accounts"
            ),
        )
    )


def _compute_auc_gains(df: DataFrame, draws: int) -> DataFrame:
    scores_df = df.selectExpr(
        *_GROUP_KEYS,
        "label",
        f"xxhash64({', '.join(ACCOUNT_KEYS)}) AS account",
        "stack(2, false, retired, true, deployed) AS (is_deployed, p_14)",
    )
    paired_aucs_df = (
        compute_bootstrap_aucs(scores_df, [*_GROUP_KEYS, "is_deployed"], draws)
        .groupBy(*_GROUP_KEYS, "draw")
        .agg(
            expr("max(if(is_deployed, NULL, auc)) AS retired"),
            expr("max(if(is_deployed, auc, NULL)) AS deployed"),
        )
    )
    # Sum in sorted order so that floating-point results are deterministic across runs.
    mean_sql = "try_divide(aggregate(gains, 0D, (total, gain) -> total + gain), size(gains)) AS mean"
    sum_of_squares_sql = (
        "aggregate(gains, 0D, (total, gain) -> total + pow(gain - mean, 2))"
    )
    return (
        paired_aucs_df.groupBy(*_GROUP_KEYS)
        .agg(
            *(
                expr(f"max(if(draw = 0, {model}, NULL)) AS {model}_auc")
                for model in ("retired", "deployed")
            ),
            expr(
                "sort_array(collect_list(if(draw > 0, deployed - retired, NULL))) AS gains"
            ),
        )
        .selectExpr("*", mean_sql)
        .selectExpr(
            "*", f"sqrt(try_divide({sum_of_squares_sql}, size(gains) - 1)) AS spread"
        )
    )
