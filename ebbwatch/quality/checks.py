"""Data quality checks for each pipeline stage. They run on the DataFrames passed in, so a corrupted table fails them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    struct,
)

from ebbwatch.errors import DataQualityError
from ebbwatch.functions.dates import is_monday
from ebbwatch.functions.risk import ACTIONS, RISK_TIERS, VALUE_BANDS, risk_tier
from ebbwatch.functions.text import is_any_of, is_filled, is_blank_or_placeholder
from ebbwatch.grains import (
    ACCOUNT_KEYS,
    ACCOUNT_WEEK_KEYS,
    LOCATION_KEYS,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
)
from ebbwatch.operators import drift
from ebbwatch.operators.calls import entry_rules
from ebbwatch.operators.certify import LineTests
from ebbwatch.operators.features import ACCOUNT_FEATURES, CATEGORY_FEATURES
from ebbwatch.operators.history import is_valid_score
from ebbwatch.operators.labels import ELIGIBILITY_COLUMNS, OUTCOME_COLUMNS
from ebbwatch.operators.reasons import NUM_TOP_REASONS
from ebbwatch.operators.reports import combine_single_row_frames
from ebbwatch.operators.run_state import IS_GOOD_SNAPSHOT
from ebbwatch.quality.report import (
    Check,
    combine_reports,
    check_all,
    run_checks,
    check_aggregate,
    require_columns,
    check_any,
    check_unique,
    check_unique_weeks,
)
from ebbwatch.settings import DEFAULTS, Settings

SCORING_TABLES = ("score_view", "customer_rollup", "reason_long", "reject_log")


def line_checks(
    subject: str, lines_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate invoice lines against the certification rules."""
    rules = LineTests.of(settings)
    checks = {
        "entity": check_all(rules.own_entity),
        "positive_amount": check_all(rules.positive_amount),
        "positive_quantity": check_all(rules.positive_quantity),
        "date_valid": check_all(rules.recent),
        "name_valid": check_all(
            ~is_blank_or_placeholder("customer", settings.junk_names)
        ),
        "nonempty": check_any(),
    }
    return run_checks(subject, lines_df, checks)


def load_checks(
    certified_df: DataFrame,
    attrs_df: DataFrame,
    funnel_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the certified lines, location attributes and load funnel."""
    previous_stage_df = funnel_df.selectExpr(
        "stage_no + 1 AS stage_no", "row_count AS previous_count"
    )
    stages_df = funnel_df.join(previous_stage_df, "stage_no", "left")
    scope_check = check_all(is_any_of("customer_group", settings.customer_groups))
    return combine_reports(
        line_checks("certified_load", certified_df, settings),
        check_unique("location_attrs", attrs_df, LOCATION_KEYS, "unique_location"),
        run_checks("location_attrs", attrs_df, {"group_in_scope": scope_check}),
        run_checks(
            "load_funnel",
            stages_df,
            {
                "never_grows": check_all(
                    "row_count <= coalesce(previous_count, row_count)"
                )
            },
        ),
    )


def registry_checks(registry_df: DataFrame) -> DataFrame:
    """Check that the registry has at least one snapshot that is safe to load."""
    return run_checks(
        "snapshot_registry", registry_df, {"has_success": check_any(IS_GOOD_SNAPSHOT)}
    )


def validate_feature_panels(category_df: DataFrame, account_df: DataFrame) -> None:
    """Raise if either panel is missing a feature or has eligibility or outcome columns (target leakage)."""
    for subject, panel_df, feature_columns in (
        ("The category panel", category_df, CATEGORY_FEATURES),
        ("The account panel", account_df, ACCOUNT_FEATURES),
    ):
        require_columns(subject, panel_df, feature_columns)
        if leaked_columns := [
            name
            for name in (*ELIGIBILITY_COLUMNS, *OUTCOME_COLUMNS)
            if name in panel_df.columns
        ]:
            raise DataQualityError(
                f"{subject} must not hold {', '.join(leaked_columns)}"
            )


def panel_checks(subject: str, panel_df: DataFrame, keys: list[str]) -> DataFrame:
    """Check that a panel is non-empty and unique by key, and that every row has a postal code and a Monday date."""
    return combine_reports(
        run_checks(subject, panel_df, _grain_checks()),
        check_unique_weeks(subject, panel_df, keys),
    )


def label_checks(
    category_df: DataFrame, account_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the grain of the labelled panels, and that labels are mature and consistent with later purchases."""
    with_age_df = category_df.withColumn(
        "age", datediff(category_df.agg(F.max("snapshot_dt")).scalar(), "snapshot_dt")
    )
    is_labelled = "label IS NOT NULL"
    is_latest = "age = 0"
    checks = _grain_checks() | {
        "label_binary": check_all("label IN (0, 1)", is_labelled),
        "label_mature": check_all(f"age >= {settings.maturity_days}", is_labelled),
        "account_active": check_all("account_future_days > 0", is_labelled),
        "label_matches_retention": check_all(
            "(label = 1) = (category_future_days = 0)", is_labelled
        ),
        "latest_unlabelled": check_all(
            "label IS NULL AND train_eligible = 0", is_latest
        ),
        "latest_scorable": check_any("score_eligible = 1", is_latest),
    }
    return combine_reports(
        run_checks("category_labels", with_age_df, checks),
        check_unique_weeks("category_labels", category_df, SERIES_WEEK_KEYS),
        panel_checks("account_labels", account_df, ACCOUNT_WEEK_KEYS),
    )


class Population(NamedTuple):
    """Row counts for one week's panel: total, eligible for scoring, and rejected by the run."""

    panel: int
    eligible: int
    rejected: int

    @classmethod
    def of(cls, panel_df: DataFrame, rejects_df: DataFrame) -> "Population":
        """Compute the counts from one week's panel, with its eligibility flags, and its reject log."""
        counts_df = panel_df.selectExpr(
            "count(*) AS panel", "count_if(score_eligible = 1) AS eligible"
        )
        return cls(
            *combine_single_row_frames(
                counts_df, rejects_df.selectExpr("count(*) AS rejected")
            ).first()
        )


def scoring_run_checks(
    subject: str,
    scores_df: DataFrame,
    accounts_df: DataFrame,
    reasons_df: DataFrame,
    population: Population,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that the scores, account rollup and long-format reasons form one complete run over the population."""
    reason_counts_df = reasons_df.groupBy(*SERIES_KEYS).agg(count("*").alias("reasons"))
    series_checks = {
        "unique_series": Check(
            count("*"), count("*") - count_distinct(struct(*SERIES_KEYS))
        ),
        "probability_range": check_all("p_14 BETWEEN 0 AND 1"),
        "tier_matches": check_all(
            isnotnull("p_14") & (col("risk_tier") == risk_tier(col("p_14"), settings))
        ),
        "three_reasons": check_all(f"reasons >= {NUM_TOP_REASONS}"),
        "one_snapshot": check_aggregate(
            "min(snapshot_dt) = max(snapshot_dt) AND count(snapshot_dt) = count(*)"
        ),
        "eligible_count": check_aggregate(f"count(*) = {population.eligible}"),
        "panel_count": check_aggregate(
            f"count(*) + {population.rejected} = {population.panel}"
        ),
    }
    band_counts_sql = ", ".join(
        f"nullif(count_if(value_band = '{band}'), 0)" for band in VALUE_BANDS
    )
    account_checks = {
        "weighted_risk_range": check_all("weighted_risk BETWEEN 0 AND 1"),
        "risk_score_range": check_all("risk_score BETWEEN 0 AND 100"),
        "band_valid": check_all(col("value_band").isin(list(VALUE_BANDS))),
        "action_present": check_all(is_filled("action")),
        "bands_balanced": check_aggregate(
            f"coalesce(greatest({band_counts_sql}) - least({band_counts_sql}), 0) <= 1"
        ),
    }
    return combine_reports(
        run_checks(
            subject,
            scores_df.join(reason_counts_df, SERIES_KEYS, "left"),
            series_checks,
        ),
        run_checks(subject, accounts_df, account_checks),
    )


def score_checks(
    tables: Mapping[str, DataFrame],
    population: Population,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `scoring_run_checks` and job-specific checks on the scoring job's output tables, keyed by name."""
    scores_df, accounts_df, reasons_df, rejects_df = (
        tables[name] for name in SCORING_TABLES
    )
    rejected_keys_df = rejects_df.selectExpr(*SERIES_KEYS, "true AS rejected")
    series_checks = {
        "action_in_grid": check_all(
            col("category_action").isin(ACTIONS) & col("customer_action").isin(ACTIONS)
        ),
        "exposure_not_negative": check_all("revenue_at_risk >= 0"),
        "has_top_reasons": check_all(is_filled(f"reason_{NUM_TOP_REASONS}")),
        "not_rejected": check_all("rejected IS NULL"),
    }
    return combine_reports(
        scoring_run_checks(
            "weekly_scoring", scores_df, accounts_df, reasons_df, population, settings
        ),
        run_checks(
            "score_view",
            scores_df.join(rejected_keys_df, SERIES_KEYS, "left"),
            series_checks,
        ),
        check_unique("customer_rollup", accounts_df, ACCOUNT_KEYS),
    )


def reconcile_score_log(score_log_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """For each scored week, count invalid and superseded log rows and mismatches between scored and eligible series."""
    logged_df = score_log_df.select(*SERIES_WEEK_KEYS, is_valid_score().alias("valid"))
    series_df = (
        logged_df.unionByName(
            panel_df.select(*SERIES_WEEK_KEYS, "score_eligible"),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_WEEK_KEYS)
        .agg(
            *map(
                expr,
                (
                    "count(valid) AS logged",
                    "count_if(valid) AS valid",
                    "max(score_eligible) AS gate",
                ),
            )
        )
    )
    agg_exprs = (
        "sum(logged) AS logged_rows",
        "sum(logged - valid) AS invalid_rows",
        "sum(greatest(valid - 1, 0)) AS replaced_rows",
        "count_if(valid > 0) AS scored",
        "count(gate) AS panel_rows",
        "count_if(gate = 1) AS eligible",
        "count_if(gate = 0) AS rejected",
        "count_if(gate = 1 AND valid = 0) AS eligible_not_scored",
        "count_if(valid > 0 AND gate IS DISTINCT FROM 1) AS scored_not_eligible",
    )
    return (
        series_df.groupBy("snapshot_dt")
        .agg(*map(expr, agg_exprs))
        .filter("scored > 0")
        .selectExpr(
            "*",
            "invalid_rows + eligible_not_scored + scored_not_eligible = 0 AS passed",
        )
    )


def find_scores_without_reasons(
    scores_df: DataFrame, reasons_df: DataFrame
) -> DataFrame:
    """Return the scores whose series has no reasons. Reports join reasons on the series keys only."""
    return scores_df.join(
        reasons_df.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_anti"
    )


def monitoring_checks(
    psi_df: DataFrame, summary_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each monitored week has a summary and a valid PSI for exactly the monitored features."""
    psi_checks = {
        "feature_monitored": check_all(
            col("feature_name").isin(drift.MONITORED_FEATURES)
        ),
        "psi_finite_not_negative": check_all("psi >= 0 AND psi < double('inf')"),
        "status_matches_psi": check_all(
            f"status = {drift.psi_status_sql('psi', settings)}"
        ),
    }
    weekly_df = (
        psi_df.groupBy("snapshot_dt")
        .agg(
            count("*").alias("values"), count_distinct("feature_name").alias("features")
        )
        .join(
            summary_df.select("snapshot_dt", "retrain_recommended"),
            "snapshot_dt",
            "left",
        )
    )
    weekly_checks = {
        "every_feature_once": check_all(
            f"`values` = features AND features = {len(drift.MONITORED_FEATURES)}"
        ),
        "has_decision": check_all("retrain_recommended IS NOT NULL"),
    }
    return combine_reports(
        run_checks("drift_metrics", psi_df, psi_checks),
        run_checks("monitored_mondays", weekly_df, weekly_checks),
    )


def call_list_checks(entries_df: DataFrame, rejects_df: DataFrame) -> DataFrame:
    """Run the seven call list checks, tagged by `layer`: 1 for rejects, 2 for individual entries, 3 for the whole list."""
    rules = entry_rules()
    entry_checks = {
        "score_in_range": check_all(rules["RISK_OUT_OF_RANGE"]),
        "action_in_grid": check_all(rules["INVALID_ACTION"]),
        "exposure_not_negative": check_all(rules["NEGATIVE_REV_AT_RISK"]),
        "has_profile": check_all(rules["MISSING_PROFILE"]),
        "has_signals": check_all(is_filled("bold_signals")),
    }
    layer_reports = (
        run_checks(
            "reject_log",
            rejects_df,
            {"has_reason": check_all(is_filled("score_ineligible_reason"))},
        ),
        run_checks("call_list", entries_df, entry_checks),
        check_unique("call_list", entries_df, SERIES_KEYS),
    )
    return combine_reports(
        *(
            report_df.selectExpr(f"{layer} AS layer", "*")
            for layer, report_df in enumerate(layer_reports, 1)
        )
    )


def publication_checks(views: Mapping[str, DataFrame]) -> DataFrame:
    """Check that the published views match their metadata and that every score is valid for display."""
    scores_df = views["latest_category_scores"]
    metrics_df = combine_single_row_frames(
        views["dashboard_metadata"],
        scores_df.selectExpr(
            "count(*) AS scores_shown", "max(snapshot_dt) AS scores_dt"
        ),
        views["latest_customer_rollup"].selectExpr(
            "count(*) AS accounts_shown", "max(snapshot_dt) AS accounts_dt"
        ),
        views["reject_log"].selectExpr("count(*) AS rejects_shown"),
        views["score_feed"].selectExpr(
            "count(*) AS feed_rows", "max(snapshot_dt) AS feed_dt"
        ),
    )
    metadata_checks = {
        "same_monday": check_all(
            "snapshot_dt = scores_dt AND snapshot_dt = accounts_dt AND snapshot_dt = feed_dt"
        ),
        "score_count": check_all(
            "score_rows = scores_shown AND score_rows = feed_rows"
        ),
        "rollup_count": check_all("rollup_rows = accounts_shown"),
        "reject_count": check_all("reject_rows = rejects_shown"),
    }
    explained_keys_df = (
        views["reason_long"].selectExpr(*SERIES_KEYS, "true AS explained").distinct()
    )
    series_checks = {
        "probability_in_range": check_all("p_14 BETWEEN 0 AND 1"),
        "tier_known": check_all(col("risk_tier").isin(list(RISK_TIERS))),
        "has_reasons": check_all("explained"),
    }
    return combine_reports(
        run_checks("dashboard_metadata", metrics_df, metadata_checks),
        run_checks(
            "latest_category_scores",
            scores_df.join(explained_keys_df, SERIES_KEYS, "left"),
            series_checks,
        ),
        check_unique("latest_category_scores", scores_df, SERIES_KEYS),
    )


def _grain_checks() -> dict:
    return {
        "nonempty": check_any(),
        "zipcode_present": check_all(is_filled("zipcode")),
        "mondays_only": check_all(is_monday("snapshot_dt")),
    }
