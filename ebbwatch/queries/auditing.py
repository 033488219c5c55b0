"""Data quality and audit queries for source data and pipeline outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.grains import SERIES_WEEK_KEYS
from ebbwatch.operators import certify, funnel, history, run_state
from ebbwatch.operators.features import ACCOUNT_PANEL_COLUMNS, CATEGORY_PANEL_COLUMNS
from ebbwatch.plans.run import REGISTRY, RUN_LOG
from ebbwatch.quality import checks, report
from ebbwatch.queries.eligibility import ACCOUNT_LABEL_COLUMNS, CATEGORY_LABEL_COLUMNS
from ebbwatch.queries.extract import AS_OF, Extract, LoggedScores
from ebbwatch.queries.scoring import ranked_reasons
from ebbwatch.queries.upstream import score_this_week
from ebbwatch.session import run_concurrently
from ebbwatch.sources.readers import read_source
from ebbwatch.sources.scratch import materialize, materialize_all


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series-week keys that appear more than once in the score log."""
    return report.find_duplicate_keys(
        read_source(spark, folder, "score_log"), SERIES_WEEK_KEYS, "rowseq"
    )


def certified_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly load checks, and the same line checks on the conformed lines before certification."""
    extract = Extract(spark, folder)
    attrs_df = materialize(extract.attrs)
    funnel_df = funnel.load_funnel(
        certify.with_postal_validation(extract.matched), attrs_df
    )
    return report.combine_reports(
        checks.line_checks("conformed_lines", certify.conform_lines(extract.matched)),
        checks.load_checks(
            certify.certified_lines(extract.sales, attrs_df), attrs_df, funnel_df
        ),
        checks.registry_checks(extract.table(REGISTRY)),
    )


def panel_label_checks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Check that the labelled panels have a weekly grain and that labels are binary, mature and consistent."""
    panels = Extract(spark, folder, as_of).panels.materialized()
    category_df = panels.labelled_categories()
    account_df = panels.labelled_accounts()
    checks.validate_feature_panels(
        category_df.selectExpr(*CATEGORY_PANEL_COLUMNS),
        account_df.selectExpr(*ACCOUNT_PANEL_COLUMNS),
    )
    label_dfs = category_df.selectExpr(*CATEGORY_LABEL_COLUMNS), account_df.selectExpr(
        *ACCOUNT_LABEL_COLUMNS
    )
    return checks.label_checks(*materialize_all(*label_dfs))


def scoring_checks(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Reconcile each logged week with the panel, counting unscored eligible series and scored ineligible series."""
    extract = Extract(spark, folder, as_of)
    score_log_df = extract.table("score_log")
    first_monday = min(
        history.list_scored_mondays(score_log_df), default=extract.monday
    )
    return checks.reconcile_score_log(
        score_log_df, extract.panels.since(first_monday).categories()
    )


def weekly_scoring_checks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the same checks on this week's scoring run and the latest logged scores, then write and return the report."""
    extract = Extract(spark, folder, as_of)
    run = extract.scratch_run()

    def load_logged_scores() -> tuple[DataFrame, DataFrame]:
        logged_scores = LoggedScores(extract)
        return logged_scores.feed, logged_scores.accounts

    tables, logged_dfs = run_concurrently(
        spark,
        lambda: score_this_week(run, extract, extract.this_week),
        load_logged_scores,
    )
    shared_args = tables["reason_long"], checks.Population.of(
        run.store.read("latest_panel"), tables["reject_log"]
    )
    report_df = report.combine_reports(
        checks.scoring_run_checks(
            "weekly_scoring",
            tables["score_view"],
            tables["customer_rollup"],
            *shared_args
        ),
        checks.scoring_run_checks("score_export", *logged_dfs, *shared_args),
    )
    return run.store.table("scoring_run_checks").replace(report_df)


def scores_without_reasons(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest logged scores that have no reasons to display in reports."""
    _, scores_df = history.get_latest_scores(read_source(spark, folder, "score_log"))
    return checks.find_scores_without_reasons(
        scores_df.drop("rowseq"), ranked_reasons(spark, folder, as_of)
    )


def stage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status, date and row counts for each stage in the run log."""
    return run_state.get_stage_status(read_source(spark, folder, RUN_LOG))
