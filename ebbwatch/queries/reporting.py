"""Reporting queries over the latest week in the score log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.grains import ACCOUNT_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import calls, certify, profiles, reports, rollup
from ebbwatch.operators.panels import Panels
from ebbwatch.plans.outputs import write_score_feed
from ebbwatch.queries.extract import AS_OF, Extract, LoggedScores
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialize

# Default filter for the worklist.
AT_RISK = reports.ReportFilter(
    customer_group=("OEM", "Stocking Dealer"), risk_tier=("High", "Medium")
)


def account_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored account's spend-weighted risk, revenue at risk and value tercile."""
    return _latest(spark, folder).accounts.selectExpr(*rollup.ACCOUNT_RISK_COLUMNS)


def score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the denormalised feed: each score with tier, actions, spend, exposure and account context."""
    latest_scores = _latest(spark, folder)
    return write_score_feed(
        latest_scores.extract.scratch_run().store, latest_scores.feed
    )


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs: coverage, spend, revenue at risk and urgent cases."""
    return reports.compute_headline_kpis(_latest(spark, folder).feed)


def risk_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of scores by risk tier and by action."""
    return reports.count_by_tier_and_action(_latest(spark, folder).feed)


def priority_accounts(spark: SparkSession, folder: str, count: int = 25) -> DataFrame:
    """Return the top accounts, ranked by risk score and then by revenue at risk."""
    return reports.select_priority_accounts(_latest(spark, folder).accounts, count)


def workbench(
    spark: SparkSession, folder: str, selection: reports.ReportFilter = AT_RISK
) -> DataFrame:
    """Return a numbered worklist of scores, filtered by customer group, business unit, tier, action and category."""
    return reports.build_worklist(_latest(spark, folder).feed, selection)


def workbench_totals(
    spark: SparkSession, folder: str, selection: reports.ReportFilter = AT_RISK
) -> DataFrame:
    """Return the worklist's row, customer and high-risk counts, total spend and revenue at risk."""
    return reports.compute_worklist_totals(_latest(spark, folder).feed, selection)


def account_profiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF, account: Sequence[str] = ()
) -> DataFrame:
    """Return risk, attributes, peak months and top categories for every scored account, or only for `account`."""
    latest_scores = LoggedScores(Extract(spark, folder, as_of))
    extract = latest_scores.extract
    attrs_df = latest_scores.attrs
    spend_df = certify.filter_in_scope(extract.daily_spend, attrs_df)
    accounts_df, daily_spend_df = run_concurrently(
        spark, lambda: latest_scores.accounts, lambda: materialize(spend_df)
    )
    peak_months_df = profiles.find_peak_months(daily_spend_df, extract.monday)
    top_categories_df = profiles.find_top_categories(daily_spend_df)
    return profiles.build_account_profiles(
        reports.filter_by_key_prefix(accounts_df, ACCOUNT_KEYS, account),
        attrs_df,
        peak_months_df,
        top_categories_df,
    )


def account_portfolios(
    spark: SparkSession, folder: str, as_of: date = AS_OF, account: Sequence[str] = ()
) -> DataFrame:
    """Return the scored categories of every account, or only of `account`, ranked by risk and by exposure."""
    latest_scores = LoggedScores(Extract(spark, folder, as_of))
    extract = latest_scores.extract
    panels = Panels.of(extract.sales, latest_scores.attrs, extract.monday)
    feed_df, panels = run_concurrently(
        spark, lambda: latest_scores.feed, panels.materialized
    )
    panel_df = panels.on(latest_scores.monday or extract.monday).categories(
        fallback_cycles=True
    )
    cadence_df = panel_df.select(*SERIES_WEEK_KEYS, "recency_days", "median_cycle_days")
    return reports.build_portfolios(
        reports.filter_by_key_prefix(feed_df, ACCOUNT_KEYS, account).join(
            cadence_df, SERIES_WEEK_KEYS, "left"
        )
    )


def category_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue at risk by product category, with a grand total."""
    return reports.compute_category_exposure(_latest(spark, folder).feed)


def category_drilldown(
    spark: SparkSession, folder: str, category: str | None = None, count: int = 100
) -> DataFrame:
    """Return the highest-risk series in each product category, or only in `category`."""
    return reports.build_category_drilldown(
        _latest(spark, folder).feed, category, count
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for report filters and pickers."""
    return reports.build_filter_options(_latest(spark, folder).feed)


def customer_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each scored location has exactly one customer ID, with its sales rep for the owner review."""
    latest_scores = _latest(spark, folder)
    return calls.customer_id_audit(
        rollup.with_location(latest_scores.scores, latest_scores.attrs)
    )


def run_summary(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return a one-row summary of the label balance and the scores' tiers, range and value bands."""
    latest_scores = LoggedScores(Extract(spark, folder, as_of))
    panels = Panels.of(
        latest_scores.extract.sales, latest_scores.attrs, latest_scores.extract.monday
    )
    feed_df, panels = run_concurrently(
        spark, lambda: latest_scores.feed, panels.materialized
    )
    label_balance_df = reports.compute_label_balance(panels.labelled_categories())
    distribution_df = reports.summarize_score_distribution(
        feed_df, latest_scores.accounts
    )
    return reports.combine_single_row_frames(distribution_df, label_balance_df).select(
        "snapshot_dt", *label_balance_df.columns, *distribution_df.columns[1:]
    )


def _latest(spark: SparkSession, folder: str) -> LoggedScores:
    return LoggedScores(Extract(spark, folder))
