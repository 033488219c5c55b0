"""Reports on the latest publication, for display in a notebook or BI tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ebbwatch.grains import ACCOUNT_KEYS
from ebbwatch.operators import drift, history, profiles, reasons, reports, rollup
from ebbwatch.operators.metrics import METRICS_SCHEMA
from ebbwatch.plans.publish import open_publication
from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import Store

NO_FILTER = reports.ReportFilter()


class Dashboard:
    """Reports pinned to a single publication, unaffected by runs published after it is opened.

    An `account_key` is (customer, business unit, postal code), or a prefix of that key.
    """

    def __init__(self, store: Store):
        self._tables = open_publication(store)
        self._scores = rollup.with_location(
            self._tables["score_features"], self._tables["customer_attrs"]
        )
        self._accounts = self._tables["latest_customer_rollup"]
        empty_performance_df = literal_frame(
            store.spark, [], f"snapshot_dt date, {METRICS_SCHEMA}, evaluated_on date"
        )
        self._performance = self._tables.get(
            "performance_history", empty_performance_df
        )

    def headline_figures(self) -> DataFrame:
        """Return the headline KPIs: coverage, spend, revenue at risk and urgent cases."""
        return reports.compute_headline_kpis(self._scores)

    def risk_action_mix(self) -> DataFrame:
        """Count series by risk tier and by action."""
        return reports.count_by_tier_and_action(self._scores).orderBy(
            "dimension", "sort_order"
        )

    def priority_accounts(self, limit: int = 25) -> DataFrame:
        """Return the highest-priority accounts to call."""
        return reports.select_priority_accounts(self._accounts, limit)

    def filter_options(self) -> DataFrame:
        """Return the available values for filters and dropdowns."""
        return reports.build_filter_options(self._scores).orderBy(
            "filter_name", "for_customer", "sort_order"
        )

    def working_list(
        self, report_filter: reports.ReportFilter = NO_FILTER
    ) -> DataFrame:
        """Return the series matching the filter, ordered by risk."""
        return reports.build_worklist(self._scores, report_filter).orderBy("list_rank")

    def working_list_totals(
        self, report_filter: reports.ReportFilter = NO_FILTER
    ) -> DataFrame:
        """Return totals for the series matching the filter."""
        return reports.compute_worklist_totals(self._scores, report_filter)

    def account_profiles(self, account_key: Sequence[str] = ()) -> DataFrame:
        """Return risk, attributes, peak months and top categories for the matching accounts."""
        profile_tables = (
            self._tables[name]
            for name in ("customer_attrs", "peak_months", "top_categories")
        )
        return profiles.build_account_profiles(
            reports.filter_by_key_prefix(self._accounts, ACCOUNT_KEYS, account_key),
            *profile_tables,
        )

    def account_portfolios(self, account_key: Sequence[str] = ()) -> DataFrame:
        """Return the scored categories of each matching account, ordered by risk."""
        scores = reports.filter_by_key_prefix(self._scores, ACCOUNT_KEYS, account_key)
        return reports.build_portfolios(scores).orderBy(*ACCOUNT_KEYS, "risk_rank")

    def series_reasons(self, series_key: Sequence[str], limit: int = 12) -> DataFrame:
        """Return the top reasons for one series' score."""
        return reasons.get_series_reasons(
            self._tables["reason_long"], series_key, limit
        ).orderBy("reason_rank")

    def category_exposure(self) -> DataFrame:
        """Return revenue at risk per product category, with the grand total first."""
        return reports.compute_category_exposure(self._scores).orderBy("exposure_rank")

    def category_drilldown(
        self, category: str | None = None, limit: int = 100
    ) -> DataFrame:
        """Return the highest-risk series in `category`, or in each category if it is None."""
        return reports.build_category_drilldown(self._scores, category, limit).orderBy(
            "category", "category_rank"
        )

    def risk_movement(self) -> DataFrame:
        """Return each series' risk change since the previous scored snapshot, largest increase first."""
        return history.compute_risk_movement(self._tables["scoring_history"]).orderBy(
            desc("risk_change")
        )

    def movement_summary(self) -> DataFrame:
        """Count series by risk movement class."""
        return history.count_movements(
            history.compute_risk_movement(self._tables["scoring_history"])
        )

    def model_health(self) -> DataFrame:
        """Return features ranked by drift, with the retraining recommendation and latest metrics on matured labels."""
        return drift.build_model_health(
            self._tables["drift_metrics"],
            self._tables["drift_summary"],
            self._performance,
        )

    def performance_history(self) -> DataFrame:
        """Return performance metrics for each evaluated snapshot date. Empty until labels mature."""
        return self._performance.orderBy("snapshot_dt")

    def run_overview(self) -> DataFrame:
        """Return the published run's snapshot date, its score, account and reject counts, and its stage statuses."""
        return self._tables["dashboard_metadata"]

    def reject_reasons(self) -> DataFrame:
        """Count series excluded from scoring by reject reason."""
        return reports.count_reject_reasons(self._tables["reject_log"])

    def stage_status(self) -> DataFrame:
        """Return the latest logged status of each stage."""
        return self._tables["stage_status"].orderBy("entry_id")
