"""Build the weekly panels by composing the single-step operators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from ebbwatch.functions.dates import get_week_start_date
from ebbwatch.grains import ACCOUNT_KEYS, LOCATION_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import batched, features, labels, purchases, trailing
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.session import run_concurrently
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.scratch import materialize, materialize_buckets, materialize_by


@dataclass(frozen=True)
class Panels:
    """Lazily evaluated panels built from one dataset of weekly purchases.

    Each panel exposes every derivable column. Select the ones you need, and Spark prunes the
    aggregates and windows for the rest.
    """

    weekly: DataFrame
    attrs: DataFrame
    panel_end: date
    settings: Settings = DEFAULTS
    first_monday: date | None = None
    last_monday: date | None = None
    settled_cycles: DataFrame | None = None
    stored_histories: DataFrame | None = None
    # Histories aggregated from all `weekly` purchases, including those out of scope.
    summed: DataFrame | None = None

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        attrs: DataFrame,
        panel_end: date,
        settings: Settings = DEFAULTS,
    ) -> "Panels":
        """Create panels through the Monday `panel_end` from the sales whose location is in `attrs`."""
        return cls(
            purchases.aggregate_weekly_purchases(sales, settings),
            attrs,
            panel_end,
            settings,
        )

    def materialized(self) -> "Panels":
        """Return a copy backed by materialized weekly purchases, aggregated into one history per series.

        Labels and fallback cycles read the purchases a second time, which would otherwise rescan the invoices.
        The data is partitioned by location, so downstream reads need no shuffle.
        """

        def materialize_purchases() -> Panels:
            if self.settings.wide_money:
                return replace(self, weekly=materialize_by(self.weekly, LOCATION_KEYS))
            histories = materialize_buckets(
                batched.build_histories(self.weekly), LOCATION_KEYS
            )
            return replace(
                self, weekly=batched.explode_histories(histories), summed=histories
            )

        materialized_panels, attrs = run_concurrently(
            self.weekly.sparkSession,
            materialize_purchases,
            lambda: materialize(self.attrs),
        )
        return replace(materialized_panels, attrs=attrs)

    def since(self, start_date: date) -> "Panels":
        """Return a copy limited to snapshots on or after `start_date`."""
        return self.between(start_date, self.panel_end)

    def matured_since(self, start_date: date) -> "Panels":
        """Return a copy limited to snapshots from `start_date` through the last one with a mature label."""
        return self.between(
            start_date, self.panel_end - timedelta(days=self.settings.maturity_days)
        )

    def between(self, start_date: date, end_date: date) -> "Panels":
        """Return a copy limited to snapshots from `start_date` through `end_date`, inclusive."""
        return replace(
            self,
            first_monday=get_week_start_date(start_date + timedelta(days=6)),
            last_monday=min(end_date, self.panel_end),
        )

    def on(self, snapshot_date: date) -> "Panels":
        """Return a copy limited to a single Monday snapshot, which is much cheaper to compute."""
        return self.between(snapshot_date, snapshot_date)

    def through(self, end_date: date) -> "Panels":
        """Return a copy limited to snapshots on or before `end_date`."""
        return replace(self, last_monday=min(end_date, self.panel_end))

    def with_cycles_settled(self) -> "Panels":
        """Return a copy with precomputed fallback cycles, shared by every subset derived from it."""
        return replace(self, settled_cycles=self.cycles)

    def with_histories_stored(self) -> "Panels":
        """Return a copy with materialized purchase histories, so derived subsets reuse the sort and aggregation."""
        return replace(
            self, stored_histories=materialize_by(self._histories, LOCATION_KEYS)
        )

    def only(self, accounts: DataFrame) -> "Panels":
        """Return a copy filtered to `accounts`. Fallback cycles are still computed from all series."""
        weekly = self.weekly.join(accounts, ACCOUNT_KEYS, "left_semi")
        histories = (
            None
            if self.summed is None
            else self.summed.join(accounts, ACCOUNT_KEYS, "left_semi")
        )
        return replace(
            self.with_cycles_settled(),
            weekly=weekly,
            stored_histories=None,
            summed=histories,
        )

    def accounts(self) -> DataFrame:
        """Return features and eligibility columns for each account and snapshot date."""
        return self._gated_accounts(self._totals)

    def categories(self, fallback_cycles: bool = False) -> DataFrame:
        """Return features and eligibility columns for each series and snapshot date.

        Without `fallback_cycles`, a series has no cycle or overdue ratio before its second purchase.
        """
        return self._gated_categories(self._totals, fallback_cycles)

    def both(self) -> tuple[DataFrame, DataFrame]:
        """Return series features (with fallback cycles) and account features from the same materialized histories."""
        materialized_panels, cycles = run_concurrently(
            self.weekly.sparkSession, self.with_histories_stored, lambda: self.cycles
        )
        totals = materialized_panels._every_monday()
        return features.build_category_features(
            totals, cycles, self.settings
        ), features.build_account_features(totals)

    def labelled_accounts(self) -> DataFrame:
        """Return the account panel with outcomes and labels."""
        totals = self._every_monday(
            **labels.future_days_sql(["account"], self.settings)
        )
        return labels.label_accounts(self._gated_accounts(totals), None, self.settings)

    def labelled_categories(self, fallback_cycles: bool = False) -> DataFrame:
        """Return the category panel with outcomes and labels."""
        totals = self._every_monday(
            **labels.future_days_sql(["category", "account"], self.settings)
        )
        return labels.label_categories(
            self._gated_categories(totals, fallback_cycles), None, self.settings
        )

    def labelled_features(
        self, feature_names: Sequence[str], fallback_cycles: bool = False
    ) -> DataFrame:
        """Return only the keys, given features and label of `labelled_categories`; much cheaper for many snapshots."""
        columns = list(dict.fromkeys([*SERIES_WEEK_KEYS, *feature_names, "label"]))
        if self.summed is None:
            return self.labelled_categories(fallback_cycles).selectExpr(*columns)
        required_cols = features.resolve_column_dependencies(
            [*feature_names, *labels.SERIES_INPUTS]
        )
        totals = batched.build_series_snapshots(
            self._spans(self._histories),
            required_cols,
            labels.get_outcome_age_bounds(self.settings),
        )
        panel = self._gated_categories(totals, fallback_cycles)
        return labels.label_categories(panel, None, self.settings).selectExpr(*columns)

    def last_purchase(self) -> date | None:
        """Return the latest in-scope purchase date, even if it is after `panel_end`."""
        return (
            purchases.purchase_days(self._in_scope(self.weekly))
            .selectExpr("max(purchase_dt)")
            .first()[0]
        )

    @cached_property
    def cycles(self) -> DataFrame:
        """Median purchase gap per category, used as the fallback cycle until a series has two purchases."""
        if self.settled_cycles is not None:
            return self.settled_cycles
        return broadcast_if_small(self._median_gaps())

    def _median_gaps(self) -> DataFrame:
        if self.summed is None:
            return purchases.compute_category_cycles(self._gaps())
        series = self._in_scope(self.summed).filter("category IS NOT NULL")
        return purchases.compute_category_cycles(
            series.selectExpr("category", "explode(gap_days) AS gap_days")
        )

    def _gaps(self) -> DataFrame:
        return purchases.with_gaps(
            purchases.purchase_days(
                self._in_scope(self.weekly).filter("category IS NOT NULL")
            )
        )

    def _as_known(self, snapshot_ranges: DataFrame) -> DataFrame:
        """Split snapshot ranges where scope or attributes change. A no-op here, as both are constant over time."""
        return snapshot_ranges

    def _gated_accounts(self, totals: DataFrame) -> DataFrame:
        panel = features.build_account_features(totals)
        return labels.with_eligibility(
            panel, self.panel_end, labels.ACCOUNT_INPUTS, self.settings
        )

    def _gated_categories(self, totals: DataFrame, fallback_cycles: bool) -> DataFrame:
        panel = features.build_category_features(
            totals, self.cycles if fallback_cycles else None, self.settings
        )
        return labels.with_eligibility(
            panel, self.panel_end, labels.SERIES_INPUTS, self.settings
        )

    @cached_property
    def _totals(self) -> DataFrame:
        if (
            self.summed is None
            and self.first_monday
            and self.first_monday == self.last_monday
        ):
            totals = trailing.build_single_snapshot(
                self._of_accounts(self.weekly), self.first_monday
            )
            return self._spans(totals).drop("from_dt", "to_dt")
        return self._every_monday()

    def _every_monday(self, **extra_exprs: str) -> DataFrame:
        return trailing.build_weekly_snapshots(
            self._spans(self._histories), **extra_exprs
        )

    def _spans(self, df: DataFrame) -> DataFrame:
        return self._as_known(
            trailing.with_snapshot_range(
                df, self.first_monday, self.last_monday or self.panel_end
            )
        )

    @cached_property
    def _histories(self) -> DataFrame:
        if self.stored_histories is not None:
            return purchases.repartition_by_location(self.stored_histories)
        if self.summed is not None:
            histories = self.summed.drop("gap_days")
            return self._of_accounts(histories).selectExpr(
                *histories.columns, *trailing.CURRENT_ATTRIBUTES
            )
        return trailing.histories(
            purchases.build_purchase_ledger(self._of_accounts(self.weekly))
        )

    def _of_accounts(self, df: DataFrame) -> DataFrame:
        # Purchases without a business unit belong to no account. They only count towards fallback cycles.
        return self._in_scope(df).filter("business_unit IS NOT NULL")

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return purchases.repartition_by_location(df).join(self.attrs, LOCATION_KEYS)
