"""Stage 4: add eligibility and labels to the panels.

The labelled tables do not duplicate the features, which avoids shuffling and writing the widest table
a second time. `read_labelled` joins features and labels on read, typically for a single snapshot date.
"""

from pyspark.sql import DataFrame, Observation

from ebbwatch.grains import ACCOUNT_WEEK_KEYS, SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import labels
from ebbwatch.operators.purchases import expand_to_both_grains, join_by_location
from ebbwatch.operators.reports import label_count_aggs
from ebbwatch.plans.run import Run
from ebbwatch.quality.report import (
    combine_reports,
    require_checks_pass,
    check_unique_weeks,
)
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import Store

STAGE = "labels_eligibility"
POINT_IN_TIME_PANEL = "point_in_time_panel"

# Maps each feature panel to its labelled table and their join keys.
_LABELLED_TABLES = {
    "category_panel": ("labelled_categories", SERIES_WEEK_KEYS),
    "account_panel": ("labelled_accounts", ACCOUNT_WEEK_KEYS),
    POINT_IN_TIME_PANEL: ("labelled_point_in_time", SERIES_WEEK_KEYS),
}


def run_labels(run: Run) -> dict[str, DataFrame]:
    """Label the stored panels using the stored certified lines."""
    return label_panels(
        run,
        run.store.read("category_panel"),
        run.store.read("account_panel"),
        _read_purchase_days(run),
    )


def label_panels(
    run: Run, category_df: DataFrame, account_df: DataFrame, purchase_days: DataFrame
) -> dict[str, DataFrame]:
    """Write both labelled panels and the eligibility funnel, and return them keyed by table name.

    `purchase_days` must cover both the series and account grains.
    """
    panel_end, settings = run.monday, run.settings
    calendars = materialize(
        labels.build_purchase_calendars(purchase_days, panel_end, settings)
    )

    def add_eligibility(
        panel: DataFrame, keys: list[str], inputs: labels.EligibilityInputs
    ) -> DataFrame:
        return labels.with_eligibility(
            panel.selectExpr(*keys, *inputs), panel_end, inputs, settings
        )

    category_df = labels.label_categories(
        add_eligibility(category_df, SERIES_WEEK_KEYS, labels.SERIES_INPUTS),
        calendars,
        settings,
    )
    account_df = labels.label_accounts(
        add_eligibility(account_df, ACCOUNT_WEEK_KEYS, labels.ACCOUNT_INPUTS),
        calendars,
        settings,
    )
    label_counts = Observation()
    category_df = category_df.observe(label_counts, *label_count_aggs())
    tables = run.store.replace_all(
        {"labelled_categories": category_df, "labelled_accounts": account_df}
    )

    category_df = tables["labelled_categories"]
    uniqueness_reports = [
        check_unique_weeks(name, tables[name], keys)
        for name, keys in _LABELLED_TABLES.values()
        if name in tables
    ]
    funnel, _ = run_concurrently(
        run.spark,
        lambda: run.store.table("gate_funnel").replace(
            labels.build_eligibility_funnel(category_df, panel_end, settings)
        ),
        lambda: require_checks_pass(combine_reports(*uniqueness_reports)),
    )
    run.log_finished(STAGE, label_counts.get, panel_end_dt=panel_end)
    return tables | {"gate_funnel": funnel}


def label_point_in_time(run: Run) -> DataFrame:
    """Label the stored point-in-time panel using the stored certified lines, and write it to a separate table."""
    (table_name, keys), inputs = (
        _LABELLED_TABLES[POINT_IN_TIME_PANEL],
        labels.SERIES_INPUTS,
    )
    panel = run.store.read(POINT_IN_TIME_PANEL).selectExpr(*keys, *inputs)
    eligibility_df = labels.with_eligibility(panel, run.monday, inputs, run.settings)
    calendars = materialize(
        labels.build_purchase_calendars(
            _read_purchase_days(run), run.monday, run.settings
        )
    )
    return run.store.table(table_name).replace(
        labels.label_categories(eligibility_df, calendars, run.settings)
    )


def read_labelled(store: Store, panel_name: str = "category_panel") -> DataFrame:
    """Join a stored feature panel to its eligibility flags and labels. Snapshot date filters push down to both scans."""
    table_name, join_keys = _LABELLED_TABLES[panel_name]
    labels_df = store.read(table_name).drop(
        *labels.SERIES_INPUTS, *labels.ACCOUNT_INPUTS
    )
    return join_by_location(store.read(panel_name), labels_df, join_keys)


def _read_purchase_days(run: Run) -> DataFrame:
    return expand_to_both_grains(
        run.store.read("certified_lines").select(*SERIES_KEYS, "purchase_dt").distinct()
    )
