"""Stage 3: build the weekly feature panels and the location profiles."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ebbwatch.grains import ACCOUNT_WEEK_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import profiles
from ebbwatch.operators.features import (
    ACCOUNT_FEATURES,
    ACCOUNT_PANEL_COLUMNS,
    CATEGORY_FEATURES,
    CATEGORY_PANEL_COLUMNS,
)
from ebbwatch.operators.panels import Panels
from ebbwatch.plans.run import Run, count_table_rows
from ebbwatch.quality.checks import validate_feature_panels
from ebbwatch.quality.report import (
    combine_reports,
    require_checks_pass,
    check_unique_weeks,
)
from ebbwatch.session import run_concurrently, releasing_shuffles
from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import PANEL_BUILDS

STAGE = "feature_engineering"

# The extra columns are stored for the dormant category audit.
STORED_CATEGORY_COLUMNS = [*CATEGORY_PANEL_COLUMNS, "spend_3m_g", "last_purchase_dt"]


class PanelBuild(NamedTuple):
    """The stored panels built through `panel_end` and their source certified lines, keyed by table name."""

    panel_end: date
    tables: dict[str, DataFrame]


def run_features(run: Run) -> dict[str, DataFrame]:
    """Build the panels through the run's snapshot date from the stored certified lines and location attributes.

    Writes both panels, the peak months and the top categories, and returns them keyed by table name.
    """
    lines = run.store.read("certified_lines")
    attrs = run.store.read("location_attrs")

    def store_panels() -> dict[str, DataFrame]:
        with releasing_shuffles(run.spark):
            panels = Panels.of(lines, attrs, run.monday, run.settings).materialized()
        category_panel, account_panel = panels.both()
        return run.store.replace_all(
            {
                "category_panel": category_panel.selectExpr(*STORED_CATEGORY_COLUMNS),
                "account_panel": account_panel.selectExpr(*ACCOUNT_PANEL_COLUMNS),
            }
        )

    tables, profile_tables = run_concurrently(
        run.spark, store_panels, lambda: store_profiles(run, lines)
    )
    tables |= profile_tables
    category_panel = tables["category_panel"]
    account_panel = tables["account_panel"]
    validate_feature_panels(category_panel, account_panel)
    uniqueness_report = combine_reports(
        check_unique_weeks("category_panel", category_panel, SERIES_WEEK_KEYS),
        check_unique_weeks("account_panel", account_panel, ACCOUNT_WEEK_KEYS),
    )
    panel_counts, profile_counts = run_concurrently(
        run.spark,
        lambda: require_checks_pass(uniqueness_report),
        lambda: count_table_rows(profile_tables),
    )
    pin_panel_build(run)
    feature_counts = {
        "category": len(CATEGORY_FEATURES),
        "account": len(ACCOUNT_FEATURES),
    }
    run.log_finished(
        STAGE,
        panel_counts | profile_counts,
        panel_end_dt=run.monday,
        features=feature_counts,
    )
    return tables


def store_profiles(run: Run, lines: DataFrame) -> dict[str, DataFrame]:
    """Store each location's peak months and top categories."""
    return run.store.replace_all(
        {
            "peak_months": profiles.find_peak_months(lines, run.monday),
            "top_categories": profiles.find_top_categories(lines),
        }
    )


def pin_panel_build(run: Run) -> None:
    """Pin the current panel and certified line versions for this week, keeping the previous build's pins for reruns."""
    table_names = ("certified_lines", "category_panel", "account_panel")
    pins = [
        *_get_previous_build_pins(run),
        *((run.monday, name, run.store.table(name).version()) for name in table_names),
    ]
    schema = "panel_end date, table_name string, table_version int"
    run.store.table(PANEL_BUILDS).replace(literal_frame(run.spark, pins, schema))


def get_previous_build(run: Run) -> PanelBuild | None:
    """Return the latest build before the run's week, read at its pinned table versions even if since overwritten."""
    pins = _get_previous_build_pins(run)
    tables = {
        pin.table_name: run.store.table(pin.table_name).read(pin.table_version)
        for pin in pins
    }
    return PanelBuild(pins[0].panel_end, tables) if pins else None


def _get_previous_build_pins(run: Run) -> list[Row]:
    builds = run.store.read_optional(PANEL_BUILDS)
    pins = (
        []
        if builds is None
        else [pin for pin in builds.collect() if pin.panel_end < run.monday]
    )
    return [pin for pin in pins if pin.panel_end == max(pins).panel_end]
