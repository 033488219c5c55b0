"""Tests for shuffle counts and shuffle keys of purchases and panel rows."""

from datetime import date

import pytest

from ebbwatch.grains import ACCOUNT_KEYS, LOCATION_KEYS, SERIES_WEEK_KEYS
from ebbwatch.quality.checks import label_checks
from ebbwatch.sources.scratch import materialize_all
from tests.builders import add_days, make_panels, make_sale, values
from tests.shuffles import physical_plan, shuffle_keys, session_without_broadcasts

MONDAY = date(2024, 2, 5)


@pytest.fixture(scope="module")
def panels(spark):
    sales = [make_sale(add_days(MONDAY, days)) for days in (-40, -20, 0, 30)]
    return make_panels(session_without_broadcasts(spark), sales, add_days(MONDAY, 196))


def test_sales_lines_shuffle_once_and_materialized_purchases_are_not_reshuffled(panels):
    assert shuffle_keys(panels.weekly) == [[*ACCOUNT_KEYS, "week"]]
    materialized_panels = panels.materialized()
    # Only the attributes (one row per location) need a shuffle.
    assert shuffle_keys(materialized_panels.labelled_categories()) == [LOCATION_KEYS]
    assert [shuffle_keys(panel_df) for panel_df in materialized_panels.both()] == [
        [],
        [],
    ]
    assert not [
        table
        for table in materialized_panels.weekly.sparkSession.catalog.listTables()
        if not table.isTemporary
    ]


def test_label_filter_does_not_repeat_calendar_lookup(panels):
    labelled_df = (
        panels.labelled_categories()
        .filter("label IS NOT NULL")
        .select("snapshot_dt", "label")
    )
    assert not [
        line
        for line in physical_plan(labelled_df).splitlines()
        if "Filter" in line and "calendars#" in line
    ]
    assert values(labelled_df) == [(MONDAY, 0)]


def test_label_checks_detect_duplicate_keys_without_shuffling_by_snapshot_date(panels):
    categories_df, accounts_df = materialize_all(
        panels.labelled_categories(), panels.labelled_accounts()
    )
    report_df = label_checks(
        categories_df.union(categories_df.filter(categories_df.snapshot_dt == MONDAY)),
        accounts_df,
    )
    assert not [keys for keys in shuffle_keys(report_df) if "snapshot_dt" in keys]
    unique_key_results = values(
        report_df.filter("check_name = 'unique_key'"), "subject", "checked", "failures"
    )
    assert unique_key_results == [("account_labels", 35, 0), ("category_labels", 36, 1)]
