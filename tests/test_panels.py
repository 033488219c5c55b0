"""Tests for weekly panels and labels against hand-computed examples and a pure-Python reference."""

import random
import statistics
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pytest

from ebbwatch.functions.dates import get_week_start_date
from ebbwatch.grains import ACCOUNT_KEYS, SERIES_KEYS
from ebbwatch.operators import labels, profiles
from ebbwatch.operators.features import (
    ACCOUNT_FEATURES,
    ACCOUNT_PANEL_COLUMNS,
    CATEGORY_FEATURES,
    CATEGORY_PANEL_COLUMNS,
)
from ebbwatch.operators.panels import Panels
from ebbwatch.operators.reports import filter_dormant
from ebbwatch.settings import DEFAULTS
from tests.builders import (
    SALES_SCHEMA,
    add_days,
    make_df,
    make_panels,
    make_sale,
    values,
)
from tests.comparing import assert_same_rows

MONDAY = date(2024, 2, 5)
THREE_PURCHASES = [
    (date(2024, 1, 1), 100),
    (date(2024, 1, 11), 200),
    (date(2024, 1, 31), 300),
]
PANEL_END = date(2025, 6, 2)


@pytest.fixture(scope="module")
def random_sales():
    """Generate bursty sales with long gaps, invoices spanning days and categories, and duplicate lines."""
    rng, sales = random.Random(7), []
    for _ in range(36):
        start = add_days(date(2023, 1, 1), rng.randrange(900))
        account = {"zipcode": rng.choice("1234")}
        for _ in range(rng.randrange(1, 9)):
            day = add_days(start, rng.choice([0, 0, 1, 3, 7, 30, 364, 371, 378]))
            overrides = {
                "category": rng.choice("ABC"),
                "invoiceid": rng.choice([None, "x", "y", f"{start}"]),
            }
            sales += [
                make_sale(day, rng.randrange(1, 10**6) / 100, **account, **overrides)
            ] * rng.choice([1, 1, 2])
    return sales


def reference_measures(lines, snapshot_date):
    """Compute the expected measures for a panel row directly from its sales lines."""

    def get_first_snapshot_date(line):
        return get_week_start_date(add_days(line["purchase_dt"], 6))

    def filter_by_age(min_days, max_days):
        return [
            line
            for line in lines
            if min_days <= (snapshot_date - line["purchase_dt"]).days <= max_days
        ]

    def sum_spend(min_days, max_days):
        return float(sum(line["amount"] for line in filter_by_age(min_days, max_days)))

    purchase_dates = sorted({line["purchase_dt"] for line in filter_by_age(0, 10**6)})
    gaps = [(later - earlier).days for earlier, later in pairwise(purchase_dates)]
    num_weeks = min(
        26,
        (
            snapshot_date
            - get_week_start_date(min(line["purchase_dt"] for line in lines))
        ).days
        // 7
        + 1,
    )
    invoices = {
        (get_first_snapshot_date(line), line["invoiceid"])
        for line in filter_by_age(0, 370)
        if line["invoiceid"]
    }
    return {
        "recency_days": (
            (snapshot_date - purchase_dates[-1]).days if purchase_dates else None
        ),
        "n_gaps_running": len(gaps) if purchase_dates else None,
        "observed_cycle_days": statistics.median(gaps) if gaps else None,
        "spend_365": sum_spend(0, 370),
        "spend_prev3m": sum_spend(91, 181),
        "spend_31_90": sum_spend(30, 89),
        "spend_181_365": sum_spend(180, 364),
        "freq_365": len(invoices),
        "freq_0_30": len(
            {(line["purchase_dt"], line["invoiceid"]) for line in filter_by_age(0, 29)}
        ),
        "freq_181_365": len(
            {
                (line["purchase_dt"], line["invoiceid"])
                for line in filter_by_age(180, 364)
            }
        ),
        "active_months_12": len({(week.year, week.month) for week, _ in invoices}),
        "distinct_mgrl1_365": len({line["category"] for line in filter_by_age(0, 370)}),
        "spend_volatility_6m": (
            statistics.stdev(sum_spend(7 * w, 7 * w + 6) for w in range(num_weeks))
            if num_weeks > 1
            else None
        ),
    }


def filter_lines_by_keys(sales, row, keys):
    return [line for line in sales if all(line[key] == row[key] for key in keys)]


def test_feature_lists_have_expected_sizes():
    assert (len(set(CATEGORY_FEATURES)), len(set(ACCOUNT_FEATURES))) == (44, 29)


def test_single_series_matches_hand_computed_values(spark):
    panel_df = make_panels(
        spark, [make_sale(*purchase) for purchase in THREE_PURCHASES], MONDAY
    ).categories()
    rows = sorted(panel_df.collect(), key=lambda row: row.snapshot_dt)
    assert [row.amount for row in rows] == [100, 0, 200, 0, 0, 300]
    expected = {
        "recency_days": 5,
        "n_gaps_running": 2,
        "median_cycle_days": 15,
        "ratio_recency_to_cycle": 1 / 3,
        "tenure_days_all": 35,
        "spend_3m_g": 600,
        "freq_0_30_g": 2,
        "spend_0_30_g": 500,
        "freq_31_90_g": 1,
        "spend_31_90_g": 100,
        "active_months_12_g": 2,
        "score_eligible": 1,
        "train_ineligible_reason": "LABEL_NOT_MATURE",
    }
    assert {name: rows[-1][name] for name in expected} == expected


def test_wide_money_preserves_precision_after_large_amounts(spark):
    sales = [make_sale(add_days(MONDAY, -100), "99999999999999")] * 20 + [
        make_sale(MONDAY, "0.0001")
    ]
    panels = make_panels(spark, sales, MONDAY, replace(DEFAULTS, wide_money=True))
    for panel in (panels, panels.on(MONDAY)):
        latest_df = panel.categories().filter(f"snapshot_dt = DATE'{MONDAY}'")
        assert values(latest_df, "spend_0_30_g", "spend_prev3m_g") == [
            (0.0001, 20 * 99999999999999.0)
        ]


def test_account_rows_match_reference(spark, random_sales):
    rows = make_panels(spark, random_sales, PANEL_END).accounts().collect()
    assert len(rows) > 400
    for row in rows:
        expected = reference_measures(
            filter_lines_by_keys(random_sales, row, ACCOUNT_KEYS), row.snapshot_dt
        )
        assert {name: row[f"{name}_all"] for name in expected} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("horizon, outcome", [(14, 180), (0, 64)])
def test_series_rows_and_outcomes_match_reference(
    spark, random_sales, horizon, outcome
):
    settings = replace(DEFAULTS, horizon_days=horizon, outcome_days=outcome)
    for row in (
        make_panels(spark, random_sales, PANEL_END, settings)
        .labelled_categories()
        .toArrow()
        .to_pylist()
    ):
        expected = reference_measures(
            filter_lines_by_keys(random_sales, row, SERIES_KEYS), row["snapshot_dt"]
        )
        del expected["distinct_mgrl1_365"]
        assert {
            name: row.get(f"{name}_g", row.get(name)) for name in expected
        } == pytest.approx(expected)
        for column, keys in (
            ("category_future_days", SERIES_KEYS),
            ("account_future_days", ACCOUNT_KEYS),
        ):
            day_offsets = {
                (line["purchase_dt"] - row["snapshot_dt"]).days
                for line in filter_lines_by_keys(random_sales, row, keys)
            }
            assert row[column] == sum(
                horizon < days <= horizon + outcome for days in day_offsets
            )


def test_date_restricted_panels_match_filtered_full_panel(spark, random_sales):
    snapshot_date = date(2024, 9, 30)
    new_account_sales = [
        make_sale(add_days(snapshot_date, days), zipcode=f"new {days}")
        for days in (-8, 0, 3, 7)
    ]
    panels = make_panels(
        spark, random_sales + new_account_sales, PANEL_END
    ).materialized()
    for build_panel, columns in (
        (Panels.categories, CATEGORY_PANEL_COLUMNS),
        (Panels.accounts, ACCOUNT_PANEL_COLUMNS),
    ):
        full_panel = build_panel(panels).select(*columns).toArrow()
        days = full_panel["snapshot_dt"].to_pylist()
        snapshot_panel = (
            build_panel(panels.on(snapshot_date)).select(*columns).toArrow()
        )
        recent_panel = (
            build_panel(panels.since(add_days(snapshot_date, -5)))
            .select(*columns)
            .toArrow()
        )
        assert_same_rows(
            snapshot_panel, full_panel.filter([day == snapshot_date for day in days])
        )
        assert_same_rows(
            recent_panel, full_panel.filter([day >= snapshot_date for day in days])
        )


def test_future_purchases_do_not_leak_into_features(spark, random_sales):
    snapshot_date = date(2024, 6, 3)
    past_sales = [line for line in random_sales if line["purchase_dt"] <= snapshot_date]
    full_history_df, point_in_time_df = (
        make_panels(spark, sales, snapshot_date)
        .categories()
        .filter("recency_days >= 0")
        .select(*CATEGORY_PANEL_COLUMNS)
        for sales in (random_sales, past_sales[::-1])
    )
    assert_same_rows(full_history_df.toArrow(), point_in_time_df.toArrow())


def test_series_without_gaps_falls_back_to_category_or_default_cycle(spark):
    sales = [
        make_sale(add_days(MONDAY, days), business_unit=None) for days in (0, 4, 11)
    ]
    sales += [make_sale(MONDAY), make_sale(MONDAY, category="GAUGES")]
    panel_df = make_panels(spark, sales, MONDAY).categories(fallback_cycles=True)
    assert values(
        panel_df,
        "category",
        "median_cycle_days",
        "observed_cycle_days",
        "median_cycle_days_all",
    ) == [
        ("GAUGES", 30.0, None, None),
        ("PUMPS", 5.5, None, None),
    ]


def test_outcome_window_spans_day_15_through_day_194(spark):
    future_purchases = {
        "day 15": [(15, "PUMPS")],
        "day 194": [(194, "PUMPS")],
        "other category": [(14, "PUMPS"), (195, "PUMPS"), (30, "GAUGES")],
        "nothing": [],
    }
    sales = [
        make_sale(day, amount, customer=name)
        for name in future_purchases
        for day, amount in THREE_PURCHASES
    ]
    for name, purchases in future_purchases.items():
        sales += [
            make_sale(add_days(MONDAY, days), customer=name, category=category)
            for days, category in purchases
        ]
    labelled_df = (
        make_panels(spark, sales, add_days(MONDAY, 196))
        .labelled_categories()
        .filter("category = 'PUMPS'")
    )
    rows = values(labelled_df, "snapshot_dt", "customer", "label", "label_status")
    assert [row[1:] for row in rows if row[0] == MONDAY] == [
        ("day 15", 0, "CATEGORY_RETAINED"),
        ("day 194", 0, "CATEGORY_RETAINED"),
        ("nothing", None, "WHOLE_ACCOUNT_NOT_RETAINED"),
        ("other category", 1, "CATEGORY_LOSS_ACTIVE_ACCOUNT"),
    ]
    assert {row[2:] for row in rows if row[0] != MONDAY} == {
        (None, "INELIGIBLE_OR_UNMATURE")
    }


def test_series_is_rejected_from_day_90_and_dormant_from_day_91(spark):
    sales = [
        make_sale(add_days(MONDAY, -recency - offset), customer=f"{recency}")
        for recency in (89, 90, 91)
        for offset in (0, 40, 80)
    ]
    panel_df = (
        make_panels(
            spark, [*sales, make_sale(add_days(MONDAY, 2), customer="unseen")], MONDAY
        )
        .on(MONDAY)
        .categories()
    )
    assert values(
        labels.select_rejects(panel_df), "customer", "score_ineligible_reason"
    ) == [
        ("90", "RECENCY_GE_90"),
        ("91", "RECENCY_GE_90"),
        (
            "unseen",
            "NO_PRIOR_PURCHASE|RECENCY_GE_90|INSUFFICIENT_GAPS|INSUFFICIENT_ACTIVE_MONTHS",
        ),
    ]
    assert values(filter_dormant(panel_df), "customer") == ["91", "unseen"]


def test_peak_month_ties_are_broken_alphabetically(spark):
    days = [
        date(2024, 1, 5),
        date(2023, 12, 5),
        date(2023, 2, 5),
        date(2023, 8, 5),
        date(2023, 2, 4),
        MONDAY,
    ]
    peak_months_df = profiles.find_peak_months(
        make_df(spark, SALES_SCHEMA, [make_sale(day) for day in days]), MONDAY
    )
    assert values(peak_months_df) == [
        ("ACME", "01234", "Aug-23", "Dec-23", "Feb-23", "Feb-23", None, None)
    ]


def test_core_categories_stop_at_80_percent_cumulative_spend(spark):
    sales = [
        make_sale(MONDAY, amount, category=name)
        for name, amount in zip("DCBA", (50, 30, 10, 10), strict=True)
    ]
    sales.append(make_sale(add_days(MONDAY, -366), 1000, category="too old"))
    top_categories_df = profiles.find_top_categories(
        make_df(spark, SALES_SCHEMA, sales)
    )
    assert values(top_categories_df) == [("ACME", "01234", "D, C, A", "D, C", 2)]
