"""Tests for pre-aggregating sales to the grain that profiles need, using synthetic sales."""

import random
from datetime import date

import pytest

from ebbwatch.operators.profiles import (
    find_peak_months,
    preaggregate_profile_spend,
    find_top_categories,
)
from tests.builders import SALES_SCHEMA, add_days, make_df, make_sale, values

PANEL_END = date(2026, 9, 21)


@pytest.mark.parametrize("latest", [add_days(PANEL_END, -500), add_days(PANEL_END, 4)])
def test_profiles_from_monthly_aggregates_match_daily_sales(spark, latest):
    rng = random.Random(1)
    sales = [
        make_sale(
            add_days(latest, -days_ago),
            rng.randrange(1, 999),
            category=rng.choice("PQRS"),
        )
        for days_ago in range(900)
    ]
    cutoffs = [PANEL_END, date(2025, 9, 21), date(2024, 9, 21), add_days(latest, -365)]
    boundary_dates = [
        day
        for cutoff in cutoffs
        for day in (add_days(cutoff, -1), cutoff)
        if day <= latest
    ]
    sales_df = make_df(
        spark,
        SALES_SCHEMA,
        sales + [make_sale(day, customer=str(day)) for day in boundary_dates],
    )
    spend_df = preaggregate_profile_spend(sales_df, PANEL_END, latest)
    assert spend_df.count() < 130
    assert values(find_peak_months(spend_df, PANEL_END)) == values(
        find_peak_months(sales_df, PANEL_END)
    )
    assert values(find_top_categories(spend_df)) == values(
        find_top_categories(sales_df)
    )
