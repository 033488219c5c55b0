"""Tests for reports and summaries against hand-computed results. All names and figures are synthetic."""

from datetime import date, datetime

import pytest

from ebbwatch.operators import drift, labels, profiles, purchases, reports
from ebbwatch.operators.source_profile import profile_sources
from ebbwatch.sources.scratch import literal_frame
from tests.builders import (
    DEFAULT_SERIES,
    SALES_SCHEMA,
    SERIES_SCHEMA,
    add_days,
    make_df,
    make_sale,
    sources,
    values,
)

MONDAY = date(2024, 12, 30)


@pytest.fixture(scope="module")
def scores(spark):
    """Return scores for five series across two accounts. Two tie on risk, and HOSES and VALVES tie on exposure."""
    rows = [
        ("ACME", "PUMPS", 0.5, 100.0, "High", "Urgent Save", "OEM"),
        ("ACME", "VALVES", 0.5, 200.0, "High", "Urgent Save", "OEM"),
        ("ACME", "HOSES", 0.125, 800.0, "Low", "Monitor", "OEM"),
        ("BOLT", "PUMPS", 0.25, 400.0, "Medium", "Watch", None),
        ("BOLT", "SEALS", 0.0, 50.0, "Low", "Automate", None),
    ]
    schema = """customer string, category string, p_14 double, spend_365 double, risk_tier string,
        category_action string, customer_group string"""
    return literal_frame(spark, rows, schema).selectExpr(
        "*",
        "'FLUID' AS business_unit",
        "'01234' AS zipcode",
        f"DATE'{MONDAY}' AS snapshot_dt",
        "p_14 * spend_365 AS category_revenue_at_risk",
        "9 AS recency_days",
        "7D AS median_cycle_days",
    )


def test_tiers_are_ordered_by_severity_and_actions_by_count_then_name(scores):
    assert values(
        reports.count_by_tier_and_action(scores),
        "dimension",
        "sort_order",
        "member",
        "row_count",
    ) == [
        ("action", 1, "Urgent Save", 2),
        ("action", 2, "Automate", 1),
        ("action", 3, "Monitor", 1),
        ("action", 4, "Watch", 1),
        ("risk_tier", 1, "High", 2),
        ("risk_tier", 2, "Medium", 1),
        ("risk_tier", 3, "Low", 2),
    ]


def test_portfolios_rank_by_risk_and_chart_only_top_exposures(scores):
    portfolios_df = reports.build_portfolios(scores, charted=2)
    assert values(
        portfolios_df,
        "customer",
        "risk_rank",
        "category",
        "exposure_rank",
        "risk_score",
    ) == [
        ("ACME", 1, "VALVES", 2, 50),
        ("ACME", 2, "PUMPS", None, 50),
        ("ACME", 3, "HOSES", 1, 13),
        ("BOLT", 1, "PUMPS", 1, 25),
        ("BOLT", 2, "SEALS", 2, 0),
    ]


def test_category_exposure_includes_grand_total_and_breaks_ties_by_name(scores):
    assert values(reports.compute_category_exposure(scores)) == [
        (False, "HOSES", 1, 0, 12.5, 800.0, 100.0, 2, True),
        (False, "PUMPS", 2, 1, 37.5, 500.0, 150.0, 1, True),
        (False, "SEALS", 1, 0, 0.0, 50.0, 0.0, 4, True),
        (False, "VALVES", 1, 1, 50.0, 200.0, 100.0, 3, True),
        (True, "", 5, 2, pytest.approx(27.5), 1550.0, 350.0, None, False),
    ]


def test_filter_options_are_sorted_distinct_and_non_null(scores):
    options = {}
    for name, customer, sort_order, value in values(
        reports.build_filter_options(scores),
        "filter_name",
        "for_customer",
        "sort_order",
        "option_value",
    ):
        options.setdefault(f"{name} {customer}".strip(), []).append((sort_order, value))
    expected = {
        "account ACME": ["FLUID"],
        "account BOLT": ["FLUID"],
        "business_unit": ["FLUID"],
        "category": ["HOSES", "PUMPS", "SEALS", "VALVES"],
        "category_action": ["Automate", "Monitor", "Urgent Save", "Watch"],
        "customer": ["ACME", "BOLT"],
        "customer_group": ["OEM"],
        "risk_tier": ["High", "Low", "Medium"],
    }
    assert options == {
        name: list(enumerate(option_values, 1))
        for name, option_values in expected.items()
    }


def test_top_priority_accounts_rank_by_score_then_exposure_then_name(spark, scores):
    rows = [
        ("D", 40, 9.0, "Low"),
        ("C", 50, 1.0, "Low"),
        ("B", 50, 1.0, "Mid"),
        ("E", 50, 2.0, "High"),
    ]
    schema = f"""{SERIES_SCHEMA}, risk_score int, revenue_at_risk double, value_band string, risk_tier string,
        action string, spend_365_all double, category_count bigint"""
    columns = "customer", "risk_score", "revenue_at_risk", "value_band"
    accounts_df = make_df(
        spark,
        schema,
        [DEFAULT_SERIES | dict(zip(columns, row, strict=True)) for row in rows],
    )
    assert values(
        reports.select_priority_accounts(accounts_df, 2), "priority_rank", "customer"
    ) == [(1, "E"), (2, "B")]
    assert values(reports.summarize_score_distribution(scores, accounts_df)) == [
        (MONDAY, 5, 2, 1, 2, 0.0, 0.275, 0.5, 4, 1, 1, 2)
    ]

    location_schema = "customer string, zipcode string"
    attribute_dfs = [
        make_df(
            spark,
            f"{location_schema}, {' string, '.join(attribute_columns.split())} string",
            [DEFAULT_SERIES | {"customer": customer} | overrides],
        )
        for customer, attribute_columns, overrides in (
            (
                "B",
                "customer_ids customer_group creditmax salesrep servicingbranch",
                {"salesrep": "R1"},
            ),
            (
                "B",
                "recent_peak_1 recent_peak_2 recent_peak_3",
                {"recent_peak_1": "Mar-24"},
            ),
            (
                "C",
                "top_3_categories top_80pct_categories",
                {"top_3_categories": "PUMPS"},
            ),
        )
    ]
    profiles_df = profiles.build_account_profiles(accounts_df, *attribute_dfs)
    assert values(
        profiles_df,
        "customer",
        "risk_score",
        "salesrep",
        "recent_peak_1",
        "top_3_categories",
    ) == [
        ("B", 50, "R1", "Mar-24", None),
        ("C", 50, None, None, "PUMPS"),
        ("D", 40, None, None, None),
        ("E", 50, None, None, None),
    ]


def test_most_overdue_excludes_ineligible_rows_and_breaks_ties_by_spend_then_name(
    spark,
):
    schema = f"""{SERIES_SCHEMA}, score_eligible int, ratio_recency_to_cycle double, spend_365 double,
        last_purchase_dt date, recency_days int, median_cycle_days double"""
    columns = "customer", "score_eligible", "ratio_recency_to_cycle", "spend_365"
    rows = [
        ("A", 0, 9.0, 1.0),
        ("D", 1, 2.0, 1.0),
        ("C", 1, 2.0, 1.0),
        ("E", 1, 2.0, 5.0),
        ("F", 1, 3.0, 0.0),
    ]
    panel_df = make_df(
        spark,
        schema,
        [DEFAULT_SERIES | dict(zip(columns, row, strict=True)) for row in rows],
    )
    assert values(
        reports.select_most_overdue(panel_df, 3), "overdue_rank", "customer"
    ) == [(1, "F"), (2, "E"), (3, "C")]


def test_eligibility_funnel_counts_rows_after_each_filter(spark):
    mature_date = add_days(MONDAY, -196)
    rows = [
        (mature_date, None, None, 0, None, 0),
        (mature_date, 5, 0, 2, None, 0),
        (mature_date, 5, 1, 2, None, 0),
    ]
    rows += [
        (mature_date, 5, 2, 1, None, 0),
        *((mature_date, 5, 2, 2, label, 1) for label in (None, 0, 0, 1)),
    ]
    rows += [
        (add_days(mature_date, 7), 5, 2, 2, None, 1),
        (MONDAY, 5, 2, 2, None, 1),
        (MONDAY, 90, 2, 2, None, 0),
    ]
    schema = f"snapshot_dt date, {' int, '.join(labels.SERIES_INPUTS)} int, label int, score_eligible int"
    labelled_df = literal_frame(spark, rows, schema)
    assert values(labels.build_eligibility_funnel(labelled_df, MONDAY)) == [
        (1, "category_panel_rows", 11),
        (2, "label_observable", 8),
        (3, "has_last_purchase", 7),
        (4, "observed_cycle", 6),
        (5, "min_gaps", 5),
        (6, "min_active_months", 4),
        (7, "category_training_labels", 3),
        (8, "latest_snapshot_rows", 2),
        (9, "latest_score_eligible", 1),
    ]
    assert values(reports.compute_label_balance(labelled_df)) == [(11, 3, 1, 2)]


def test_daily_purchases_sum_lines_and_include_first_and_last_purchase_dates(spark):
    first_date = add_days(MONDAY, -10)
    last_date = MONDAY
    lines = [
        make_sale(first_date, "0.1"),
        make_sale(first_date, "0.2"),
        make_sale(first_date, 1, invoiceid="other"),
        make_sale(last_date, 5, invoiceid=None),
    ]
    daily_df = purchases.with_gaps(
        purchases.aggregate_daily_purchases(make_df(spark, SALES_SCHEMA, lines))
    )
    columns = "purchase_dt amount quantity invoice_count gap_days first_purchase_dt final_purchase_dt".split()
    assert values(daily_df, *columns) == [
        (first_date, 1.3, 3, 2, None, first_date, last_date),
        (last_date, 5.0, 1, 0, 10, first_date, last_date),
    ]


def test_model_health_ranks_latest_snapshot_and_includes_latest_performance(spark):
    previous_monday = add_days(MONDAY, -7)
    rows = [
        (previous_monday, "recency_days", 9.0, "ACT", True),
        (MONDAY, "recency_days", 0.3, "ACT", True),
    ]
    rows += [
        (MONDAY, "mgrl1", 0.3, "ACT", False),
        (MONDAY, drift.SCORE_FEATURE, 0.01, "STABLE", False),
    ]
    psi_df = literal_frame(
        spark,
        rows,
        "snapshot_dt date, feature_name string, psi double, status string, is_critical boolean",
    )
    performance_rows = [
        (add_days(MONDAY, -203), 0.9, 0.5),
        (add_days(MONDAY, -196), 0.8, 0.4),
    ]
    performance_df = literal_frame(
        spark,
        performance_rows,
        "snapshot_dt date, auc double, average_precision double",
    )
    expected_summary = (
        "ACT",
        "RETRAIN_RECOMMENDED",
        "recency_days",
        *performance_rows[1],
    )
    assert values(
        drift.build_model_health(psi_df, drift.summarize_drift(psi_df), performance_df)
    ) == [
        (MONDAY, 1, "mgrl1", 0.3, "ACT", False, *expected_summary),
        (MONDAY, 2, "recency_days", 0.3, "ACT", True, *expected_summary),
        (MONDAY, 3, drift.SCORE_FEATURE, 0.01, "STABLE", False, *expected_summary),
    ]


def test_source_profile_counts_each_data_quality_issue(spark):
    tables = sources(
        spark,
        factsalesinvoice=[
            {"dataareaid": " DEX", "invoicedate": datetime(2023, 1, 2, 23)},
            {"dataareaid": None, "netamountextended": 0.0, "quantity": -1},
            {"dataareaid": "abc", "netamountextended": None, "invoicedate": None},
        ],
        dimcustomer=[
            {"intercompanyflag": "Y"},
            {"harmonizedsoldtocustomername": " 0 ", "customergroupname": None},
        ],
        dimproduct=[{"mgrl1": "n/a"}, {}],
        dimcustomershipto=[
            {"customername": name, "zipcode": zipcode}
            for name, zipcode in ("A1", "A2", "B1", "B1")
        ],
    )
    assert values(profile_sources(tables)) == [
        ("customer_group", "OEM", 1, None),
        ("customer_group", "__MISSING__", 1, None),
        ("dirty", "intercompany_customers", 1, None),
        ("dirty", "junk_harmonized_names", 1, None),
        ("dirty", "junk_product_rows", 1, None),
        ("dirty", "nonpositive_revenue", 1, None),
        ("dirty", "null_invoice_date", 1, None),
        ("dirty", "other_entity", 2, None),
        ("dirty", "zero_quantity", 1, None),
        ("grain", "multi_zip_customers", 1, None),
        ("invoice_date", "max", None, date(2024, 3, 5)),
        ("invoice_date", "min", None, date(2023, 1, 2)),
        ("rows", "dimcustomer", 2, None),
        ("rows", "dimcustomershipto", 4, None),
        ("rows", "dimproduct", 2, None),
        ("rows", "dimwarehouselocation", 1, None),
        ("rows", "factsalesinvoice", 3, None),
    ]
