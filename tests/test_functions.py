"""Edge case tests for column expressions."""

import math
from datetime import date

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ebbwatch.functions import dates, numbers, postal, risk, text, wording
from ebbwatch.operators.reasons import format_feature_values
from ebbwatch.sources.scratch import literal_frame
from tests.builders import DEFAULT_SERIES, SERIES_SCHEMA, add_days, make_df, values


def evaluate_columns(spark, schema, rows, *columns):
    result_rows = literal_frame(spark, rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in result_rows]


def test_trim_handles_unicode_whitespace(spark):
    rows = [
        ("\t a b\u00a0\n",),
        ("\u3000\u2003",),
        (None,),
        (" unassigned ",),
        ("\u200bx",),
    ]
    actual = evaluate_columns(
        spark,
        "t string",
        rows,
        text.trim_whitespace("t"),
        text.is_filled("t"),
        text.is_blank_or_placeholder("t", ["UNASSIGNED"]),
    )
    assert actual == [
        ("a b", True, False),
        ("", False, True),
        (None, False, True),
        ("unassigned", True, True),
        ("\u200bx", True, False),
    ]


def test_to_money_rounds_half_up_and_returns_null_for_non_finite_or_overflow(spark):
    rows = [(1.00005,), (-1.00005,), (math.nan,), (math.inf,), (1e14,), (None,)]
    actual = evaluate_columns(
        spark,
        "x double",
        rows,
        numbers.to_money("x").cast("string"),
        numbers.finite_or_null("x"),
    )
    assert actual == [
        ("1.0001", 1.00005),
        ("-1.0001", -1.00005),
        (None, None),
        (None, None),
        (None, 1e14),
        (None, None),
    ]


def test_number_formatting_matches_python(spark):
    samples = [sign * step / 2000 for step in range(1, 4001) for sign in (1, -1)] + [
        1234567.5,
        0.0,
    ]
    columns = [numbers.format_decimal(col("x"), decimals) for decimals in (0, 1, 3)] + [
        numbers.format_dollars("x")
    ]
    actual = evaluate_columns(spark, "x double", [(x,) for x in samples], *columns)
    assert actual == [
        (f"{x:.0f}", f"{x:.1f}", f"{x:.3f}", f"${x:,.0f}") for x in samples
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=60)
)
def test_denoising_stays_within_rounding_tolerance(spark, samples):
    actual = evaluate_columns(
        spark, "x double", [(x,) for x in samples], numbers.denoised("x")
    )
    assert all(
        abs(after - before) <= 2e-9
        for before, after in zip(samples, actual, strict=True)
    )


def test_denoising_removes_floating_point_error_and_negative_zero(spark):
    actual = evaluate_columns(
        spark, "x double", [(0.1 + 0.2,), (-1e-12,), (None,)], numbers.denoised("x")
    )
    assert [repr(x) for x in actual] == ["0.3", "0.0", "None"]


def test_date_functions_match_reference_implementations(spark):
    start_date = date(1969, 12, 20)
    pairs = [
        (add_days(start_date, a), add_days(start_date, b))
        for a in range(25)
        for b in range(25)
    ]
    columns = (
        dates.count_business_days("a", "b"),
        dates.week_start("a"),
        dates.first_snapshot_date("a"),
    )
    assert evaluate_columns(
        spark, "a date, b date", [*pairs, (None, start_date)], *columns
    ) == [
        *(
            (
                np.busday_count(a, b) if a <= b else None,
                dates.get_week_start_date(a),
                dates.get_week_start_date(add_days(a, 6)),
            )
            for a, b in pairs
        ),
        (None, None, None),
    ]


def test_postal_validation_reports_first_failing_rule(spark):
    invalid_pattern_reason = "Invalid character pattern"
    cases = [
        (None, "US", None, postal.RULE_BLANK, "Missing ZIP/postal code"),
        (" \t", "US", "", postal.RULE_BLANK, "Missing ZIP/postal code"),
        (
            "00000",
            "US",
            "00000",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (all zeros)",
        ),
        (
            "00",
            "US",
            "00",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (all zeros)",
        ),
        (
            "12",
            "US",
            "12",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (too short)",
        ),
        (
            "abcd",
            None,
            "ABCD",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (pure alpha)",
        ),
        (
            "12wh",
            "US",
            "12WH",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (warehouse code)",
        ),
        (
            "555-123-4567",
            "US",
            "555-123-4567",
            postal.RULE_STRUCTURAL,
            f"{invalid_pattern_reason} (phone-like)",
        ),
        *(
            (code, "DE", code, postal.RULE_STRUCTURAL, invalid_pattern_reason)
            for code in (".", "-", "+1", "12+", "1/2", "1\n(", "1*")
        ),
        (
            "2108",
            " usa ",
            "2108",
            postal.RULE_FOUR_DIGITS,
            "Suspicious four-digit US ZIP",
        ),
        ("999999", "US", "999999", "FORMAT_US", "Invalid format for supplied country"),
        (
            "１２３４５",
            "US",
            "１２３４５",
            "FORMAT_US",
            "Invalid format for supplied country",
        ),
        ("123", "Germany", "123", "FORMAT_DE", "Invalid format for supplied country"),
        ("123", "DE", "123", "PASS", None),
        ("75001.0", "US", "75001", "PASS", None),
        ("\u00a075001-1234", "United States", "75001", "PASS", None),
        ("m5v2t6", "Canada", "M5V 2T6", "PASS", None),
        ("sw1a\u00a01aa", "UK", "SW1A\u00a01AA", "PASS", None),
        ("00000-000", "BRA", "00000-000", "PASS", None),
        ("100", "TWN", "100", "PASS", None),
    ]
    code = postal.normalize_postal(col("zipcode"))
    rule = postal.postal_rule(code, postal.country_iso("country"))
    columns = "zipcode", "country", code, rule, postal.postal_reason(code, rule)
    assert (
        evaluate_columns(
            spark,
            "zipcode string, country string",
            [case[:2] for case in cases],
            *columns,
        )
        == cases
    )


def test_risk_tier_lower_bounds_are_inclusive(spark):
    rows = [(p,) for p in (0.0, 0.1999, 0.2, 0.3999, 0.4, 0.95)]
    tiers = evaluate_columns(spark, "p double", rows, risk.risk_tier(col("p")))
    assert tiers == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_stored_score_rounds_half_even_and_display_score_rounds_half_up(spark):
    columns = risk.risk_score(col("p")), risk.display_risk_score(col("p"))
    assert evaluate_columns(spark, "p double", [(0.125,), (0.375,)], *columns) == [
        (12, 13),
        (38, 38),
    ]


def test_next_action_is_looked_up_by_band_and_tier(spark):
    rows = [
        ("High", "High"),
        ("Mid", "Low"),
        ("Low", "Low"),
        ("High", None),
        ("Top", "High"),
    ]
    actions = evaluate_columns(
        spark, "band string, tier string", rows, risk.next_action("band", "tier")
    )
    assert actions == ["Urgent Save", "Maintain", "Automate", None, None]
    assert len(set(risk.ACTIONS)) == 9


def test_feature_values_are_formatted_by_feature_family(spark):
    cases = [
        ("recency_days_all", 45.0, "45 days since last purchase"),
        ("ratio_recency_to_cycle", 1.25, "1.2x typical buying cycle"),
        ("active_months_12_g", 7.0, "active in 7 of last 12 months"),
        ("mix_shift_share_3m", -0.0001, "-0.0 percentage points/share"),
        (
            "spend_logratio_3m_g",
            math.log(0.8),
            "spend down 20% versus comparison period",
        ),
        (
            "freq_logratio_6m_g",
            -1e-15,
            "order frequency up 0% versus comparison period",
        ),
        (
            "freq_logratio_3m_g",
            math.log(9 / 8),
            "order frequency up 12% versus comparison period",
        ),
        (
            "net_price_per_unit_ratio_3m_g",
            21.08,
            "unit price up 2008% versus prior period",
        ),
        ("order_to_invoice_days_3m_all", 3.5, "3.5 average order-to-invoice days"),
        ("avg_order_value_365_all", 1250.5, "annual average order value $1,250"),
        ("spend_181_365_g", 0.0, "$0"),
        ("freq_0_30_g", 1200.0, "1200 orders"),
        ("median_cycle_days", 21.5, "22-day typical buying cycle"),
        ("recency_delta", 30.0, "30-day category/account recency gap"),
        ("creditmax_current", 50000.0, "50000.000"),
        ("log_ratio", None, "missing"),
    ]
    features_df = make_df(spark, SERIES_SCHEMA, [DEFAULT_SERIES]).withColumns(
        {name: lit(value) for name, value, _ in cases}
    )
    formatted_df = format_feature_values(features_df, [name for name, _, _ in cases])
    assert values(
        formatted_df, "feature_name", "feature_value", "value_text"
    ) == sorted(cases)


def test_reason_labels():
    names = (
        "recency_days",
        "recency_days_all",
        "recency_delta",
        "avg_order_value_365_all",
        "spend_logratio_6m_g",
    )
    assert [wording.get_reason_label(name) for name in names] == [
        "Category recency",
        "Account recency",
        "Category versus account recency",
        "Average order value",
        "Spend Logratio 6M G",
    ]


def test_account_profile_uses_placeholders_for_missing_values(spark):
    rows = [
        ("OEM", 913, 50000.5, None, "Jan-24", "A, B"),
        ("", None, None, None, None, None),
    ]
    profile = wording.format_account_profile(
        col("g"), col("t"), col("c"), [col("p1"), col("p2")], col("top")
    )
    assert evaluate_columns(
        spark,
        "g string, t int, c double, p1 string, p2 string, top string",
        rows,
        profile,
    ) == [
        "OEM customer for 2.5 years. Credit limit: $50,000. Peak buying months: Jan-24. Top categories: A, B.",
        "Unknown group customer for tenure unavailable. Credit limit: unavailable. "
        "Peak buying months: No recent peak-month history. Top categories: unavailable.",
    ]
