"""Tests that data quality checks detect invalid data. All tables and log entries are synthetic."""

import json
from datetime import date

import pytest

from ebbwatch.errors import DataQualityError, MissingInputError
from ebbwatch.operators import drift, run_state
from ebbwatch.operators.features import ACCOUNT_FEATURES, CATEGORY_FEATURES
from ebbwatch.quality import checks, report
from ebbwatch.sources.schemas import SCHEMAS
from ebbwatch.sources.scratch import literal_frame
from tests.builders import (
    DEFAULT_SERIES,
    SALES_SCHEMA,
    SERIES_SCHEMA,
    add_days,
    make_df,
    make_sale,
    make_source,
    values,
)

MONDAY = date(2024, 12, 30)


def failures(results_df):
    return {
        (row.subject, row.check_name): row.failures
        for row in results_df.collect()
        if not row.passed
    }


def test_load_checks_detect_invalid_data(spark):
    overrides = [
        {"dataareaid": None},
        {"amount": None},
        {"quantity": -1},
        {"purchase_dt": None},
        {"customer": "0"},
        {},
    ]
    lines_df = make_df(
        spark,
        f"{SALES_SCHEMA}, dataareaid string",
        [make_sale(MONDAY, dataareaid="dex") | override for override in overrides],
    )
    attrs_df = make_df(
        spark,
        "customer string, zipcode string, customer_group string",
        [{}, {"customer_group": " oem"}],
    )
    funnel_df = literal_frame(
        spark, [(0, 5), (1, 5), (2, 6)], "stage_no int, row_count bigint"
    )
    results_df = checks.load_checks(lines_df, attrs_df, funnel_df)
    expected_failures = "entity positive_amount positive_quantity date_valid name_valid unique_location group_in_scope never_grows"
    assert {
        name: count for (_, name), count in failures(results_df).items()
    } == dict.fromkeys(expected_failures.split(), 1)
    with pytest.raises(DataQualityError, match=r"load_funnel.never_grows \(1\)"):
        report.require_checks_pass(results_df)
    assert failures(checks.line_checks("lines", lines_df.limit(0))) == {
        ("lines", "nonempty"): 1
    }


def test_label_checks_detect_invalid_labels(spark):
    mature_date = add_days(MONDAY, -196)
    valid_row = DEFAULT_SERIES | {
        "snapshot_dt": mature_date,
        "label": 0,
        "category_future_days": 1,
        "account_future_days": 1,
    }
    overrides = [
        {},
        {"label": 2},
        {"zipcode": None, "label": 1},
        {"snapshot_dt": add_days(mature_date, 3), "account_future_days": 0},
        {
            "snapshot_dt": MONDAY,
            "label": None,
            "train_eligible": 1,
            "score_eligible": 0,
        },
    ]
    schema = f"""{SERIES_SCHEMA}, snapshot_dt date, label int, train_eligible int, score_eligible int,
        category_future_days bigint, account_future_days bigint"""
    labels_df = make_df(spark, schema, [valid_row | override for override in overrides])
    failure_counts = failures(checks.label_checks(labels_df, labels_df.limit(0)))
    assert failure_counts.pop(("account_labels", "nonempty")) == 1
    expected_failures = """unique_key zipcode_present mondays_only label_binary label_mature account_active
        label_matches_retention latest_unlabelled latest_scorable"""
    assert failure_counts == {
        ("category_labels", name): 1 for name in expected_failures.split()
    }


def test_feature_panels_require_all_features_and_no_labels(spark):
    category_df, account_df = (
        spark.range(0).selectExpr(*(f"0 AS {name}" for name in feature_names))
        for feature_names in (CATEGORY_FEATURES, ACCOUNT_FEATURES)
    )
    checks.validate_feature_panels(category_df, account_df)
    with pytest.raises(MissingInputError, match="log_ratio"):
        checks.validate_feature_panels(category_df.drop("log_ratio"), account_df)
    with pytest.raises(DataQualityError, match="label"):
        checks.validate_feature_panels(
            category_df, account_df.selectExpr("*", "0 AS label")
        )


def test_score_checks_detect_invalid_scoring_output(spark):
    schema = f"""{SERIES_SCHEMA}, snapshot_dt date, p_14 double, risk_tier string, category_action string,
        customer_action string, reason_3 string, revenue_at_risk double"""
    overrides = {
        "p_14": 1.5,
        "risk_tier": "Low",
        "category_action": "Call",
        "revenue_at_risk": -1.0,
    }
    scores_df = make_df(
        spark,
        schema,
        [DEFAULT_SERIES | overrides | {"snapshot_dt": day} for day in (MONDAY, None)],
    )
    schema = f"{SERIES_SCHEMA}, weighted_risk double, risk_score int, action string, value_band string"
    accounts_df = make_df(
        spark,
        schema,
        [
            DEFAULT_SERIES | {"value_band": band}
            for band in ("High", "High", "High", "Low", "Top")
        ],
    )
    tables = dict.fromkeys(checks.SCORING_TABLES, scores_df) | {
        "customer_rollup": accounts_df
    }
    results_df = checks.score_checks(
        tables, checks.Population(panel=9, eligible=1, rejected=2)
    )
    assert values(results_df, "passed") == [False] * 17
    assert failures(results_df)["weekly_scoring", "unique_series"] == 1


@pytest.mark.parametrize(
    ("damaged", "rows", "failed"),
    [
        ("reject_log", [{}], set()),
        ("score_feed", [{"snapshot_dt": add_days(MONDAY, -7)}], {"same_monday"}),
        ("score_feed", [{}, {}], {"score_count"}),
        ("latest_customer_rollup", [{}, {}], {"rollup_count"}),
        ("reject_log", [], {"reject_count"}),
        ("latest_category_scores", [{"p_14": None}], {"probability_in_range"}),
        ("latest_category_scores", [{"risk_tier": "high"}], {"tier_known"}),
        ("reason_long", [{"category": "VALVES"}], {"has_reasons"}),
        ("latest_category_scores", [{}, {}], {"unique_key", "score_count"}),
    ],
)
def test_publication_checks_fail_only_for_matching_violations(
    spark, damaged, rows, failed
):
    valid_row = DEFAULT_SERIES | {
        "snapshot_dt": MONDAY,
        "p_14": 0.5,
        "risk_tier": "High",
    }
    table_names = "latest_category_scores latest_customer_rollup reject_log score_feed reason_long".split()
    schema = f"{SERIES_SCHEMA}, snapshot_dt date, p_14 double, risk_tier string"
    tables = dict.fromkeys(table_names, make_df(spark, schema, [valid_row])) | {
        damaged: make_df(spark, schema, [valid_row | row for row in rows]),
        "dashboard_metadata": literal_frame(
            spark,
            [(MONDAY, 1, 1, 1)],
            "snapshot_dt date, score_rows int, rollup_rows int, reject_rows int",
        ),
    }
    assert {name for _, name in failures(checks.publication_checks(tables))} == failed


def test_score_log_is_reconciled_with_panel_per_snapshot(spark):
    next_monday = add_days(MONDAY, 7)
    log_rows = [
        ("a", MONDAY, 0.1),
        ("a", MONDAY, 0.2),
        ("b", MONDAY, 7.0),
        ("c", MONDAY, 0.3),
        ("x", MONDAY, 0.3),
    ]
    log_rows += [("a", next_monday, 0.5), ("a", add_days(next_monday, 7), None)]
    log_df = make_source(
        spark,
        "score_log",
        [
            {"customer": name, "snapshot_dt": day, "p_14": p}
            for name, day, p in log_rows
        ],
    )
    eligibility = [
        ("a", MONDAY, 1),
        ("b", MONDAY, 1),
        ("c", MONDAY, 0),
        ("d", MONDAY, 0),
        ("a", next_monday, 1),
        ("d", next_monday, 0),
    ]
    rows = [
        DEFAULT_SERIES | {"customer": name, "snapshot_dt": day, "score_eligible": flag}
        for name, day, flag in eligibility
    ]
    panel_df = make_df(
        spark, f"{SERIES_SCHEMA}, snapshot_dt date, score_eligible int", rows
    )
    assert values(checks.reconcile_score_log(log_df, panel_df)) == [
        (MONDAY, 5, 1, 1, 3, 4, 2, 2, 1, 2, False),
        (next_monday, 1, 0, 0, 1, 2, 1, 1, 0, 0, True),
    ]


def test_scores_match_reasons_on_exact_series_key(spark):
    scores_df = make_source(
        spark, "score_log", [{}, {"customer": "acme"}, {"zipcode": "1234"}]
    )
    reasons_df = make_source(spark, "score_log", [{"snapshot_dt": MONDAY}] * 2)
    assert values(
        checks.find_scores_without_reasons(scores_df, reasons_df), "customer", "zipcode"
    ) == [("ACME", "1234"), ("acme", "01234")]


@pytest.mark.parametrize(
    ("days", "repeats"),
    [([0, 1, 7, 448, -448, -20_000, None], 0), ([0, 0, 0, 3, 3, None, None], 4)],
)
def test_duplicate_panel_keys_are_counted_exactly(spark, days, repeats):
    rows = [
        (series, None if offset is None else add_days(MONDAY, offset))
        for series in ("a", None)
        for offset in days
    ]
    results_df = report.check_unique_weeks(
        "panel",
        literal_frame(spark, rows, "series string, day date"),
        ["series", "day"],
    )
    assert values(results_df, "checked", "failures") == [(14, 2 * repeats)]


def test_monitoring_checks_detect_invalid_drift_metrics(spark):
    rows = [(MONDAY, name, 0.1, "WATCH") for name in drift.MONITORED_FEATURES]
    rows += [(add_days(MONDAY, 7), "shoe_size", -0.5, "ACT")]
    psi_df = literal_frame(
        spark, rows, "snapshot_dt date, feature_name string, psi double, status string"
    )
    summary_df = literal_frame(
        spark, [(MONDAY, False)], "snapshot_dt date, retrain_recommended boolean"
    )
    assert values(checks.monitoring_checks(psi_df, summary_df), "failures") == [1] * 5


def test_invalid_call_list_fails_all_three_check_layers(spark):
    schema = f"""{SERIES_SCHEMA}, risk_score int, action string, rev_at_risk double, who_they_are string,
        bold_signals string, score_ineligible_reason string"""
    call_list_df = make_df(spark, schema, [DEFAULT_SERIES, DEFAULT_SERIES])
    assert values(
        checks.call_list_checks(call_list_df, call_list_df), "layer", "failures"
    ) == [(1, 2), *[(2, 2)] * 5, (3, 1)]


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    df = literal_frame(
        spark, [(1, None), (2, ""), (3, None), (4, "a"), (5, "A")], "no int, key string"
    )
    assert values(report.find_duplicate_keys(df, ["key"], "no")) == [(None, 2, 1, 3)]


def test_latest_good_week_requires_successful_master_snapshot(spark):
    snapshots = [
        ("master_weekly", status) for status in ("SUCCESS", "success", "RUNNING")
    ] + [("returns", "SUCCESS")]
    rows = [
        {
            "dataset_name": dataset,
            "snapshot_week": add_days(MONDAY, 7 * i),
            "status": status,
        }
        for i, (dataset, status) in enumerate(snapshots)
    ]
    registry_df = make_df(spark, SCHEMAS["snapshot_registry"], rows)
    assert run_state.get_latest_good_week(registry_df) == MONDAY
    invalid_registry_df = make_df(spark, SCHEMAS["snapshot_registry"], rows[1:])
    assert failures(checks.registry_checks(invalid_registry_df)) == {
        ("snapshot_registry", "has_success"): 1
    }
    with pytest.raises(MissingInputError):
        run_state.get_latest_good_week(invalid_registry_df)


def test_stage_status_parses_only_valid_json_objects(spark):
    invalid_payloads = [
        None,
        "",
        '{"status": "PA',
        "[{}]",
        '"stopped"',
        "null",
        "{} x",
        "{}]",
        "{}}",
        "{},{}",
        "{'a': 1}",
    ]
    invalid_payloads += ['{"a": NaN}', '{"a": "x\ny"}', '{"a": 1,}', '{"a": 01}']
    valid_payloads = {
        "bare": " {} ",
        "nested": '{"a": {"status": "FAIL"}, "Status": "x", "status": null, "snapshot_dt": "", "snapshot_week": "w"}',
        "odd types": '{"status": 7, "snapshot_dt": null, "panel_end_dt": 20240101, "rows": "few"}',
        "null rows": '{"status": false, "rows": null}',
        "usual": '{"status": "PASS", "snapshot_dt": "d", "rows": {"b": 1.5, "a": [null, "\\u00e9"]}}',
    }
    entries = [
        *valid_payloads.items(),
        *((f"broken {i}", payload) for i, payload in enumerate(invalid_payloads)),
        ("usual", "[]"),
    ]
    log_rows = [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    log_df = literal_frame(
        spark, log_rows, "entry_id bigint, stage string, payload string"
    )
    actual = values(
        run_state.get_stage_status(log_df),
        "stage",
        "status",
        "snapshot",
        "rows_json",
        "details_json",
    )
    assert [(*row[:3], json.loads(row[3])) for row in actual] == [
        ("bare", "COMPLETE", None, {}),
        ("nested", "COMPLETE", "w", {}),
        ("null rows", "false", None, None),
        ("odd types", "7", "20240101", "few"),
        ("usual", "PASS", "d", {"a": [None, "é"], "b": 1.5}),
    ]
    assert {row[0]: row[4] for row in actual} == valid_payloads
