"""Tests for scoring history, drift monitoring and evaluation of scores with mature labels."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from ebbwatch.errors import MissingInputError
from ebbwatch.operators import drift, history
from ebbwatch.operators.metrics import METRICS_SCHEMA
from ebbwatch.operators.splits import compute_splits, select_training_population
from ebbwatch.plans.monitoring import RUN_ID, monitor_scores, upsert_scores
from ebbwatch.plans.performance import evaluate_matured
from ebbwatch.plans.run import Run
from ebbwatch.sources.scratch import literal_frame, materialize
from ebbwatch.sources.store import Store
from tests.builders import (
    DEFAULT_SERIES,
    SERIES_SCHEMA,
    add_days,
    make_df,
    make_source,
    values,
)

WEEKS = [add_days(date(2024, 1, 1), 7 * week) for week in range(60)]
PANEL_SCHEMA = ", ".join(
    [SERIES_SCHEMA, "snapshot_dt date, label int, p_14 double"]
    + [f"{name} double" for name in drift.NUMERIC_FEATURES]
    + [f"{name} string" for name in drift.CATEGORICAL_FEATURES]
)


@pytest.fixture(scope="module")
def observed(spark):
    """Return 11 rows per snapshot: one snapshot in each split, plus two later ones with recency drift."""
    rows = []
    for week, label, shift in (
        (0, 0, 0),
        (15, 0, 0),
        (30, 1, 0),
        (40, None, 50),
        (42, None, 50),
    ):
        for i in range(11):
            level = (
                "B"
                if i < 6
                else "A" if label is not None else "new" if i < 10 else None
            )
            score = i / 10 if week >= 30 else None
            row = {
                "zipcode": str(i),
                "snapshot_dt": WEEKS[week],
                "label": label,
                "p_14": score,
            }
            rows.append(
                DEFAULT_SERIES
                | row
                | {
                    "recency_days": float(i + shift),
                    "n_gaps_running": 3.0,
                    "mgrl1": level,
                }
            )
    return make_df(spark, PANEL_SCHEMA, rows)


@pytest.fixture(scope="module")
def baseline(observed):
    splits = compute_splits(select_training_population(observed))
    return materialize(
        drift.build_baseline(
            observed, observed.filter(drift.is_test_row(splits)), splits
        )
    )


@pytest.fixture(scope="module")
def log(observed):
    """Return a score log built from the observed rows, including one snapshot before the test split."""
    scores_df = observed.filter(col("snapshot_dt") >= WEEKS[15]).fillna(0.5, "p_14")
    return scores_df.selectExpr("*", "'run' AS scoring_run_id", "1L AS rowseq").select(
        *history.HISTORY_COLUMNS
    )


def make_stub_evaluator(spark, row_counts):
    schema = f"snapshot_dt date, {METRICS_SCHEMA}"
    return lambda days: make_df(
        spark,
        schema,
        [
            {"snapshot_dt": day, "row_count": row_counts[day], "auc": 0.8}
            for day in days
            if row_counts[day]
        ],
    )


def collect_bins(df, feature, *columns):
    return [
        row[1:]
        for row in values(
            df.filter(col("feature_name") == feature), "bin_index", *columns
        )
    ]


def test_upsert_keeps_latest_valid_row_regardless_of_batch_order(spark, tmp_path):
    rows = [{"p_14": 0.1}, {"snapshot_dt": WEEKS[1], "p_14": 1.0}, {"p_14": 0.0}]
    rows += [
        {"p_14": math.nan},
        {"p_14": 1.01},
        {"customer": " "},
        {"snapshot_dt": date(2024, 1, 2)},
    ]
    log_df = make_source(spark, "score_log", rows)
    store = Store(spark, str(tmp_path))
    upsert_scores(store, log_df.filter("rowseq >= 2"))
    unaffected_files = [
        file
        for file in store.read("scoring_history").inputFiles()
        if str(WEEKS[1]) in file
    ]
    for _ in range(2):
        history_df = upsert_scores(store, log_df.filter("rowseq IN (1, 4)"))
    assert values(history_df, "snapshot_dt", "rowseq", "p_14") == [
        (WEEKS[0], 3, 0.0),
        (WEEKS[1], 2, 1.0),
    ]
    assert unaffected_files and set(unaffected_files) <= set(history_df.inputFiles())
    assert values(store.read("invalid_scores"), "rowseq") == [4, 5, 6, 7]


def test_run_scores_take_precedence_over_log_and_earlier_run_scores(spark):
    def make_run_scores(probability):
        return history.to_history_schema(
            make_source(spark, "score_log", [{"p_14": probability}])
        )

    log_df = make_source(spark, "score_log", [{"rowseq": 10**15, "p_14": 0.9}])
    assert values(
        history.merge_scores(
            log_df, history.merge_scores(make_run_scores(0.2), make_run_scores(0.3))
        ),
        "p_14",
    ) == [0.2]


def test_risk_movement_compares_only_two_latest_snapshots(spark):
    scores_by_customer = {
        "up": (None, 0.1, 0.3),
        "down": (None, 0.3, 0.1),
        "level": (None, 0.1 + 0.2, 0.3),
    }
    scores_by_customer |= {
        "back": (0.5, None, 0.5),
        "gone": (None, 0.5, None),
        "long gone": (0.5, None, None),
    }
    rows = [
        {"customer": name, "snapshot_dt": WEEKS[week], "p_14": p}
        for name, scores in scores_by_customer.items()
        for week, p in zip((0, 1, 5), scores, strict=True)
    ]
    log_df = make_source(spark, "score_log", rows)
    actual = dict(values(history.compute_risk_movement(log_df), "customer", "movement"))
    assert actual == {
        "up": "INCREASED",
        "down": "DECREASED",
        "level": "NO CHANGE",
        "back": "NEW",
        "gone": "DROPPED",
    }
    single_snapshot_df = history.compute_risk_movement(
        log_df.filter(col("snapshot_dt") == WEEKS[5])
    )
    assert values(history.count_movements(single_snapshot_df), "row_count") == [0] * 5


def test_baseline_bins_numeric_features_at_interior_deciles(baseline):
    columns = "lower_bound", "upper_bound", "category_value", "row_count"
    assert collect_bins(baseline, "recency_days", *columns) == [
        (None, 1, None, 1),
        *((low, low + 1, None, 1) for low in range(1, 9)),
        (9, None, None, 2),
        (None, None, drift.MISSING, 0),
    ]
    assert collect_bins(baseline, "n_gaps_running", *columns) == [
        (None, None, None, 11),
        (None, None, drift.MISSING, 0),
    ]
    assert collect_bins(baseline, "spend_0_30_g", *columns) == [
        (None, None, None, 0),
        (None, None, drift.MISSING, 11),
    ]
    assert collect_bins(baseline, "mgrl1", *columns[2:]) == [
        ("B", 6),
        ("A", 5),
        (drift.OTHER, 0),
        (drift.MISSING, 0),
    ]
    assert values(baseline.select("baseline_id").distinct()) == [
        ("H14_TRAIN_REFERENCE_20240101",)
    ]


def test_unseen_and_null_levels_get_separate_bins(observed, baseline):
    current_df = drift.distributions(
        observed.filter(col("snapshot_dt") == WEEKS[40]), baseline
    )
    actual = collect_bins(current_df, "mgrl1", "category_value", "row_count")
    assert actual == [("B", 6), ("A", 0), (drift.OTHER, 4), (drift.MISSING, 1)]
    with pytest.raises(MissingInputError, match="mgrl1"):
        drift.distributions(observed, baseline.filter("feature_name != 'mgrl1'"))


def test_psi_values_and_status_thresholds(spark):
    def make_distributions(**features):
        rows = [
            (WEEKS[0], name, i, proportion)
            for name, proportions in features.items()
            for i, proportion in enumerate(proportions)
        ]
        return literal_frame(
            spark,
            rows,
            "snapshot_dt date, feature_name string, bin_index int, proportion double",
        )

    unchanged = [0.2, 0.3, 0.5, 0.0]
    psi_df = drift.stability(
        make_distributions(mgrl1=unchanged, recency_days=[0.25, 0.75]),
        make_distributions(mgrl1=unchanged, recency_days=[0.5, 0.5]),
    )
    actual = values(psi_df, "round(psi, 6)", "status", "is_critical", "feature_type")
    assert actual == [
        (0.0, "STABLE", False, "categorical"),
        (0.274653, "ACT", True, "numeric"),
    ]
    boundary_df = literal_frame(
        spark, [(0.0999,), (0.1,), (0.2499,), (0.25,)], "psi double"
    )
    assert [
        row[1] for row in values(boundary_df, "psi", drift.psi_status_sql("psi"))
    ] == ["STABLE", "WATCH", "WATCH", "ACT"]


def test_retraining_requires_same_critical_feature_to_drift_in_consecutive_snapshots(
    spark,
):
    drifted_features_by_week = {
        0: ["recency_days", "mgrl1"],
        1: ["spend_0_30_g", "mgrl1"],
        2: ["recency_days"],
        9: ["spend_0_30_g", "recency_days"],
    }
    rows = [
        (WEEKS[week], name, 0.3, "ACT" if name in drifted_features else "WATCH")
        for week, drifted_features in drifted_features_by_week.items()
        for name in ("spend_0_30_g", "recency_days", "mgrl1")
    ]
    psi_df = literal_frame(
        spark, rows, "snapshot_dt date, feature_name string, psi double, status string"
    )
    assert [
        row[1:]
        for row in values(drift.select_retrain_decisions(drift.summarize_drift(psi_df)))
    ] == [
        ("NO_RETRAIN", "recency_days", ""),
        ("NO_RETRAIN", "spend_0_30_g", ""),
        ("NO_RETRAIN", "recency_days", ""),
        ("RETRAIN_RECOMMENDED", "recency_days|spend_0_30_g", "recency_days"),
    ]


def test_late_arriving_row_updates_only_its_snapshot_after_interrupted_run(
    spark, observed, log, tmp_path
):
    def read_score_psi():
        return values(
            run.store.read("drift_metrics").filter(
                col("feature_name") == drift.SCORE_FEATURE
            ),
            "snapshot_dt",
            "psi",
            RUN_ID,
        )

    run = Run(Store(spark, str(tmp_path)), WEEKS[43])
    empty_scores_df = log.limit(0)
    monitor_scores(run, observed, empty_scores_df, log)
    psi_before = read_score_psi()
    log = log.unionByName(
        make_source(
            spark,
            "score_log",
            [{"rowseq": 2, "zipcode": "0", "snapshot_dt": WEEKS[40]}],
        )
    )
    # Simulate a run that upserted the row but was interrupted before computing drift metrics.
    upsert_scores(run.store, log)
    monitor_scores(run.a_week_later(), observed, empty_scores_df, log)
    (changed_row,) = set(read_score_psi()) - set(psi_before)
    assert (
        changed_row[0] == WEEKS[40]
        and changed_row[1] > 1
        and changed_row[2] == run.a_week_later().run_id("MON")
    )
    assert values(run.store.read("scoring_history").filter("rowseq = 2"), "p_14") == [
        0.5
    ]
    assert run.last_report("monitoring")["next_maturity_dt"] == str(
        add_days(WEEKS[30], 194)
    )


def test_matured_snapshots_are_evaluated_once_and_blocked_on_insufficient_rows(
    spark, tmp_path
):
    row_counts = {WEEKS[0]: 100, WEEKS[1]: 99, WEEKS[2]: 100}
    run = Run(Store(spark, str(tmp_path)), WEEKS[0])

    def run_evaluation(snapshot_date, days_later, once_a_week=False):
        later_run = replace(run, as_of=add_days(snapshot_date, days_later))
        result = evaluate_matured(
            later_run, row_counts, make_stub_evaluator(spark, row_counts), once_a_week
        )
        return result.status, result.snapshot_dt, result.metrics["auc"]

    assert run_evaluation(WEEKS[0], 193) == ("BLOCKED_WAITING_FOR_LABELS", None, None)
    assert run_evaluation(WEEKS[2], 194) == ("EVALUATED", WEEKS[2], 0.8)
    assert run_evaluation(WEEKS[2], 195, once_a_week=True) == (
        "EVALUATED",
        WEEKS[2],
        0.8,
    )
    assert run_evaluation(WEEKS[2], 194) == (
        "BLOCKED_INSUFFICIENT_MATURE_ROWS",
        WEEKS[1],
        None,
    )
    assert run_evaluation(WEEKS[0], 194) == ("EVALUATED", WEEKS[0], 0.8)
    assert values(run.store.read("performance_history"), "snapshot_dt") == [
        WEEKS[0],
        WEEKS[2],
    ]
