"""Tests for backtesting, calibration, model comparison and survival curves. Small inputs are synthetic."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from ebbwatch.errors import DataQualityError
from ebbwatch.grains import ACCOUNT_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.model.calibration import Calibration
from ebbwatch.operators import survival
from ebbwatch.operators.bootstrap import account_weights
from ebbwatch.operators.comparison import compare_models
from ebbwatch.operators.splits import compute_splits, build_purged_folds, require_purged
from ebbwatch.plans import calibration
from ebbwatch.queries.extract import Extract
from ebbwatch.settings import DEFAULTS
from ebbwatch.sources.scratch import literal_frame
from tests.builders import (
    SALES_SCHEMA,
    SERIES_SCHEMA,
    add_days,
    make_df,
    make_sale,
    values,
)
from tests.by_hand import reference_isotonic_fit, weighted_aucs
from tests.comparing import Statements

LAST_MONDAY = date(2026, 3, 9)
PAIRS_SCHEMA = (
    f"{SERIES_SCHEMA}, snapshot_dt date, label int, deployed double, retired double"
)


@pytest.fixture(scope="module")
def statements(rough_folder):
    return Statements(rough_folder)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small shuffles run across multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_purged_folds_have_no_label_leakage_between_splits(spark):
    rows = [(add_days(LAST_MONDAY, -7 * week), 0) for week in range(120) if week != 40]
    population_df = literal_frame(spark, rows, "snapshot_dt date, label int")
    week_ranges = [
        [
            (
                (LAST_MONDAY - split.last).days // 7,
                (LAST_MONDAY - split.first).days // 7,
            )
            for split in fold.values()
        ]
        for fold in build_purged_folds(population_df, 3)
    ]
    assert week_ranges == [
        [(106, 119), (66, 78), (26, 38)],
        [(93, 119), (53, 65), (13, 25)],
        [(80, 119), (41, 52), (0, 12)],
    ]
    for outcome_days in (180, 181, 182, 30):
        settings = replace(DEFAULTS, outcome_days=outcome_days)
        (fold,) = build_purged_folds(population_df, 1, settings)
        require_purged(fold, settings)
        assert (
            0
            < (fold["valid"].first - fold["train"].last).days - settings.maturity_days
            <= 7
        )
    with pytest.raises(DataQualityError, match="train split look into the valid"):
        require_purged(compute_splits(population_df))


def test_calibration_matches_reference_isotonic_regression(spark, many_ranges):
    rng = random.Random(8)
    scores = [
        0.5 if rng.random() < 0.3 else round(rng.uniform(0.1, 0.9), 3)
        for _ in range(3000)
    ]
    labels = [int(rng.random() < abs(score - 0.3)) for score in scores]
    df = literal_frame(
        spark, zip(scores, labels, strict=True), "p_14 double, label int"
    ).repartition(4)
    fitted = Calibration.fit(df)
    reference_fit = reference_isotonic_fit(scores, labels)
    test_scores = [0.0, 1.0, *reference_fit, *(rng.random() for _ in range(2000))]
    actual = values(
        fitted.apply(literal_frame(spark, zip([*test_scores, None]), "p_14 double"))
    )
    assert actual.pop() == (None, None)
    expected = np.interp(
        sorted(test_scores), list(reference_fit), list(reference_fit.values())
    )
    assert [value for _, value in actual] == pytest.approx(expected, abs=1e-12)
    with pytest.raises(DataQualityError, match="labelled rows"):
        Calibration.fit(df.filter("label > 1"))


def test_stored_calibration_applies_only_to_matching_model(spark, tiny_folder):
    extract = Extract(spark, tiny_folder)
    store = extract.scratch_run().store
    model = extract.model
    knots_df = (
        Calibration(((0.2, 0.1), (0.4, 0.5)))
        .to_table(spark)
        .withColumn("model", lit(model.fingerprint))
    )
    store.table(calibration.CALIBRATIONS).replace(knots_df)
    scored_df = literal_frame(spark, [(0.25,)], "p_14 double")
    reloaded_model = Model.load(spark, tiny_folder)
    truncated_model = replace(model, scoring_trees=model.scoring_trees[:-1])
    assert values(
        calibration.with_stored_calibration(store, scored_df, reloaded_model)
    ) == [(0.25, pytest.approx(0.2))]
    assert calibration.with_stored_calibration(
        store, scored_df, truncated_model
    ).columns == ["p_14"]


def reference_auc_pair(
    pairs: list[dict], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels, retired, deployed = (
        np.array([row[name] for row in pairs])
        for name in ("label", "retired", "deployed")
    )
    return weighted_aucs(labels, retired, weights), weighted_aucs(
        labels, deployed, weights
    )


def test_confidence_interval_matches_reference_bootstrap_with_same_weights(
    spark, many_ranges
):
    rng, rows = random.Random(5), []
    for category, accounts, signal in (
        ("UP", 60, 0.5),
        ("DOWN", 60, -0.5),
        ("FEW", 9, 0.9),
        ("__ALL__", 40, 0.0),
    ):
        for account in range(accounts):
            for _ in range(rng.randint(1, 6)):
                label = int(rng.random() < 0.2 + 0.4 * (account % 2))
                scores = round(rng.random() + signal * label, 1), round(rng.random(), 1)
                rows.append(
                    (
                        f"C{account}",
                        "FLUID",
                        category,
                        "01234",
                        LAST_MONDAY,
                        label,
                        *scores,
                    )
                )
    pairs_df = literal_frame(
        spark,
        [*rows, ("C0", "FLUID", "LOYAL", "01234", LAST_MONDAY, 0, 0.1, 0.2)],
        PAIRS_SCHEMA,
    )
    settings = replace(DEFAULTS, bootstrap_draws=60)
    report = sorted(compare_models(pairs_df, settings).collect())
    assert sorted(compare_models(pairs_df.repartition(5), settings).collect()) == report
    assert [
        (row.category, row.verdict) for row in report if row.verdict != "INCONCLUSIVE"
    ] == [("DOWN", "WORSE"), ("UP", "BETTER")]
    assert report.pop(2) == (False, "LOYAL", 1, 1, *[None] * 6, "INCONCLUSIVE")

    hashed_pairs = (
        pairs_df.withColumn("account", xxhash64(*ACCOUNT_KEYS)).toArrow().to_pylist()
    )
    for row in report:
        group_pairs = [
            pair
            for pair in hashed_pairs
            if row.is_total or pair["category"] == row.category
        ]
        accounts = np.array([pair["account"] for pair in group_pairs])
        retired, deployed = reference_auc_pair(
            group_pairs, account_weights(accounts, 60)
        )
        gain = deployed[0] - retired[0]
        std_error = np.nanstd((deployed - retired)[1:], ddof=1)
        interval = (
            [None] * 3
            if row.category == "FEW"
            else [std_error, gain - 1.96 * std_error, gain + 1.96 * std_error]
        )
        assert row[2:-1] == pytest.approx(
            (
                len(group_pairs),
                len(set(accounts)),
                retired[0],
                deployed[0],
                gain,
                *interval,
            )
        )


def test_compare_models_returns_total_row_for_empty_input(spark):
    assert values(compare_models(literal_frame(spark, [], PAIRS_SCHEMA))) == [
        (True, "__ALL__", 0, 0, *[None] * 6, "INCONCLUSIVE")
    ]


def test_survival_curve_matches_hand_computed_values(spark):
    def make_customer_sales(customer: str, *days: int, **overrides) -> list[dict]:
        return [
            make_sale(add_days(LAST_MONDAY, day - 400), customer=customer, **overrides)
            for day in days
        ]

    sales = [
        *make_customer_sales("lost, and back a day too late", 0, 181),
        *make_customer_sales("lost, and back a day too late", 180, category="VALVES"),
        *make_customer_sales("lost on the last day", 220),
        *make_customer_sales("lost on the last day", 221, category="VALVES"),
        *make_customer_sales("whole account left", 0),
        *make_customer_sales("whole account left", 0, 181, category="VALVES"),
        *make_customer_sales("whole account left", 50, business_unit=None),
        *make_customer_sales("back just in time", 0, 180),
        *make_customer_sales("back just in time", 200, category="VALVES"),
        *make_customer_sales("still buying", 0, 150, 221),
        *make_customer_sales("new", 400, 401),
    ]
    lifetimes_df = survival.compute_lifetimes(
        make_df(spark, SALES_SCHEMA, sales), LAST_MONDAY
    ).filter("category = 'PUMPS'")
    assert values(survival.compute_survival_curves(lifetimes_df)) == [
        ("PUMPS", 0, 6, 0, 1, 1.0),
        ("PUMPS", 180, 5, 2, 1, pytest.approx(3 / 5)),
        ("PUMPS", 360, 2, 1, 0, pytest.approx(3 / 10)),
        ("PUMPS", 400, 1, 0, 1, pytest.approx(3 / 10)),
    ]
