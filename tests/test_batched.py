"""Tests for batched histories and weekly snapshots against Spark window functions. The sales data is synthetic."""

import random
from datetime import date

import numpy as np
import pytest

from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import batched
from ebbwatch.operators.features import CATEGORY_FEATURES
from tests.builders import add_days, make_panels, make_sale
from tests.shuffles import physical_plan

START, END = date(2023, 1, 2), date(2025, 3, 3)
COLUMNS = [
    *SERIES_WEEK_KEYS,
    *CATEGORY_FEATURES,
    "category_future_days",
    "account_future_days",
    "label",
]


@pytest.fixture(scope="module")
def panels(spark):
    """Yield lazy and materialized panels whose accounts span Arrow batch boundaries."""
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    choices = dict(
        customer="AAAAAABCD",
        category="PPPQR",
        business_unit=[*"UUUV", None],
        invoiceid=[*"IJ", None],
    )
    sales = [make_sale(add_days(START, 300), customer="ONCE")]
    for _ in range(1200):
        keys = {name: rng.choice(options) for name, options in choices.items()}
        sales.append(
            make_sale(
                add_days(START, rng.randrange(830)),
                rng.randrange(1, 10**7) / 10**4,
                **keys
            )
        )
    lazy = make_panels(session, sales, END)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batched, "_WEEKS_AT_ONCE", 100)
        patch.setattr(batched, "_SPANS_AT_ONCE", 5)
        yield lazy, lazy.materialized()


def collect_sorted(df, keys=SERIES_WEEK_KEYS):
    return df.toArrow().sort_by([(key, "ascending") for key in keys]).to_pydict()


def test_materialized_panel_matches_lazy_exactly_without_window_functions(panels):
    lazy, materialized = panels
    expected = collect_sorted(
        lazy.labelled_categories(fallback_cycles=True).select(*COLUMNS)
    )
    assert set(expected["label"]) == {0, 1, None}
    assert (
        collect_sorted(
            materialized.labelled_categories(fallback_cycles=True).select(*COLUMNS)
        )
        == expected
    )
    features_df = materialized.labelled_features(COLUMNS, fallback_cycles=True)
    assert "Window" not in physical_plan(features_df)
    assert collect_sorted(features_df) == expected


def test_feature_subset_over_date_range_matches_lazy_panel(panels):
    lazy, materialized = (
        panel.between(date(2024, 2, 1), date(2024, 4, 1)) for panel in panels
    )
    features_df = materialized.labelled_features(
        ["recency_delta", "max_mgrl1_share_365_all", "spend_volatility_6m_all"]
    )
    assert collect_sorted(features_df) == collect_sorted(
        lazy.labelled_categories().select(*features_df.columns)
    )


def test_materialized_histories_preserve_weekly_purchases(panels):
    lazy, materialized = (
        collect_sorted(panel.weekly, [*SERIES_KEYS, "week"]) for panel in panels
    )
    assert materialized == lazy


def test_running_totals_raise_only_on_overflow_within_a_series():
    amounts = np.full(3, 2**62)
    assert (
        batched._running_totals(amounts, np.arange(3), np.arange(3)).tolist()
        == [2**62] * 3
    )
    with pytest.raises(OverflowError):
        batched._running_totals(amounts, np.array([0, 1]), np.array([0, 1, 1]))
