"""Tests for calibration using only the held-out weekly snapshots. The data is synthetic."""

from datetime import date

from ebbwatch.model.bundle import Model
from ebbwatch.model.encoder import Encoder, Feature
from ebbwatch.operators.splits import compute_splits
from ebbwatch.plans.calibration import calibrate
from ebbwatch.plans.run import Run
from ebbwatch.sources.store import Store
from tests.builders import DEFAULT_SERIES, SERIES_SCHEMA, add_days, make_df, values


def test_calibration_with_precomputed_splits_does_not_need_train_rows(spark, tmp_path):
    snapshot_dates = [add_days(date(2024, 1, 1), 7 * i) for i in range(40)]
    rows = [
        DEFAULT_SERIES | {"snapshot_dt": day, "x": 1.0, "label": i % 2}
        for i, day in enumerate(snapshot_dates)
    ]
    panel_df = make_df(
        spark, f"{SERIES_SCHEMA}, snapshot_dt date, x double, label int", rows
    )
    run = Run(Store(spark, str(tmp_path)), date(2026, 1, 5))
    model = Model(Encoder((Feature("x", 0.0),)), (), ())
    splits = compute_splits(panel_df)
    holdout_result = values(
        calibrate(
            run,
            panel_df.filter(panel_df.snapshot_dt >= splits["valid"].first),
            model,
            splits,
        )
    )
    assert len(holdout_result) == 26 and holdout_result == values(
        calibrate(run, panel_df, model)
    )
