"""Tests for selecting the panel rows used in monitoring, using synthetic rows."""

from datetime import date

from ebbwatch.operators import drift
from tests.builders import DEFAULT_SERIES, SERIES_SCHEMA, make_df, values

SCORED, OTHER = date(2024, 1, 1), date(2024, 1, 8)
FEATURES_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in drift.NUMERIC_FEATURES),
        *(f"{name} string" for name in drift.CATEGORICAL_FEATURES),
    ]
)
SCHEMA = f"{SERIES_SCHEMA}, snapshot_dt date, {FEATURES_SCHEMA}, label int"


def test_unscored_snapshots_keep_only_labelled_rows_with_null_series_keys(spark):
    rows = [
        DEFAULT_SERIES | {"snapshot_dt": day, "label": label}
        for day in (SCORED, OTHER)
        for label in (1, None)
    ]
    monitored_df = drift.select_monitored_rows(make_df(spark, SCHEMA, rows), [SCORED])
    expected = [(SCORED, 1, "ACME"), (SCORED, None, "ACME"), (OTHER, 1, None)]
    assert values(monitored_df, "snapshot_dt", "label", "customer") == expected
