"""Splitting labelled rows by time, so that a model is always judged on later Mondays than it saw."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ebbwatch.errors import DataQualityError
from ebbwatch.settings import DEFAULTS, Settings

SPLIT_NAMES = ("train", "valid", "test")


@dataclass(frozen=True)
class Split:
    """The snapshot date range and label counts of one split."""

    first: date
    last: date
    rows: int
    positives: int

    @property
    def has_both_classes(self) -> bool:
        """Whether the split contains both positive and negative labels."""
        return 0 < self.positives < self.rows

    def holds(self) -> Column:
        """Return a predicate that is true when `snapshot_dt` is within the split's date range."""
        return col("snapshot_dt").between(self.first, self.last)


def select_training_population(
    labelled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return labelled rows on or after `settings.training_floor`. Only training-eligible rows have a label."""
    return labelled_df.filter(
        f"label IS NOT NULL AND snapshot_dt >= DATE'{settings.training_floor}'"
    )


def compute_splits(
    population: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, Split]:
    """Return the non-empty splits: test is the latest period, valid the preceding one and train everything earlier."""
    test_days = settings.test_days
    holdout_days = settings.test_days + settings.valid_days
    return _build_splits_by_age(
        _collect_weekly_label_counts(population),
        {
            "train": (holdout_days, math.inf),
            "valid": (test_days, holdout_days),
            "test": (0, test_days),
        },
    )


def build_purged_folds(
    population: DataFrame, num_folds: int, settings: Settings = DEFAULTS
) -> list[dict[str, Split]]:
    """Return each fold's non-empty splits, oldest fold first. Test periods are consecutive and end at the latest week.

    Splits within a fold are separated by a purge gap of as many weeks as a label takes to mature.
    """
    if num_folds < 1:
        raise ValueError("A backtest needs at least one fold")
    test_days, valid_days = (
        7 * math.ceil(days / 7) for days in (settings.test_days, settings.valid_days)
    )
    weekly_counts = _collect_weekly_label_counts(population)
    purge_days = 7 * (settings.maturity_days // 7)
    folds = []
    for test_offset in reversed(range(0, num_folds * test_days, test_days)):
        valid_offset = test_offset + test_days + purge_days
        train_offset = valid_offset + valid_days + purge_days
        age_ranges = {
            "train": (train_offset, math.inf),
            "valid": (valid_offset, valid_offset + valid_days),
            "test": (test_offset, test_offset + test_days),
        }
        folds.append(_build_splits_by_age(weekly_counts, age_ranges))
    return folds


def require_purged(splits: dict[str, Split], settings: Settings = DEFAULTS) -> None:
    """Raise `DataQualityError` if the label window of a split's last snapshot overlaps the next split (leakage)."""
    for earlier, later in pairwise(name for name in SPLIT_NAMES if name in splits):
        if (
            splits[earlier].last + timedelta(days=settings.maturity_days)
            >= splits[later].first
        ):
            raise DataQualityError(
                f"Labels of the {earlier} split look into the {later} split"
            )


def require_trainable(splits: dict[str, Split]) -> None:
    """Raise `DataQualityError` unless all three splits contain both classes."""
    for name in SPLIT_NAMES:
        if name not in splits:
            raise DataQualityError(f"The {name} split has no labelled rows")
        if not splits[name].has_both_classes:
            raise DataQualityError(f"The {name} split has only one class")


def with_split(population: DataFrame, splits: dict[str, Split]) -> DataFrame:
    """Add each row's `split` name and that split's first and last snapshot dates."""

    def build_split_expr(template: str, sql_type: str) -> str:
        cases = (
            f"if(snapshot_dt <= DATE'{split.last}', {template.format(name=name, split=split)}, NULL)"
            for name, split in splits.items()
        )
        return f"coalesce({', '.join([*cases, f'CAST(NULL AS {sql_type})'])})"

    return population.selectExpr(
        "*",
        build_split_expr("'{name}'", "STRING") + " AS split",
        build_split_expr("DATE'{split.first}'", "DATE") + " AS split_first_dt",
        build_split_expr("DATE'{split.last}'", "DATE") + " AS split_last_dt",
    )


def _collect_weekly_label_counts(population: DataFrame) -> list[Row]:
    return sorted(
        population.groupBy("snapshot_dt").agg(count("*"), F.sum("label")).collect()
    )


def _build_splits_by_age(
    weekly_counts: list[Row], age_ranges: dict[str, tuple[int, float]]
) -> dict[str, Split]:
    """Build the non-empty splits, each defined by a half-open range of days before the latest snapshot."""
    splits = {}
    for name, (min_age, max_age) in age_ranges.items():
        if rows := [
            row
            for row in weekly_counts
            if min_age
            <= (weekly_counts[-1].snapshot_dt - row.snapshot_dt).days
            < max_age
        ]:
            dates, counts, positives = zip(*rows, strict=True)
            splits[name] = Split(dates[0], dates[-1], sum(counts), sum(positives))
    return splits
