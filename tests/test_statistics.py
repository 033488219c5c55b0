"""Tests for distributed ranks, quantiles, splits and metrics against in-memory reference calculations."""

import math
import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_position, col, desc, lit

from ebbwatch.errors import DataQualityError
from ebbwatch.operators import metrics, quantiles, ranking, splits
from ebbwatch.sources.scratch import checkpointed, literal_frame
from tests.builders import add_days, values
from tests.by_hand import reference_metrics

SCORED_SCHEMA = "split string, id int, label int, p_14 double"


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise offsets between range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.lognormal(5, 3, 4001) * rng.choice([-1, 1], 4001),
        "mostly_zero": np.where(rng.random(4001) < 0.7, 0.0, rng.random(4001)),
        "clustered": np.where(
            np.arange(4001) % 50 == 0, 1.001, 1 + rng.random(4001) * 1e-11
        ),
        "gappy": np.where(rng.random(4001) < 0.5, np.nan, rng.integers(0, 9, 4001)),
        "absent": np.full(4001, np.nan),
    }


def make_samples_df(spark, samples):
    rows = [
        [None if math.isnan(x) else float(x) for x in row]
        for row in zip(*samples.values(), strict=True)
    ]
    return literal_frame(spark, rows, ", ".join(f"{name} double" for name in samples))


def test_ranks_follow_global_order_across_range_partitions(spark, many_ranges):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 50, hash(id) % 100) AS size"
    )
    ranked_df = ranking.with_rank(df, [desc("size"), "id"], "place", total="total")
    actual = values(ranked_df, "place", "-size", "id", "total")
    assert len(ranked_df.inputFiles()) > 1
    assert [row[0] for row in actual] == list(range(1, 3001))
    assert [row[1:] for row in actual] == sorted(
        (-row.size, row.id, 3000) for row in df.collect()
    )


def test_checkpointed_ranks_are_written_in_order_without_extra_sort(
    spark, many_ranges, tmp_path, capsys
):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 50, hash(id) % 100) AS size"
    )
    ranked_df = ranking.with_rank(
        df, [desc("size"), "id"], "place", stored=checkpointed
    )
    ranked_df.write.parquet(str(tmp_path / "ranked"))
    files = sorted((tmp_path / "ranked").glob("part-*"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [row["place"] for row in written_rows] == list(
        range(1, 3001)
    )
    assert [(-row["size"], row["id"]) for row in written_rows] == sorted(
        (-row.size, row.id) for row in df.collect()
    )
    ranked_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_with_rank_handles_empty_input(spark):
    assert ranking.with_rank(spark.range(0), ["id"], "place").collect() == []


@pytest.mark.parametrize("parts", [2, 7])
def test_exact_quantiles_match_numpy(spark, samples, parts):
    actual = quantiles.exact_quantiles(
        make_samples_df(spark, samples), list(samples), parts
    )
    assert actual.pop("absent") == []
    for name, cut_points in actual.items():
        assert cut_points == pytest.approx(
            np.nanquantile(samples[name], np.arange(parts + 1) / parts),
            rel=1e-12,
            abs=0,
        )
    assert actual["clustered"][0] == samples["clustered"].min()


def test_median_is_exact_for_nearly_equal_values(spark, samples):
    median = quantiles.exact_quantiles(
        make_samples_df(spark, samples), ["clustered"], 2
    )["clustered"][1]
    assert median == np.median(samples["clustered"])


def test_exact_quantiles_merge_batches_without_unpivoting(spark, samples, monkeypatch):
    monkeypatch.delattr(quantiles, "_stacked")
    actual = quantiles.exact_quantiles(
        make_samples_df(spark, samples).repartition(5), ["spread", "mostly_zero"], 4
    )
    assert actual == {
        name: np.quantile(samples[name], np.linspace(0, 1, 5)).tolist()
        for name in actual
    }


def test_approx_deciles_stay_within_rank_error_bound(spark, samples):
    rows = quantiles.approx_deciles(
        make_samples_df(spark, samples), list(samples)
    ).collect()
    assert len(rows) == 9 * len(samples)
    for row in rows:
        non_null = samples[row.feature_name][~np.isnan(samples[row.feature_name])]
        assert (row.value_count, row.null_count) == (
            len(non_null),
            4001 - len(non_null),
        )
        assert (row.estimate is None) == (len(non_null) == 0)
        if len(non_null):
            assert (
                np.sum(non_null < row.estimate)
                <= (row.decile / 10 + 0.001) * len(non_null) + 1
            )
            assert (
                np.sum(non_null <= row.estimate)
                >= (row.decile / 10 - 0.001) * len(non_null) - 1
            )


def test_metrics_match_hand_computed_example(spark):
    rows = [
        ("test", 0, 1, 0.9),
        ("test", 1, 0, 0.8),
        ("test", 2, 1, 0.8),
        ("test", 3, 0, 0.1),
    ]
    actual = metrics.compute_classification_metrics(
        literal_frame(spark, rows, SCORED_SCHEMA), "split", ["id"]
    ).first()
    assert (
        actual.auc,
        actual.average_precision,
        actual.lift_at_10pct,
    ) == pytest.approx((0.875, 5 / 6, 2))


def test_metrics_match_reference_when_ties_span_range_partitions(spark, many_ranges):
    rng = random.Random(5)
    groups = {
        "tied": [
            (rng.randrange(2), rng.choice([0.2, 0.4, 0.4, round(rng.random(), 2)]))
            for _ in range(901)
        ],
        "perfect": [(int(i < 10), 1 - i / 99) for i in range(100)],
        "no positives": [(0, 0.1)] * 5,
        "no negatives": [(1, 0.5)] * 3,
    }
    rows = [
        (name, i, *row)
        for name, group_rows in groups.items()
        for i, row in enumerate(group_rows)
    ]
    scored_df = literal_frame(spark, rows, SCORED_SCHEMA)
    actual = {
        row.split: row.asDict()
        for row in metrics.compute_classification_metrics(
            scored_df, "split", ["id"]
        ).collect()
    }
    indexed_df = scored_df.withColumn(
        "no", array_position(lit(list(groups)), col("split"))
    )
    average_precisions = dict(
        metrics.average_precision(indexed_df, "no", ["id"]).collect()
    )
    for group_index, (name, group_rows) in enumerate(groups.items(), 1):
        expected = reference_metrics(*zip(*group_rows, strict=True))
        assert actual[name] == pytest.approx({"split": name} | expected)
        assert average_precisions.get(group_index) == pytest.approx(
            expected["average_precision"]
        )
    assert actual["perfect"]["lift_at_10pct"] == 10


def test_null_metric_fails_promotion_checks(spark):
    rows = [
        ("train", 0.95, 0.6, 5.0),
        ("valid", 0.70, 0.25, 3.0),
        ("test", None, 1.0, 1.0),
    ]
    metrics_df = literal_frame(
        spark,
        rows,
        "split string, auc double, average_precision double, lift_at_10pct double",
    )
    checks = metrics.evaluate_promotion_checks(metrics_df).first().asDict()
    failed_checks = {name for name, value in checks.items() if value is False}
    assert failed_checks == {
        "test_auc_gate",
        "auc_overfit_gate",
        "metrics_finite",
        "passed",
    }


def test_split_boundaries_are_89_and_179_days_before_latest_label(spark):
    latest_label_date = date(2025, 1, 1)
    rows = [
        (add_days(latest_label_date, -age_days), label)
        for age_days in (0, 89, 90, 179, 180, 400)
        for label in (0, 1)
    ]
    labelled_df = literal_frame(
        spark,
        [*rows, (add_days(latest_label_date, 7), None)],
        "snapshot_dt date, label int",
    )
    population_df = splits.select_training_population(labelled_df)
    computed_splits = splits.compute_splits(population_df)
    splits.require_trainable(computed_splits)
    positives_df = splits.with_split(population_df, computed_splits).filter("label = 1")
    assert [row[1] for row in values(positives_df, "snapshot_dt", "split")] == [
        "train",
        "valid",
        "valid",
        "test",
        "test",
    ]

    with pytest.raises(DataQualityError, match="one class"):
        splits.require_trainable(
            splits.compute_splits(population_df.filter("label = 0"))
        )
    with pytest.raises(DataQualityError, match="no labelled rows"):
        splits.require_trainable(splits.compute_splits(population_df.limit(0)))
