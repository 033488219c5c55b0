"""Tests for reclaiming shuffle disk space in long-running jobs."""

import time

import pyarrow.parquet as pq

from ebbwatch import session
from ebbwatch.plans import features, load
from tests.builders import sources, values


def test_long_step_releases_only_unreferenced_shuffles(spark, monkeypatch):
    def run_shuffle() -> tuple:
        rdd = spark.range(100).repartition(3).rdd
        jvm_rdd = rdd._jrdd.rdd()
        while "Shuffle" not in jvm_rdd.dependencies().head().toString():
            jvm_rdd = jvm_rdd.dependencies().head().rdd()
        assert rdd.count() == 100
        return rdd, jvm_rdd.dependencies().head().shuffleId()

    monkeypatch.setattr(session, "LONG_STEP_SECONDS", 0)
    with session.releasing_shuffles(spark):
        (rdd, live_shuffle_id), stale_shuffle_id = run_shuffle(), run_shuffle()[1]
    tracker = spark.sparkContext._jsc.env().mapOutputTracker()
    deadline = time.monotonic() + 30
    while tracker.containsShuffle(stale_shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not tracker.containsShuffle(stale_shuffle_id)
        and tracker.containsShuffle(live_shuffle_id)
        and rdd.count() == 100
    )
