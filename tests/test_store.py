"""Tests for table storage and scratch directories."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from ebbwatch.errors import MissingInputError
from ebbwatch.session import run_concurrently
from ebbwatch.sources.formats import FORMATS
from ebbwatch.sources.scratch import (
    get_checkpoint_root,
    literal_frame,
    materialize,
    materialize_all,
    scratch_scope,
)
from ebbwatch.sources.store import Store, Table
from tests.builders import values

MONDAYS = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]


@pytest.fixture(params=FORMATS)
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "table"), request.param)


def dated(spark, *rows):
    return literal_frame(
        spark,
        [(MONDAYS[week_index], text) for week_index, text in rows],
        "day date, text string",
    )


def test_round_trip_preserves_schema_and_values(spark, table):
    texts = [
        None,
        "",
        " padded\t",
        "007",
        'a "b", c\\',
        "line\nbreak",
        "cr\r\nlf",
        "\\N",
        "null",
        "#",
        "é€𝄞",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 0.1 + 0.2, Decimal("12.3400"), timestamp, date(2024, 1, 1), True)
        for text in texts
    ] + [(None,) * 6]
    input_df = literal_frame(
        spark,
        rows,
        "t string, x double, m decimal(18,4), at timestamp_ntz, d date, b boolean",
    )
    stored_df = table.replace(input_df)
    assert stored_df.dtypes == input_df.dtypes
    assert values(stored_df) == values(input_df)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(dated(spark, (0, "kept")))
    failing_df = spark.range(4).selectExpr(
        "current_date() AS day", "if(id = 3, raise_error('stop'), 'lost') AS text"
    )
    for write in (
        table.replace,
        table.append,
        lambda df: table.replace_days(df, "day"),
    ):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert values(table.read(), "text") == ["kept"]
    assert values(table.append(dated(spark, (1, "added"))), "text") == ["added", "kept"]


def test_superseded_versions_stay_readable_and_are_listed_for_cleanup(
    spark, table, tmp_path
):
    v1_df = table.replace(dated(spark, (0, "old")))
    v2_df = table.replace(v1_df.selectExpr("day", "upper(text) AS text"))
    assert (values(v1_df, "text"), values(v2_df, "text")) == (["old"], ["OLD"])
    assert values(table.create(dated(spark, (0, "ignored"))), "text") == ["OLD"]
    assert [
        Path(path).name for path in Store(spark, str(tmp_path)).superseded("table")
    ] == ["version=1"]


def test_upsert_is_idempotent(spark, table):
    table.upsert(dated(spark, (0, "a"), (1, "b")), ["day"])
    for _ in range(2):
        stored_df = table.upsert(dated(spark, (1, "B"), (2, "c")), ["day"])
        assert values(stored_df) == [
            (MONDAYS[0], "a"),
            (MONDAYS[1], "B"),
            (MONDAYS[2], "c"),
        ]


def test_replace_days_overwrites_only_affected_partitions(spark, table):
    original_files = table.replace_days(
        dated(spark, (0, "a"), (1, "b"), (2, "c")), "day"
    ).inputFiles()
    stored_df = table.replace_days(dated(spark, (1, "B")), "day", days=[MONDAYS[2]])
    assert values(stored_df) == [(MONDAYS[0], "a"), (MONDAYS[1], "B")]
    assert len(set(original_files) & set(stored_df.inputFiles())) == 1
    assert table.replace_day(dated(spark), "day", MONDAYS[0]).isEmpty()
    assert values(table.read()) == [(MONDAYS[1], "B")]
    assert table.days() == MONDAYS[:2]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    df = materialize(spark.range(100).selectExpr("uuid() AS id"))
    assert values(df, "id") == values(df, "id")
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = [
            file
            for df in materialize_all(outer_df, spark.range(5))
            for file in df.inputFiles()
        ]
        assert all(Path(urlparse(file).path).exists() for file in files)
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_session_requires_shared_checkpoint_directory():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
