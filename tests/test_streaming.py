"""Tests for streaming queries, including checkpoint restarts with late and duplicate rows."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ebbwatch.errors import MissingInputError
from ebbwatch.operators import certify
from ebbwatch.sources.schemas import INVOICES
from ebbwatch.sources.store import Table
from ebbwatch.streaming import invoices, scores
from ebbwatch.streaming.feeds import read_landing_stream, replay_as_stream
from ebbwatch.streaming.sinks import KeyedSink, make_append_writer, run_available_now
from tests.builders import make_source, sources, values


@pytest.fixture(scope="module")
def certifier(spark):
    tables = sources(spark)
    return invoices.Certifier.of(
        tables, certify.location_attrs(tables, certify.Lookups.of(tables))
    )


def write_landing_file(spark, base_dir, source_name, rows):
    """Append one Parquet file to the landing directory and return a stream that reads the directory."""
    make_source(spark, source_name, rows).coalesce(1).write.parquet(
        str(base_dir / "landing"), mode="append"
    )
    return read_landing_stream(
        spark, str(base_dir / "landing"), source_name, files_per_batch=1
    )


def make_invoice_line(day, invoice_id="A", **overrides):
    return {"invoicedate": datetime(2024, 1, day), "invoiceid": invoice_id} | overrides


def test_restarted_stream_keeps_duplicates_without_reprocessing_files(
    spark, certifier, tmp_path
):
    for rows in (
        [
            make_invoice_line(1),
            make_invoice_line(1),
            make_invoice_line(2, zipcode="00000"),
        ],
        [make_invoice_line(1), make_invoice_line(3, quantity=0)],
    ):
        stream_df = write_landing_file(spark, tmp_path, INVOICES, rows)
        run_available_now(
            make_append_writer(
                certifier.certified(stream_df), str(tmp_path / "certified")
            ),
            make_append_writer(
                certifier.anomalies(stream_df, date(2024, 2, 1)),
                str(tmp_path / "anomalies"),
            ),
        )
    assert (
        values(spark.read.parquet(str(tmp_path / "certified")), "purchase_dt")
        == [date(2024, 1, 1)] * 3
    )
    assert values(spark.read.parquet(str(tmp_path / "anomalies")), "zipcode_raw") == [
        "00000"
    ]


def test_batch_replay_after_crash_is_idempotent(
    spark, certifier, tmp_path, monkeypatch
):
    def crashing_upsert(self, batch_df, batch_id, original_upsert=KeyedSink.upsert):
        original_upsert(self, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError(
                "stopped after the write but before the progress was saved"
            )

    write_landing_file(
        spark, tmp_path, INVOICES, [make_invoice_line(2), make_invoice_line(30, "B")]
    )
    stream_df = write_landing_file(
        spark,
        tmp_path,
        INVOICES,
        [make_invoice_line(8), make_invoice_line(3, None), make_invoice_line(4, "C")],
    )
    updates_df = invoices.weekly_updates(certifier.certified(stream_df))
    sink = replace(
        invoices.weekly_sink(Table(spark, str(tmp_path / "weeks"))), parts_per_merge=2
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedSink, "upsert", crashing_upsert)
        run_available_now(sink.writer(updates_df))
    (query,) = run_available_now(sink.writer(updates_df))
    assert values(
        sink.read(),
        "snapshot_dt",
        "line_count",
        "amount",
        "invoice_count",
        "last_purchase_dt",
    ) == [
        (date(2024, 1, 8), 4, 400.0, 2, date(2024, 1, 8)),
        (date(2024, 2, 5), 1, 100.0, 1, date(2024, 1, 30)),
    ]
    assert query.lastProgress.numInputRows == 3
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_late_arriving_purchase_splits_existing_purchase_gap(
    spark, certifier, tmp_path
):
    sink = invoices.purchase_day_sink(Table(spark, str(tmp_path / "days")))
    results = []
    for rows in (
        [make_invoice_line(21)],
        [make_invoice_line(1), make_invoice_line(21)],
        [make_invoice_line(6), make_invoice_line(8)],
    ):
        certified_df = certifier.certified(
            write_landing_file(spark, tmp_path, INVOICES, rows)
        )
        run_available_now(sink.writer(invoices.purchase_day_updates(certified_df)))
        cadence_df = invoices.compute_buying_cadence(sink.read(), date(2024, 1, 31))
        results += values(cadence_df, "purchase_days", "median_gap", "overdue_ratio")
    assert results == [(1, None, None), (2, 20.0, 0.5), (4, 5.0, 2.0)]
    assert values(
        invoices.compute_buying_cadence(sink.read(), date(2024, 1, 7)),
        "purchase_days",
        "recency_days",
    ) == [(2, 1)]
    assert invoices.compute_buying_cadence(sink.read(), date(2023, 12, 31)).isEmpty()


def test_late_rerun_updates_previous_score_but_not_latest(spark, tmp_path):
    def make_score_row(rowseq, day, probability):
        return {
            "rowseq": rowseq,
            "snapshot_dt": date(2024, 1, day),
            "p_14": probability,
        }

    sink = scores.score_sink(Table(spark, str(tmp_path / "latest")))
    results = []
    batches = (
        [make_score_row(5, 22, 0.5)],
        [make_score_row(1, 8, 0.1), make_score_row(4, 22, 0.9)],
        [make_score_row(7, 8, 0.25), make_score_row(8, 1, 0.7)],
    )
    for rows in batches:
        run_available_now(
            sink.writer(
                write_landing_file(
                    spark, tmp_path, "score_log", [*rows, make_score_row(9, 29, None)]
                )
            )
        )
        results += values(
            scores.get_latest_scores(sink.read()),
            "p_14",
            "risk_tier",
            "previous_p_14",
            "risk_change",
        )
    assert results == [
        (0.5, "High", None, None),
        (0.5, "High", 0.1, 40.0),
        (0.5, "High", 0.25, 25.0),
    ]


def test_compacts_small_batches_without_reading_or_rewriting_large_part(
    spark, tmp_path
):
    sink = replace(scores.score_sink(Table(spark, str(tmp_path))), parts_per_merge=3)
    sink.upsert(
        make_source(spark, "score_log", [{"zipcode": str(i)} for i in range(10_000)]), 0
    )
    (large_file,) = (Path(urlparse(uri).path) for uri in sink.table.read().inputFiles())
    original_bytes = large_file.read_bytes()
    large_file.write_bytes(bytes(len(original_bytes)))
    for batch_id in range(1, 4):
        sink.upsert(
            make_source(
                spark,
                "score_log",
                [{"zipcode": "7", "rowseq": 10**6 + batch_id, "p_14": batch_id / 10}],
            ),
            batch_id,
        )
    large_file.write_bytes(original_bytes)
    assert sink.table.read().count() == 10_001
    assert values(scores.get_latest_scores(sink.read()), "count(*)", "min(p_14)") == [
        (10_000, 0.3)
    ]


@pytest.mark.parametrize("files", [1, 2, 3, 12])
def test_replay_normalizes_column_names_and_types_for_any_file_count(
    spark, tmp_path, files
):
    lines_df = make_source(
        spark, INVOICES, [make_invoice_line(day, f"I{day}") for day in range(1, 25)]
    )
    raw_df = lines_df.withColumnRenamed("productkey", "Product_Key").withColumns(
        {
            "quantity": col("quantity").cast("int"),
            "invoicedate": col("invoicedate").cast("string"),
        }
    )
    raw_df.repartition(files).write.parquet(str(tmp_path / f"{INVOICES}.parquet"))
    run_available_now(
        make_append_writer(
            replay_as_stream(spark, str(tmp_path), INVOICES, batches=3),
            str(tmp_path / "out"),
        )
    )
    assert values(spark.read.parquet(str(tmp_path / "out"))) == values(lines_df)


def test_landing_stream_accepts_column_name_variants_but_rejects_missing_columns(
    spark, tmp_path
):
    lines_df = make_source(spark, INVOICES, [make_invoice_line(1)])
    landing_path = str(tmp_path / "landing")
    with pytest.raises(MissingInputError, match="No file"):
        read_landing_stream(spark, landing_path, INVOICES)
    lines_df.drop("productkey").write.parquet(str(tmp_path / "short"))
    with pytest.raises(MissingInputError, match="productkey"):
        read_landing_stream(spark, str(tmp_path / "short"), INVOICES)
    for column_name in ("Product_Key", "productkey"):
        lines_df.withColumnRenamed("productkey", column_name).write.parquet(
            landing_path, mode="append"
        )
    run_available_now(
        make_append_writer(
            read_landing_stream(spark, landing_path, INVOICES), str(tmp_path / "out")
        )
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "productkey") == [
        "P1",
        "P1",
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replays_all_table_rows_across_micro_batches(spark, tmp_path, files):
    make_source(spark, "score_log", [{}] * 600).repartition(files).write.parquet(
        str(tmp_path / "score_log.parquet")
    )
    batch_sizes = []
    stream_df = replay_as_stream(spark, str(tmp_path), "score_log", batches=3)
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 600)
