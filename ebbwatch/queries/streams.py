"""Streaming jobs that replay a stored table until all available data is processed."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.certify import CERTIFIED_COLUMNS
from ebbwatch.queries.extract import AS_OF, Extract
from ebbwatch.session import run_concurrently
from ebbwatch.sources.schemas import INVOICES
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.store import Table
from ebbwatch.streaming import invoices, scores
from ebbwatch.streaming.feeds import file_stream, replay_as_stream
from ebbwatch.streaming.sinks import make_append_writer, run_available_now

BATCHES = 3


def stream_certified_lines(
    spark: SparkSession, folder: str, as_of: date = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Certify the invoice stream, quarantine invalid postal codes, and return the certified lines."""
    certifier, invoice_stream = _invoice_stream(spark, folder, batches)
    output_dir = create_scratch_folder(spark)
    certified_df = certifier.certified(invoice_stream).selectExpr(*CERTIFIED_COLUMNS)
    run_available_now(
        make_append_writer(certified_df, f"{output_dir}/certified_lines"),
        make_append_writer(
            certifier.anomalies(invoice_stream, as_of), f"{output_dir}/postal_anomalies"
        ),
    )
    return spark.read.schema(certified_df.schema).parquet(
        f"{output_dir}/certified_lines"
    )


def stream_weekly_purchases(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update weekly totals per series from the invoice stream and return the final totals."""
    sink = invoices.weekly_sink(Table(spark, create_scratch_folder(spark)))
    run_available_now(
        sink.writer(invoices.weekly_updates(_certified_stream(spark, folder, batches)))
    )
    return sink.read()


def stream_buying_cadence(
    spark: SparkSession, folder: str, as_of: date = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update each series' buying cycle from the invoice stream and return how overdue it is."""
    sink = invoices.purchase_day_sink(Table(spark, create_scratch_folder(spark)))
    run_available_now(
        sink.writer(
            invoices.purchase_day_updates(_certified_stream(spark, folder, batches))
        )
    )
    return invoices.compute_buying_cadence(sink.read(), as_of)


def stream_latest_scores(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the score log and return the latest risk score and most recent change for each series."""
    sink = scores.score_sink(Table(spark, create_scratch_folder(spark)))
    run_available_now(
        sink.writer(replay_as_stream(spark, folder, "score_log", batches))
    )
    return scores.get_latest_scores(sink.read())


def _certified_stream(spark: SparkSession, folder: str, batches: int) -> DataFrame:
    """Write certified invoice lines to a staging table and stream it back in the same number of micro-batches."""
    certifier, invoice_stream = _invoice_stream(spark, folder, batches)
    path = f"{create_scratch_folder(spark)}/certified_lines"
    certified_df = certifier.certified(invoice_stream)
    run_available_now(make_append_writer(certified_df, path))
    files = spark.read.schema(certified_df.schema).parquet(path).inputFiles()
    return file_stream(
        spark, path, certified_df.schema, math.ceil(len(files) / batches)
    )


def _invoice_stream(spark: SparkSession, folder: str, batches: int) -> list:
    """Return a certifier built from the static tables as of last Monday's load, and the invoice stream."""
    extract = Extract(spark, folder)
    return run_concurrently(
        spark,
        lambda: invoices.Certifier.of(extract.sources, extract.attrs),
        lambda: replay_as_stream(spark, folder, INVOICES, batches),
    )
