"""Incrementally update the live tables between weekly runs from newly landed files."""

from pyspark.sql import DataFrame

from ebbwatch.operators.run_state import get_latest_good_week
from ebbwatch.plans.run import REGISTRY, Run
from ebbwatch.plans.snapshot import read_snapshot
from ebbwatch.sources.schemas import CUSTOMERS, INVOICES, PRODUCTS, WAREHOUSES
from ebbwatch.streaming import invoices, scores
from ebbwatch.streaming.feeds import read_landing_stream, file_stream
from ebbwatch.streaming.sinks import make_append_writer, run_available_now


def ingest_invoice_stream(run: Run, landing_folder: str) -> dict[str, DataFrame]:
    """Certify new invoice files against the latest batch load and return the live tables by name."""
    spark, store = run.spark, run.store
    week = get_latest_good_week(store.read(REGISTRY))
    dimensions = {
        name: read_snapshot(store, name, week)
        for name in (CUSTOMERS, PRODUCTS, WAREHOUSES)
    }
    certifier = invoices.Certifier.of(
        dimensions, store.read("location_attrs"), run.settings
    )
    invoice_stream = read_landing_stream(spark, landing_folder, INVOICES)

    lines = certifier.certified(invoice_stream)
    tables = {}
    append_streams = {
        "certified_lines": lines,
        "postal_anomalies": certifier.anomalies(invoice_stream, run.as_of),
    }
    run_available_now(
        *(
            make_append_writer(df, f"{store.path}/live/{name}")
            for name, df in append_streams.items()
        )
    )
    for name, df in append_streams.items():
        tables[name] = spark.read.schema(df.schema).parquet(f"{store.path}/live/{name}")

    certified = file_stream(spark, f"{store.path}/live/certified_lines", lines.schema)
    week_sink = invoices.weekly_sink(store.table("live/weekly_totals"))
    day_sink = invoices.purchase_day_sink(
        store.table("live/purchase_days", file_format="parquet")
    )
    run_available_now(
        week_sink.writer(invoices.weekly_updates(certified)),
        day_sink.writer(invoices.purchase_day_updates(certified)),
    )
    cadence = invoices.compute_buying_cadence(day_sink.read(), run.as_of)
    return tables | {"weekly_purchases": week_sink.read(), "buying_cadence": cadence}


def ingest_score_stream(run: Run, landing_folder: str) -> dict[str, DataFrame]:
    """Merge new score log files into the table of latest scores per series and return it keyed by name."""
    sink = scores.score_sink(
        run.store.table("live/latest_scores", file_format="parquet")
    )
    run_available_now(
        sink.writer(read_landing_stream(run.spark, landing_folder, "score_log"))
    )
    return {"latest_scores": scores.get_latest_scores(sink.read(), run.settings)}
