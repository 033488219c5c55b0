"""Queries for snapshots, certification and source data profiling."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import certify, dimensions, funnel, run_state
from ebbwatch.operators.source_profile import profile_sources
from ebbwatch.plans import cycle, load, snapshot
from ebbwatch.plans.run import REGISTRY
from ebbwatch.queries.extract import AS_OF, RUN_TIME, Extract
from ebbwatch.sources.csv_deliveries import parse_invoice_records
from ebbwatch.sources.readers import read_source, read_sources
from ebbwatch.sources.schemas import ALL_SOURCES, CUSTOMERS, INVOICES


def weekly_snapshot(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the snapshot job and return the weekly master table: all invoice lines joined to their dimensions."""
    run = Extract(spark, folder, as_of).scratch_run()
    run.adopt(folder, REGISTRY)
    return snapshot.run_snapshot(run, folder)


def certified_load(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the load job, using the folder as the weekly snapshot, and return the certified lines."""
    extract = Extract(spark, folder, as_of)
    tables = load.certify_sources(
        extract.scratch_run(), extract.sources, extract.monday
    )
    return tables["certified_lines"].selectExpr(*certify.CERTIFIED_COLUMNS)


def monday_run(
    spark: SparkSession, folder: str, as_of: date = date(2026, 9, 23)
) -> DataFrame:
    """Run the snapshot and certification on any day of the week, and return the row count of each output table."""
    return cycle.run_snapshot_and_certify(
        Extract(spark, folder, as_of).scratch_run(), folder
    )


def snapshot_changes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Snapshot the sources, snapshot them again a week later with changes applied, and return the keys that differ."""
    first_run = Extract(spark, folder, as_of).scratch_run()
    second_run = first_run.a_week_later()
    first_run.adopt(folder, REGISTRY)
    snapshot.run_snapshot(first_run, folder)
    snapshot.run_snapshot(second_run, folder, changes=True)
    return snapshot.compare_weeks(first_run.store, first_run.monday, second_run.monday)


def csv_invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the invoice lines from all delivered CSV files into one typed table, and return it."""
    extract = Extract(spark, folder)
    lines_df = parse_invoice_records(extract.table("invoice_csv_files"))
    return extract.scratch_run().store.table("delivered_invoices").replace(lines_df)


def register_snapshot(
    spark: SparkSession, folder: str, as_of: date = AS_OF, run_time: time = RUN_TIME
) -> DataFrame:
    """Register the week's snapshot as successful, and return the registry with the latest good snapshot flagged."""
    extract = Extract(spark, folder, as_of)
    run = extract.scratch_run(run_time)
    run.adopt(folder, REGISTRY)
    registry_df = snapshot.register_week(
        run, "SUCCESS", extract.table(INVOICES).count()
    )
    return run_state.with_latest_good_flag(registry_df).drop(
        "source_watermark", "started_at", "completed_at"
    )


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record and version count for each customer key."""
    return dimensions.deduplicate_dimension(
        read_source(spark, folder, CUSTOMERS), "customerkey"
    )


def conformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice lines with customer, category and business unit, excluding orphaned and invalid records."""
    return certify.conform_lines(Extract(spark, folder).matched)


def postal_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw postal code and country pair with its normalised values and invoice line count."""
    postal_codes_df = certify.summarize_postal_codes(
        read_source(spark, folder, INVOICES)
    )
    return postal_codes_df.select(
        "zipcode", "country", "postal_code", "country_iso", "line_count"
    )


def postal_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw postal code and country pair with the first validation rule it fails."""
    postal_codes_df = certify.summarize_postal_codes(
        read_source(spark, folder, INVOICES)
    )
    return postal_codes_df.select("zipcode", "country", "postal_code", "rule", "status")


def postal_anomalies(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Quarantine lines with an invalid postal code under the processing date, and return them."""
    extract = Extract(spark, folder, as_of)
    table = extract.scratch_run().store.table("postal_anomalies")
    return table.replace_day(
        certify.find_postal_anomalies(extract.judged, as_of), "processing_date", as_of
    )


def location_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the group, credit limit, sales rep, branch and IDs of each in-scope location, selected by revenue."""
    return Extract(spark, folder).attrs


def load_funnel(
    spark: SparkSession, folder: str, approximate: bool = False
) -> DataFrame:
    """Return the lines, sales, customers and postal codes remaining after each certification stage."""
    extract = Extract(spark, folder)
    return funnel.load_funnel(
        certify.with_postal_validation(extract.matched),
        extract.attrs,
        approximate=approximate,
    )


def approx_load_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load funnel with approximate distinct counts of customers and postal codes, for very large extracts."""
    return load_funnel(spark, folder, approximate=True)


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a profile of the five sources: size, date range, customer groups and data quality issues."""
    profile_df = profile_sources(read_sources(spark, folder, ALL_SOURCES))
    return (
        Extract(spark, folder)
        .scratch_run()
        .store.table("source_profile")
        .replace(profile_df)
    )


def foreign_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of invoice lines with a matching key in each dimension."""
    return dimensions.compute_key_coverage(read_sources(spark, folder, ALL_SOURCES))
