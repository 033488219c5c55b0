"""Stage 1: take the weekly snapshot of the warehouse sources."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.errors import DataQualityError, MissingInputError
from ebbwatch.operators.changes import apply_invoice_changes, changed_keys
from ebbwatch.operators.dimensions import build_master_table
from ebbwatch.operators.run_state import MASTER_DATASET, require_good_weeks
from ebbwatch.plans.run import REGISTRY, Run, count_table_rows, utc_now
from ebbwatch.session import run_concurrently
from ebbwatch.sources.readers import read_sources
from ebbwatch.sources.schemas import (
    ALL_SOURCES,
    INVOICE_CHANGES,
    INVOICES,
    NEXT_SUFFIX,
    SCHEMAS,
)
from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import Store

STAGE = "snapshot"
WEEK = "snapshot_week"

# Maximum relative row count difference between the master table and the invoices. More indicates a broken join.
MAX_ROW_DRIFT = 0.05


def run_snapshot(run: Run, source_folder: str, changes: bool = False) -> DataFrame:
    """Write the five sources and the wide master table to the run's week partition, and return the master table.

    The week is registered as successful last, so an incomplete snapshot is never loaded. A rerun overwrites
    only its own week. With `changes`, the change files delivered with the sources are applied first.
    """
    sources = (changed_sources if changes else read_sources)(
        run.spark, source_folder, ALL_SOURCES
    )
    if run.monday in run.store.table(MASTER_DATASET).days():
        # Until the rerun completes, the week's tables hold a mix of old and new snapshots.
        register_week(run, "RUNNING", None)

    tables = sources | {MASTER_DATASET: build_master_table(sources)}
    write_tasks = (
        partial(run.store.table(name).replace_day, df, WEEK, run.monday)
        for name, df in tables.items()
    )
    snapshots = dict(
        zip(tables, run_concurrently(run.spark, *write_tasks), strict=True)
    )

    row_counts = count_table_rows(snapshots)
    if (
        abs(row_counts[MASTER_DATASET] - row_counts[INVOICES])
        > MAX_ROW_DRIFT * row_counts[INVOICES]
    ):
        raise DataQualityError(
            f"{row_counts[INVOICES]} invoice lines became {row_counts[MASTER_DATASET]} master rows"
        )
    register_week(run, "SUCCESS", row_counts[MASTER_DATASET])
    run.log_finished(
        STAGE, row_counts, snapshot_week=run.monday, batch_id=_make_batch_id(run)
    )
    return snapshots[MASTER_DATASET]


def register_week(run: Run, status: str, row_count: int | None) -> DataFrame:
    """Upsert the run's week into the snapshot registry and return the registry."""
    completed_at = None if status == "RUNNING" else max(utc_now(), run.started_at)
    row = (
        MASTER_DATASET,
        run.monday,
        _make_batch_id(run),
        status,
        row_count,
        None,
        run.started_at,
        completed_at,
        None,
    )
    entry = literal_frame(run.spark, [row], SCHEMAS[REGISTRY])
    return run.store.table(REGISTRY).upsert(entry, ["dataset_name", WEEK])


def read_snapshot(store: Store, name: str, week: date) -> DataFrame:
    """Read one week's snapshot of a source or the master table, without the partition column."""
    table = store.table(name)
    if week not in table.days():
        raise MissingInputError(f"{table.path} holds no snapshot of the week {week}")
    return table.read().filter(col(WEEK) == week).drop(WEEK)


def compare_weeks(store: Store, earlier_week: date, later_week: date) -> DataFrame:
    """Diff two successful snapshots, store the changed invoice and dimension keys under the later week, and return them."""
    require_good_weeks(store.read(REGISTRY), earlier_week, later_week)
    snapshots = (
        {name: read_snapshot(store, name, week) for name in ALL_SOURCES}
        for week in (earlier_week, later_week)
    )
    return (
        store.table("snapshot_changes")
        .replace_day(changed_keys(*snapshots), WEEK, later_week)
        .drop(WEEK)
    )


def changed_sources(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the invoices and the named dimensions with their accompanying change files applied."""
    dimensions = [name for name in names if name != INVOICES]
    tables = read_sources(
        spark,
        folder,
        [INVOICES, INVOICE_CHANGES, *(name + NEXT_SUFFIX for name in dimensions)],
    )
    invoices = apply_invoice_changes(tables[INVOICES], tables[INVOICE_CHANGES])
    return {INVOICES: invoices} | {
        name: tables[name + NEXT_SUFFIX] for name in dimensions
    }


def _make_batch_id(run: Run) -> str:
    return run.run_id("LOCAL_BATCH")
