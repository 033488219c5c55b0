"""Run context shared by all stages: the store, dates, settings and run log."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get_json_object, lit, max_by

from ebbwatch.functions.dates import get_week_start_date
from ebbwatch.session import run_concurrently
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.readers import read_source
from ebbwatch.sources.store import Store

REGISTRY = "snapshot_registry"
RUN_LOG = "run_log"
# Failures are logged separately, so a resumed run produces the same run log as an uninterrupted one.
FAILURES = "_failures"

# Each log entry is appended as a separate file, so the log is compacted after this many entries.
_ENTRIES_PER_COMPACTION = 25


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A pipeline run for one as-of date. Wall-clock time affects only IDs and timestamps, never results."""

    store: Store
    as_of: date
    settings: Settings = DEFAULTS
    started_at: datetime = field(default_factory=utc_now)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by this run."""
        return self.store.spark

    @property
    def monday(self) -> date:
        """The Monday on or before the as-of date, used as the snapshot week and the panel end date."""
        return get_week_start_date(self.as_of)

    def a_week_later(self) -> "Run":
        """Return a run for the following week that uses the same store."""
        return replace(self, as_of=self.as_of + timedelta(weeks=1))

    def run_id(self, prefix: str, monday: date | None = None) -> str:
        """Build an ID such as SCORE_20260921_060000 from the prefix, the Monday and the run's start time."""
        return f"{prefix}_{monday or self.monday:%Y%m%d}_{self.started_at:%H%M%S}"

    def adopt(self, folder: str, *table_names: str) -> None:
        """Seed state tables, such as the registry, from `folder` unless they already exist in the store."""

        def seed_table(name: str) -> None:
            self.store.table(name).create(
                read_source(self.spark, folder, name, optional=True)
            )

        run_concurrently(
            self.spark, *(partial(seed_table, name) for name in table_names)
        )

    def log_finished(
        self, stage: str, row_counts: Mapping[str, int], **details: object
    ) -> None:
        """Log that a stage completed for this Monday, with its row counts."""
        self._log(
            RUN_LOG,
            stage,
            {
                "status": "PASS",
                "finished": self.monday,
                "rows": dict(row_counts),
                **details,
            },
        )

    def log_failed(self, stage: str, error: Exception) -> None:
        """Log a stage failure and the error that caused it."""
        self._log(
            FAILURES,
            stage,
            {"status": "FAIL", "error": f"{type(error).__name__}: {error}"},
        )

    def finished_stages(self) -> dict[str, int]:
        """Map each stage whose latest attempt was for this Monday and succeeded to its log entry ID."""
        logs = [
            log
            for log in map(self.store.read_optional, (RUN_LOG, FAILURES))
            if log is not None
        ]
        if not logs:
            return {}
        # A failure shares its ID with the next run log entry, which takes precedence in the tie-break.
        latest_entry = expr(
            "max(struct(entry_id, get_json_object(payload, '$.finished') AS finished)) AS entry"
        )
        completed = (
            reduce(DataFrame.union, logs)
            .groupBy("stage")
            .agg(latest_entry)
            .filter(f"entry.finished = '{self.monday}'")
        )
        return dict(completed.select("stage", "entry.entry_id").collect())

    def last_report(self, stage: str) -> dict:
        """Return the payload of the stage's latest successful run for any Monday, or an empty dict if there is none."""
        log = self.store.read_optional(RUN_LOG)
        if log is None:
            return {}
        finished = log.filter(
            (log.stage == stage) & get_json_object("payload", "$.finished").isNotNull()
        )
        return json.loads(
            finished.agg(max_by("payload", "entry_id")).first()[0] or "{}"
        )

    def _log(self, table_name: str, stage: str, payload: dict) -> None:
        existing_log = self.store.read_optional(RUN_LOG)
        entry = (
            self.spark.range(0).toDF("entry_id")
            if existing_log is None
            else existing_log
        ).select(
            expr("coalesce(max(entry_id), 0) + 1 AS entry_id"),
            lit(stage).alias("stage"),
            expr(f"TIMESTAMP_NTZ'{utc_now()}' AS logged_at"),
            lit(json.dumps({"snapshot_dt": self.monday, **payload}, default=str)).alias(
                "payload"
            ),
        )
        table = self.store.table(table_name)
        log = table.append(entry)
        if table.version() % _ENTRIES_PER_COMPACTION == 0:
            table.replace(log.coalesce(1))


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single Spark query."""
    count_dfs = (df.selectExpr(f"'{name}'", "count(*)") for name, df in tables.items())
    row_counts = dict(reduce(DataFrame.union, count_dfs).collect())
    return {name: row_counts[name] for name in tables}
