"""Streaming certification of invoice lines and the running aggregates derived from them.

Certification runs as a separate stateless stream because only stateless streams get adaptive query execution,
which splits skewed customer partitions. The stateful streams then read the certified lines and need no joins.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    current_timestamp,
    expr,
    sort_array,
)

from ebbwatch.functions.dates import first_snapshot_date
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import certify
from ebbwatch.operators.purchases import with_median_gap
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.scratch import materialize_all
from ebbwatch.sources.store import Table
from ebbwatch.streaming.sinks import KeyedSink, keep_latest_by


@dataclass(frozen=True)
class Certifier:
    """The static side of the stream-static joins: dimensions and location attributes from the last load."""

    lookups: certify.Lookups
    attrs: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def of(
        cls,
        dimensions: Mapping[str, DataFrame],
        attrs: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> "Certifier":
        """Materialize the static side once so it is not recomputed for every micro-batch."""
        *lookups, attrs = materialize_all(
            *certify.Lookups.of(dimensions, settings), attrs
        )
        return cls(certify.Lookups(*lookups), attrs, settings)

    def certified(self, invoices: DataFrame) -> DataFrame:
        """Return the lines that the weekly load would certify."""
        return certify.certified_lines(
            certify.filter_valid_sales(self._judged(invoices), self.settings),
            self.attrs,
        )

    def anomalies(self, invoices: DataFrame, processing_date: date) -> DataFrame:
        """Return the lines that the weekly load would quarantine for failing postal code validation."""
        return certify.find_postal_anomalies(self._judged(invoices), processing_date)

    def _judged(self, invoices: DataFrame) -> DataFrame:
        joined_df = certify.join_dimensions(invoices, self.lookups)
        return certify.with_postal_validation(
            certify.conform_lines(joined_df, self.settings)
        )


def weekly_updates(certified_df: DataFrame) -> DataFrame:
    """Aggregate running totals per series and Monday snapshot, both overall (null `invoiceid`) and per invoice.

    A late line updates its own week, however old. Each invoice is a separate state key rather than a set member,
    so a series with millions of invoices is distributed across all tasks and benefits from partial aggregation.
    """
    lines = certified_df.filter("business_unit IS NOT NULL").withColumns(
        {
            "snapshot_dt": first_snapshot_date("purchase_dt"),
            "batch_time": current_timestamp(),
        }
    )
    return (
        lines.withColumn(
            "invoiceid", expr("explode(array_distinct(array(NULL, invoiceid)))")
        )
        .groupBy(*SERIES_WEEK_KEYS, "invoiceid")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").cast("double").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.max("purchase_dt").alias("last_purchase_dt"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def weekly_sink(table: Table) -> KeyedSink:
    """Build a sink with one row per series and week. Each `weekly_updates` batch adds totals and new invoice counts."""

    def aggregate_weekly(
        df: DataFrame, order_expr: str, invoice_count_expr: str, *extra_exprs: str
    ) -> DataFrame:
        totals = [
            f"max_by({name}, {order_expr}) AS {name}"
            for name in ("line_count", "amount", "quantity")
        ]
        agg_exprs = [
            *totals,
            f"{invoice_count_expr} AS invoice_count",
            "max(last_purchase_dt) AS last_purchase_dt",
            *extra_exprs,
        ]
        return df.groupBy(*SERIES_WEEK_KEYS).agg(*map(expr, agg_exprs))

    return KeyedSink(
        table,
        merge=lambda df: aggregate_weekly(
            df, "batch_no", "sum(invoice_count)", "max(batch_no) AS batch_no"
        ),
        changes=lambda batch_df: aggregate_weekly(
            batch_df, "invoiceid IS NULL", "count(invoiceid) FILTER (WHERE is_new)"
        ),
    )


def purchase_day_updates(certified_df: DataFrame) -> DataFrame:
    """Emit a series' distinct purchase `days` on each purchase. State grows by at most one entry per calendar day."""
    grouped = certified_df.filter("business_unit IS NOT NULL").groupBy(*SERIES_KEYS)
    return grouped.agg(sort_array(collect_set("purchase_dt")).alias("days"))


def purchase_day_sink(table: Table) -> KeyedSink:
    """Build the upsert sink for `purchase_day_updates`. The table must be Parquet."""
    return KeyedSink(table, keep_latest_by(SERIES_KEYS))


def compute_buying_cadence(purchase_days: DataFrame, as_of: date) -> DataFrame:
    """Compute each series' median gap, recency and overdue ratio from its purchases on or before `as_of`.

    These are computed at read time because they change even without new events. A late purchase splits its gap in two.
    """
    history_df = purchase_days.withColumn(
        "days", F.filter("days", lambda day: day <= as_of)
    ).filter("size(days) > 0")
    recency_expr = f"datediff(DATE'{as_of}', array_max(days))"
    return with_median_gap(history_df, "median_gap").selectExpr(
        *SERIES_KEYS,
        "bigint(size(days)) AS purchase_days",
        "array_min(days) AS first_purchase_dt",
        "array_max(days) AS last_purchase_dt",
        "median_gap",
        f"{recency_expr} AS recency_days",
        f"{recency_expr} / median_gap AS overdue_ratio",
    )
