"""Profile the raw source tables: row counts, date range and known data quality issues."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    upper,
)

from ebbwatch.functions.text import is_any_of, is_blank_or_placeholder
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.schemas import CUSTOMERS, INVOICES, PRODUCTS, SHIP_TOS, WAREHOUSES


def profile_sources(
    sources: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per `metric` and `detail`, with a `row_count` or a `date_value`. Invoices are scanned only once."""
    is_target_entity = is_any_of("dataareaid", [settings.legal_entity])
    quality_checks = {
        INVOICES: {
            "other_entity": ~coalesce(is_target_entity, lit(False)),
            "nonpositive_revenue": col("netamountextended") <= 0,
            "zero_quantity": col("quantity") <= 0,
            "null_invoice_date": isnull("invoicedate"),
        },
        CUSTOMERS: {
            "intercompany_customers": col("intercompanyflag") == "Y",
            "junk_harmonized_names": is_blank_or_placeholder(
                "harmonizedsoldtocustomername", settings.junk_names
            ),
        },
        PRODUCTS: {
            "junk_product_rows": upper("mgrl1").isin(list(settings.junk_categories))
        },
        WAREHOUSES: {},
        SHIP_TOS: {},
    }
    invoice_date = col("invoicedate").cast("date")
    date_range = [
        _build_metric_struct("invoice_date", lit(name), date_value=agg_fn(invoice_date))
        for name, agg_fn in (("min", F.min), ("max", F.max))
    ]
    metric_dfs = []
    for table, checks in quality_checks.items():
        metrics = [_build_metric_struct("rows", lit(table), count("*"))]
        metrics += [
            _build_metric_struct("dirty", lit(check_name), count_if(condition))
            for check_name, condition in checks.items()
        ]
        metric_dfs.append(
            sources[table].select(
                inline(array(metrics + (date_range if table == INVOICES else [])))
            )
        )

    group_counts = (
        sources[CUSTOMERS]
        .groupBy(expr("coalesce(customergroupname, '__MISSING__') AS name"))
        .count()
    )
    metric_dfs.append(
        group_counts.select(
            inline(
                array(_build_metric_struct("customer_group", col("name"), col("count")))
            )
        )
    )

    multi_zip_flags = (
        sources[SHIP_TOS]
        .filter("customername IS NOT NULL")
        .groupBy("customername")
        .agg((F.min("zipcode") < F.max("zipcode")).alias("several"))
    )
    multi_zip_metric = _build_metric_struct(
        "grain", lit("multi_zip_customers"), count_if("several")
    )
    metric_dfs.append(multi_zip_flags.select(inline(array(multi_zip_metric))))
    return reduce(DataFrame.unionByName, metric_dfs)


def _build_metric_struct(
    metric: str,
    detail: Column,
    row_count: Column | None = None,
    date_value: Column | None = None,
) -> Column:
    return struct(
        lit(metric).alias("metric"),
        detail.alias("detail"),
        lit(row_count).cast("bigint").alias("row_count"),
        lit(date_value).cast("date").alias("date_value"),
    )
