"""Join invoice lines to dimension tables that contain multiple versions per key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from ebbwatch.operators.joins import prepare_for_skew_join
from ebbwatch.sources.schemas import (
    CUSTOMERS,
    FOREIGN_KEYS,
    INVOICES,
    PRODUCTS,
    SHIP_TOS,
    WAREHOUSES,
)

_SHIP_TO_COLUMNS = (
    """customername city state zipcode country territory salesrep salesregion
    regionalmanager vp servicingbranch reportingsegment""".split()
)

# Columns that each dimension adds to the master table.
MASTER_COLUMNS = {
    CUSTOMERS: ["harmonizedsoldtocustomername", "customername", "intercompanyflag"],
    PRODUCTS: ["productname", "mgrl1", "primaryvendorgroup"],
    WAREHOUSES: [
        "inventsiteid",
        "inventlocationid",
        "businessunit",
        "inventsideidname",
    ],
    SHIP_TOS: [f"{name} AS shipto_{name}" for name in _SHIP_TO_COLUMNS],
}


def deduplicate_dimension(dimension_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row in the extract for each non-null key, and add the key's `version_count`.

    Keys are unique in the result, so joining to it cannot fan out invoice lines.
    """
    non_key_columns_sql = ", ".join(
        f"`{name}`" for name in dimension_df.columns if name != key
    )
    return (
        dimension_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            expr(f"min_by(struct({non_key_columns_sql}), rowseq) AS current"),
            expr("count(*) AS version_count"),
        )
        .selectExpr(key, "current.*", "version_count")
    )


def build_lookup(
    dimension_df: DataFrame, dimension_name: str, columns: list[str]
) -> DataFrame:
    """Build a deduplicated lookup table of the given column expressions, keyed by the invoice foreign key."""
    foreign_key, key = FOREIGN_KEYS[dimension_name]
    projected_df = dimension_df.selectExpr(
        f"{key} AS {foreign_key}", "rowseq", *columns
    )
    return prepare_for_skew_join(
        deduplicate_dimension(projected_df, foreign_key).drop(
            "rowseq", "version_count"
        ),
        [foreign_key],
    )


def build_master_table(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join the raw invoice lines to the descriptive columns of all four dimensions."""
    master_df = sources[INVOICES]
    columns = sources[INVOICES].columns
    for name, dimension_columns in MASTER_COLUMNS.items():
        lookup_df = build_lookup(sources[name], name, dimension_columns)
        master_df = master_df.join(lookup_df, FOREIGN_KEYS[name][0], "left")
        columns = [*columns, *lookup_df.columns[1:]]
    return master_df.selectExpr(*columns)


def compute_key_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the percentage of invoice lines with a matching key in each dimension, in one scan of the invoices."""
    foreign_key_entries_sql = ", ".join(
        f"'{name}', {foreign_key}" for name, (foreign_key, _) in FOREIGN_KEYS.items()
    )
    keys_df = sources[INVOICES].selectExpr(
        f"explode(map({foreign_key_entries_sql})) AS (dimension, key)",
        "1 AS lines",
        "false AS known",
    )
    for name, (_, key) in FOREIGN_KEYS.items():
        keys_df = keys_df.union(
            sources[name].selectExpr(f"'{name}'", key, "0", f"{key} IS NOT NULL")
        )
    key_counts_df = keys_df.groupBy("dimension", "key").agg(
        F.sum("lines").alias("lines"), bool_or("known").alias("known")
    )
    total_exprs = [
        f"""struct('{name}' AS dimension,
            coalesce(sum(lines) FILTER (WHERE dimension = '{name}'), 0) AS invoice_rows,
            coalesce(sum(lines) FILTER (WHERE dimension = '{name}' AND known), 0) AS matched_rows)"""
        for name in FOREIGN_KEYS
    ]
    # Use integer arithmetic for exact half-up rounding.
    pct_thousandths_sql = (
        "(200000 * matched_rows + invoice_rows) DIV greatest(2 * invoice_rows, 1)"
    )
    return (
        key_counts_df.selectExpr(f"inline(array({', '.join(total_exprs)}))")
        .selectExpr("*", f"({pct_thousandths_sql}) / 1000 AS coverage_pct")
        .selectExpr("*", "coverage_pct = 100 AS passed")
    )
