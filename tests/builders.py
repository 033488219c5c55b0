"""Builders for small test DataFrames. All names and values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.grains import LOCATION_KEYS
from ebbwatch.operators.panels import Panels
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.schemas import (
    CUSTOMERS,
    INVOICES,
    PRODUCTS,
    SCHEMAS,
    SHIP_TOS,
    WAREHOUSES,
)
from ebbwatch.sources.scratch import literal_frame

DEFAULT_SERIES = {
    "customer": "ACME",
    "business_unit": "FLUID",
    "category": "PUMPS",
    "zipcode": "01234",
}
SERIES_SCHEMA = "customer string, business_unit string, category string, zipcode string"
SALES_SCHEMA = f"""{SERIES_SCHEMA}, invoiceid string, purchase_dt date, salesorder_dt date,
    amount decimal(18,4), quantity bigint"""

_DEFAULT_ROWS = {
    INVOICES: {
        "invoiceid": "I1",
        "invoicedate": datetime(2024, 3, 5, 14, 30),
        "netamountextended": 100.0,
        "quantity": 2,
        "dataareaid": "dex",
        "warehouselocationkey": "W1",
        "productkey": "P1",
        "invoiceaccountcustomerkey": "C1",
        "customershiptokey": "S1",
        "zipcode": "01234",
        "country": "US",
    },
    CUSTOMERS: {
        "customerkey": "C1",
        "harmonizedsoldtocustomername": "ACME",
        "customergroupname": "OEM",
        "intercompanyflag": "N",
    },
    PRODUCTS: {"productkey": "P1", "mgrl1": "PUMPS"},
    WAREHOUSES: {"warehouselocationkey": "W1", "bulevel1": "FLUID"},
    SHIP_TOS: {"customershiptokey": "S1"},
    "score_log": DEFAULT_SERIES | {"snapshot_dt": date(2024, 1, 1), "p_14": 0.5},
}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_source(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a source table from overrides of a valid default row, with an incrementing `rowseq`."""
    return make_df(
        spark,
        SCHEMAS[name],
        [{"rowseq": i} | _DEFAULT_ROWS[name] | row for i, row in enumerate(rows, 1)],
    )


def sources(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """Build all five source tables, using one valid default row for any table not provided."""
    names = (INVOICES, CUSTOMERS, PRODUCTS, WAREHOUSES, SHIP_TOS)
    return {name: make_source(spark, name, tables.get(name, [{}])) for name in names}


def make_sale(day: date, amount: float | str = 100, **changes) -> dict:
    """Build a certified line for the default series, with an invoice ID derived from its date."""
    defaults = {
        "invoiceid": f"I{day}",
        "purchase_dt": day,
        "amount": Decimal(str(amount)),
        "quantity": 1,
    }
    return DEFAULT_SERIES | defaults | changes


def make_panels(
    spark: SparkSession,
    sales: list[dict],
    panel_end: date,
    settings: Settings = DEFAULTS,
) -> Panels:
    """Build panels from the sales, with every location in scope."""
    lines = make_df(spark, SALES_SCHEMA, sales)
    attrs = lines.select(*LOCATION_KEYS).distinct()
    attrs = attrs.selectExpr(
        "*", "'OEM' AS customer_group", "5000D AS creditmax", "'R1' AS salesrep"
    )
    return Panels.of(lines, attrs, panel_end, settings)


def add_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars when a single column is requested."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or "*")).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
