"""Transform raw invoice lines into the certified sales used by all downstream analysis.

Except for `location_attrs`, every step is row-level, so it also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from ebbwatch.functions.numbers import finite_or_null, to_money
from ebbwatch.functions.postal import (
    PASS,
    country_iso,
    normalize_postal,
    postal_reason,
    postal_rule,
    postal_status,
)
from ebbwatch.functions.text import (
    is_any_of,
    is_blank_or_placeholder,
    trim_whitespace,
    trim_to_null,
)
from ebbwatch.grains import LOCATION_KEYS, SERIES_KEYS
from ebbwatch.operators.dimensions import build_lookup
from ebbwatch.operators.joins import prepare_for_skew_join
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.schemas import CUSTOMERS, INVOICES, PRODUCTS, WAREHOUSES

CONFORMED_COLUMNS = (
    """invoiceid customerkey customer intercompanyflag productkey productname itemid
    category primaryvendorgroup business_unit bulevel2 bulevel3 purchase_dt salesorder_dt amount quantity
    dataareaid zipcode country city state""".split()
)

CERTIFIED_COLUMNS = [
    "invoiceid",
    "customerkey",
    "productkey",
    *SERIES_KEYS,
    "purchase_dt",
    "salesorder_dt",
    "amount",
    "quantity",
    "customer_group",
    "creditmax",
    "salesrep",
]


class Lookups(NamedTuple):
    """Current customer, product and warehouse dimensions, deduplicated to one row per key."""

    customers: DataFrame
    products: DataFrame
    warehouses: DataFrame

    @classmethod
    def of(
        cls, sources: Mapping[str, DataFrame], settings: Settings = DEFAULTS
    ) -> "Lookups":
        """Build the lookups. Products with a blank or placeholder category are dropped, leaving their lines unmatched."""
        customers_df = build_lookup(
            sources[CUSTOMERS],
            CUSTOMERS,
            ["harmonizedsoldtocustomername AS customer", "intercompanyflag"],
        )
        products_df = build_lookup(
            sources[PRODUCTS],
            PRODUCTS,
            ["productname", "itemid", "mgrl1 AS category", "primaryvendorgroup"],
        )
        warehouses_df = build_lookup(
            sources[WAREHOUSES],
            WAREHOUSES,
            ["bulevel1 AS business_unit", "bulevel2", "bulevel3"],
        )
        return cls(
            customers_df.withColumn("customer", trim_whitespace("customer")),
            products_df.filter(
                ~is_blank_or_placeholder("category", settings.junk_categories)
            ),
            warehouses_df,
        )


class LineTests(NamedTuple):
    """Predicates that an invoice line must satisfy to count as a sale. A null result counts as a failure."""

    dated: Column
    recent: Column
    external: Column
    positive_amount: Column
    positive_quantity: Column
    own_entity: Column

    @classmethod
    def of(cls, settings: Settings = DEFAULTS) -> "LineTests":
        """Build the predicates in the order that the load funnel applies them."""
        return cls(
            dated=expr("purchase_dt IS NOT NULL"),
            recent=expr(f"purchase_dt >= DATE'{settings.first_invoice_date}'"),
            external=trim_whitespace("intercompanyflag") == "N",
            positive_amount=expr("amount > 0"),
            positive_quantity=expr("quantity > 0"),
            own_entity=is_any_of("dataareaid", [settings.legal_entity]),
        )


def join_dimensions(invoices_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Left join invoice lines to the dimensions and add a match flag for each dimension."""
    return (
        invoices_df.join(
            lookups.customers.selectExpr("*", "true AS has_customer"),
            "invoiceaccountcustomerkey",
            "left",
        )
        .join(
            lookups.products.selectExpr("*", "true AS has_product"),
            "productkey",
            "left",
        )
        .join(
            lookups.warehouses.selectExpr("*", "true AS has_warehouse"),
            "warehouselocationkey",
            "left",
        )
        .withColumns(
            {
                "customerkey": expr("invoiceaccountcustomerkey"),
                "purchase_dt": expr("CAST(invoicedate AS DATE)"),
                "salesorder_dt": expr("CAST(salesordercreateddate AS DATE)"),
                "amount": to_money("netamountextended"),
            }
        )
        .selectExpr(*CONFORMED_COLUMNS, "has_customer", "has_product", "has_warehouse")
    )


def conform_lines(joined_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep lines that matched all three dimensions and whose customer name is not blank or a placeholder."""
    return (
        joined_df.filter("has_customer AND has_product AND has_warehouse")
        .filter(~is_blank_or_placeholder("customer", settings.junk_names))
        .drop("has_customer", "has_product", "has_warehouse")
    )


def with_postal_validation(df: DataFrame) -> DataFrame:
    """Add `postal_code`, `country_iso` and `rule`, derived from each row's `zipcode` and `country`."""
    address = struct(
        normalize_postal(col("zipcode")).alias("postal_code"),
        country_iso("country").alias("country_iso"),
    )
    # A filter on `rule` would be pushed down through a plain projection, repeating the normalisation in
    # each branch of the rule. This single-row generator blocks predicate pushdown, so it is evaluated once.
    normalised_df = df.select("*", inline(array(address)))
    return normalised_df.withColumn(
        "rule", postal_rule(col("postal_code"), col("country_iso"))
    )


def summarize_postal_codes(invoices_df: DataFrame) -> DataFrame:
    """Return the validation result and line count for each distinct raw postal code and country."""
    counts_df = invoices_df.groupBy("zipcode", "country").agg(
        count("*").alias("line_count")
    )
    return with_postal_validation(counts_df).withColumn(
        "status", postal_status(col("rule"))
    )


def find_postal_anomalies(lines_df: DataFrame, processing_date: date) -> DataFrame:
    """Return audit rows for conformed lines that failed `with_postal_validation`."""
    return lines_df.filter(col("rule") != PASS).select(
        lit(processing_date).alias("processing_date"),
        "invoiceid",
        "purchase_dt",
        "customerkey",
        "customer",
        col("zipcode").alias("zipcode_raw"),
        "postal_code",
        "city",
        "state",
        "country",
        "dataareaid",
        "rule",
        postal_reason(col("postal_code"), col("rule")).alias("reason"),
    )


def location_attrs(
    sources: Mapping[str, DataFrame], lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select one set of attributes for each in-scope location, ranked by revenue.

    A customer name can map to keys in several groups. Each location takes its highest-revenue group, and that group's
    highest-revenue key supplies the credit limit, sales rep and branch. Revenue covers conformed lines of all dates.
    """
    group_revenue_df = (
        sum_revenue_by_key(sources, lookups, settings)
        .groupBy(*LOCATION_KEYS, "customer_group")
        .agg(
            expr("sum(revenue) AS group_revenue"),
            expr("min_by(details, struct(-revenue, customerkey)) AS details"),
            expr(
                "array_join(sort_array(collect_set(customerid)), ', ') AS customer_ids"
            ),
        )
    )
    top_group_expr = "min_by(struct(customer_group, details, customer_ids), struct(-group_revenue, customer_group))"
    return (
        group_revenue_df.groupBy(*LOCATION_KEYS)
        .agg(expr(f"{top_group_expr} AS best"))
        .selectExpr(
            *LOCATION_KEYS, "best.customer_group", "best.details.*", "best.customer_ids"
        )
    )


def sum_revenue_by_key(
    sources: Mapping[str, DataFrame],
    lookups: Lookups,
    settings: Settings = DEFAULTS,
    extra_group_columns: Sequence[str] = (),
) -> DataFrame:
    """Sum `revenue` by in-scope customer key, location and any `extra_group_columns` from the invoices.

    Lines are pre-aggregated by key and raw address to avoid shuffling or validating them individually. The result
    includes each key's group, ID and other `details`, and is partitioned by location.
    """
    predicates = LineTests.of(settings)
    address_totals_df = (
        sources[INVOICES]
        .withColumn("amount", to_money("netamountextended"))
        .filter(
            predicates.positive_amount
            & predicates.positive_quantity
            & predicates.own_entity
        )
        .join(lookups.products, "productkey")
        .join(lookups.warehouses, "warehouselocationkey")
        .groupBy(
            expr("invoiceaccountcustomerkey AS customerkey"),
            "zipcode",
            "country",
            *extra_group_columns,
        )
        .agg(expr("sum(amount) AS amount"))
    )
    return (
        _filter_valid_postal_codes(with_postal_validation(address_totals_df))
        .join(
            _get_in_scope_keys(sources[CUSTOMERS], predicates, settings), "customerkey"
        )
        .repartition(*LOCATION_KEYS)
        .groupBy(
            *LOCATION_KEYS,
            "customer_group",
            "customerkey",
            "customerid",
            "details",
            *extra_group_columns,
        )
        .agg(expr("sum(amount) AS revenue"))
    )


def filter_valid_sales(lines_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep conformed lines that passed `with_postal_validation` and satisfy `LineTests`. Location scope is not checked.

    Callers that aggregate should do so before applying `filter_in_scope`. That avoids skew: the join
    then handles only a few rows per location, however many lines the largest location has.
    """
    return _filter_valid_postal_codes(lines_df).filter(
        reduce(and_, LineTests.of(settings))
    )


def certified_lines(sales_df: DataFrame, location_attrs_df: DataFrame) -> DataFrame:
    """Return valid sales for in-scope locations, enriched with the location's group, credit limit and sales rep."""
    return sales_df.join(
        prepare_for_skew_join(location_attrs_df, LOCATION_KEYS), LOCATION_KEYS
    ).selectExpr(*CERTIFIED_COLUMNS, "dataareaid")


def filter_in_scope(df: DataFrame, location_attrs_df: DataFrame) -> DataFrame:
    """Filter aggregates of valid sales to in-scope locations, so that they cover only certified lines."""
    return df.join(location_attrs_df.select(*LOCATION_KEYS), LOCATION_KEYS)


def _get_in_scope_keys(
    customers_df: DataFrame, predicates: LineTests, settings: Settings
) -> DataFrame:
    """Return in-scope customer keys with the name from their current row and attributes from their first external row."""
    attribute_columns = "customergroupname, customerid, customergroup, creditmax, salesrep, inventsiteid"
    deduplicated_df = customers_df.groupBy("customerkey").agg(
        trim_whitespace(expr("min_by(harmonizedsoldtocustomername, rowseq)")).alias(
            "customer"
        ),
        min_by(
            expr(f"struct({attribute_columns})"),
            when(predicates.external, col("rowseq")),
        ).alias("external"),
    )
    customer_attrs_df = deduplicated_df.select(
        "customerkey",
        "customer",
        expr("external.customergroupname AS customer_group"),
        trim_to_null("external.customerid").alias("customerid"),
        struct(
            trim_to_null("external.customergroup").alias("group_code"),
            finite_or_null("external.creditmax").alias("creditmax"),
            trim_to_null("external.salesrep").alias("salesrep"),
            trim_to_null("external.inventsiteid").alias("servicingbranch"),
        ).alias("details"),
    )
    is_in_scope = is_any_of(
        "customer_group", settings.customer_groups
    ) & ~is_blank_or_placeholder("customer", settings.junk_names)
    return prepare_for_skew_join(customer_attrs_df.filter(is_in_scope), ["customerkey"])


def _filter_valid_postal_codes(df: DataFrame) -> DataFrame:
    return df.filter(f"rule = '{PASS}'").withColumn("zipcode", expr("postal_code"))
