"""Report the lines, sales, customers and postal codes remaining after each certification stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from ebbwatch.functions.postal import PASS
from ebbwatch.functions.text import is_blank_or_placeholder
from ebbwatch.operators.certify import LineTests
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.scratch import literal_frame

_POSTAL_STAGE = 5

# A theta sketch keeps the 2**14 smallest hashes regardless of input order, giving a standard error of 0.8%.
_SKETCH_BITS = 14


def load_funnel(
    matched_df: DataFrame,
    attributes_df: DataFrame,
    settings: Settings = DEFAULTS,
    approximate: bool = False,
) -> DataFrame:
    """Build the load funnel, one row per stage, from all matched lines and their postal validation results.

    Each line is tagged with the last stage it passes, so a single scan covers all stages. With `approximate`,
    both distinct counts are estimated from theta sketches, which avoids shuffling names and codes per stage.
    """
    stage_predicates = _build_stage_predicates(settings)
    last_stage_candidates = [
        when(predicate, None).otherwise(stage_no - 1)
        for stage_no, predicate in enumerate(stage_predicates.values())
    ]
    tagged_df = (
        matched_df.withColumn(
            "last_stage",
            coalesce(*last_stage_candidates, lit(len(stage_predicates) - 1)),
        )
        .groupBy("last_stage", "customer", "zipcode", "postal_code")
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    in_scope_df = attributes_df.selectExpr(
        "customer", "zipcode AS postal_code", "true AS in_scope"
    )
    last_stage_sql = f"if(in_scope, last_stage, least(last_stage, {_POSTAL_STAGE}))"
    scoped_df = tagged_df.join(
        in_scope_df, ["customer", "postal_code"], "left"
    ).withColumn("last_stage", expr(last_stage_sql))
    count_distinct = _estimate_distinct_count if approximate else F.count_distinct
    totals_df = (
        (_sketch_by_stage(scoped_df) if approximate else scoped_df)
        .selectExpr("*", "explode(sequence(0, last_stage)) AS stage_no")
        .groupBy("stage_no")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
            count_distinct("customer").alias("customers"),
            count_distinct(
                expr(f"if(stage_no < {_POSTAL_STAGE}, zipcode, postal_code)")
            ).alias("zipcodes"),
        )
    )
    stage_names_df = literal_frame(
        matched_df.sparkSession,
        enumerate(stage_predicates),
        "stage_no int, stage string",
    )
    return stage_names_df.join(totals_df, "stage_no", "left").selectExpr(
        "stage_no",
        "stage",
        "coalesce(lines, 0) AS row_count",
        "coalesce(CAST(amount AS DOUBLE), 0) AS sales_amount",
        "if(stage_no > 0, coalesce(customers, 0), NULL) AS customers",
        "coalesce(zipcodes, 0) AS zipcodes",
    )


def _sketch_by_stage(df: DataFrame) -> DataFrame:
    """Aggregate by `last_stage`, with a sketch per string column. Values are prefixed so empty strings are counted."""
    sketches = (
        theta_sketch_agg(concat(lit(":"), name), _SKETCH_BITS).alias(name)
        for name in ("customer", "zipcode", "postal_code")
    )
    return df.groupBy("last_stage").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), *sketches
    )


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_BITS))


def _build_stage_predicates(settings: Settings) -> dict[str, Column]:
    """Map each stage name to its predicate. The location scope filter is applied after aggregation."""
    line_checks = LineTests.of(settings)
    start_date = settings.first_invoice_date
    return {
        "Invoice": lit(True),
        "After adding Customer table": col("has_customer"),
        "After adding Product table": col("has_product"),
        "After adding Warehouse table": col("has_warehouse"),
        "Dropping Blank/Unassigned names": ~is_blank_or_placeholder(
            "customer", settings.junk_names
        ),
        "After ZIP Validation (VALID only)": col("rule") == PASS,
        "Only OEM and Stocking Dealers": lit(True),
        "Invoicedate not null": line_checks.dated,
        f"Invoicedate >= {start_date.day} {start_date:%b}, {start_date.year}": line_checks.recent,
        "Intercompany = N": line_checks.external,
        "Netamountextended > 0": line_checks.positive_amount,
        "Quantity > 0": line_checks.positive_quantity,
        f"Dataareaid == {settings.legal_entity} (required)": line_checks.own_entity,
    }
