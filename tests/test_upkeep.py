"""Tests for incremental panel updates from a newer extract: output, unchanged data and recovery after interruption."""

import math
from dataclasses import replace
from datetime import date

import pytest
from ebbwatch.grains import ACCOUNT_KEYS
from ebbwatch.operators.joins import with_bloom_filter_flag
from ebbwatch.plans import features, load
from ebbwatch.plans.run import Run
from tests.builders import SALES_SCHEMA, add_days, make_df, make_sale, values

PANEL_END = date(2024, 3, 4)


def stop(*_):
    raise InterruptedError


def make_customer_sale(
    customer: str, days_ago: int, amount: float = 100, **overrides
) -> dict:
    return (
        make_sale(add_days(PANEL_END, -days_ago), amount, customer=customer)
        | {"customer_group": "OEM"}
        | overrides
    )


def make_lines_df(spark, sales: list[dict]):
    return make_df(
        spark,
        f"{SALES_SCHEMA}, customer_group string, creditmax double, salesrep string",
        sales,
    )


def store_lines(run: Run, sales: list[dict]) -> Run:
    lines_df = make_lines_df(run.spark, sales)
    attrs_df = lines_df.select(
        "customer", "zipcode", "customer_group", "creditmax", "salesrep"
    ).distinct()
    run.store.replace_all({"certified_lines": lines_df, "location_attrs": attrs_df})
    return run


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    df = spark.range(2000).selectExpr(
        *(f"string(id) AS {key}" for key in ACCOUNT_KEYS), "id % 20 = 0 AS listed"
    )
    flagged_df = with_bloom_filter_flag(
        df, df.filter("listed"), ACCOUNT_KEYS, max_words=8
    )
    counts = {
        row[:2]: row[2]
        for row in values(flagged_df.groupBy("listed", "maybe_listed").count())
    }
    assert (
        counts[True, True] == 100
        and sum(counts.values()) == 2000
        and 0 < counts[False, True] < 500
    )
