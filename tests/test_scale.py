"""Tests for the physical plan properties that determine whether the jobs scale on a cluster."""

import contextlib
import io
import re
from datetime import date

import pytest

from ebbwatch.operators import certify, purchases
from ebbwatch.operators.panels import Panels
from ebbwatch.queries import eligibility, loading, scoring
from ebbwatch.sources.schemas import INVOICES
from ebbwatch.sources.scratch import materialize
from ebbwatch.streaming.feeds import read_landing_stream
from ebbwatch.streaming.invoices import Certifier
from ebbwatch.streaming.sinks import make_append_writer, run_available_now
from tests.builders import sources, values

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def explain_plan(df_or_query) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df_or_query.explain()
    return output.getvalue()


@pytest.fixture
def skewed_sources(spark):
    """Return sources with 30,000 invoice lines, a third for one customer, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    for key, value in NO_BROADCAST_CONF.items():
        session.conf.set(key, value)
    customers = [
        {"customerkey": f"{i}", "harmonizedsoldtocustomername": f"BUYER {i}"}
        for i in range(500)
    ]
    tables = sources(session, dimcustomer=customers)
    lines_df = (
        tables[INVOICES]
        .selectExpr("*", "explode(sequence(0, 29999)) AS no")
        .repartition(8)
    )
    lines_df = lines_df.selectExpr(
        "* EXCEPT (no, invoiceid, invoiceaccountcustomerkey, invoicedate)",
        "md5(string(no)) AS invoiceid",
        "string(if(no % 3 = 0, 0, no % 499 + 1)) AS invoiceaccountcustomerkey",
        "invoicedate + make_dt_interval(no % 70) AS invoicedate",
    )
    return tables | {INVOICES: materialize(lines_df)}


def build_sales_and_attrs(tables):
    lookups = certify.Lookups.of(tables)
    lines_df = certify.with_postal_validation(
        certify.conform_lines(certify.join_dimensions(tables[INVOICES], lookups))
    )
    return certify.filter_valid_sales(lines_df), certify.location_attrs(tables, lookups)


@pytest.mark.parametrize("query", [loading.load_funnel, scoring.feature_value_texts])
def test_feature_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_folder, query
):
    plan = explain_plan(query(spark, tiny_folder))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_model_is_applied_once_in_arrow_batches(spark, tiny_folder):
    assert re.findall(
        r"\w*EvalPython", explain_plan(scoring.ranked_reasons(spark, tiny_folder))
    ) == ["ArrowEvalPython"]


def test_panel_scan_prunes_columns_and_pushes_down_filters(spark, tiny_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = explain_plan(eligibility.eligibility_gates(session, tiny_folder))
    assert (
        "GreaterThanOrEqual(invoicedate,2023-01-01" in plan
        and "GreaterThan(quantity,0)" in plan
    )
    assert (
        "street" not in plan
        and "salesordercreateddate" not in plan
        and "percentile" not in plan
    )


def test_hot_customer_key_uses_skew_join_when_dimension_is_not_broadcast(
    skewed_sources,
):
    certified_df = certify.certified_lines(*build_sales_and_attrs(skewed_sources))
    assert certified_df.toArrow().num_rows == 30_000
    final_plan = explain_plan(certified_df).partition("Initial Plan")[0]
    assert re.search(r"Join\(skew=true\) \[invoiceaccountcustomerkey", final_plan)
    assert re.search(r"Join\(skew=true\) \[customer#", final_plan)


def test_hot_customer_key_uses_skew_join_in_invoice_stream(skewed_sources, tmp_path):
    lines_df = skewed_sources[INVOICES]
    landing_path = str(tmp_path / "landing")
    lines_df.write.parquet(landing_path)
    certifier = Certifier.of(skewed_sources, build_sales_and_attrs(skewed_sources)[1])
    certified_df = certifier.certified(
        read_landing_stream(lines_df.sparkSession, landing_path, INVOICES)
    )
    (query,) = run_available_now(
        make_append_writer(certified_df, str(tmp_path / "certified"))
    )
    assert query.lastProgress.numInputRows == 30_000
    assert re.search(
        r"Join\(skew=true\) \[invoiceaccountcustomerkey", explain_plan(query)
    )
    assert re.search(r"Join\(skew=true\) \[customer#", explain_plan(query))


def test_hot_account_is_aggregated_to_one_row_per_week_before_windowing(skewed_sources):
    sales_df, attrs_df = build_sales_and_attrs(skewed_sources)
    assert (
        purchases.aggregate_weekly_purchases(sales_df)
        .where("customer = 'BUYER 0' AND category IS NULL")
        .count()
        == 10
    )
    accounts_df = (
        Panels.of(sales_df, attrs_df, date(2024, 5, 13))
        .accounts()
        .where("snapshot_dt = DATE'2024-05-13'")
    )
    assert values(accounts_df, "max(freq_365_all)", "sum(freq_365_all)") == [
        (10_000, 30_000)
    ]
