"""Tests for invoice line certification, using rows that each violate one rule."""

import math
from datetime import date, datetime

import pytest

from ebbwatch.operators import certify, dimensions
from ebbwatch.operators.funnel import load_funnel
from ebbwatch.operators.source_profile import profile_sources
from ebbwatch.sources.schemas import CUSTOMERS, INVOICES
from tests.builders import make_source, sources, values


def attrs_of(tables):
    return certify.location_attrs(tables, certify.Lookups.of(tables))


def build_matched_lines(tables):
    return certify.with_postal_validation(
        certify.join_dimensions(tables[INVOICES], certify.Lookups.of(tables))
    )


@pytest.fixture(scope="module")
def one_fault_each(spark):
    """Return source tables with two valid invoice lines and one invalid line for each of the twelve funnel checks."""
    invoices = [
        {
            "invoiceid": "sound",
            "dataareaid": " DEX\t",
            "zipcode": "01234-5678",
            "invoicedate": datetime(2023, 1, 1),
        },
        {"invoiceid": None, "warehouselocationkey": "no unit"},
        {"invoiceaccountcustomerkey": None},
        {"productkey": "now junk"},
        {"warehouselocationkey": "w1"},
        {"invoiceaccountcustomerkey": "nameless"},
        {"invoiceid": "bad code", "zipcode": "12wh"},
        {"invoiceaccountcustomerkey": "contractor"},
        {"invoicedate": None},
        {"invoicedate": datetime(2022, 12, 31, 23, 59, 59)},
        {"invoiceaccountcustomerkey": "sister"},
        {"netamountextended": math.nan},
        {"quantity": 0},
        {"dataareaid": None},
    ]
    customers = [
        {"harmonizedsoldtocustomername": "\u00a0ACME "},
        {"customerkey": None},
        {"customerkey": "nameless", "harmonizedsoldtocustomername": " Unassigned"},
        {
            "customerkey": "contractor",
            "harmonizedsoldtocustomername": "BOLT",
            "customergroupname": "Contractor",
        },
        {"customerkey": "sister", "intercompanyflag": "Y"},
    ]
    return sources(
        spark,
        factsalesinvoice=invoices,
        dimcustomer=customers,
        dimproduct=[
            {},
            {"productkey": "now junk", "mgrl1": " n/a "},
            {"productkey": "now junk"},
        ],
        dimwarehouselocation=[
            {},
            {"warehouselocationkey": "no unit", "bulevel1": None},
        ],
    )


def test_deduplicate_dimension_keeps_first_row_and_preserves_nulls(spark):
    versions = [
        {"rowseq": 9, "salesrep": "older"},
        {"rowseq": 2},
        {"rowseq": 1, "customerkey": None},
    ]
    deduped_df = dimensions.deduplicate_dimension(
        make_source(spark, CUSTOMERS, versions), "customerkey"
    )
    assert values(deduped_df, "customerkey", "rowseq", "salesrep", "version_count") == [
        ("C1", 2, None, 2)
    ]


def test_only_valid_lines_are_certified(one_fault_each):
    lines_df = certify.conform_lines(build_matched_lines(one_fault_each))
    certified_df = certify.certified_lines(
        certify.filter_valid_sales(lines_df), attrs_of(one_fault_each)
    )
    assert values(
        certified_df, "invoiceid", "customer", "business_unit", "zipcode"
    ) == [
        ("sound", "ACME", "FLUID", "01234"),
        (None, "ACME", None, "01234"),
    ]
    anomalies_df = certify.find_postal_anomalies(lines_df, date(2024, 4, 1))
    assert values(anomalies_df, "invoiceid", "zipcode_raw", "postal_code") == [
        ("bad code", "12wh", "12WH")
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_each_funnel_stage_drops_one_invalid_line(one_fault_each, approximate):
    funnel_df = load_funnel(
        build_matched_lines(one_fault_each),
        attrs_of(one_fault_each),
        approximate=approximate,
    )
    stages = values(funnel_df, "stage_no", "row_count", "customers", "zipcodes")
    stage_numbers, row_counts, customer_counts, zipcode_counts = zip(
        *stages, strict=True
    )
    assert (stage_numbers, row_counts) == (tuple(range(13)), tuple(range(14, 1, -1)))
    assert customer_counts == (None, 3, 3, 3, 2, 2, 1, 1, 1, 1, 1, 1, 1)
    assert zipcode_counts == (3, 3, 3, 3, 3, 1, 1, 1, 1, 1, 1, 1, 1)


def test_approximate_funnel_counts_are_accurate_and_independent_of_partitioning(spark):
    tables = sources(spark)
    lines_df = tables[INVOICES].selectExpr("*", "explode(sequence(1, 90000)) AS no")
    lines_df = lines_df.selectExpr(
        "* EXCEPT (no, zipcode)", "lpad(string(no), 5, '0') AS zipcode"
    )
    estimates = [
        values(
            load_funnel(
                build_matched_lines(tables | {INVOICES: invoices_df}),
                attrs_of(tables),
                approximate=True,
            ),
            "zipcodes",
        )
        for invoices_df in (lines_df, lines_df.union(lines_df).repartition(7))
    ]
    assert (
        estimates[0] == estimates[1] == pytest.approx([1] * 7 + [90000] * 6, rel=0.05)
    )


def test_attributes_come_from_top_customer_key_of_highest_revenue_group(spark):
    customers = [
        {
            "customerkey": "a",
            "customerid": "002",
            "salesrep": " R-a ",
            "inventsiteid": " ",
        },
        {"customerkey": "b", "customerid": " 001", "salesrep": "R-b"},
        {
            "customerkey": "c",
            "customerid": "003",
            "customergroupname": "Stocking Dealer",
        },
    ]
    revenue = [("a", 60.0, "01234"), ("b", 50.0, "01234"), ("c", 100.0, "01234")]
    tied_revenue = [
        ("b", 0.1, "09999"),
        ("b", 0.2, "09999"),
        ("a", 0.3, "09999"),
        ("c", 0.6, "09999"),
    ]
    invoices = [
        {
            "invoiceaccountcustomerkey": key,
            "netamountextended": amount,
            "zipcode": zipcode,
            "invoicedate": None,
        }
        for key, amount, zipcode in revenue + tied_revenue
    ]
    attrs_df = attrs_of(
        sources(spark, factsalesinvoice=invoices, dimcustomer=customers)
    )
    assert values(
        attrs_df,
        "zipcode",
        "customer_group",
        "salesrep",
        "servicingbranch",
        "customer_ids",
    ) == [
        ("01234", "OEM", "R-a", None, "001, 002"),
        ("09999", "OEM", "R-a", None, "001, 002"),
    ]


def test_attributes_come_from_first_non_intercompany_version(spark):
    versions = [
        {"intercompanyflag": "Y"},
        {"intercompanyflag": " N", "customergroupname": "oem "},
    ]
    assert values(
        attrs_of(sources(spark, dimcustomer=versions)), "customer_group", "customer_ids"
    ) == [("oem ", "")]


def test_master_table_has_one_row_per_invoice_line(one_fault_each):
    assert dimensions.build_master_table(one_fault_each).count() == 14


def test_key_coverage_treats_null_keys_as_unmatched(one_fault_each):
    assert values(dimensions.compute_key_coverage(one_fault_each)) == [
        ("dimcustomer", 14, 13, 92.857, False),
        ("dimcustomershipto", 14, 14, 100.0, True),
        ("dimproduct", 14, 14, 100.0, True),
        ("dimwarehouselocation", 14, 13, 92.857, False),
    ]


def test_reports_emit_all_rows_when_invoice_table_is_empty(spark):
    tables = sources(spark, factsalesinvoice=[])
    assert (
        values(
            load_funnel(build_matched_lines(tables), attrs_of(tables)),
            "row_count",
            "sales_amount",
        )
        == [(0, 0.0)] * 13
    )
    assert (
        values(
            dimensions.compute_key_coverage(tables),
            "invoice_rows",
            "coverage_pct",
            "passed",
        )
        == [(0, 0.0, False)] * 4
    )
    dates_df = profile_sources(tables).filter("metric = 'invoice_date'")
    assert values(dates_df, "detail", "date_value") == [("max", None), ("min", None)]
