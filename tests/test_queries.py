"""Tests for queries on dirty data, checked against reference SQL or, where none exists, their expected behaviour."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from ebbwatch.queries import loading, sql
from ebbwatch.queries.catalog import QUERIES
from tests.by_hand import expected_value
from tests.comparing import Statements

SQL_QUERY_NAMES = [name for name in QUERIES if name in sql.names()]
KEYS = "customer, business_unit, category, zipcode, snapshot_dt"


@pytest.fixture(scope="module")
def statements(rough_folder):
    return Statements(rough_folder)


@pytest.fixture(scope="module")
def answers(request, spark, rough_folder):
    """Yield a future per selected query. Four run at a time, since query planning dominates at this data size."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, rough_folder).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def test_approx_load_funnel_is_within_five_percent_of_exact(
    spark, rough_folder, statements
):
    exact_rows = statements.result("load_funnel").sort_by("stage_no").to_pylist()
    approx_rows = (
        loading.approx_load_funnel(spark, rough_folder)
        .toArrow()
        .sort_by("stage_no")
        .to_pylist()
    )
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        for column in ("customers", "zipcodes"):
            approx_count = actual.pop(column)
            exact_count = expected.pop(column)
            assert approx_count == (
                None
                if exact_count is None
                else pytest.approx(exact_count, rel=0.05, abs=2)
            )
        assert actual == expected
