"""Shared fixtures for the Spark session and source data folders."""

import os

import duckdb
import pytest

from ebbwatch.session import start_session
from ebbwatch.sources.schemas import INVOICES, SCHEMAS

_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # Thousands of small queries cause heavy GC pressure and fill the code cache with generated code.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=768m",
}

# Columns into which `rough_folder` injects nulls.
_NULLABLE_COLUMNS = {
    INVOICES: SCHEMAS[INVOICES].names,
    "dimcustomer": [
        "customergroup",
        "creditmax",
        "customerid",
        "salesrep",
        "intercompanyflag",
        "inventsiteid",
    ],
    "score_log": ["customer", "category", "snapshot_dt", "p_14", "scoring_run_id"],
}


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*]", _CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_folder(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def rough_folder(data_folder, tmp_path_factory) -> str:
    """Create a dirty copy of the sf0.01 tables with injected nulls, duplicate lines and multi-day invoices."""
    source_dir = os.path.join(data_folder, "sf0.01")
    target_dir = tmp_path_factory.mktemp("rough")
    for name, schema in SCHEMAS.items():
        from_clause = (
            f"FROM read_parquet('{source_dir}/{name}.parquet', file_row_number = true)"
        )
        if name == INVOICES:
            shifted_select = (
                "SELECT * REPLACE (invoicedate + INTERVAL 2 DAY AS invoicedate)"
            )
            from_clause = f"""FROM ({from_clause} UNION ALL {from_clause} WHERE file_row_number % 20 = 0
                UNION ALL {shifted_select} {from_clause} WHERE file_row_number % 20 = 1)"""
        columns = [
            (
                f"if(hash(file_row_number, '{column}') % 100 = 0, NULL, {column}) AS {column}"
                if column in _NULLABLE_COLUMNS.get(name, ())
                else column
            )
            for column in schema.names
        ]
        duckdb.sql(
            f"COPY (SELECT {', '.join(columns)} {from_clause}) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)
