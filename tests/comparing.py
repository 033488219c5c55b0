"""Helpers for comparing Spark results with the reference SQL run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.queries import sql
from ebbwatch.sources.schemas import FOREIGN_KEYS, INVOICES, NEXT_SUFFIX, SCHEMAS

_PANEL_END = "2026-09-21"


class Statements:
    """Runs the library's SQL on a data folder in an in-memory DuckDB database, materializing each step for reuse."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        self.panel_end = _PANEL_END
        for name in SCHEMAS:
            self.connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def replacing(self, **tables: str) -> "Statements":
        """Override source tables with the results of the given statements. Call this before running anything else."""
        for name, statement in tables.items():
            self.connection.sql(f"CREATE TABLE replaced_{name} AS {statement}")
        for name in tables:
            self.connection.sql(
                f"CREATE OR REPLACE VIEW {name} AS FROM replaced_{name}"
            )
        return self

    def a_week_later(self) -> "Statements":
        """Switch to the updated source tables and advance the panel end date by one week."""
        self.panel_end = "2026-09-28"
        dimensions = {name: f"FROM {name}{NEXT_SUFFIX}" for name in FOREIGN_KEYS}
        return self.replacing(
            **{INVOICES: sql.build_statement("later_invoices")}, **dimensions
        )

    def result(self, name: str, select: str = "SELECT * FROM {}") -> pa.Table:
        for step, statement in sql.steps(name).items():
            rendered_sql = statement.replace(_PANEL_END, self.panel_end)
            self.connection.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {rendered_sql}")
        return pa.table(self.connection.sql(select.format(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert not pc.any(pc.is_nan(actual_col)).as_py(), f"{name} holds NaN"
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=2e-9,
                equal_nan=True,
            )
        elif pa.types.is_list(actual_col.type):
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows: {actual_col[first_mismatch]!r} instead of {expected_col[first_mismatch]!r} "
                f"in {actual.slice(first_mismatch, 1).to_pylist()}"
            )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
