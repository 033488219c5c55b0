"""Building blocks for validation reports.

A report has one row per `subject` and `check_name`, with the number of rows `checked`, the number of
`failures` and whether the check `passed`. Failed checks do not raise; jobs enforce them with `require_checks_pass`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    weekday,
    when,
)

from ebbwatch.errors import DataQualityError, MissingInputError


class Check(NamedTuple):
    """A pair of aggregate expressions: the number of rows checked and the number of failures."""

    checked: Column
    failures: Column


def check_all(condition: Column | str, row_filter: Column | str = "true") -> Check:
    """Check that every row matching `row_filter` satisfies the condition. A null result counts as a failure."""
    row_filter = _to_column(row_filter)
    return Check(
        count_if(row_filter),
        count_if(row_filter & ~coalesce(_to_column(condition), lit(False))),
    )


def check_any(
    condition: Column | str = "true", row_filter: Column | str = "true"
) -> Check:
    """Check that at least one row matching `row_filter` satisfies the condition; by default, that any row exists."""
    row_filter = _to_column(row_filter)
    return Check(
        count_if(row_filter),
        (count_if(row_filter & _to_column(condition)) == 0).cast("bigint"),
    )


def check_aggregate(condition: Column | str) -> Check:
    """Check that an aggregate condition over all rows is true."""
    return Check(count("*"), when(_to_column(condition), 0).otherwise(1).cast("bigint"))


def run_checks(subject: str, df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Evaluate the checks in a single pass over the DataFrame and return the report."""
    counts_df = df.agg(*(array(*check).alias(name) for name, check in checks.items()))
    stack_args = ", ".join(
        f"'{subject}', '{name}', {name}[0], {name}[1], {name}[1] = 0" for name in checks
    )
    return counts_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (subject, check_name, checked, failures, passed)"
    )


def check_unique(
    subject: str, df: DataFrame, keys: Sequence[str], check_name: str = "unique_key"
) -> DataFrame:
    """Return a key uniqueness report. Each row after the first for a key counts as a failure."""
    check = Check(expr("coalesce(sum(count), 0)"), expr("coalesce(sum(count - 1), 0)"))
    return run_checks(subject, df.groupBy(*keys).count(), {check_name: check})


def check_unique_weeks(
    subject: str, panel_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `check_unique`, but for a panel whose last key is a date.

    Each task pre-aggregates every 64 weeks of a series into a bitmap, one bit per week, to reduce the shuffle size.
    """
    *series_keys, date_col = keys
    week_index = f"floor(unix_date({date_col}) / 7)"
    buckets_df = panel_df.groupBy(
        *series_keys, weekday(date_col), expr(f"shiftright({week_index}, 6)")
    ).agg(
        expr("count(*) AS size"),
        expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, int({week_index} & 63)))), 1) AS weeks"
        ),
    )
    check = Check(
        expr("coalesce(sum(size), 0)"), expr("coalesce(sum(size - weeks), 0)")
    )
    return run_checks(subject, buckets_df, {"unique_key": check})


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Union several reports into one."""
    return reduce(DataFrame.union, reports)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Return the duplicate keys with their row count and, if `order_col` is given, its minimum and maximum."""
    agg_exprs = [count("*").alias("row_count")]
    if order_col:
        agg_exprs += [
            F.min(order_col).alias(f"first_{order_col}"),
            F.max(order_col).alias(f"last_{order_col}"),
        ]
    return df.groupBy(*keys).agg(*agg_exprs).filter("row_count > 1")


def require_checks_pass(report_df: DataFrame) -> dict[str, int]:
    """Raise `DataQualityError` if any check failed; otherwise return the largest checked row count per subject."""
    results = sorted(report_df.collect(), key=lambda row: row.checked)
    if failed_checks := [row for row in results if not row.passed]:
        messages = sorted(
            f"{row.subject}.{row.check_name} ({row.failures})" for row in failed_checks
        )
        raise DataQualityError(f"Failed checks: {', '.join(messages)}")
    return {row.subject: row.checked for row in results}


def require_columns(subject: str, df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingInputError` if the DataFrame is missing any of the columns."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise MissingInputError(
            f"{subject} lacks the columns {', '.join(missing_columns)}"
        )


def _to_column(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition
