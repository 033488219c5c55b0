"""Tests for passing multiple numeric columns to Python as a single array column."""

import re

from ebbwatch.operators import quantiles
from tests.shuffles import physical_plan


def test_columns_are_packed_into_one_array_and_keep_per_column_quantiles(spark):
    df = spark.range(0, 101, 1, 2).selectExpr(
        "id AS x", "if(id < 10, -id / 2, NULL) AS y", "int(NULL) AS z"
    )
    histogram_df = quantiles._build_histogram(
        df,
        dict(enumerate(df.columns)),
        quantiles._assign_log_buckets,
        "column_no",
        "cell",
    )
    assert re.search(r"MapInArrow .*\(numbers#\d+\)", physical_plan(histogram_df))
    assert quantiles.exact_quantiles(df, df.columns, 2) == {
        "x": [0, 50, 100],
        "y": [-4.5, -2.25, 0],
        "z": [],
    }
