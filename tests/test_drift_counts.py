"""Tests for counting feature values per baseline bin."""

import math
import re
from collections import Counter

from ebbwatch.functions.numbers import denoised, least_reaching
from ebbwatch.operators import drift
from ebbwatch.sources.scratch import literal_frame
from tests.shuffles import physical_plan

EDGES = [-5e6, -0.693147181, -1e-9, 0.0, 1e-9, 0.3, 1 / 3, 7.0, 2.0**22, 1e12]


def test_boundary_values_are_binned_by_rounded_value_without_explode(spark):
    boundary_values = [
        number
        for edge in EDGES
        for number in (edge, edge - 5e-10, least_reaching(edge))
    ]
    numbers = [
        None,
        *boundary_values,
        *(
            math.nextafter(number, direction)
            for number in boundary_values
            for direction in (-math.inf, math.inf)
        ),
    ]
    records = [
        (i % 2, number, [None, "", "A"][i % 3]) for i, number in enumerate(numbers)
    ]
    df = literal_frame(spark, records, "week int, x double, mgrl1 string")
    expected = Counter()
    for week, x, level in df.select("week", denoised("x"), "mgrl1").collect():
        expected[
            week, "x", None if x is None else sum(x >= edge for edge in EDGES), None
        ] += 1
        expected[week, "mgrl1", None if level is None else 0, level] += 1
    counts_df = drift._count_by_bin(
        df.repartition(3), ["week"], ["x", "mgrl1"], {"x": EDGES}
    )
    assert "Generate" not in physical_plan(counts_df)
    assert {row[:-1]: row.row_count for row in counts_df.collect()} == expected


def test_numeric_features_are_passed_to_python_as_single_column(spark):
    df = literal_frame(spark, [(1.0, None), (3.0, 4)], "x double, y int")
    counts_df = drift._count_by_bin(df, [], ["x", "y"], {"x": [2.0], "y": [2.0]})
    assert re.search(r"MapInArrow .*\(numbers#\d+\)", physical_plan(counts_df))
    actual = {
        (row.feature_name, row.slot): row.row_count for row in counts_df.collect()
    }
    assert actual == {("x", 0): 1, ("x", 1): 1, ("y", None): 1, ("y", 1): 1}
