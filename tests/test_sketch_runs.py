"""Tests for building quantile sketches from sorted runs of values."""

from itertools import pairwise

from ebbwatch.operators import quantiles
from tests.builders import values


def test_sorted_runs_give_same_estimates_as_unsorted_input(spark):
    df = spark.range(0, 130_000, 1, 1).selectExpr("if(id % 9 = 0, NULL, sin(id)) AS x")
    sketch_input = (
        quantiles._stacked(df, {0: "x"}).toArrow()["value"].drop_null().to_pylist()
    )
    assert sum(current < previous for previous, current in pairwise(sketch_input)) == 2

    deciles_sql = ", ".join(f"0.{decile}D" for decile in range(1, 10))
    estimates, value_count = df.selectExpr(
        f"percentile_approx(x, array({deciles_sql}), 2000)", "count(x)"
    ).first()
    actual = values(
        quantiles.approx_deciles(df, ["x"]), "estimate", "value_count", "null_count"
    )
    assert actual == [
        (estimate, value_count, 130_000 - value_count) for estimate in estimates
    ]
