"""Isotonic calibration: map model scores to probabilities that match observed loss rates, preserving their order."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, count, expr

from ebbwatch.errors import DataQualityError
from ebbwatch.sources.scratch import literal_frame

# An isotonic fit on n rows has about n^(1/3) steps, so only an invalid calibration table approaches this limit.
MAX_KNOTS = 1_000_000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing curve, linear between its (score, probability) `knots` and constant outside their range."""

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.knots) <= MAX_KNOTS:
            raise DataQualityError(
                f"A calibration needs labelled rows, and at most {MAX_KNOTS} knots"
            )

    @classmethod
    def fit(cls, df: DataFrame) -> "Calibration":
        """Fit an exact isotonic regression of `label` on `p_14`, minimizing squared error.

        Rows are first aggregated to one weighted point per distinct score. MLlib pools adjacent violators within
        each range partition, and only the pooled results are collected for the final pass.
        """
        rates_by_score = df.groupBy("p_14").agg(
            avg("label").alias("rate"), count("*").cast("double").alias("size")
        )
        model = IsotonicRegression(
            featuresCol="p_14", labelCol="rate", weightCol="size"
        ).fit(rates_by_score)
        scores = model.boundaries.toArray()
        rates = model.predictions.toArray().clip(0, 1)
        return cls(tuple(zip(scores.tolist(), rates.tolist(), strict=True)))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Calibration | None":
        """Load the knots, or return None if there are none. Their count is limited as every scoring task gets a copy."""
        knots = sorted(
            map(tuple, df.select("p_14", "p_calibrated").take(MAX_KNOTS + 1))
        )
        return cls(tuple(knots)) if knots else None

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per knot."""
        return literal_frame(spark, self.knots, "p_14 double, p_calibrated double")

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add the `p_calibrated` column, leaving `p_14` unchanged."""
        scores, probabilities = np.array(self.knots).T.copy()

        @arrow_udf("double")
        def calibrate(p_14: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(p_14.to_numpy(zero_copy_only=False), scores, probabilities),
                from_pandas=True,
            )

        return scored_df.withColumn("p_calibrated", calibrate("p_14"))


def compute_brier_scores(df: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's Brier score before and after calibration. Scores are null for groups without labels."""
    return df.groupBy(group_column).agg(
        expr("count(*) AS row_count"),
        expr("avg(pow(p_14 - label, 2)) AS brier_raw"),
        expr("avg(pow(p_calibrated - label, 2)) AS brier_calibrated"),
    )
