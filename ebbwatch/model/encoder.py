"""Encode features as numeric model inputs: impute nulls, then one-hot encode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
)

from ebbwatch.errors import DataQualityError
from ebbwatch.operators.features import CATEGORICAL_FEATURES
from ebbwatch.operators.quantiles import exact_quantiles
from ebbwatch.quality.report import require_columns
from ebbwatch.session import run_concurrently
from ebbwatch.sources.schemas import SCHEMAS
from ebbwatch.sources.scratch import literal_frame

MISSING_LEVEL = "__MISSING__"

# Each level becomes a model input. A feature with higher cardinality is an identifier, not a category.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Feature:
    """A feature's imputation value and, if it is categorical, its known levels."""

    name: str
    fill: float | str | None
    levels: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Encoder:
    """Encoder for a model's ordered features. Inputs are the numeric features followed by the one-hot blocks."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_names: Sequence[str]) -> "Encoder":
        """Compute exact medians, modes and vocabularies. `train_df` is scanned several times."""
        require_columns("The training panel", train_df, feature_names)
        categorical_names = [
            name for name in feature_names if name in CATEGORICAL_FEATURES
        ]
        quantiles, level_counts = run_concurrently(
            train_df.sparkSession,
            lambda: exact_quantiles(
                train_df,
                [name for name in feature_names if name not in categorical_names],
                parts=2,
            ),
            lambda: {name: _count_levels(train_df, name) for name in categorical_names},
        )
        features = []
        for name in feature_names:
            if name in categorical_names:
                counts = level_counts[name] or {MISSING_LEVEL: 0}
                mode = min(counts, key=lambda level: (-counts[level], level))
                features.append(Feature(name, mode, tuple(sorted(counts))))
            else:
                features.append(
                    Feature(name, quantiles[name][1] if quantiles[name] else 0.0)
                )
        return cls(tuple(features))

    @classmethod
    def from_table(cls, encoder_df: DataFrame) -> "Encoder":
        """Load an encoder from a table with one row per feature."""
        return cls(
            tuple(
                (
                    Feature(row.feature_name, row.fill_text, tuple(row.levels))
                    if row.feature_type == "categorical"
                    else Feature(row.feature_name, row.fill_number)
                )
                for row in sorted(encoder_df.collect(), key=lambda row: row.feature_no)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the encoder to a table with one row per feature."""
        rows = [
            (
                (feature.name, feature_no, "numeric", feature.fill, None, [])
                if feature.levels is None
                else (
                    feature.name,
                    feature_no,
                    "categorical",
                    None,
                    feature.fill,
                    list(feature.levels),
                )
            )
            for feature_no, feature in enumerate(self.features, 1)
        ]
        return literal_frame(spark, rows, SCHEMAS["model_encoder"])

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    @property
    def inputs(self) -> dict[str, int]:
        """An ordered mapping from each input name to the index of its source feature."""
        numeric_inputs = {
            f.name: feature_idx
            for feature_idx, f in enumerate(self.features)
            if f.levels is None
        }
        return numeric_inputs | {
            f"{f.name}__{i}": feature_idx
            for feature_idx, f in enumerate(self.features)
            for i in range(len(f.levels or ()))
        }

    def encode(self, df: DataFrame) -> Column:
        """Return the model inputs as an array column. An unseen level is encoded as an all-zero block."""
        require_columns("The panel", df, self.names)
        blocks = [expr(f"array({', '.join(self._numbers())})").cast("array<double>")]
        for feature in self.features:
            if feature.levels:
                value = coalesce(feature.name, lit(feature.fill))
                blocks.append(
                    array(*(value.eqNullSafe(level) for level in feature.levels)).cast(
                        "array<double>"
                    )
                )
        return concat(*blocks)

    def compact(self, df: DataFrame) -> Column:
        """Encode like `encode`, but replace each one-hot block with the 1-based level index, or 0 if unseen."""
        require_columns("The panel", df, self.names)
        values = [*map(expr, self._numbers())]
        for feature in self.features:
            if feature.levels:
                levels = lit(list(feature.levels)).cast("array<string>")
                level_idx = array_position(
                    levels, coalesce(feature.name, lit(feature.fill))
                )
                null_level_idx = (
                    feature.levels.index(None) + 1 if None in feature.levels else 0
                )
                values.append(coalesce(level_idx, lit(null_level_idx)))
        return array(*values).cast("array<double>")

    @property
    def level_numbers(self) -> list[list[int]]:
        """For each one-hot block, the `compact` level index that activates each of its inputs."""
        return [
            [f.levels.index(level) + 1 for level in f.levels]
            for f in self.features
            if f.levels
        ]

    def input_rows(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Explode each row into one row per model input, with the input's index, name and value."""
        exploded_df = df.select(
            *key_columns, posexplode(self.encode(df)).alias("input_no", "input_value")
        )
        input_name = get(lit(list(self.inputs)), "input_no").alias("input_name")
        return exploded_df.select(*key_columns, "input_no", input_name, "input_value")

    def _numbers(self) -> list[str]:
        return [
            (
                f"double(`{f.name}`)"
                if f.fill is None
                else f"coalesce(double(`{f.name}`), {float(f.fill)!r}D)"
            )
            for f in self.features
            if f.levels is None
        ]


def _count_levels(df: DataFrame, feature_name: str) -> dict[str, int]:
    counts = dict(
        df.filter(isnotnull(feature_name))
        .groupBy(feature_name)
        .count()
        .take(MAX_LEVELS + 1)
    )
    if len(counts) > MAX_LEVELS:
        raise DataQualityError(
            f"{feature_name} has over {MAX_LEVELS} values and cannot be one-hot encoded"
        )
    return counts
