"""Score panel rows with a model.

Features are encoded in Spark. Only the resulting numeric array is sent to the Python workers, in Arrow
batches, and no shuffle is needed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, negative

from ebbwatch.model.bundle import Model
from ebbwatch.model.encoder import Encoder
from ebbwatch.model.trees import Tree, build_input_batch


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(negative(margin)))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's log-odds as `margin` and the predicted probability as `p_14`."""
    trees = model.scoring_trees

    def predict_margin(batch: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(batch) for tree in trees), np.zeros((1, batch.shape[1]))
        )

    scored_df = df.withColumn(
        "margin", _apply_to_inputs(predict_margin, df, model.encoder)[0]
    )
    return scored_df.withColumn("p_14", sigmoid("margin"))


def explain(df: DataFrame, model: Model) -> DataFrame:
    """Score the rows and add `bias` and the per-feature Shapley values as `contributions`, in log-odds.

    A categorical feature's contribution is the sum over its levels. Bias and contributions sum to the margin.
    """
    trees = model.scoring_trees
    num_features = len(model.encoder.features)
    feature_indices = list(model.encoder.inputs.values())

    def compute_margin_and_contributions(batch: np.ndarray) -> np.ndarray:
        result = np.zeros((1 + num_features, batch.shape[1]))
        input_contributions = np.zeros_like(batch)
        for tree in trees:
            result[0] += tree.predict(batch)
            tree.add_contributions(batch, input_contributions)
        for feature_idx, values in zip(
            feature_indices, input_contributions, strict=True
        ):
            result[1 + feature_idx] += values
        return result

    return (
        df.withColumn(
            "explanation",
            _apply_to_inputs(compute_margin_and_contributions, df, model.encoder),
        )
        .selectExpr(
            "* EXCEPT (explanation)",
            "explanation[0] AS margin",
            f"slice(explanation, 2, {num_features}) AS contributions",
            f"{sum((tree.expected_value for tree in trees), 0.0)!r}D AS bias",
        )
        .withColumn("p_14", sigmoid("margin"))
    )


def make_staged_margin_fn(
    encoder: Encoder, base_trees: Sequence[Tree], trees: Sequence[Tree]
) -> Callable[[pa.Array], np.ndarray]:
    """Return an executor-side function giving the margin of compact inputs as each tree is added to `base_trees`."""
    level_indices = encoder.level_numbers

    def predict_staged_margins(compact_inputs: pa.Array) -> np.ndarray:
        batch = build_input_batch(compact_inputs, level_indices)
        base_margin = sum(
            (tree.predict(batch) for tree in base_trees), np.zeros(len(compact_inputs))
        )
        return np.cumsum(
            [base_margin, *(tree.predict(batch) for tree in trees)], axis=0
        )[1:]

    return predict_staged_margins


def _apply_to_inputs(
    batch_fn: Callable[[np.ndarray], np.ndarray], df: DataFrame, encoder: Encoder
) -> Column:
    """Apply `batch_fn` to the encoded inputs in an Arrow UDF. Its matrices have one column per DataFrame row."""
    level_indices = encoder.level_numbers

    @arrow_udf("array<double>")
    def apply_trees(compact_inputs: pa.Array) -> pa.Array:
        result = batch_fn(build_input_batch(compact_inputs, level_indices))
        return pa.ListArray.from_arrays(
            np.arange(len(compact_inputs) + 1) * len(result), result.T.ravel()
        )

    return apply_trees(encoder.compact(df))
