"""Account-level bootstrap of the AUC, computed with a single sort of the rows.

The Poisson bootstrap derives a weight with mean 1 from a hash of the account and the draw. Tasks therefore need no
knowledge of other accounts, all models share the same draws, and reruns are deterministic. Draws are matrix columns
within each task, so rows are not replicated or shuffled per draw.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

# Inverse CDF lookup table that maps a random 16-bit value to a Poisson(1) weight.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_WEIGHTS_AT_ONCE, _BLOCK_ROWS = 1 << 16, 256
_SUM_COLUMNS = ("positives", "negatives", "wins")


def compute_bootstrap_aucs(
    rows: DataFrame, group_columns: Sequence[str], draws: int
) -> DataFrame:
    """Compute the `auc` of `p_14` against `label` per group and `draw`. Rows must have a 64-bit `account` hash.

    Draw 0 is the original sample, so its AUC is exact. Tied scores count as half, and a draw with only one class has
    a null AUC. A large group, or even a single score value, is split across as many tasks as its size requires.
    """
    # Handle ties by emitting each positive twice, sorted before and after the negatives with the same score.
    exploded_df = rows.selectExpr(
        *group_columns,
        "p_14",
        "account",
        "explode(if(label = 1, array(-1, 1), array(0))) AS side",
    )
    sort_keys = [*group_columns, "p_14", "side", "account"]
    sorted_df = exploded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned_df = sorted_df.select(
        *group_columns, spark_partition_id().alias("sort_range"), "side", "account"
    )

    schema = (
        partitioned_df.drop("side", "account")
        .withColumns(dict.fromkeys(_SUM_COLUMNS, lit(None).cast("array<double>")))
        .schema
    )
    partition_sums_df = partitioned_df.mapInArrow(
        partial(_aggregate_partition, draws=draws), schema
    )
    lower_negatives_expr = f"sum(negatives) OVER (PARTITION BY {', '.join(group_columns)}, draw ORDER BY sort_range) - negatives"
    return (
        partition_sums_df.selectExpr(
            *group_columns,
            "sort_range",
            f"posexplode(arrays_zip({', '.join(_SUM_COLUMNS)})) AS (draw, sums)",
        )
        .selectExpr("* EXCEPT (sums)", "sums.*")
        .selectExpr("*", f"{lower_negatives_expr} AS lower_negatives")
        .groupBy(*group_columns, "draw")
        .agg(
            expr(
                "try_divide(sum(wins + positives * lower_negatives), sum(positives) * sum(negatives)) AS auc"
            )
        )
    )


def account_weights(accounts: np.ndarray, draws: int) -> np.ndarray:
    """Return bootstrap weights with one row per account hash and one column per draw. Draw 0 always has weight 1.

    Each account hash seeds a SplitMix64 generator, and each 64-bit output provides four weights.
    """
    increments = np.arange(1, draws // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = accounts.astype(np.uint64)[:, None] + increments
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    weights = _POISSON_LOOKUP.take((bits ^ (bits >> 31)).view("<u2")[:, : draws + 1])
    weights[:, 0] = 1
    return weights


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], draws: int
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of positives, negatives and concordant pairs per group and draw in a sorted partition."""
    for _, blocks in groupby(
        _iter_group_blocks(
            batches, min(max(_WEIGHTS_AT_ONCE // draws, 1), _BLOCK_ROWS)
        ),
        itemgetter(0),
    ):
        positives, negatives, concordant_pairs = np.zeros(
            (len(_SUM_COLUMNS), draws + 1)
        )
        for _, block in blocks:
            weights = account_weights(block["account"].to_numpy(), draws)
            is_positive = block["side"].to_numpy() != 0
            # Only compute prefix sums of negatives at each positive and at the block end. Such small integers are
            # exact in float32.
            prefix_ends = np.append(np.flatnonzero(is_positive), len(block))
            cumulative_negatives = (
                (np.arange(len(block)) < prefix_ends[:, None]) & ~is_positive
            ) @ weights.astype(np.float32)
            concordant_pairs += (
                weights[is_positive] * (negatives + cumulative_negatives[:-1])
            ).sum(axis=0)
            positives += weights[is_positive].sum(axis=0)
            negatives += cumulative_negatives[-1]
        group_keys = block[:1].drop_columns(["side", "account"])
        sum_arrays = (
            pa.array([totals]) for totals in (positives, negatives, concordant_pairs)
        )
        yield pa.record_batch(
            [*group_keys.columns, *sum_arrays],
            [*group_keys.column_names, *_SUM_COLUMNS],
        )


def _iter_group_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield (group key, block) pairs, where each block holds at most `size` rows from a single group."""
    for batch in filter(len, batches):
        group_keys = batch.drop_columns(["side", "account"])
        key_codes = [
            column.dictionary_encode("encode").indices.to_numpy()
            for column in group_keys.columns
        ]
        block_starts = np.union1d(
            np.flatnonzero(np.diff(key_codes).any(axis=0)) + 1,
            np.arange(0, len(batch), size),
        )
        for start, end in pairwise([*block_starts.tolist(), len(batch)]):
            yield group_keys[start : start + 1].to_pylist(), batch[start:end]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
