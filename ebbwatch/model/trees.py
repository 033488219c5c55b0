"""Vectorised predictions and per-input Shapley values for a single decision tree.

This code runs inside Spark tasks. A batch is a matrix with one row per model input and one column per scored row.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


class Node(NamedTuple):
    """A split node, which routes values below `threshold` to `yes`, or a leaf, whose `input_no` is None."""

    input_no: int | None
    threshold: float | None
    yes: int | None
    no: int | None
    value: float | None
    cover: float


class _PathCondition(NamedTuple):
    """The bounds a path places on one input, and the fraction of training weight that passes those splits."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


@dataclass(frozen=True)
class Tree:
    """A decision tree with leaf values in log-odds. The root comes first, and children are indices into `nodes`."""

    number: int
    nodes: tuple[Node, ...]

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the leaf value for each scored row."""
        node_values = np.array([node.value or 0.0 for node in self.nodes])
        return np.broadcast_to(
            node_values.take(self._reached(batch, 0)), batch.shape[1]
        )

    @property
    def expected_value(self) -> float:
        """The cover-weighted mean leaf value, which is the prediction when no input is known."""
        return float(
            sum(
                value * np.prod([c.share for c in path.values()])
                for value, path in self._paths(0, {})
            )
        )

    def add_contributions(self, batch: np.ndarray, contributions: np.ndarray) -> None:
        """Add each input's exact Shapley value in place to `contributions`, which has the same shape as `batch`.

        These are the path-dependent TreeSHAP values of Lundberg, Erion and Lee (arXiv:1802.03888). A leaf's
        contribution depends only on which of its path conditions a row satisfies, so it comes from a lookup table.
        """

        @cache
        def is_in_range(input_no: int, low: float, high: float) -> np.ndarray:
            values = batch[input_no]
            return (values >= low) & (values < high)

        for path, lookup_table in self._leaf_tables:
            condition_mask = np.zeros(
                batch.shape[1], np.min_scalar_type(2 ** len(path))
            )
            for input_no, condition in reversed(path.items()):
                condition_mask += condition_mask + is_in_range(
                    input_no, condition.low, condition.high
                )
            condition_mask = condition_mask.astype(np.intp)
            for input_no, shapley_values in zip(path, lookup_table, strict=True):
                contributions[input_no] += shapley_values.take(condition_mask)

    def _reached(self, batch: np.ndarray, node_idx: int) -> np.ndarray:
        """Return the index of the leaf that each scored row reaches from `node_idx`."""
        node = self.nodes[node_idx]
        if node.input_no is None:
            return np.int8(node_idx) if len(self.nodes) <= 128 else np.int32(node_idx)
        # Use int8 arithmetic because it is vectorised, whereas a per-row conditional would branch.
        yes_leaf = self._reached(batch, node.yes)
        no_leaf = self._reached(batch, node.no)
        return no_leaf + (batch[node.input_no] < node.threshold).view(np.int8) * (
            yes_leaf - no_leaf
        )

    @cached_property
    def _leaf_tables(self) -> list[tuple[dict[int, _PathCondition], np.ndarray]]:
        return [
            (path, value * _build_shapley_table(path))
            for value, path in self._paths(0, {})
            if path
        ]

    def _paths(
        self, node_idx: int, path: dict[int, _PathCondition]
    ) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
        """Yield each leaf's value and its path conditions, merged per input."""
        node = self.nodes[node_idx]
        if node.input_no is None:
            yield node.value, path
            return
        low, high, cover_fraction = path.get(node.input_no, _PathCondition())
        yes_bounds = (low, min(high, node.threshold))
        no_bounds = (max(low, node.threshold), high)
        for child_idx, bounds in ((node.yes, yes_bounds), (node.no, no_bounds)):
            condition = _PathCondition(
                *bounds, cover_fraction * self.nodes[child_idx].cover / node.cover
            )
            yield from self._paths(child_idx, path | {node.input_no: condition})


def build_input_batch(
    compact_inputs: pa.Array, level_indices: Sequence[Sequence[int]]
) -> np.ndarray:
    """Build a batch matrix from compact inputs, expanding each level index into its one-hot block."""
    # Nulls that the encoder does not impute become the largest float, so they are never below a threshold.
    values = (
        compact_inputs.flatten()
        .fill_null(np.finfo(float).max)
        .to_numpy()
        .reshape(len(compact_inputs), -1)
        .T
    )
    num_numeric = len(values) - len(level_indices)
    blocks = [
        np.equal.outer(indices, codes)
        for indices, codes in zip(level_indices, values[num_numeric:].copy())
    ]
    return np.concatenate(
        [values[:num_numeric], *blocks],
        out=np.empty((num_numeric + sum(map(len, blocks)), len(compact_inputs))),
    )


def _build_shapley_table(path: dict[int, _PathCondition]) -> np.ndarray:
    """Build a leaf's Shapley lookup table: one row per input on its path, one column per set of satisfied conditions.

    The probability of reaching the leaf is a product with one factor per input: its cover fraction while unknown,
    and 0 or 1 once known. For a product, an input's Shapley value is the change in its own factor times the integral
    of the other factors as they all move from unknown to known (Owen, 1972). The integrand is a polynomial,
    so Gauss-Legendre quadrature is exact.
    """
    num_inputs = len(path)
    cover_fractions = np.array([condition.share for condition in path.values()])[
        :, None
    ]
    deltas = (
        (np.arange(2**num_inputs) >> np.arange(num_inputs)[:, None]) & 1
    ) - cover_fractions
    points, weights = _QUADRATURE[(num_inputs + 1) // 2]
    factors = cover_fractions + deltas * ((points + 1) / 2)[:, None, None]
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return deltas * np.tensordot(weights / 2, leave_one_out_products, axes=1)


# Supports trees up to depth 30.
_QUADRATURE = {
    num_points: np.polynomial.legendre.leggauss(num_points)
    for num_points in range(1, 16)
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
