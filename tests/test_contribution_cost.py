"""Tests for the cost of computing a tree's feature contributions. The tree and its data are synthetic."""

import numpy as np
import pytest

from ebbwatch.model.trees import Node, Tree


def test_condition_shared_by_multiple_leaves_is_evaluated_once():
    class SpyArray(np.ndarray):
        def __getitem__(self, feature_index):
            accessed_features.append(feature_index)
            return batch[feature_index]

    splits = [
        Node(i, 0.5, 2 * i + 1, 2 * i + 2, None, 16.0 / 2 ** (i + 1).bit_length())
        for i in range(7)
    ]
    tree = Tree(
        0, (*splits, *(Node(None, None, None, None, i**2 / 10, 1.0) for i in range(8)))
    )
    accessed_features = []
    batch = np.random.default_rng(1).random((7, 50))
    contributions = np.zeros((7, 50))
    tree.add_contributions(batch.view(SpyArray), contributions)
    assert len(accessed_features) == 14
    assert contributions.sum(axis=0) + tree.expected_value == pytest.approx(
        tree.predict(batch)
    )
