"""Tests for batch prediction with a single decision tree."""

import gc
import weakref

import numpy as np
import pytest

from ebbwatch.model.trees import Node, Tree


def make_binary_decoder_tree(depth: int) -> Tree:
    """Build a perfect binary tree that decodes its input features as the bits of an integer."""
    splits = (
        Node((i + 1).bit_length() - 1, 0.5, 2 * i + 1, 2 * i + 2, None, 1.0)
        for i in range(2**depth - 1)
    )
    return Tree(
        0,
        (
            *splits,
            *(Node(None, None, None, None, float(i), 1.0) for i in range(2**depth)),
        ),
    )


@pytest.mark.parametrize("depth", [0, 4, 6, 7, 9])
def test_predict_reaches_every_leaf_and_releases_batch_without_gc(depth):
    batch = (np.arange(2**depth) >> np.arange(depth)[::-1, None] & 1).astype(float)
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        assert make_binary_decoder_tree(depth).predict(batch).tolist() == list(
            range(2**depth)
        )
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()
