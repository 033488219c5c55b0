"""Tests for blockwise aggregation of bootstrap pair weights. The data is synthetic."""

import numpy as np
import pyarrow as pa

from ebbwatch.operators import bootstrap


def test_small_blocks_sum_to_exact_weight_of_concordant_pairs(monkeypatch):
    def spy_account_weights(accounts, draws, account_weights=bootstrap.account_weights):
        block_sizes.append(len(accounts))
        return account_weights(accounts, draws)

    rng, block_sizes = np.random.default_rng(3), []
    accounts = rng.integers(0, 90, 2000)
    labels = (rng.random(2000) < np.linspace(-0.5, 1.5, 2000)).astype(int)
    weights = bootstrap.account_weights(accounts, 7).astype(int)
    positives = weights * labels[:, None]
    negatives = weights * (1 - labels[:, None])
    monkeypatch.setattr(bootstrap, "account_weights", spy_account_weights)
    batch = pa.record_batch(
        [[0] * 2000, labels, accounts], ["sort_range", "side", "account"]
    )
    (sums,) = bootstrap._aggregate_partition([batch], 7)
    expected = {
        "positives": positives,
        "negatives": negatives,
        "wins": positives * negatives.cumsum(axis=0),
    }
    assert all(
        sums[name][0].as_py() == terms.sum(axis=0).tolist()
        for name, terms in expected.items()
    )
    assert max(block_sizes) <= 256
