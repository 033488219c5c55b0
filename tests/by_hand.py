"""Naive reference implementations of metrics and tree computations, written directly from their definitions."""

import math
from itertools import combinations

import numpy as np


def reference_metrics(labels, scores) -> dict:
    """Compute classification metrics, breaking score ties by input order."""
    labels = np.array(labels)
    scores = np.array(scores)
    pos_scores = scores[labels == 1]
    neg_scores = scores[labels == 0]
    ranked_labels = labels[np.argsort(-scores, kind="stable")]

    def mean(values):
        return float(np.mean(values)) if np.size(values) else None

    metrics = {
        "row_count": len(labels),
        "auc": mean((1 + np.sign(pos_scores[:, None] - neg_scores)) / 2),
        "average_precision": mean(
            (np.cumsum(ranked_labels) / np.arange(1, len(ranked_labels) + 1))[
                ranked_labels == 1
            ]
        ),
        "lift_at_10pct": (
            mean(ranked_labels[: math.ceil(len(ranked_labels) / 10)]) / mean(labels)
            if len(pos_scores)
            else None
        ),
        "positive_rate": mean(labels),
    }
    for threshold_pct in (40, 20):
        metrics[f"precision_at_{threshold_pct}"] = mean(
            labels[scores >= threshold_pct / 100]
        )
        metrics[f"recall_at_{threshold_pct}"] = mean(pos_scores >= threshold_pct / 100)
    return metrics


def expected_value(tree, row, known_features, node_index=0) -> float:
    """Return the tree's expected prediction for a row, conditioned only on `known_features`."""
    node = tree.nodes[node_index]
    if node.input_no is None:
        return node.value
    if node.input_no in known_features:
        return expected_value(
            tree,
            row,
            known_features,
            node.yes if row[node.input_no] < node.threshold else node.no,
        )
    children = (node.yes, node.no)
    return (
        sum(
            expected_value(tree, row, known_features, child) * tree.nodes[child].cover
            for child in children
        )
        / node.cover
    )


def reference_shapley_values(tree, row) -> list[float]:
    """Compute each feature's Shapley-weighted marginal contribution over all coalitions of the other features."""
    features = range(len(row))
    return [
        sum(
            (
                expected_value(tree, row, {*coalition, feature})
                - expected_value(tree, row, set(coalition))
            )
            / (len(row) * math.comb(len(row) - 1, size))
            for size in features
            for coalition in combinations(set(features) - {feature}, size)
        )
        for feature in features
    ]


def reference_isotonic_fit(scores, labels) -> dict[float, float]:
    """Return the isotonic fit at each distinct score, using the pool adjacent violators algorithm (PAVA)."""
    pools = []
    for score in sorted(set(scores)):
        pool_labels = [
            label for value, label in zip(scores, labels, strict=True) if value == score
        ]
        pools.append(([score], pool_labels))
        while len(pools) > 1 and np.mean(pools[-2][1]) > np.mean(pools[-1][1]):
            pools[-2:] = [
                tuple(left + right for left, right in zip(*pools[-2:], strict=True))
            ]
    return {
        score: float(np.mean(pool_labels))
        for pool_scores, pool_labels in pools
        for score in pool_scores
    }


def weighted_aucs(labels, scores, weights) -> np.ndarray:
    """Compute the pairwise AUC for each column of row weights, or NaN where a class has zero total weight."""
    pos_weights = weights[labels == 1].astype(float)
    neg_weights = weights[labels == 0].astype(float)
    concordance = (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2
    pair_weights = pos_weights.sum(axis=0) * neg_weights.sum(axis=0)
    return (pos_weights * (concordance @ neg_weights)).sum(axis=0) / np.where(
        pair_weights > 0, pair_weights, np.nan
    )


def reference_psi(baseline_counts, current_counts) -> float:
    """Compute the population stability index (PSI) between two histograms."""
    baseline, current = (
        np.maximum(np.divide(counts, sum(counts)), 1e-6)
        for counts in (baseline_counts, current_counts)
    )
    return float(((current - baseline) * np.log(current / baseline)).sum())
