"""Brute-force reference implementations of the library's calculations, for small in-memory inputs."""

import math
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

from platewise.models.ensemble import TreeEnsemble


def pairwise_auc(labels: Sequence[int], probabilities: Sequence[float]) -> float | None:
    """Compute AUC as the fraction of correctly ranked strike-ball pairs, counting ties as one half."""
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pair_signs = np.sign(
        np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
    )
    return float(pair_signs.mean() + 1) / 2 if pair_signs.size else None


def isotonic_fit(
    labels: Sequence[int], probabilities: Sequence[float]
) -> dict[float, Fraction]:
    """Return the isotonic fit per probability. Each block is the longest remaining prefix with the lowest mean."""
    levels, level_indices = np.unique(probabilities, return_inverse=True)
    counts = np.bincount(level_indices).tolist()
    strikes = np.bincount(level_indices, labels).astype(int).tolist()
    fitted = []
    while (start := len(fitted)) < len(levels):
        ends = range(len(levels), start, -1)
        means = {
            end: Fraction(sum(strikes[start:end]), sum(counts[start:end]))
            for end in ends
        }
        end = min(means, key=means.get)
        fitted += [means[end]] * (end - start)
    return dict(zip(levels.tolist(), fitted, strict=True))


def expected_margin(
    model: TreeEnsemble,
    pitch: Mapping[str, float | None],
    known_features: Collection[str],
) -> float:
    """Return the expected margin given the pitch's `known_features`, using a cover-weighted mean at other splits."""
    nodes = {
        (node["tree_no"], node["node_no"]): node for node in model.nodes().to_pylist()
    }

    def evaluate_node(node: dict) -> float:
        if node["is_leaf"]:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] not in known_features:
            return (
                evaluate_node(left) * left["cover"]
                + evaluate_node(right) * right["cover"]
            ) / node["cover"]
        value = pitch.get(node["feature"])
        goes_left = (
            node["missing_left"]
            if value is None or math.isnan(value)
            else value <= node["threshold"]
        )
        return evaluate_node(left if goes_left else right)

    return model.base_margin + sum(
        evaluate_node(node) for (_, node_no), node in nodes.items() if node_no == 0
    )


def shapley_values(
    model: TreeEnsemble, pitch: Mapping[str, float | None], features: Sequence[str]
) -> dict[str, float]:
    """Compute exact Shapley values: each feature's weighted marginal contribution over all subsets of the others."""
    feature_count = len(features)
    subsets = [
        frozenset(subset)
        for size in range(feature_count + 1)
        for subset in combinations(features, size)
    ]
    margins = {subset: expected_margin(model, pitch, subset) for subset in subsets}
    return {
        feature: sum(
            (margins[subset | {feature}] - margins[subset])
            / (feature_count * math.comb(feature_count - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }
