"""Exact path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) for one batch of pitches.

A tree is a sum of leaves and Shapley values are additive, so each leaf is treated as a separate game whose players
are the features on its path. A feature in the coalition multiplies the leaf value by 1 if the pitch satisfies all of
its split conditions and by 0 otherwise; a feature outside the coalition multiplies it by its cover fraction, the
fraction of training rows that satisfied them. The Shapley value of such a product is the integral of a polynomial
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.

The result depends on the pitch only through the bitmask of features that fail a condition, so it is computed once
per mask and looked up per pitch. Likewise, the leaves of a small subtree depend only on the decision pattern: the
mask at the subtree root plus the outcomes of the subtree's splits. Their contributions are summed once per pattern
and share a single lookup.
"""

from collections.abc import Callable, Sequence

import numpy as np

from platewise.models.ensemble import TreeEnsemble
from platewise.schema import FEATURES

# A subtree's leaves share one lookup if its decision pattern fits in this many bits.
_PATTERN_BITS = 11

# Apply a batch of lookups to one chunk of pitches at a time so that the chunk stays in the CPU cache.
_CHUNK_SIZE = 8192
_LOOKUP_BATCH_SIZE = 16

Contributions = dict[int, np.ndarray]
"""Mapping from feature index to Shapley values, one per pitch or decision pattern."""


def _quadrature(num_players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature points and weights on [0, 1], exact for a product of one linear factor per player."""
    points, weights = np.polynomial.legendre.leggauss(num_players // 2 + 1)
    return (points + 1) / 2, weights / 2


_QUADRATURE = [_quadrature(num_players) for num_players in range(len(FEATURES) + 1)]

# Each bit uses the smallest dtype that holds it, so a mask of up to eight players takes one byte per pitch.
_PLAYER_BITS = [
    np.min_scalar_type(1 << player).type(1 << player) for player in range(len(FEATURES))
]


def _leaf_contributions(fractions: np.ndarray, failed_masks: np.ndarray) -> np.ndarray:
    """Compute each player's Shapley value in a leaf of value 1, for each bitmask of failing players."""
    points, weights = _QUADRATURE[len(fractions)]
    passed = 1 - ((failed_masks >> np.arange(len(fractions))[:, None]) & 1)
    factors = fractions[:, None, None] * (1 - points) + passed[:, :, None] * points
    return (passed - fractions[:, None]) * ((factors.prod(axis=0) / factors) @ weights)


def _add_lookup_contributions(
    contributions: Contributions, tables: Contributions, indices: np.ndarray
) -> None:
    indices = indices.astype(np.intp, copy=False)
    for feature, table in tables.items():
        if feature in contributions:
            contributions[feature] += table.take(indices, mode="wrap")
        else:
            contributions[feature] = table.take(indices, mode="wrap")


def _add_contributions_in_chunks(
    values: np.ndarray, lookups: Sequence[tuple[Contributions, np.ndarray]]
) -> None:
    """Look up each subtree's contributions by decision pattern and add them to `values` in place, chunk by chunk."""
    for start in range(0, values.shape[1], _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        chunk_contributions = dict(enumerate(values[:, chunk]))
        for tables, patterns in lookups:
            _add_lookup_contributions(chunk_contributions, tables, patterns[chunk])


def _encode_decision_patterns(
    failed_masks: np.ndarray, num_players: int, outcomes: Sequence[np.ndarray]
) -> np.ndarray:
    """Encode each pitch's decision pattern: one low bit per player above the subtree, then one bit per split in it."""
    patterns = np.zeros(len(failed_masks), np.min_scalar_type(2 ** len(outcomes) - 1))
    for outcome in reversed(outcomes):
        patterns += patterns
        patterns += outcome.view(np.uint8)
    return (
        patterns * np.uint16(2**num_players) + failed_masks
        if outcomes
        else failed_masks
    )


def shapley_values(model: TreeEnsemble, features: np.ndarray) -> np.ndarray:
    """Compute Shapley values in log-odds, with the same shape as `features`.

    The values for a pitch sum to its margin minus the expected margin.
    """
    values = np.zeros_like(features)
    route_left = model.router(features)
    lookups = []

    def list_splits(node: int) -> list[int]:
        return (
            []
            if model.is_leaf[node]
            else [node, *list_splits(model.left[node]), *list_splits(model.right[node])]
        )

    def expand_node(
        node: int,
        fractions: dict[int, float],
        failed_masks: np.ndarray,
        goes_left: np.ndarray,
    ) -> list[tuple]:
        feature = int(model.feature[node])
        bit = _PLAYER_BITS[[*fractions, feature].index(feature)]
        fraction = fractions.get(feature, 1.0)
        fails_right = goes_left.view(np.uint8) * bit
        return [
            (
                child,
                {
                    **fractions,
                    feature: fraction * model.cover[child] / model.cover[node],
                },
                failed_masks | fails,
            )
            for child, fails in (
                (model.left[node], fails_right ^ bit),
                (model.right[node], fails_right),
            )
        ]

    def accumulate_leaves(
        node: int,
        fractions: dict[int, float],
        failed_masks: np.ndarray,
        goes_left: Callable,
        totals: Contributions,
    ) -> None:
        if not model.is_leaf[node]:
            for branch in expand_node(node, fractions, failed_masks, goes_left(node)):
                accumulate_leaves(*branch, goes_left, totals)
            return
        if 2 ** len(fractions) <= len(failed_masks):
            unique_masks = np.arange(2 ** len(fractions))
            indices = failed_masks
        else:
            unique_masks, indices = np.unique(failed_masks, return_inverse=True)
        tables = model.leaf_value[node] * _leaf_contributions(
            np.array(list(fractions.values())), unique_masks
        )
        _add_lookup_contributions(
            totals, dict(zip(fractions, tables, strict=True)), indices
        )

    def traverse(
        node: int, fractions: dict[int, float], failed_masks: np.ndarray
    ) -> None:
        splits = list_splits(node)
        num_bits = len(fractions) + len(splits)
        if splits and num_bits > _PATTERN_BITS:
            for branch in expand_node(node, fractions, failed_masks, route_left(node)):
                traverse(*branch)
            return
        tables: Contributions = {}
        if 2**num_bits > len(failed_masks):
            accumulate_leaves(node, fractions, failed_masks, route_left, tables)
            indices = np.arange(len(failed_masks))
        else:
            patterns = np.arange(2**num_bits, dtype=np.int32)
            split_bits = {
                split: np.int32(1 << bit)
                for bit, split in enumerate(splits, len(fractions))
            }
            accumulate_leaves(
                node,
                fractions,
                patterns % 2 ** len(fractions),
                lambda split: patterns & split_bits[split] > 0,
                tables,
            )
            indices = _encode_decision_patterns(
                failed_masks, len(fractions), [*map(route_left, splits)]
            )
        lookups.append((tables, indices))
        if len(lookups) == _LOOKUP_BATCH_SIZE:
            _add_contributions_in_chunks(values, lookups)
            lookups.clear()

    for root in model.roots:
        traverse(root, {}, np.zeros(features.shape[1], dtype=np.uint8))
    _add_contributions_in_chunks(values, lookups)
    return values
