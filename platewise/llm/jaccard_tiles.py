"""Verify candidates within a task, one *tile* at a time: a block of n-gram sets compared with another or with itself.

Pairs are never emitted. Each matched set yields one row, with its link count and its component's representative.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np

# N-grams that occur in more than this many of a tile's sets are counted by matrix multiplication instead of pairwise.
_DENSE_THRESHOLD = 16
_DENSE_COLUMNS = 2_048


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a square matrix with pairwise intersection sizes above the diagonal. Sets must hold distinct values."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(members) for members in sets]
    )[order]
    values = values[order]
    frequencies = np.diff(
        np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    )
    is_dense = np.repeat(frequencies > _DENSE_THRESHOLD, frequencies)
    intersections = np.zeros((len(sets), len(sets)), np.int32)

    pair_starts = np.flatnonzero(~is_dense)
    for shift in range(1, min(_DENSE_THRESHOLD, len(sets))):
        pair_starts = pair_starts[pair_starts + shift < len(values)]
        pair_starts = pair_starts[values[pair_starts] == values[pair_starts + shift]]
        np.add.at(
            intersections.ravel(),
            set_ids[pair_starts] * len(sets) + set_ids[pair_starts + shift],
            np.int32(1),
        )

    frequencies = frequencies[frequencies > _DENSE_THRESHOLD]
    set_ids = set_ids[is_dense]
    offset = 0
    for start in range(0, len(frequencies), _DENSE_COLUMNS):
        chunk_counts = frequencies[start : start + _DENSE_COLUMNS]
        incidence = np.zeros((len(sets), len(chunk_counts)), np.float32)
        incidence[
            set_ids[offset : offset + chunk_counts.sum()],
            np.repeat(np.arange(len(chunk_counts)), chunk_counts),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
        offset += chunk_counts.sum()
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component, or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def verify_tiles(
    rows: Iterator[tuple[Any, ...]], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Verify rows of (low block, high block, block, node, copies, n-grams) and yield (node, links, partner).

    Rows must be grouped by their first two values. In a two-block tile only cross-block pairs count, so that each
    pair is counted in one tile. A link to a set counts once for each of its copies.
    """
    for (low, high), tile_rows in groupby(rows, itemgetter(0, 1)):
        _, _, blocks, nodes, copies, sets = zip(*tile_rows, strict=True)
        if len(sets) < 2:
            continue
        sizes = np.array([len(ngrams) for ngrams in sets], np.int32)
        intersections = np.triu(pairwise_intersection_sizes(sets), 1)
        adjacency = (
            intersections / (np.add.outer(sizes, sizes) - intersections) >= threshold
        )
        if low != high:
            adjacency &= np.not_equal.outer(blocks, blocks)
        adjacency |= adjacency.T
        weights = np.array(copies)
        for row, root in enumerate(_label_components(adjacency).tolist()):
            if root >= 0:
                yield nodes[row], int(weights[adjacency[row]].sum()), nodes[root]
