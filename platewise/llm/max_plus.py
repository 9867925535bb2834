"""Find the best path through long chains of transfer matrices using a parallel scan in the max-plus semiring.

Each *link* of a chain has a matrix whose entry (i, j) is the best score from entry state i to exit state j, or minus
infinity if there is no path. The max-plus product is associative, so the up-sweep multiplies groups of links in
parallel, level by level. The down-sweep then resolves the state at every boundary.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.batches import map_rows


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product: the best score over intermediate states for each pair of entry and exit states."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the state at each boundary of the best (Viterbi) path between two states, including both endpoints."""
    prefix_scores = list(
        accumulate(matrices[1:], multiply, initial=matrices[0][[entry_state]])
    )
    states = [exit_state]
    for scores, matrix in zip(prefix_scores[-2::-1], matrices[:0:-1], strict=True):
        states.append(int((scores[0] + matrix[:, states[-1]]).argmax()))
    return [entry_state, *reversed(states)]


def compute_boundary_states(
    links: DataFrame, max_chain_length: int, fan_in: int
) -> DataFrame:
    """Return each link's `entry` and `exit` state on the best path, given `chain`, 0-based `link` and `matrix` rows.

    Every chain starts and ends in state 0 and must have at most `max_chain_length` links. No task holds more than
    `fan_in` matrices of a chain at once.
    """

    def sweep_up(groups: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for chain, group, matrices in groups:
            yield chain, group, reduce(multiply, map(np.array, matrices)).tolist()

    def sweep_down(groups: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for chain, group, matrices, *endpoints in groups:
            states = find_best_path(
                [np.array(matrix) for matrix in matrices], *endpoints
            )
            yield from (
                (chain, link, *pair)
                for link, pair in enumerate(pairwise(states), group * fan_in)
            )

    sorted_matrices = F.sort_array(F.collect_list(F.struct("link", "matrix")))["matrix"]
    groups = links.groupBy("chain", F.floor(F.col("link") / fan_in).alias("group")).agg(
        sorted_matrices.alias("matrices")
    )
    if max_chain_length <= fan_in:
        with_endpoints = groups.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        parent_links = map_rows(
            groups, sweep_up, "chain string, link bigint, matrix array<array<double>>"
        )
        parent_states = compute_boundary_states(
            parent_links, math.ceil(max_chain_length / fan_in), fan_in
        )
        with_endpoints = groups.join(
            parent_states.withColumnRenamed("link", "group"), ["chain", "group"]
        )
    return map_rows(
        with_endpoints, sweep_down, "chain string, link bigint, entry int, exit int"
    )
