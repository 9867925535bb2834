"""Histogram-based gradient boosting over binned rows, following the algorithm of MLlib's `GBTClassifier`.

Each tree level takes one Spark aggregation over all rows, which computes row counts and error sums per node, feature
and bin. Only these totals are collected to the driver, and their size is independent of the row count. Only the smaller
of two siblings is aggregated; the other's histogram is derived by subtraction from the parent's. Multiple fits grow
their trees in lockstep and share these aggregations, so they need no more Spark jobs than the deepest fit.
"""

import gc
import math
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD

from platewise.models.binning import (
    BINS,
    BLOCK_STORAGE,
    MISSING_VALUE_BYTE,
    MAX_BINS,
    BinnedRows,
    Block,
    blocks_by_fit,
)
from platewise.models.ensemble import TreeEnsemble
from platewise.schema import FEATURES

# Fixed-point resolution for errors. Fixed-point sums are exact, so they do not depend on the number of tasks.
_ERROR_UNIT = 2.0**-20

# `_ONE_ROW` exceeds the largest error sum of `_ROWS_PER_SUM` rows. Adding it to each error packs the row count into
# the high bits of the same exact sum.
_ONE_ROW = 2**36
_ROWS_PER_SUM = 2**16 - 1

# Gains below this are floating-point noise.
_LEAST_GAIN = 1e-24

# Intervals, in trees, for updating the cached margins and for checkpointing to truncate their lineage.
_TREES_PER_REFRESH = 3
_TREES_PER_CHECKPOINT = 15 * _TREES_PER_REFRESH

# With more tasks than this, totals are first merged on the executors with `treeReduce`.
_TOTALS_PER_MERGE = 32

# A task loads this many blocks at a time and aggregates them for each fit in turn.
_BLOCKS_AT_ONCE = 8

# Up to this depth, evaluating every split on a whole row of bins is faster than per-pitch traversal.
_TOP_LEVELS = 6

# Object count that triggers a GC freeze. A task creates far fewer, and importing pandas or Arrow creates far more.
_MANY_OBJECTS = 10_000

# After freeing an array of this size, the C allocator retains twice as much freed memory for reuse.
_REUSED_BYTES = 30_000_000

# A tree is an array of these records. A split routes bins <= `cut` to node `left` and the rest to node `left + 1`.
_NODE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i1"),
        ("cut", "i1"),
        ("missing_left", "?"),
        ("value", "f8"),
        ("cover", "i8"),
    ]
)


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters for one fit.

    `colsample_bytree` is the fraction of inputs sampled for each split, `min_child_weight` the minimum row count of a
    child, and `gamma` the minimum split gain before division by the total training weight. MLlib has no L2 penalty on
    leaves.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: int = 1
    gamma: float = 0.0


@dataclass(frozen=True)
class BinnedFit:
    """Inputs for one fit with log loss. Splits may route missing values of the `doubled` features to either side."""

    rows: BinnedRows
    params: BoostParams
    doubled: Sequence[str]
    total_weight: float


TreeSeed = tuple[int, int]
"""Per-tree random seed: the fit's seed and the tree number."""

SampledBlock = tuple[*Block, Mapping[TreeSeed, np.ndarray]]
"""A block plus bitsets of the rows sampled for upcoming trees, if its fit uses subsampling."""

LevelRequest = tuple[Sequence[np.ndarray], np.ndarray, float, TreeSeed]
"""A fit's aggregation request for one pass: the arguments of `_compute_partition_totals` other than `blocks`."""

Totals = dict[int, Sequence[np.ndarray]]
"""Row counts and error sums, keyed by fit number."""


def _settle_worker() -> None:
    """Exclude the worker's loaded modules from the garbage collection that runs after each task.

    Scanning their objects takes longer than a pass over the task's rows, and a fit makes thousands of passes.
    To cut per-pass overhead further, make the allocator retain a few blocks' worth of memory instead of remapping it.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(_REUSED_BYTES, np.uint8)


def _traverse_top_levels(
    nodes: Sequence[tuple],
    bin_views: Sequence[np.ndarray],
    node: int = 0,
    depth: int = 0,
) -> np.ndarray:
    """Return the node each pitch reaches within the top levels. Nodes are in level order, so indices fit in a byte.

    `bin_views` holds the unsigned and signed views of the bins, in that order.
    """
    left, feature, cut, missing_left, _, _ = nodes[node]
    if left < 0 or depth == _TOP_LEVELS:
        return np.uint8(node)
    left_nodes = _traverse_top_levels(nodes, bin_views, left, depth + 1)
    right_nodes = _traverse_top_levels(nodes, bin_views, left + 1, depth + 1)
    node_indices = (bin_views[missing_left][feature] > cut).view(np.uint8)
    if left_nodes.ndim or right_nodes.ndim:
        node_indices *= right_nodes - left_nodes
    node_indices += left_nodes
    return node_indices


def _find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each binned pitch's leaf index. Below the top levels, pitches not yet at a leaf advance level by level."""
    node_indices = np.empty(bins.shape[1], np.intp)
    node_indices[:] = _traverse_top_levels(
        tree[: 2 ** (_TOP_LEVELS + 1)].tolist(), (bins, bins.view(np.int8))
    )
    left, num_visited, depth = tree["left"], 1, 0
    while num_visited < len(tree):
        num_visited = left[:num_visited].max() + 2
        depth = depth + 1
    if depth > _TOP_LEVELS:
        # Adding one wraps the missing-value byte to zero, which routes it left.
        shifts = tree["missing_left"].astype(np.uint8)
        cuts = np.where(
            left < 0,
            np.uint8(MISSING_VALUE_BYTE),
            tree["cut"].astype(np.uint8) + shifts,
        )
        left_or_self = np.where(left < 0, np.arange(len(tree)), left)
        feature_offsets = tree["feature"].astype(np.intp) * len(node_indices)
        pitch_indices = np.arange(len(node_indices))
        for _ in range(depth - _TOP_LEVELS):
            flat_indices = feature_offsets.take(node_indices, mode="wrap")
            flat_indices += pitch_indices
            goes_right = bins.take(flat_indices, mode="wrap") + shifts.take(
                node_indices, mode="wrap"
            ) > cuts.take(node_indices, mode="wrap")
            node_indices = left_or_self.take(
                node_indices, mode="wrap", out=flat_indices
            )
            node_indices += goes_right
    return node_indices


def _update_margins(
    trees: Sequence[np.ndarray], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    for tree in trees:
        leaf_values = tree["value"].take(_find_leaves(tree, bins), mode="wrap")
        margins = np.add(margins, leaf_values, out=leaf_values)
    return margins


def _refresh_blocks(
    trees: Mapping[int, Sequence[np.ndarray]],
    subsamples: Sequence[float],
    seeds: Sequence[TreeSeed],
    blocks: Iterable[Mapping[int, Block | SampledBlock]],
) -> Iterator[dict[int, SampledBlock]]:
    """Apply each fit's `trees` to its margins, sample rows for upcoming trees, and drop fits not in `trees`."""
    _settle_worker()

    @lru_cache(len(seeds))
    def sample_uniform(seed: TreeSeed, block_id: int, rows: int) -> np.ndarray:
        return np.random.default_rng([*seed, 1 + block_id]).random(rows)

    def refresh_block(fit_no: int, block: Block | SampledBlock) -> SampledBlock:
        (block_id, bins, is_strike, margins, *_), fraction = block, subsamples[fit_no]
        sample_bitsets = {
            seed: np.packbits(sample_uniform(seed, block_id, len(margins)) < fraction)
            for seed in seeds
            if fraction < 1
        }
        return (
            block_id,
            bins,
            is_strike,
            _update_margins(trees[fit_no], bins, margins),
            sample_bitsets,
        )

    for by_fit in blocks:
        yield {
            fit_no: refresh_block(fit_no, block)
            for fit_no, block in by_fit.items()
            if fit_no in trees
        }


def _select_active_rows(
    tree: np.ndarray,
    first_cells: np.ndarray,
    subsample: float,
    seed: TreeSeed,
    block: SampledBlock,
) -> Sequence[np.ndarray]:
    """Return the bins, labels, margins and histogram offsets of a block's sampled rows in the requested leaves."""
    bins, is_strike, margins = block[1:4]
    offsets = (
        first_cells.take(_find_leaves(tree, bins), mode="wrap")
        if len(tree) > 1
        else first_cells.repeat(len(margins))
    )
    is_active = offsets > 0
    columns = (bins, is_strike, margins, offsets)
    if subsample < 1:
        is_active &= np.unpackbits(block[-1][seed], count=len(is_active)).view(bool)
    if is_active.all():
        return columns
    row_indices = np.flatnonzero(is_active)
    return [column.take(row_indices, axis=-1, mode="wrap") for column in columns]


def _concat_blocks(
    parts: Iterable[Sequence[np.ndarray]],
) -> Iterator[Sequence[np.ndarray]]:
    """Concatenate blocks into batches of up to `_ROWS_PER_SUM` rows to amortize the fixed cost per histogram cell."""
    batches, remaining_capacity = [], -1
    for part in parts:
        if part[0].shape[1] > remaining_capacity:
            batches.append([])
            remaining_capacity = _ROWS_PER_SUM
        batches[-1].append(part)
        remaining_capacity -= part[0].shape[1]
    for batch in batches:
        yield (
            [np.concatenate(column, axis=-1) for column in zip(*batch, strict=True)]
            if len(batch) > 1
            else batch[0]
        )


def _compute_partition_totals(
    trees: Sequence[np.ndarray],
    nodes: np.ndarray,
    subsample: float,
    seed: TreeSeed,
    blocks: Iterable[SampledBlock],
) -> np.ndarray:
    """Compute row counts and error sums per feature, node, label and bin for the given `nodes` of the last tree.

    The preceding `trees` are complete but have not yet been applied to the blocks' margins.
    """
    _settle_worker()
    *pending_trees, current_tree = trees
    num_cells = len(nodes) * 2 * BINS
    # Offsets start at 1 because the missing-value byte is -1 as int8 and maps to the cell before the lowest bin.
    first_cells = np.zeros(len(current_tree), np.min_scalar_type(-num_cells))
    first_cells[nodes] = np.arange(1, num_cells, 2 * BINS)
    counts, error_sums = totals = np.zeros((2, len(FEATURES), num_cells), np.int64)
    active_rows = map(
        partial(_select_active_rows, current_tree, first_cells, subsample, seed), blocks
    )
    for bins, is_strike, margins, offsets in _concat_blocks(active_rows):
        with np.errstate(over="ignore"):
            probabilities = 1 / (
                1 + np.exp(-_update_margins(pending_trees, bins, margins))
            )
        packed_errors = (
            np.rint(np.abs(is_strike - probabilities) / _ERROR_UNIT) + _ONE_ROW
        )
        offsets += is_strike.view(np.int8) * BINS
        packed_totals = np.array(
            [
                np.bincount(offsets + feature_bins, packed_errors, num_cells)
                for feature_bins in bins.view(np.int8)
            ],
            np.int64,
        )
        counts += packed_totals // _ONE_ROW
        error_sums += packed_totals & (_ONE_ROW - 1)
    return totals


def _add_totals(first: Totals, second: Totals) -> Totals:
    for fit_no, fit_totals in second.items():
        if fit_no in first:
            first[fit_no] = np.asarray(first[fit_no], dtype=np.int64)
            for acc, increment in zip(first[fit_no], fit_totals, strict=True):
                np.add(acc, increment, out=acc, dtype=np.int64)
        else:
            first[fit_no] = fit_totals
    return first


def _totals_by_fit(
    levels: Mapping[int, LevelRequest], blocks: Iterable[Mapping[int, Block]]
) -> Iterator[Totals]:
    totals, block_iter = {}, iter(blocks)
    while batch := list(islice(block_iter, _BLOCKS_AT_ONCE)):
        for fit_no, request in levels.items():
            if fit_blocks := [by_fit[fit_no] for by_fit in batch if fit_no in by_fit]:
                totals = _add_totals(
                    totals, {fit_no: _compute_partition_totals(*request, fit_blocks)}
                )
    yield {
        fit_no: [array.astype(np.min_scalar_type(array.max())) for array in fit_totals]
        for fit_no, fit_totals in totals.items()
    }


def _one_pass(blocks: RDD, levels: Mapping[int, LevelRequest]) -> Totals:
    totals = blocks.mapPartitions(partial(_totals_by_fit, levels))
    depth = max(1, math.ceil(math.log(totals.getNumPartitions(), _TOTALS_PER_MERGE)))
    return (
        totals.treeReduce(_add_totals, depth)
        if depth > 1
        else reduce(_add_totals, totals.collect())
    )


def _build_histograms(
    totals: Sequence[np.ndarray], class_weights: np.ndarray
) -> np.ndarray:
    """Build histograms of row counts, weights and weighted residuals per node, feature and bin."""
    float_totals = np.asarray(totals, dtype=np.float64)
    (ball_counts, strike_counts), (ball_errors, strike_errors) = float_totals.reshape(
        2, len(FEATURES), -1, 2, BINS
    ).transpose(0, 3, 2, 1, 4)
    ball_weight, strike_weight = class_weights
    residuals = (
        strike_weight * strike_errors - ball_weight * ball_errors
    ) * _ERROR_UNIT
    return np.stack(
        [
            ball_counts + strike_counts,
            ball_weight * ball_counts + strike_weight * strike_counts,
            residuals,
        ]
    )


def _node_totals(histogram: np.ndarray) -> np.ndarray:
    """Return a node's row count, weight and residual sum by adding up one feature's bins, missing-value bin last."""
    return histogram[:, 0].take(np.arange(1, BINS + 1), axis=1, mode="wrap").sum(axis=1)


def _find_best_split(
    histogram: np.ndarray, candidate_features: np.ndarray, min_rows: int
) -> tuple[float, tuple, np.ndarray]:
    """Return the best split's variance reduction, its `(feature, cut, missing_left)`, and both children's totals.

    `candidate_features` indexes a doubled feature list: first with missing values routed left, then routed right.
    """
    parent_totals = _node_totals(histogram)
    cumulative = histogram[:, :, 1:-1].cumsum(axis=2)
    left = np.concatenate([cumulative + histogram[:, :, :1], cumulative], axis=1).take(
        candidate_features, axis=1
    )
    right = parent_totals[:, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / parent_totals[1]) ** 2
        )
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    best_index, cut = divmod(gains.argmax(), MAX_BINS)
    missing_right, feature = divmod(candidate_features[best_index], len(FEATURES))
    child_totals = np.stack([left[:, best_index, cut], right[:, best_index, cut]])
    return gains[best_index, cut], (feature, cut, not missing_right), child_totals


def _make_leaf(rows: float, weight: float, residual_sum: float) -> tuple:
    return -1, 0, 0, False, residual_sum / weight if rows else 0.0, max(rows, 1)


def _to_ensemble(trees: Sequence[np.ndarray], thresholds: np.ndarray) -> TreeEnsemble:
    nodes = np.concatenate(trees)
    tree_sizes = [*map(len, trees)]
    is_leaf = nodes["left"] < 0
    columns = {
        "tree_no": np.repeat(np.arange(len(trees)), tree_sizes),
        "node_no": np.concatenate([*map(np.arange, tree_sizes)]),
        "is_leaf": is_leaf,
        "feature": np.array(FEATURES)[nodes["feature"]],
        "threshold": np.where(is_leaf, 0.0, thresholds[nodes["feature"], nodes["cut"]]),
        "missing_left": nodes["missing_left"].copy(),
        "left_no": nodes["left"].copy(),
        "right_no": np.where(is_leaf, -1, nodes["left"] + 1),
        "leaf_value": np.where(is_leaf, nodes["value"], 0.0),
        "cover": nodes["cover"].copy(),
    }
    return TreeEnsemble(pa.table(columns), base_margin=0.0)


def _grow_tree(
    fit: BinnedFit, tree_seed: TreeSeed, pending_trees: Sequence[np.ndarray]
) -> Generator[LevelRequest, Sequence[np.ndarray], np.ndarray]:
    """Grow and return one tree, yielding an aggregation request per level and receiving its totals via `send`."""
    params, (_, tree_no) = fit.params, tree_seed
    candidate_features = np.array(
        [
            *range(len(FEATURES)),
            *(len(FEATURES) + FEATURES.index(feature) for feature in fit.doubled),
        ]
    )
    features_per_split = math.ceil(params.colsample_bytree * len(candidate_features))
    min_gain = max(params.gamma / fit.total_weight, _LEAST_GAIN)
    rng = np.random.default_rng(tree_seed)
    tree = [_make_leaf(0, 0, 0)]
    # The first tree fits labels of -1 and 1, and later trees fit the loss gradient, all in half log-odds.
    residual_scale, step_size = (4, params.learning_rate) if tree_no else (2, 1)

    def request_histograms(
        nodes: Sequence[int],
    ) -> Generator[LevelRequest, Sequence[np.ndarray], np.ndarray]:
        totals = (
            yield [*pending_trees, np.array(tree, _NODE)],
            np.array(nodes),
            params.subsample,
            tree_seed,
        )
        return _build_histograms(totals, fit.rows.class_weights).swapaxes(0, 1)

    (root_histogram,) = yield from request_histograms([0])
    tree[0], level_histograms = _make_leaf(*_node_totals(root_histogram)), {
        0: root_histogram
    }
    for depth in range(1, params.max_depth + 1):
        siblings = []
        for node, histogram in level_histograms.items():
            sampled_features = np.sort(
                rng.permutation(candidate_features)[:features_per_split]
            )
            gain, split, child_totals = _find_best_split(
                histogram, sampled_features, params.min_child_weight
            )
            if gain * residual_scale**2 >= min_gain:
                siblings.append(
                    (
                        *(len(tree) + child_totals[:, 0].argsort(kind="stable")),
                        histogram,
                    )
                )
                tree[node] = (len(tree), *split, 0.0, child_totals[:, 0].sum())
                tree.extend(_make_leaf(*child) for child in child_totals)
        if not siblings or depth == params.max_depth:
            break
        smaller_histograms = yield from request_histograms(
            [smaller for smaller, _, _ in siblings]
        )
        level_histograms = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            siblings, smaller_histograms, strict=True
        ):
            level_histograms |= {
                smaller: histogram,
                larger: parent_histogram - histogram,
            }
    fitted_tree = np.array(tree, _NODE)
    fitted_tree["value"] *= 2 * residual_scale * step_size
    return fitted_tree


def _grow_trees(
    blocks: RDD, tree_builders: Mapping[int, Generator]
) -> dict[int, np.ndarray]:
    """Grow the next tree of each fit, using one shared pass per level."""
    fitted_trees = {}
    totals = dict.fromkeys(tree_builders)
    while totals:
        requests = {}
        for fit_no, fit_totals in totals.items():
            try:
                requests[fit_no] = tree_builders[fit_no].send(fit_totals)
            except StopIteration as stop:
                fitted_trees[fit_no] = stop.value
        totals = _one_pass(blocks, requests) if requests else {}
    return fitted_trees


def fit_binned(
    fits: Sequence[BinnedFit], seed: int
) -> Iterator[tuple[int, TreeEnsemble]]:
    """Train several models in shared distributed passes, yielding each fit's index and model as it finishes.

    Each model is identical to the one its fit would produce if trained alone.
    """
    trees = {fit_no: [] for fit_no in range(len(fits))}
    seeds = [
        (seed % 2**64, tree_no)
        for tree_no in range(max(fit.params.n_estimators for fit in fits))
    ]
    subsamples = [fit.params.subsample for fit in fits]
    num_applied, block_rdds = 0, [blocks_by_fit([fit.rows for fit in fits])]
    try:
        for tree_no, tree_seed in enumerate(seeds):
            if tree_no % _TREES_PER_REFRESH == 0:
                pending_trees = {
                    fit_no: fit_trees[num_applied:]
                    for fit_no, fit_trees in trees.items()
                }
                refresh = partial(
                    _refresh_blocks,
                    pending_trees,
                    subsamples,
                    seeds[tree_no : tree_no + _TREES_PER_REFRESH],
                )
                block_rdds.append(
                    block_rdds[-1].mapPartitions(refresh).persist(BLOCK_STORAGE)
                )
                num_applied = tree_no
                if tree_no and tree_no % _TREES_PER_CHECKPOINT == 0:
                    block_rdds[-1].checkpoint()
            tree_builders = {
                fit_no: _grow_tree(fits[fit_no], tree_seed, fit_trees[num_applied:])
                for fit_no, fit_trees in trees.items()
            }
            for fit_no, tree in _grow_trees(block_rdds[-1], tree_builders).items():
                trees[fit_no].append(tree)
                if tree_no + 1 >= fits[fit_no].params.n_estimators:
                    yield fit_no, _to_ensemble(
                        trees.pop(fit_no), fits[fit_no].rows.thresholds
                    )
            if len(block_rdds) > 2:
                block_rdds.pop(1).unpersist()
    finally:
        for blocks in block_rdds[1:]:
            blocks.unpersist()
