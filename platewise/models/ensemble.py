"""Boosted trees stored as flat arrays with one entry per node, for evaluation on executors."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from platewise.schema import FEATURES

# Up to this many nodes, evaluating all of a tree's splits on whole columns is faster than per-pitch traversal.
_SMALL_TREE_NODES = 31

# Trees fitted on bins repeat split conditions. Up to this many distinct ones, results are cached at one bit per pitch.
_MAX_SHARED_TESTS = 4096

# Up to this depth, propagating bitsets of pitches through all nodes is faster than per-pitch traversal.
_MAX_SET_LEVELS = 10


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a matrix of shape (features, pitches), with NaN for missing values."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


class TreeEnsemble:
    """An additive tree ensemble whose base margin and leaf values are in log-odds."""

    def __init__(self, nodes: pa.Table, base_margin: float):
        """Build the node arrays from `nodes`, which follows the schema of the registry's tree table."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.base_margin = base_margin
        self.tree_no = nodes["tree_no"].cast(pa.int32()).to_numpy()
        self.node_no = nodes["node_no"].cast(pa.int32()).to_numpy()
        self.is_leaf = nodes["is_leaf"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy()
        self.missing_left = nodes["missing_left"].to_numpy()
        self.leaf_value = nodes["leaf_value"].to_numpy()
        self.cover = nodes["cover"].to_numpy()
        node_features = zip(self.is_leaf, nodes["feature"].to_pylist(), strict=True)
        self.feature = np.array(
            [0 if is_leaf else FEATURES.index(name) for is_leaf, name in node_features],
            dtype=np.int8,
        )
        self.roots = np.flatnonzero(self.node_no == 0)
        self.left = self._positions(nodes["left_no"].to_numpy())
        self.right = self._positions(nodes["right_no"].to_numpy())

    @classmethod
    def constant(cls, margin: float = 0.0) -> "TreeEnsemble":
        """Create a model that predicts the same margin for every pitch."""
        leaf = {
            "tree_no": 0,
            "node_no": 0,
            "is_leaf": True,
            "leaf_value": 0.0,
            "cover": 1,
        }
        split_defaults = {
            "feature": "",
            "threshold": 0.0,
            "missing_left": False,
            "left_no": -1,
            "right_no": -1,
        }
        return cls(pa.Table.from_pylist([{**leaf, **split_defaults}]), margin)

    def _positions(self, child_no: np.ndarray) -> np.ndarray:
        """Map each node's child number to an array index. Leaves point to themselves."""
        tree_offset = self.tree_no.astype(np.int64) << 32
        child_indices = np.searchsorted(
            tree_offset + self.node_no, tree_offset + child_no
        )
        return np.where(
            self.is_leaf, np.arange(len(child_indices)), child_indices
        ).astype(np.int32)

    def nodes(self) -> pa.Table:
        """Return the trees as a table for the registry, with one row per node."""
        return pa.table(
            {
                "tree_no": self.tree_no,
                "node_no": self.node_no,
                "is_leaf": self.is_leaf,
                "feature": np.where(self.is_leaf, "", np.array(FEATURES)[self.feature]),
                "threshold": self.threshold,
                "missing_left": self.missing_left,
                "left_no": np.where(self.is_leaf, -1, self.node_no[self.left]),
                "right_no": np.where(self.is_leaf, -1, self.node_no[self.right]),
                "leaf_value": self.leaf_value,
                "cover": self.cover,
            }
        )

    def expected_margin(self) -> float:
        """Return the expected margin, weighting each leaf by its fraction of the training rows."""
        cover_fraction = self.cover / self.cover[self.roots][self.tree_no]
        return self.base_margin + float(
            np.sum(self.leaf_value * cover_fraction, where=self.is_leaf)
        )

    def goes_left(self, node: int, features: np.ndarray) -> np.ndarray:
        """Return a mask of the pitches routed left at `node`. Relies on comparisons with NaN being false."""
        values = features[self.feature[node]]
        threshold = self.threshold[node]
        return ~(values > threshold) if self.missing_left[node] else values <= threshold

    @cached_property
    def _tests(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicated split conditions: one representative node per condition, and each split's condition ID."""
        splits = np.flatnonzero(~self.is_leaf)
        condition_ids = np.zeros(len(self.is_leaf), np.int32)
        _, threshold_ids = np.unique(self.threshold[splits], return_inverse=True)
        keys = (
            threshold_ids * len(FEATURES) + self.feature[splits]
        ) * 2 + self.missing_left[splits]
        _, first_indices, condition_ids[splits] = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return splits[first_indices], condition_ids

    def _outcomes(self, features: np.ndarray) -> np.ndarray | None:
        """Return a bitset of left-routed pitches per distinct condition, or None with zero or too many conditions."""
        splits, _ = self._tests
        if not 0 < len(splits) <= _MAX_SHARED_TESTS:
            return None
        return np.array(
            [np.packbits(self.goes_left(split, features)) for split in splits]
        )

    def router(self, features: np.ndarray) -> Callable[[int], np.ndarray]:
        """Bind `goes_left` to one batch for repeated calls, reusing results across splits with the same condition."""
        left_bitsets, (_, condition_ids) = self._outcomes(features), self._tests
        if left_bitsets is None:
            return lambda node: self.goes_left(node, features)
        return lambda node: np.unpackbits(
            left_bitsets[condition_ids[node]], count=features.shape[1]
        ).view(bool)

    @cached_property
    def _levels(self) -> dict[int, list[np.ndarray]]:
        """The nodes at each level, keyed by root, for trees no deeper than `_MAX_SET_LEVELS`.

        Leaves are repeated to pad deeper levels. A node's index within its level encodes its path: starting from the
        least significant bit, each set bit is a left branch.
        """
        levels_by_root = {}
        for root in self.roots:
            levels = [np.array([root], np.int32)]
            while not self.is_leaf[levels[-1]].all() and len(levels) <= _MAX_SET_LEVELS:
                levels.append(
                    np.concatenate([self.right[levels[-1]], self.left[levels[-1]]])
                )
            if self.is_leaf[levels[-1]].all():
                levels_by_root[root] = levels
        return levels_by_root

    def _values_by_set(
        self, root: int, left_bitsets: np.ndarray, pitches: int
    ) -> np.ndarray:
        """Return each pitch's leaf value by propagating bitsets of pitches down the tree, level by level."""
        (*levels, leaves), (_, condition_ids) = self._levels[root], self._tests
        node_bitsets = np.empty((len(leaves), left_bitsets.shape[1]), np.uint8)
        paths = np.zeros(pitches, np.uint16)
        node_bitsets[0] = 0xFF
        for nodes in levels:
            routed_right = node_bitsets[: len(nodes)]
            routed_left = node_bitsets[len(nodes) : 2 * len(nodes)]
            routed_right ^= np.bitwise_and(
                routed_right,
                left_bitsets.take(condition_ids.take(nodes), axis=0),
                out=routed_left,
            )
            paths += np.unpackbits(
                np.bitwise_or.reduce(routed_left), count=pitches
            ) * np.uint16(len(nodes))
        return self.leaf_value.take(leaves).take(paths, mode="wrap")

    def _leaves_by_split(self, node: int, features: np.ndarray) -> np.ndarray:
        """Return each pitch's leaf index by recursively evaluating every split in the subtree at `node`."""
        if self.is_leaf[node]:
            return np.int32(node)
        left, right = (
            self._leaves_by_split(child[node], features)
            for child in (self.left, self.right)
        )
        return right + self.goes_left(node, features) * (left - right)

    def _leaves_by_level(
        self, root: int, num_nodes: int, stacked_features: np.ndarray
    ) -> np.ndarray:
        """Return each pitch's leaf index by traversing the `num_nodes` nodes starting at `root`, level by level.

        `stacked_features` holds two copies of the features; in the second, missing values are below every threshold.
        """
        tree_slice = slice(root, root + num_nodes)
        pitch_indices = np.arange(stacked_features.shape[1])
        feature_offsets = (
            self.feature[tree_slice] + self.missing_left[tree_slice] * len(FEATURES)
        ) * len(pitch_indices)
        children = (
            np.stack(
                [self.right[tree_slice], self.left[tree_slice]], axis=1, dtype=np.intp
            )
            - root
        )
        node_indices = 0
        level = np.zeros(1, np.intp)
        thresholds = self.threshold[tree_slice]
        while len(level := children[level[~self.is_leaf[tree_slice][level]]].ravel()):
            node_indices = children.ravel()[
                2 * node_indices
                + (
                    stacked_features.ravel()[
                        feature_offsets[node_indices] + pitch_indices
                    ]
                    <= thresholds[node_indices]
                )
            ]
        return root + node_indices

    def staged_margins(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-pitch margins before the first tree and after each tree. The same array is updated in place."""
        margins = np.full(features.shape[1], self.base_margin, dtype=np.float64)
        stacked_features = np.concatenate([features, np.fmax(features, -np.inf)])
        left_bitsets = self._outcomes(features)
        yield margins
        for root, num_nodes in zip(
            self.roots, np.diff(self.roots, append=len(self.node_no)), strict=True
        ):
            if left_bitsets is not None and root in self._levels:
                margins += self._values_by_set(root, left_bitsets, len(margins))
            elif num_nodes <= _SMALL_TREE_NODES:
                margins += self.leaf_value.take(self._leaves_by_split(root, features))
            else:
                margins += self.leaf_value[
                    self._leaves_by_level(root, num_nodes, stacked_features)
                ]
            yield margins

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each pitch's margin from the full ensemble."""
        *_, final_margins = self.staged_margins(features)
        return final_margins
