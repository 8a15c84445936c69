"""Isolation trees (Liu, Ting and Zhou, 2008) for a bounded block of rows within a single task.

Random splits isolate an outlier in fewer steps than a typical reading.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import Generator

from meterworks.models.arrays import get_list_cell

ISOLATION_SCHEMA = (
    "tree array<long>, low array<double>, high array<double>, path array<double>"
)

# Score this many rows and trees at a time so that the lookup tables stay in the CPU cache.
_CHUNK_ROWS = 256
_CHUNK_TREES = 32


def expected_path_length(n: np.ndarray | int) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``n`` rows."""
    n_others = np.maximum(np.asarray(n) - 1, 0)
    harmonic = np.log(np.maximum(n_others, 1)) + np.euler_gamma
    return np.where(
        n_others > 1, 2 * harmonic - 2 * n_others / (n_others + 1), n_others
    )


class IsolationTrees(NamedTuple):
    """The leaves of all trees, sorted by ``tree``.

    Each leaf is a bounding box containing the rows with ``low < x <= high`` for every feature.
    Both bounds have one value per leaf and feature. ``path`` is the leaf's path length divided by
    the expected path length.
    """

    tree: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path: np.ndarray

    @classmethod
    def grow(
        cls, x: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> "IsolationTrees":
        """Grow all trees level by level, each on up to ``max_samples`` random rows of ``x``."""
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(x))
        row = np.concatenate(
            [rng.choice(len(x), n_samples, replace=False) for _ in range(n_trees)]
        )
        tree, leaves = np.arange(n_trees), []
        node, high = np.repeat(tree, n_samples), np.full((n_trees, x.shape[1]), np.inf)
        low, max_depth = -high, (n_samples - 1).bit_length()
        for depth in range(max_depth + 1):
            sizes = np.bincount(node, minlength=len(tree))
            feature, threshold = _sample_random_splits(
                x, row, node, (sizes > 1) & (depth < max_depth), rng
            )
            is_leaf, internal = np.isnan(threshold), np.flatnonzero(
                ~np.isnan(threshold)
            )
            leaves.append(
                (
                    tree[is_leaf],
                    low[is_leaf],
                    high[is_leaf],
                    depth + expected_path_length(sizes[is_leaf]),
                )
            )

            is_active = ~is_leaf[node]
            row, node = row[is_active], node[is_active]
            node = (2 * np.cumsum(~is_leaf) - 2)[node] + (
                x[row, feature[node]] > threshold[node]
            )
            tree, low, high = (
                np.repeat(array[internal], 2, axis=0) for array in (tree, low, high)
            )
            left = 2 * np.arange(len(internal))
            high[left, feature[internal]] = low[left + 1, feature[internal]] = (
                threshold[internal]
            )

        tree, low, high, length = map(np.concatenate, zip(*leaves))
        path = (
            length / expected_path_length(n_samples)
            if n_samples > 1
            else np.ones(n_trees)
        )
        order = np.argsort(tree, kind="stable")
        return cls(*(array[order].ravel() for array in (tree, low, high, path)))

    @classmethod
    def from_row(cls, table: pa.Table) -> "IsolationTrees":
        """Read the trees from the first row of a table with ``ISOLATION_SCHEMA``."""
        return cls(*(get_list_cell(table, name) for name in cls._fields))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return a score between -1 and 0 for each row of ``x``. Lower is more anomalous."""
        n_trees = self.tree[-1] + 1
        total = np.zeros(len(x))
        low, high = (
            bound.reshape(len(self.tree), -1) for bound in (self.low, self.high)
        )
        for first in range(0, n_trees, _CHUNK_TREES):
            chunk = slice(*np.searchsorted(self.tree, [first, first + _CHUNK_TREES]))
            total += _sum_path_lengths(
                x, self.tree[chunk] - first, low[chunk], high[chunk], self.path[chunk]
            )
        return -np.exp2(-total / n_trees)


def _sample_random_splits(
    x: np.ndarray,
    row: np.ndarray,
    node: np.ndarray,
    splittable: np.ndarray,
    rng: Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a non-constant feature and a threshold within its range for each splittable node.

    The threshold is NaN for nodes that are not split.
    """
    feature = np.zeros(len(splittable), int)
    threshold = np.full(len(splittable), np.nan)
    for candidate in rng.random((x.shape[1], len(splittable))).argsort(axis=0):
        is_pending = (splittable & np.isnan(threshold))[node]
        row, node = row[is_pending], node[is_pending]
        values = x[row, candidate[node]]
        mins = np.full(len(threshold), np.inf)
        maxs = np.full(len(threshold), -np.inf)
        np.minimum.at(mins, node, values)
        np.maximum.at(maxs, node, values)
        varies = maxs > mins
        feature[varies], threshold[varies] = candidate[varies], rng.uniform(
            mins[varies], maxs[varies]
        )
    return feature, threshold


def _sum_path_lengths(
    x: np.ndarray, tree: np.ndarray, low: np.ndarray, high: np.ndarray, path: np.ndarray
) -> np.ndarray:
    """Sum ``path`` over the leaves that contain each row.

    Uses bitsets instead of tree traversal (after Lucchese et al., 2015). Each leaf is assigned a
    bit, and each feature interval maps to the bitset of leaves that cover it. Intersecting a row's
    bitsets yields one set bit per tree.
    """
    bit = (np.arange(len(tree)) - np.searchsorted(tree, tree)) % 64
    word = np.cumsum(bit == 0) - 1
    n_words = word[-1] + 1
    mask = np.uint64(1) << bit.astype(np.uint64)
    # Slot 64 is a sentinel for a word with no bits set.
    path_lengths = np.zeros(n_words * 65)
    path_lengths[word * 65 + bit] = path

    lookups = []
    for values, lows, highs in zip(x.T, low.T, high.T):
        edges, high_idx = np.unique(highs, return_inverse=True)
        deltas = np.zeros((len(edges) + 1, n_words), np.uint64)
        np.add.at(
            deltas.ravel(), np.searchsorted(edges, lows, "right") * n_words + word, mask
        )
        np.subtract.at(deltas.ravel(), (high_idx + 1) * n_words + word, mask)
        lookups.append(
            (deltas.cumsum(axis=0, out=deltas), np.searchsorted(edges, values))
        )

    sums = np.empty(len(x))
    for start in range(0, len(x), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        leaf_bits = reduce(
            and_,
            (bitsets.take(intervals[rows], axis=0) for bitsets, intervals in lookups),
        )
        sums[rows] = path_lengths[
            np.bitwise_count(leaf_bits - 1) + np.arange(n_words) * 65
        ].sum(axis=1)
    return sums
