"""Tests for the in-task tree training kernels against brute-force reference implementations."""

import numpy as np
import pytest
from meterworks.models.binning import BINS, Grid
from meterworks.models.boosting import GradientBoosting
from meterworks.models.forest import RandomForest
from meterworks.models.isolation import IsolationTrees, expected_path_length
from meterworks.models.trees import LEAF


def exhaustive_tree(x, y, weights, depth, min_samples_leaf):
    """Fit a regression tree by exhaustive split search and return each row's fitted value."""

    def squared_error(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [values <= threshold for values in x.T for threshold in np.unique(values)]
    splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_samples_leaf
    ]
    fitted = np.full(len(y), np.average(y, weights=weights))
    if depth and splits:
        left = min(splits, key=lambda left: squared_error(left) + squared_error(~left))
        for mask in (left, ~left):
            fitted[mask] = exhaustive_tree(
                x[mask], y[mask], weights[mask], depth - 1, min_samples_leaf
            )
    return fitted


def sample(seed, n=120):
    """Return features (with ties, a constant and a duplicate column), a noisy target and the RNG."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(12, size=(2, n)).astype(float)
    return np.column_stack([a, b, np.ones(n), a]), a * b + rng.normal(size=n), rng


def bin_features(x, y):
    grid = Grid.of(x, y)
    return grid, grid.encode(x, y, np.arange(len(y)))


def test_bin_counts_are_balanced_for_skewed_values():
    x = np.random.default_rng(0).lognormal(6, 2, (50_000, 1))
    grid, rows = bin_features(x, x[:, 0])
    assert np.bincount(rows["bins"][:, 0]) == pytest.approx(
        [50_000 / BINS] * BINS, rel=0.05
    )
    assert (x <= grid.edges[0, rows["bins"]]).all()


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_boosted_tree_matches_exhaustive_split_search(depth):
    x, y, _ = sample(depth)
    trees = GradientBoosting(1, depth, learning_rate=1, row_share=1).fit_in_task(
        *bin_features(x, y)
    )
    assert trees.total(x) == pytest.approx(
        exhaustive_tree(x, y, np.ones(120), depth, 1), abs=1e-4
    )


def test_boosting_subsamples_features_per_tree():
    x = np.random.default_rng(0).normal(size=(500, 4))
    trees = GradientBoosting(20, 5, input_share=0.5).fit_in_task(
        *bin_features(x, x.sum(axis=1))
    )
    features_per_tree = [
        set(nodes) - {LEAF} for nodes in np.split(trees.feature, trees.roots[1:])
    ]
    assert max(map(len, features_per_tree)) == 2 and set().union(
        *features_per_tree
    ) == {0, 1, 2, 3}


@pytest.mark.parametrize("n", [1, 120])
def test_constant_target_produces_no_splits(n):
    x, _, _ = sample(0, n)
    trees = RandomForest(8).fit_in_task(*bin_features(x, np.full(n, 512.37)))
    assert trees.feature.tolist() == [LEAF] * 8 and trees.total(x) == pytest.approx(
        512.37
    )


def test_each_boosting_step_reduces_residual_by_learning_rate():
    x = np.repeat([[0.0], [1.0]], 50, axis=0)
    trees = GradientBoosting(n_trees=10).fit_in_task(*bin_features(x, 200 * x[:, 0]))
    assert trees.total(x)[0] == pytest.approx(100 * 0.95**10, abs=1e-3)


def leaf_membership(trees, rows):
    """Return a boolean matrix indicating which rows fall within each leaf's bounds."""
    low, high = (
        bound.reshape(len(trees.tree), 1, -1) for bound in (trees.low, trees.high)
    )
    return ((low < rows) & (rows <= high)).all(axis=2)


def test_isolation_trees_are_binary_trees_of_bounded_depth():
    x, _, _ = sample(5, n=100)
    trees = IsolationTrees.grow(x, 20, 256, 42)
    leaf_sizes = leaf_membership(trees, x).sum(axis=1)
    depths = trees.path * expected_path_length(100) - expected_path_length(leaf_sizes)
    assert depths == pytest.approx(depths.round()) and depths.round().max() == 7
    assert leaf_sizes.min() >= 1
    assert np.bincount(trees.tree, 2**-depths) == pytest.approx(np.ones(20))
    assert expected_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.24477]
    )


def test_isolation_scores_match_reference_formula():
    x = np.random.default_rng(0).uniform(size=(700, 4))
    trees = IsolationTrees.grow(x, 40, 256, 42)
    boundary_points = np.nan_to_num(trees.high.reshape(-1, 4)[::40], posinf=9)
    points = np.vstack([x, boundary_points, np.full(4, -9)])
    membership = leaf_membership(trees, points)
    assert np.bincount(trees.tree).max() > 64 and set(membership.sum(axis=0)) == {40}
    assert trees.score(points) == pytest.approx(-(2 ** -(trees.path @ membership / 40)))
    extremes = np.array([[9, -9, 9, -9], [np.inf, -np.inf, np.inf, -np.inf]])
    assert len(set(trees.score(extremes))) == 1


def test_score_is_independent_of_other_rows_in_batch():
    x = np.random.default_rng(0).normal(size=(30_000, 4))
    trees = IsolationTrees.grow(x, 200, 256, 42)
    assert [trees.score(x[i : i + 1])[0] for i in range(200)] == trees.score(x)[
        :200
    ].tolist()


@pytest.mark.parametrize("n", [1, 2, 300])
def test_identical_rows_score_negative_one_half(n):
    x = np.ones((n, 4))
    assert set(IsolationTrees.grow(x, 200, 256, 42).score(x)) == {-0.5}
