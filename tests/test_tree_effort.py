"""Tests that training optimizations reduce computation without changing the fitted trees."""

import numpy as np
from pyspark.sql.functions import lit

from meterworks.models import boosting
from meterworks.models.binning import (
    FLEET_GROUP_ID,
    GROUP,
    BinnedRows,
    Grid,
    binned_row_dtype,
)
from meterworks.models.boosting import GradientBoosting
from meterworks.models.training import prepare_features
from meterworks.operators.features import FEATURE_COLUMNS
from tests.support import generate_hourly_loads, make_history, settings


def sample(n):
    x = np.random.default_rng(n).normal(size=(n, 4))
    x[:, 3] = x[:, 3].round()
    y = x[:, 0] * x[:, 1] + x[:, 2] + x[:, 3]
    grid = Grid.of(x, y)
    return x, grid, grid.encode(x, y, np.arange(n))


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_boosting_shares_histogram_passes_across_trees(monkeypatch):
    x, grid, rows = sample(20_000)
    learner = GradientBoosting(n_trees=8, input_share=0.75)
    calls = record_calls(monkeypatch, boosting, "_joint_histograms")
    optimized_trees = learner.fit_in_task(grid, rows)
    assert len(calls) == learner.n_trees + learner.max_depth
    monkeypatch.setattr(boosting, "ROWS_PER_COMBINATION", len(rows))
    assert np.array_equal(
        optimized_trees.total(x), learner.fit_in_task(grid, rows).total(x)
    )


def make_binned_rows(spark):
    features_df = prepare_features(
        make_history(spark, {"a": generate_hourly_loads(500, 1)})
    )
    return BinnedRows.of(
        features_df.withColumn(GROUP, lit(FLEET_GROUP_ID)), FEATURE_COLUMNS
    )


def test_residuals_are_updated_without_reapplying_all_trees(spark, monkeypatch):
    binned = make_binned_rows(spark)
    stages_applied = spark.sparkContext.accumulator(0)
    original_after = boosting._after
    ((_, packed_rows),), learner = binned.blocks.collect(), GradientBoosting(
        n_trees=32, max_depth=2
    )
    rows = np.frombuffer(packed_rows, binned_row_dtype(len(FEATURE_COLUMNS)))
    expected = learner.fit_in_task(binned.grids[FLEET_GROUP_ID], rows)

    def count_and_apply_stages(block, stages):
        stages_applied.add(len(stages))
        return original_after(block, stages)

    monkeypatch.setattr(boosting, "_after", count_and_apply_stages)
    monkeypatch.setattr(boosting, "REFRESHES_PER_REBUILD", 3)
    assert learner.fit_groups(binned)[FLEET_GROUP_ID].as_lists() == expected.as_lists()
    assert learner.n_trees <= stages_applied.value <= 6 * learner.n_trees


def test_boosting_samples_small_dataset_in_one_call(monkeypatch):
    x, grid, rows = sample(300)
    learner = GradientBoosting(n_trees=20, max_depth=4, input_share=0.75)
    calls = record_calls(monkeypatch, boosting, "lots")
    optimized_trees = learner.fit_in_task(grid, rows)
    assert len(calls) == 1
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    assert np.array_equal(
        optimized_trees.total(x), learner.fit_in_task(grid, rows).total(x)
    )
