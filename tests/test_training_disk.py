"""Tests that training stores intermediate data compactly on disk and deletes it after use."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from meterworks.models.binning import (
    FLEET_GROUP_ID,
    GROUP,
    BinnedRows,
    binned_row_dtype,
)
from meterworks.models.boosting import GradientBoosting
from meterworks.models.forest import RandomForest
from meterworks.models.training import compare_models, prepare_features, training_split
from meterworks.operators.features import FEATURE_COLUMNS, training_features
from meterworks.plans.workspace import checkpoint_root
from meterworks.sources.files import Files
from tests.support import generate_hourly_loads, make_history, records
from tests.test_forest_waves import shuffle_files

N_ROWS = 12_000


@pytest.fixture(scope="module")
def long_history(spark):
    return make_history(
        spark,
        {
            device_id: generate_hourly_loads(N_ROWS // 2, i)
            for i, device_id in enumerate("ab")
        },
    )


def list_checkpoint_folders(spark):
    return set(Files(spark).find(checkpoint_root(spark), "*"))


def new_checkpoint_bytes(spark, checkpoints_before):
    return sum(
        map(Files(spark).size, list_checkpoint_folders(spark) - checkpoints_before)
    )


def test_checkpointed_features_match_computed_features(spark, any_size):
    loads = {
        str(n): generate_hourly_loads(n, n) for n in (1, 24, 25, 151, 152, 153, 400)
    }
    power_with_nulls = expr("IF(day(ts) = 3 AND hour(ts) = 5, NULL, active_power)")
    history_df = make_history(spark, loads).withColumn("active_power", power_with_nulls)
    history_df = history_df.union(
        history_df.filter("device_id = '400' AND hour(ts) = 7")
    )
    actual_df = prepare_features(history_df)
    expected_df = training_features(history_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert records(actual_df, *actual_df.columns) == records(
        expected_df, *actual_df.columns
    )


def test_feature_checkpoint_and_shuffle_sizes_are_bounded(spark, long_history):
    checkpoints_before = list_checkpoint_folders(spark)
    shuffle_files_before = shuffle_files(spark)
    prepare_features(long_history)
    assert new_checkpoint_bytes(spark, checkpoints_before) < 16 * N_ROWS
    assert (
        sum(path.stat().st_size for path in shuffle_files(spark) - shuffle_files_before)
        < N_ROWS
    )


def test_binning_shuffles_packed_records_into_balanced_blocks(
    spark, long_history, monkeypatch
):
    features_df = prepare_features(long_history).withColumn(GROUP, lit(FLEET_GROUP_ID))
    shuffle_files_before = shuffle_files(spark)
    row_bytes = binned_row_dtype(len(FEATURE_COLUMNS)).itemsize
    monkeypatch.setattr(
        "meterworks.models.binning.free_shuffles", (cleanup_calls := []).append
    )
    blocks = BinnedRows.of(features_df, FEATURE_COLUMNS).blocks
    new_files = [
        (int(path.name.split("_")[1]), path)
        for path in shuffle_files(spark) - shuffle_files_before
    ]
    shuffle_bytes = sum(
        path.stat().st_size
        for shuffle_id, path in new_files
        if shuffle_id == max(new_files)[0]
    )
    assert len(cleanup_calls) == 1 and shuffle_bytes < 1.1 * row_bytes * N_ROWS
    row_counts = [len(block) // row_bytes for _, block in blocks.collect()]
    assert (
        len(row_counts) == 3
        and sum(row_counts) == features_df.count()
        and max(row_counts) < 1.1 * min(row_counts)
    )


def test_model_comparison_cleans_up_binned_rows(spark, long_history):
    split = training_split(long_history, "2026-04-01")
    checkpoints_before = list_checkpoint_folders(spark)
    result = compare_models(
        split, {"forest": RandomForest(2, 3), "boosted": GradientBoosting(2)}
    )
    assert (
        result.best == "forest"
        and new_checkpoint_bytes(spark, checkpoints_before) < 3 * N_ROWS
    )
