"""Tests for scoring many rows with a forest that is too large for a single broadcast."""

from dataclasses import replace

from meterworks.models.forest import RandomForest
from meterworks.models.training import predict_with_actuals, prepare_features
from meterworks.plans.joins import BROADCAST_BYTES_SETTING
from meterworks.plans.workspace import checkpoint_root
from meterworks.sources.files import Files
from tests.support import (
    assert_same_table,
    generate_hourly_loads,
    make_history,
    get_physical_plan,
    settings,
)


def test_large_forest_scoring_avoids_shuffle_and_leaves_one_checkpoint(spark):
    def count_checkpoints():
        return len(Files(spark).find(checkpoint_root(spark), "scored-rows-*"))

    features_df = prepare_features(
        make_history(spark, {"a": generate_hourly_loads(500, 1)})
    )
    broadcast_model = RandomForest(n_trees=7, max_depth=5).fit(features_df)
    expected = predict_with_actuals(broadcast_model, features_df)
    count_before = count_checkpoints()
    with settings(spark, {BROADCAST_BYTES_SETTING: 2700}):
        oversized_model = replace(broadcast_model)
        assert oversized_model.scorer is None
        actual = predict_with_actuals(oversized_model, features_df)
    assert (
        "Exchange" not in get_physical_plan(actual)
        and count_checkpoints() == count_before + 1
    )
    assert_same_table(actual, expected)
