"""Tests that per-task memory usage for models and their input rows stays bounded."""

from dataclasses import replace

from meterworks.models import forest
from meterworks.models.binning import BinnedRows
from meterworks.models.forest import RandomForest
from meterworks.models.training import predict_with_actuals, prepare_features
from meterworks.operators.evaluation import metrics
from meterworks.operators.features import FEATURE_COLUMNS
from meterworks.plans.joins import BROADCAST_BYTES_SETTING
from tests.support import (
    assert_same_table,
    generate_hourly_loads,
    make_history,
    get_physical_plan,
    settings,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def feature_rows(spark):
    return prepare_features(make_history(spark, {"a": generate_hourly_loads(500, 1)}))


def test_model_evaluation_uses_one_python_worker_per_task(spark):
    features_df = feature_rows(spark)
    metrics_df = metrics(
        predict_with_actuals(RandomForest(1, 2).fit(features_df), features_df)
    )
    assert get_physical_plan(metrics_df).count("ArrowEvalPython") == 1


def test_binning_limits_arrow_batch_size(spark):
    spark.conf.unset(BATCH_SETTING)
    with BinnedRows.briefly(feature_rows(spark), FEATURE_COLUMNS):
        assert int(spark.conf.get(BATCH_SETTING).rstrip("b")) < 3_000_000


def test_broadcast_rounds_are_bounded_and_cover_all_trees(spark, monkeypatch):
    features_df = feature_rows(spark)
    model = RandomForest(n_trees=7, max_depth=5).fit(features_df)
    expected_df = predict_with_actuals(model, features_df)
    monkeypatch.setattr(forest, "TURN_BYTES", 1800)
    with settings(spark, {BROADCAST_BYTES_SETTING: 4000}):
        assert forest._plan_broadcast_rounds(model.trees) == [
            (0, 1),
            (2, 3),
            (4, 5),
            (6, 7),
        ]
        assert_same_table(
            predict_with_actuals(replace(model), features_df), expected_df
        )
