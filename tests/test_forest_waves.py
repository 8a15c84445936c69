"""Tests that forest training keeps shuffle data on disk for one batch of trees at a time."""

from pathlib import Path

from meterworks.models import forest
from meterworks.models.forest import RandomForest
from meterworks.models.training import predict_with_actuals, prepare_features
from tests.support import generate_hourly_loads, make_history


def shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_batched_training_cleans_up_shuffle_files_and_preserves_predictions(
    spark, monkeypatch
):
    features_df = prepare_features(
        make_history(spark, {"a": generate_hourly_loads(3000, 1)})
    )
    learner = RandomForest(n_trees=12, max_depth=3, cell_rows=2000)
    expected = predict_with_actuals(learner.fit(features_df), features_df)
    files_before, batches = shuffle_files(spark), []

    def record_batch(
        self, binned, grower, partial_trees, original=RandomForest._crowned
    ):
        shuffle_bytes = sum(
            path.stat().st_size for path in shuffle_files(spark) - files_before
        )
        batches.append((len(partial_trees), shuffle_bytes))
        # Unpatch first: tasks serialize the class, but this closure captures the SparkSession.
        with monkeypatch.context() as patch:
            patch.setattr(RandomForest, "_crowned", original)
            return original(self, binned, grower, partial_trees)

    monkeypatch.setattr(forest, "WAVE_BYTES", 0)
    monkeypatch.setattr(RandomForest, "_crowned", record_batch)
    actual = predict_with_actuals(learner.fit(features_df), features_df)
    assert actual.exceptAll(expected).isEmpty() and actual.count() == expected.count()
    assert [n_trees for n_trees, _ in batches] == [4, 4, 4]
    assert batches[-1][1] <= batches[0][1]
