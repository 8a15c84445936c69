"""Tests that only one copy of a forest and of its scored rows is kept on disk."""

from dataclasses import replace

from meterworks.models import forest
from meterworks.models.forest import RandomForest
from meterworks.models.training import predict_with_actuals, prepare_features
from meterworks.plans.joins import BROADCAST_BYTES_SETTING
from tests.support import generate_hourly_loads, make_history, settings
from tests.test_training_disk import list_checkpoint_folders


def test_fitting_and_scoring_leave_one_checkpoint_each(spark):
    features_df = prepare_features(
        make_history(spark, {"a": generate_hourly_loads(500, 1)})
    )
    folders_before = list_checkpoint_folders(spark)
    model = RandomForest(n_trees=7, max_depth=5).fit(features_df)
    with settings(spark, {BROADCAST_BYTES_SETTING: 2700}):
        assert predict_with_actuals(replace(model), features_df).count() == 476
    names = (
        path.rpartition("/")[2]
        for path in list_checkpoint_folders(spark) - folders_before
    )
    assert sorted(name.rpartition("-")[0] for name in names) == [
        "forest",
        "scored-rows",
    ]


def test_single_tree_batch_is_allowed_when_it_uses_all_cores(spark, monkeypatch):
    features_df = prepare_features(
        make_history(spark, {"a": generate_hourly_loads(500, 1)})
    )
    batches = []
    materialize_parts = forest.materialize_parts

    def materialize_parts_spy(parts, name):
        return materialize_parts((batches.append(name) or part for part in parts), name)

    monkeypatch.setattr(forest, "WAVE_BYTES", 0)
    monkeypatch.setattr(forest, "materialize_parts", materialize_parts_spy)
    assert (
        RandomForest(n_trees=2, max_depth=4, cell_rows=90)
        .fit(features_df)
        .trees.count()
        == 2
    )
    assert len(batches) == 2
