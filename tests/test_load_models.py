from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from meterworks.errors import MissingColumnsError, ModelUnavailableError
from meterworks.models.base import NoTrainingRowsError
from meterworks.models.boosting import DEEP_BOOSTING, GradientBoosting
from meterworks.models.forest import RandomForest
from meterworks.models.linear import LeastSquares
from meterworks.models.registry import load_model, save_model
from meterworks.models.training import (
    compare_models,
    predict_with_actuals,
    training_split,
)
from meterworks.operators.evaluation import compare_with_baselines
from meterworks.operators.features import FEATURE_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_table,
    column,
    make_history,
    collect_single_row,
    settings,
)

LEARNERS = {
    "linear": LeastSquares(),
    "forest": RandomForest(n_trees=24, cell_rows=400),
    "boosted": GradientBoosting(n_trees=18, learning_rate=0.25),
    "boosted deep": replace(DEEP_BOOSTING, n_trees=8, learning_rate=0.3),
}


@pytest.fixture(scope="module")
def split(history):
    return training_split(history)


@pytest.fixture(scope="module")
def models(split):
    return {name: learner.fit(split.train) for name, learner in LEARNERS.items()}


@pytest.fixture(scope="module")
def plain_linear(split):
    train_pdf = split.train.toArrow().to_pandas()
    return brute_force.least_squares(
        train_pdf[list(FEATURE_COLUMNS)], train_pdf.active_power
    )


@pytest.fixture(scope="module")
def meters(history):
    return dict(list(history.orderBy("ts").toArrow().to_pandas().groupby("device_id")))


@pytest.mark.parametrize("name", LEARNERS)
class TestEveryKindOfModel:
    def test_beats_naive_baselines_on_test_set(self, split, models, name):
        assert collect_single_row(
            compare_with_baselines(models[name].predict(split.test))
        )["beats_baselines"]

    def test_predictions_are_unchanged_by_input_order_and_save_load(
        self, spark, split, models, name, tmp_path
    ):
        save_model(spark, LEARNERS[name].fit(split.train.repartition(3)), str(tmp_path))
        reordered_df = split.test.select(*reversed(split.test.columns))
        actual = predict_with_actuals(load_model(spark, str(tmp_path)), reordered_df)
        assert_same_table(
            actual, predict_with_actuals(models[name], split.test), absolute=1e-6
        )

    def test_error_names_missing_feature_column(self, split, models, name):
        with pytest.raises(MissingColumnsError, match="lag_24"):
            predict_with_actuals(models[name], split.test.drop("lag_24"))

    def test_fit_raises_on_empty_training_set(self, split, name):
        with pytest.raises(NoTrainingRowsError):
            LEARNERS[name].fit(split.train.limit(0))


def test_least_squares_returns_minimum_norm_solution(split):
    august_df = split.train.where("month = 8").repartition(5)
    train_pdf = august_df.toArrow().to_pandas()
    test_pdf = LeastSquares().fit(august_df).predict(split.test).toArrow().to_pandas()
    reference_model = brute_force.least_squares(
        train_pdf[list(FEATURE_COLUMNS)], train_pdf.active_power
    )
    np.testing.assert_allclose(
        test_pdf.predicted, reference_model(test_pdf[list(FEATURE_COLUMNS)]), atol=1e-6
    )


@pytest.mark.parametrize("name", ["linear", "forest", "boosted"])
def test_held_out_loads_do_not_leak_into_training(history, split, models, name):
    doubled = expr("IF(ts >= '2025-09-01', 2, 1) * active_power")
    refitted = LEARNERS[name].fit(
        training_split(history.withColumn("active_power", doubled)).train
    )
    expected = predict_with_actuals(models[name], split.test)
    assert_same_table(
        predict_with_actuals(refitted, split.test), expected, absolute=1e-6
    )


def test_local_training_threshold_does_not_change_forest(split, models):
    local_model = replace(LEARNERS["forest"], cell_rows=1_000_000).fit(split.train)
    actual, expected = (
        predict_with_actuals(model, split.test)
        for model in (local_model, models["forest"])
    )
    assert actual.exceptAll(expected).isEmpty()
    assert_same_table(local_model.importances(), models["forest"].importances())


def test_many_rows_with_identical_features_form_one_leaf(spark):
    df = make_history(spark, {"a": [0.0, 10.0] * 1000 + [50.0] * 9})
    df = df.withColumn("x", (col("active_power") > 20).cast("int"))
    model = RandomForest(n_trees=3, cell_rows=20).fit(df, ["x"])
    low, high = sorted(set(column(model.predict(df), "predicted")))
    assert low == pytest.approx(5, abs=0.25) and high == pytest.approx(50)
    assert collect_single_row(model.importances()) == {"feature": "x", "importance": 1}


def test_compare_models_selects_first_candidate_on_tie(split):
    result = compare_models(
        split, {"z": LeastSquares(), "a": LeastSquares(), "stump": RandomForest(1, 1)}
    )
    assert result.best == "z"
    assert column(result.table, "is_best", "model_name") == [False, False, True]


def test_load_model_raises_on_missing_or_corrupt_model(spark, models, tmp_path):
    with pytest.raises(ModelUnavailableError, match="'train' job"):
        load_model(spark, str(tmp_path))
    save_model(spark, models["linear"], str(tmp_path))
    # Simulate a corrupt weights file.
    next(tmp_path.rglob("weights.json")).write_text("{")
    with pytest.raises(ModelUnavailableError, match="cannot be read"):
        load_model(spark, str(tmp_path))
