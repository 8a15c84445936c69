"""Train candidate models on historical data and compare them on a holdout period."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import ClassVar, NamedTuple, Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterworks.domain import SPLIT_DATE
from meterworks.functions.clock import TimestampLike
from meterworks.models.base import LoadModel
from meterworks.models.binning import BinnedRows
from meterworks.models.boosting import DEEP_BOOSTING, GradientBoosting
from meterworks.models.forest import RandomForest
from meterworks.models.linear import LeastSquares
from meterworks.operators import evaluation
from meterworks.operators.features import (
    FEATURE_COLUMNS,
    TARGET,
    features_from_chunks,
    pack_load_chunks,
    training_features,
)
from meterworks.operators.splits import Split, split_chronologically
from meterworks.plans.workspace import checkpoint, materialize_parts


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    reads_rows_once: ClassVar[bool]

    def fit(
        self, rows: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
    ) -> LoadModel:
        """Fit one model to all feature rows."""


@runtime_checkable
class TreeLearner(Protocol):
    """A learner that can share binned rows with other learners."""

    def fit_binned(self, binned: BinnedRows, inputs: Sequence[str]) -> LoadModel:
        """Fit one model to all binned rows."""


# Listed in training order, which is also used to break ties.
CANDIDATES: dict[str, Learner] = {
    "linear": LeastSquares(),
    "forest": RandomForest(),
    "boosted": GradientBoosting(),
}
LEARNERS: dict[str, Learner] = CANDIDATES | {"boosted_deep": DEEP_BOOSTING}


class Comparison(NamedTuple):
    """One row of test metrics per candidate, the fitted models by name, and the best model's name."""

    table: DataFrame
    models: dict[str, LoadModel]
    best: str


def prepare_features(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the feature rows, sorting once for reuse across training passes.

    Only the loads are materialized. The features are many times larger, so each pass derives them.
    """
    chunks = materialize_parts([pack_load_chunks(history, keep)], "features")
    return features_from_chunks(chunks, keep)


def training_split(
    history: DataFrame, split_date: TimestampLike = SPLIT_DATE, stored: bool = True
) -> Split:
    """Split the feature rows of all meters into training and test sets by date.

    Pass ``stored=False`` for a single pass, where materializing is not worth the cost.
    """
    features = prepare_features(history) if stored else training_features(history)
    return split_chronologically(features, None if stored else history, split_date)


def predict_with_actuals(model: LoadModel, features: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` load for each feature row."""
    actual = col(TARGET).alias("actual")
    return model.predict(features).select("device_id", "ts", actual, "predicted")


def _fit_all(
    candidates: Mapping[str, Learner], rows: DataFrame, inputs: Sequence[str]
) -> dict[str, LoadModel]:
    """Fit the candidates in order. Tree learners share one binned copy of the rows."""
    models, binned = {}, None
    with ExitStack() as stack:
        for name, learner in candidates.items():
            if isinstance(learner, TreeLearner):
                binned = binned or stack.enter_context(BinnedRows.briefly(rows, inputs))
                models[name] = learner.fit_binned(binned, inputs)
            else:
                models[name] = learner.fit(rows, inputs)
    return models


def compare_models(
    split: Split,
    candidates: Mapping[str, Learner] = CANDIDATES,
    metric: str = "rmse",
    inputs: Sequence[str] = FEATURE_COLUMNS,
) -> Comparison:
    """Fit each candidate on the training set and select the best by ``metric`` on the test set."""
    if not candidates:
        raise ValueError("There are no candidate models to compare.")
    if metric not in evaluation.METRICS:
        raise ValueError(
            f"The metric must be one of {', '.join(evaluation.METRICS)}: {metric!r}"
        )
    models = _fit_all(candidates, split.train, inputs)
    metric_dfs = (
        evaluation.metrics(predict_with_actuals(model, split.test)).withColumns(
            {"model_name": lit(name), "training_order": lit(order)}
        )
        for order, (name, model) in enumerate(models.items())
    )
    scores = checkpoint(reduce(DataFrame.unionByName, metric_dfs))
    best_row = evaluation.best_models(scores).filter(col("metric") == metric).first()
    if best_row is None:
        raise ValueError(f"No candidate has a value for {metric} on the test rows.")
    comparison_df = scores.orderBy("training_order").select(
        "model_name",
        lit(split.train.count()).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        *evaluation.METRICS,
        (col("model_name") == best_row.best_model).alias("is_best"),
    )
    return Comparison(comparison_df, models, best_row.best_model)
