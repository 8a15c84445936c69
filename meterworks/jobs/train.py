"""Jobs that train load models on the processed dataset and save them."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterworks.domain import SAMPLING_SECONDS, SPLIT_DATE
from meterworks.functions.clock import TimestampLike
from meterworks.jobs.reporting import Report, read_report
from meterworks.models.meter_models import ModelChoice, fit_linear_per_meter
from meterworks.models.registry import get_model_folder, save_model
from meterworks.models.training import (
    CANDIDATES,
    Learner,
    compare_models,
    prepare_features,
    training_split,
)
from meterworks.operators.evaluation import METRICS
from meterworks.operators.features import (
    FEATURE_COLUMNS,
    TARGET,
    all_finite,
    extra_feature_columns,
    history_coverage,
)
from meterworks.operators.splits import split_chronologically
from meterworks.sources.csv_datasets import read_csv_files
from meterworks.sources.processed import read_processed

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, "
    "mae double, rmse double, r2 double, mape double, is_best boolean"
)


def train(
    spark: SparkSession,
    processed: str,
    model_path: str,
    candidates: Mapping[str, Learner] = CANDIDATES,
    split_date: TimestampLike = SPLIT_DATE,
    metric: str = "rmse",
    sampling_seconds: int = SAMPLING_SECONDS,
) -> DataFrame:
    """Compare the candidates, save the best model with its metadata, and return the comparison.

    Any extra numeric columns are also used as features. Rows with a null or non-finite value in
    those columns are dropped and counted, but still contribute to the lag features of later rows.
    """
    history_df = read_processed(spark, processed)
    extra_cols = extra_feature_columns(history_df)
    features_df = prepare_features(history_df, keep=extra_cols)
    valid_df = features_df.filter(all_finite(extra_cols))
    split = split_chronologically(valid_df, split_date=split_date)
    result = compare_models(split, candidates, metric, extra_cols + FEATURE_COLUMNS)
    metadata = {
        "model_name": result.best,
        "selection_metric": metric,
        "target": TARGET,
        "sampling_seconds": sampling_seconds,
        "n_dropped": features_df.count() - valid_df.count(),
        "split_date": split_date,
        "sides": {row.side: row.asDict() for row in split.describe().collect()},
        "metrics": {
            row.model_name: {m: row[m] for m in METRICS}
            for row in result.table.collect()
        },
        "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    save_model(spark, result.models[result.best], model_path, metadata, result.table)
    log.info(
        "Saved the %s model, the best by %s, at %s.", result.best, metric, model_path
    )
    return read_csv_files(
        spark, f"{get_model_folder(spark, model_path)}/comparison", COMPARISON_SCHEMA
    )


def train_single_model(
    spark: SparkSession,
    processed: str,
    model_path: str,
    learner: Learner,
    split_date: TimestampLike = SPLIT_DATE,
    sampling_seconds: int = SAMPLING_SECONDS,
) -> None:
    """Fit ``learner`` on the training period and save the model, skipping model selection."""
    history_df = read_processed(spark, processed)
    split = training_split(history_df, split_date, stored=not learner.reads_rows_once)
    metadata = {
        "target": TARGET,
        "sampling_seconds": sampling_seconds,
        "split_date": split_date,
        "used_fallback": split.used_fallback,
    }
    save_model(spark, learner.fit(split.train), model_path, metadata)


def _find_short_history_meters(history_df: DataFrame) -> DataFrame:
    return history_coverage(history_df).filter(~col("can_train_alone"))


def train_linear_per_meter(
    spark: SparkSession,
    processed: str,
    models: str,
    split_date: TimestampLike = SPLIT_DATE,
) -> DataFrame:
    """Save and return a least-squares model per meter; report meters with insufficient history."""
    history_df = read_processed(spark, processed)
    Report(
        models=lambda: fit_linear_per_meter(history_df, split_date),
        short_histories=lambda: _find_short_history_meters(history_df),
    ).save(spark, models)
    return read_report(spark, models, "models")


def choose_per_meter(
    spark: SparkSession,
    processed: str,
    models: str,
    choice: ModelChoice = ModelChoice(),
    split_date: TimestampLike = SPLIT_DATE,
) -> DataFrame:
    """Save and return the best model per meter; report meters with insufficient history."""
    history_df = read_processed(spark, processed)
    Report(
        models=lambda: choice.fit(history_df, split_date),
        short_histories=lambda: _find_short_history_meters(history_df),
    ).save(spark, models)
    return read_report(spark, models, "models")
