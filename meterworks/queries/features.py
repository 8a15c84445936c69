"""Feature engineering and train/test split queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.domain import SPLIT_DATE
from meterworks.functions.clock import TimestampLike
from meterworks.jobs.reporting import report_excluded_meters
from meterworks.jobs.reports import build_feature_report
from meterworks.operators import features, splits
from meterworks.plans.workspace import checkpoint
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_history").select(
        "device_id", "ts", features.TARGET
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with the target load and its 17 features.

    Logs the feature names and the number of warm-up rows dropped.
    """
    report = build_feature_report(_read_loads(spark, data_dir))
    n_dropped = report["warm_up"].agg(F.sum("warm_up_rows")).first()[0] or 0
    log.info(
        "Dropped %d warm-up rows. Inputs: %s.",
        n_dropped,
        ", ".join(features.FEATURE_COLUMNS),
    )
    return report["training"]


def next_step_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 17 features for each meter's next hour.

    Meters with insufficient history are written to ``output``.
    """
    report = build_feature_report(_read_loads(spark, data_dir))
    report_excluded_meters(report["short_histories"], "too little history", output)
    return report["next_step"]


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's warm-up rows and whether it has enough history to forecast or train."""
    return features.history_coverage(_read_loads(spark, data_dir))


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and rolling features computed from prior readings only, keeping warm-up rows."""
    return features.with_lag_features(_read_loads(spark, data_dir))


def rolling_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling means that exclude and include the current reading to show target leakage."""
    return features.rolling_leakage(_read_loads(spark, data_dir))


def chronological_split(
    spark: SparkSession, data_dir: str, split_date: TimestampLike = SPLIT_DATE
) -> DataFrame:
    """Summarize the training and test periods produced by splitting at ``split_date``."""
    loads = _read_loads(spark, data_dir)
    return splits.split_chronologically(
        features.training_features(loads), loads, split_date
    ).describe()


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row its fleet-wide chronological position and an 80/20 split label."""
    features_df = features.training_features(_read_loads(spark, data_dir))
    return splits.with_positional_split(
        checkpoint(features_df.select("device_id", "ts"))
    )
