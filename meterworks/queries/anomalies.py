"""Anomaly detection queries.

Queries that use a saved detector take its path as ``detector``. If it is omitted, they first fit
a detector on the meter history and save it.
"""

from pyspark.sql import DataFrame, SparkSession

from meterworks.jobs.detect import detect
from meterworks.models.detector import (
    DETECTOR_INPUTS,
    IsolationForest,
    load_detector,
    save_detector,
)
from meterworks.models.meter_anomalies import label_per_meter
from meterworks.operators.overview import anomaly_summary, select_top_anomalies
from meterworks.operators.profiling import standardise
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.tables import read_table, table_path


def fit_and_save_detector(spark: SparkSession, data_dir: str) -> str:
    """Fit the detector on the meter history, save it and return its path."""
    path = new_scratch_path(spark, "detector")
    save_detector(
        spark, IsolationForest().fit(read_table(spark, data_dir, "meter_history")), path
    )
    return path


def _label_history(
    spark: SparkSession, data_dir: str, detector: str | None
) -> DataFrame:
    fitted_detector = load_detector(
        spark, detector or fit_and_save_detector(spark, data_dir)
    )
    return fitted_detector.label(
        ensure_min_partitions(read_table(spark, data_dir, "meter_history"))
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new detector and return every reading with its anomaly score and status."""
    history_path = table_path(data_dir, "meter_history")
    output = new_scratch_path(spark, "detect")
    return detect(spark, history_path, f"{output}/detector", f"{output}/labelled")


def anomaly_report(
    spark: SparkSession, data_dir: str, detector: str | None = None
) -> DataFrame:
    """Count each meter's anomalies and compare their load with that of normal readings."""
    return anomaly_summary(_label_history(spark, data_dir, detector))


def top_anomalies(
    spark: SparkSession, data_dir: str, detector: str | None = None
) -> DataFrame:
    """Return the 50 most anomalous readings across all meters."""
    return select_top_anomalies(_label_history(spark, data_dir, detector))


def per_meter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading as normal or anomalous relative to its own meter's history."""
    return label_per_meter(read_table(spark, data_dir, "meter_history"))


def standardise_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the detector's four input features to zero mean and unit standard deviation."""
    scaled_df = standardise(
        read_table(spark, data_dir, "meter_history"), DETECTOR_INPUTS
    )
    return scaled_df.select(
        "device_id", "ts", *(f"z_{name}" for name in DETECTOR_INPUTS)
    )
