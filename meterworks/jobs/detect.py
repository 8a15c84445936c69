"""Fit the anomaly detector on the processed dataset and label its readings."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from meterworks.errors import MissingInputError
from meterworks.models.detector import IsolationForest, save_detector
from meterworks.sources.processed import read_processed
from meterworks.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def detect(
    spark: SparkSession,
    processed_path: str,
    detector: str,
    labelled_path: str,
    estimator: IsolationForest = IsolationForest(),
) -> DataFrame:
    """Fit and save the detector, then write and return the labelled readings."""
    model, labelled_df = estimator.fit_and_label(read_processed(spark, processed_path))
    save_detector(spark, model, detector)
    observation = Observation()
    metrics = count("*").alias("rows"), count_if("is_anomaly").alias("flagged")
    observed_df = labelled_df.observe(observation, *metrics)
    VersionedTable(spark, labelled_path).replace(observed_df, lambda: observation.get)
    n_rows = observation.get["rows"]
    n_flagged = observation.get["flagged"]
    log.info(
        "Flagged %d of %d readings (%.2f%%).",
        n_flagged,
        n_rows,
        100 * n_flagged / n_rows,
    )
    return read_labelled(spark, labelled_path)


def read_labelled(spark: SparkSession, labelled_path: str) -> DataFrame:
    """Read the labelled readings written by ``detect``."""
    table = VersionedTable(spark, labelled_path)
    if not table.exists():
        raise MissingInputError("labelled readings", labelled_path, "detect")
    return table.read()
