"""Incrementally refresh the store, dataset, anomaly labels and forecast from the live feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from meterworks.jobs.forecast import forecast, read_forecast
from meterworks.jobs.store import merge
from meterworks.models.detector import Detector, load_detector
from meterworks.models.registry import load_model
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.sources.processed import read_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.versions import VersionedTable
from meterworks.streaming.ingest import IngestJob
from meterworks.streaming.messages import ARRIVAL_ORDER

# Uploads have no arrival time, so they sort first. Messages sort by arrival, regardless of batch.
DEDUP_ORDER = (*ARRIVAL_ORDER, "reading_id")


@dataclass(frozen=True)
class Refresh:
    """Four-stage incremental pipeline that uses saved models without retraining them.

    Each stage reads saved upstream outputs and is idempotent, so an interrupted refresh is safe
    to rerun.
    """

    spark: SparkSession
    store: str
    processed: str
    model: str
    detector: str
    output: str

    @property
    def labels(self) -> VersionedTable:
        """Table of readings added to the dataset, with their anomaly scores and flags."""
        return VersionedTable(self.spark, f"{self.output}/labels", by_month=True)

    def run(self, messages: DataFrame) -> DataFrame:
        """Process all available ``messages`` from the stream and return the ``summary``."""
        spark = self.spark
        store = ReadingStore(self.spark, self.store)
        # Load the model and detector up front to fail before any writes if either is missing.
        load_model(spark, self.model)
        detector = load_detector(spark, self.detector)
        IngestJob(spark, f"{self.output}/ingest", store.create()).run(messages)
        merged = merge(
            store.read(), self.processed, f"{self.output}/merge", DEDUP_ORDER
        )
        self._label(merged.filter(col("origin") != "history"), detector)
        forecast(spark, self.processed, self.model, f"{self.output}/forecast")
        return self.summary()

    def summary(self) -> DataFrame:
        """Return per-meter row counts by origin, added energy and anomalies, and next-day kWh."""
        origin = coalesce("origin", lit("history"))
        meter_stats = (
            read_processed(self.spark, self.processed)
            .groupBy("device_id")
            .agg(
                *(
                    count_if(origin == src).alias(f"n_{src}")
                    for src in ("history", "store", "feed")
                ),
                F.max("ts").alias("last_ts"),
            )
        )
        added_stats = (
            self.labels.read()
            .groupBy("device_id")
            .agg(
                F.sum("energy").alias("added_energy_kwh"),
                count_if("is_anomaly").alias("n_anomalies"),
            )
        )
        next_day_energy = (
            read_forecast(self.spark, f"{self.output}/forecast")
            .groupBy("device_id")
            .agg(F.sum("predicted_energy_kwh").alias("next_day_kwh"))
        )
        return (
            meter_stats.join(added_stats, "device_id", "left")
            .fillna(0)
            .join(next_day_energy, "device_id", "left")
        )

    def _label(self, added_df: DataFrame, detector: Detector) -> None:
        if self.labels.exists():
            unlabelled_df = added_df.join(
                self.labels.read(), ["device_id", "ts"], "anti"
            )
        else:
            unlabelled_df = ensure_min_partitions(added_df)
        self.labels.append(detector.label(unlabelled_df))
