"""Queries that run a streaming job over all available feed messages and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterworks.domain import ANOMALY, READING_COLUMNS
from meterworks.jobs.refresh import Refresh
from meterworks.models.detector import load_detector
from meterworks.models.registry import load_model
from meterworks.plans.workspace import new_scratch_path
from meterworks.queries.anomalies import fit_and_save_detector
from meterworks.queries.forecasts import trained_linear_model
from meterworks.sources.processed import write_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import read_table, table_path
from meterworks.streaming.feed import subscribe
from meterworks.streaming.ingest import FeedStatus, IngestJob
from meterworks.streaming.monitor import LiveMonitor, NextHourForecast
from meterworks.streaming.views import DistinctReadings, HourlyEnergy, LiveBuffer


def _subscribe_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribe(spark, table_path(data_dir, "node_messages"))


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the readings added to the store."""
    stored_df = IngestJob(spark, new_scratch_path(spark, "ingest")).catch_up(
        _subscribe_to_feed(spark, data_dir)
    )
    return stored_df.select("message_id", "received_at", *READING_COLUMNS, "mode")


def stream_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages, each with the first validation check it failed."""
    job = IngestJob(spark, new_scratch_path(spark, "ingest"))
    job.catch_up(_subscribe_to_feed(spark, data_dir))
    return job.dead_letters.read().select(
        "message_id", "reason", "field_name", "payload"
    )


def stream_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion health counters for each topic."""
    return FeedStatus(spark, new_scratch_path(spark, "status")).catch_up(
        _subscribe_to_feed(spark, data_dir)
    )


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the first to arrive."""
    return DistinctReadings(spark, new_scratch_path(spark, "distinct")).catch_up(
        _subscribe_to_feed(spark, data_dir)
    )


def stream_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and power by meter and hour, including late-arriving readings."""
    return HourlyEnergy(spark, new_scratch_path(spark, "hourly")).catch_up(
        _subscribe_to_feed(spark, data_dir)
    )


def stream_live_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently received readings for each meter."""
    return LiveBuffer(spark, new_scratch_path(spark, "buffer")).catch_up(
        _subscribe_to_feed(spark, data_dir)
    )


def stream_score_readings(
    spark: SparkSession, data_dir: str, detector: str | None = None
) -> DataFrame:
    """Score and label each live reading at ingestion using the saved anomaly detector."""
    fitted_detector = load_detector(
        spark, detector or fit_and_save_detector(spark, data_dir)
    )
    job = IngestJob(spark, new_scratch_path(spark, "scored"), detector=fitted_detector)
    return job.catch_up(_subscribe_to_feed(spark, data_dir)).select(
        "message_id",
        "device_id",
        "ts",
        "voltage",
        "current_a",
        "power_factor",
        "active_power",
        "anomaly_score",
        (col("anomaly_status") == ANOMALY).alias("is_anomaly"),
        "anomaly_status",
    )


def stream_live_monitor(
    spark: SparkSession, data_dir: str, detector: str | None = None
) -> DataFrame:
    """Return the status and totals of each meter's latest 200 readings."""
    fitted_detector = load_detector(
        spark, detector or fit_and_save_detector(spark, data_dir)
    )
    job = LiveMonitor(
        spark, new_scratch_path(spark, "monitor"), detector=fitted_detector
    )
    return job.catch_up(_subscribe_to_feed(spark, data_dir))


def stream_next_hour_forecast(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Forecast each live meter's load for the hour after its latest reading."""
    fitted_model = load_model(spark, model or trained_linear_model(spark, data_dir))
    job = NextHourForecast(spark, new_scratch_path(spark, "next-hour"), fitted_model)
    return job.catch_up(_subscribe_to_feed(spark, data_dir))


def refresh_from_feed(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    detector: str | None = None,
) -> DataFrame:
    """Refresh copies of the store and history from the feed and return a per-meter summary."""
    model = model or trained_linear_model(spark, data_dir)
    detector = detector or fit_and_save_detector(spark, data_dir)
    output = new_scratch_path(spark, "refresh")
    store_path = f"{output}/store"
    processed_path = f"{output}/processed"
    stored_df = read_table(spark, data_dir, "stored_readings")
    ReadingStore(spark, store_path).insert(stored_df, arrival=["reading_id"])
    write_processed(read_table(spark, data_dir, "meter_history"), processed_path)
    return Refresh(spark, store_path, processed_path, model, detector, output).run(
        _subscribe_to_feed(spark, data_dir)
    )
