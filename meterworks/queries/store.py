"""Queries for loading, reading, exporting and clearing the live store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from meterworks.domain import READING_COLUMNS
from meterworks.functions.clock import TimestampLike
from meterworks.jobs.store import export_csv, merge, upload
from meterworks.operators import intake, overview, selection
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.processed import write_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings")


def store_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all complete upload batches into an empty store and return its contents."""
    output = new_scratch_path(spark, "upload")
    upload(
        read_table(spark, data_dir, "reading_uploads"),
        f"{output}/store",
        f"{output}/report",
    )
    stored_df = ReadingStore(spark, f"{output}/store").read()
    return stored_df.select("upload_id", "batch_id", *READING_COLUMNS, "anomaly_status")


def refused_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected upload batches with their missing fields."""
    return intake.incomplete_batches(read_table(spark, data_dir, "reading_uploads"))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the store."""
    return overview.store_summary(_stored(spark, data_dir))


def stored_anomaly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's stored readings by recorded anomaly status."""
    return overview.count_by_status(_stored(spark, data_dir))


def recent_readings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` most recent stored readings, oldest first."""
    return selection.recent_readings(_stored(spark, data_dir), n)


def readings_between(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-09-20",
    end: TimestampLike = "2025-10-04",
) -> DataFrame:
    """Return the stored readings from ``start`` to ``end`` inclusive, ordered by timestamp."""
    stored_df = read_table(spark, data_dir, "stored_readings", start, end)
    return selection.readings_between(stored_df, start, end)


def clear_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a copy of the store and return the counts of removed and remaining rows."""
    store = ReadingStore(spark, new_scratch_path(spark, "store"))
    store.insert(_stored(spark, data_dir), arrival=["reading_id"])
    n_removed = lit(store.clear()).cast("bigint")
    return store.read().agg(
        n_removed.alias("rows_removed"), count("*").alias("rows_left")
    )


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as CSV at sensor precision and read it back."""
    return export_csv(_stored(spark, data_dir), new_scratch_path(spark, "export"))


def merge_store_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored readings into a copy of the history and return the result."""
    output = new_scratch_path(spark, "merge")
    write_processed(read_table(spark, data_dir, "meter_history"), f"{output}/processed")
    return merge(_stored(spark, data_dir), f"{output}/processed", f"{output}/report")


def store_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-meter merge report as a dry run, without writing anything."""
    stored_df = _stored(spark, data_dir)
    history = read_table(spark, data_dir, "meter_history")
    return intake.merge_report(stored_df, intake.merge_candidates(history, stored_df))
