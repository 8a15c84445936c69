"""Jobs on the live store: bulk inserts, CSV exports, and merging into the processed dataset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterworks.domain import READING_COLUMNS
from meterworks.jobs.reporting import Report
from meterworks.operators import intake, selection
from meterworks.operators.cleaning import normalize_nulls
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import checkpoint, materialize
from meterworks.sources.csv_datasets import read_csv_dataset, write_csv_dataset
from meterworks.sources.processed import append_processed, read_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import READING_SCHEMA

log = logging.getLogger(__name__)

EXPORT_SCHEMA = f"reading_id bigint, {READING_SCHEMA}"
SAMPLE_SCHEMA = f"position int, row_id bigint, {READING_SCHEMA}"


def upload(uploads_df: DataFrame, store_path: str, report_path: str) -> int:
    """Insert complete batches, report incomplete ones, and return the number of rows written.

    The job is idempotent: uploads that are already in the store are skipped.
    """
    spark = uploads_df.sparkSession
    store = ReadingStore(spark, store_path).create()
    min_id, max_id = uploads_df.agg(F.min("upload_id"), F.max("upload_id")).first()
    if min_id is None:
        return 0
    rejected_df = checkpoint(intake.incomplete_batches(uploads_df))
    Report(refused_batches=lambda: rejected_df).save(spark, report_path)
    complete_df = lookup_join(
        uploads_df, rejected_df.select("batch_id"), "batch_id", ["upload_id"], "anti"
    )
    # Parquet min/max statistics let the scan skip files outside this upload_id range.
    existing_df = (
        store.read()
        .filter(col("upload_id").between(min_id, max_id))
        .select("upload_id")
    )
    new_df = (
        complete_df
        if existing_df.isEmpty()
        else checkpoint(complete_df.join(existing_df, "upload_id", "anti"))
    )
    n_written = store.insert(intake.with_upload_defaults(new_df), arrival=["upload_id"])
    log.info("Inserted %d readings into %s.", n_written, store_path)
    return n_written


def export_csv(stored_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path``, rounded to sensor precision, and read it back."""
    rounded_df = selection.round_to_sensor_precision(
        stored_df.select("reading_id", *READING_COLUMNS)
    )
    write_csv_dataset(rounded_df, path)
    return read_csv_dataset(stored_df.sparkSession, path, EXPORT_SCHEMA)


def save_sample(raw_df: DataFrame, path: str, n: int = 500) -> DataFrame:
    """Write the ``n`` earliest raw readings to a small CSV file and read it back."""
    earliest_df = selection.earliest_readings(
        raw_df.select("row_id", *READING_COLUMNS), n
    )
    write_csv_dataset(normalize_nulls(earliest_df), path)
    return read_csv_dataset(raw_df.sparkSession, path, SAMPLE_SCHEMA)


def merge(
    stored_df: DataFrame,
    processed_path: str,
    report_path: str,
    order_by: Sequence[str] = ("reading_id",),
) -> DataFrame:
    """Append new readings from the store to the processed dataset and return it with ``origin``.

    Readings are deduplicated, keeping the first by ``order_by``. Only the months in the store's
    time range are read, and existing rows are never rewritten.
    """
    spark = stored_df.sparkSession
    history_df = read_processed(
        spark, processed_path, *stored_df.agg(F.min("ts"), F.max("ts")).first()
    )
    candidates_df = materialize(
        intake.merge_candidates(history_df, stored_df, order_by), "candidates"
    )
    Report(merge=lambda: intake.merge_report(stored_df, candidates_df)).save(
        spark, report_path
    )
    return append_processed(
        intake.select_new_readings(candidates_df), processed_path
    ).fillna("history", "origin")
