"""Tests for streaming jobs with out-of-order input, restarts and micro-batch replay."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, max_by, when

from meterworks.errors import MissingInputError
from meterworks.models.detector import IsolationForest
from meterworks.operators.selection import latest_per_meter
from meterworks.sources.tables import table_path
from meterworks.sources.versions import VersionedTable
from meterworks.streaming import folding
from meterworks.streaming.feed import subscribe
from meterworks.streaming.ingest import FeedStatus, IngestJob
from meterworks.streaming.messages import ARRIVAL_ORDER
from meterworks.streaming.monitor import LiveMonitor
from meterworks.streaming.views import DistinctReadings, HourlyEnergy, LiveBuffer
from tests.support import assert_same_table, column, run_sql, settings


@pytest.fixture(scope="module")
def pieces(data_dir):
    messages = pq.read_table(table_path(data_dir, "node_messages"))
    shuffled_indices = np.random.default_rng(0).permutation(len(messages))
    return [
        messages.take(indices) for indices in np.split(shuffled_indices, [100, 400])
    ]


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    table = run_sql("stream_ingest_messages", data_dir)
    with settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.createDataFrame(table)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return f"{tmp_path}/feed"


@pytest.fixture
def with_mishaps(spark, pieces, feed, tmp_path, monkeypatch):
    """Run a job three times. The second run fails after writing a batch but before committing it."""
    original_append = VersionedTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped")

    def run(make_job):
        for index, chunk in enumerate(pieces):
            pq.write_table(chunk, f"{feed}/{index}.parquet")
            job = make_job(spark, f"{tmp_path}/job")
            messages = subscribe(spark, feed, batch_bytes=1)
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(VersionedTable, "append", append_then_fail)
                    job.run(messages)
            else:
                with settings(
                    spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}
                ):
                    job.run(messages)
        return job

    return run


def test_ingest_processes_each_message_exactly_once(with_mishaps, data_dir, readings):
    job = with_mishaps(IngestJob)
    expected_rejects = run_sql("stream_reject_reasons", data_dir)
    assert_same_table(job.read().select(*readings.columns), readings)
    assert_same_table(
        job.dead_letters.read().select(*expected_rejects.column_names), expected_rejects
    )
    assert len(set(column(job.read(), "reading_id"))) == readings.count()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (FeedStatus, "stream_ingest_status"),
        (DistinctReadings, "stream_dedupe_readings"),
        (HourlyEnergy, "stream_hourly_energy"),
        (LiveBuffer, "stream_live_buffer"),
    ],
)
def test_results_are_unaffected_by_batching_and_restarts(
    with_mishaps, data_dir, kind, sql
):
    assert_same_table(with_mishaps(kind).read(), run_sql(sql, data_dir))


def test_compaction_preserves_results(with_mishaps, data_dir, monkeypatch):
    monkeypatch.setattr(folding, "FIRST_CHECK", 1)
    job = with_mishaps(HourlyEnergy)
    assert len(job.table.parts()) < 3
    assert_same_table(job.read(), run_sql("stream_hourly_energy", data_dir))


def test_monitor_aggregates_latest_scored_readings_per_meter(
    with_mishaps, history, readings
):
    detector = IsolationForest(contamination=0.3).fit(history)
    job = with_mishaps(partial(LiveMonitor, detector=detector, size=5))
    labelled_df = detector.label(readings)
    expected_df = (
        latest_per_meter(labelled_df, 5, ARRIVAL_ORDER)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_readings"),
            F.sum("energy").alias("energy_kwh"),
            when(F.sum("energy") >= 0, 8 * F.sum("energy")).alias("estimated_cost"),
            count_if("is_anomaly").alias("abnormal_count"),
            max_by("message_id", "position").alias("latest_message_id"),
            max_by("active_power", "position").alias("latest_power_w"),
            max_by("anomaly_status", "position").alias("latest_status"),
        )
    )
    assert_same_table(job.read(), expected_df)
    score_columns = ["message_id", "anomaly_score", "anomaly_status"]
    assert_same_table(
        job.ingest.read().select(*score_columns), labelled_df.select(*score_columns)
    )


def test_monitor_leaves_readings_unscored_without_detector(spark, data_dir, tmp_path):
    job = LiveMonitor(spark, str(tmp_path))
    totals_df = job.catch_up(subscribe(spark, table_path(data_dir, "node_messages")))
    assert set(column(totals_df, "latest_status")) == {"NOT SCORED"}
    assert set(column(totals_df, "abnormal_count")) == {0}
    assert set(column(job.ingest.read(), "anomaly_status")) == {None}


def test_running_job_processes_messages_as_they_arrive(spark, pieces, feed, tmp_path):
    job = FeedStatus(spark, f"{tmp_path}/job")
    query = job.start(subscribe(spark, feed), every="100 milliseconds")
    try:
        for index, expected_count in enumerate([100, 400]):
            pq.write_table(pieces[index], tmp_path / "arriving")
            (tmp_path / "arriving").rename(f"{feed}/{index}.parquet")
            query.processAllAvailable()
            count_df = job.read().selectExpr(
                "sum(messages_received + messages_rejected)"
            )
            assert count_df.first()[0] == expected_count
    finally:
        query.stop()


def test_backlog_is_split_into_size_limited_batches(spark, pieces, feed, tmp_path):
    for index in range(4):
        pq.write_table(pieces[0], f"{feed}/{index}.parquet")
    job = FeedStatus(spark, f"{tmp_path}/job")
    file_size = (tmp_path / "feed/0.parquet").stat().st_size
    status_df = job.catch_up(subscribe(spark, feed, batch_bytes=2 * file_size))
    assert (
        status_df.selectExpr("sum(messages_received + messages_rejected)").first()[0]
        == 400
    )
    assert job.table.n_parts() == 2


def test_missing_feed_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="message feed"):
        subscribe(spark, f"{tmp_path}/absent")
