"""Tests for the refresh and feed status jobs, using synthetic messages."""

import json
from dataclasses import replace

import pytest

from meterworks.errors import ModelUnavailableError
from meterworks.jobs.refresh import Refresh
from meterworks.models.detector import IsolationForest, save_detector
from meterworks.models.linear import LinearModel
from meterworks.models.registry import save_model
from meterworks.sources.processed import write_processed
from meterworks.sources.store import ReadingStore
from meterworks.streaming.feed import MESSAGE_SCHEMA, subscribe
from meterworks.streaming.ingest import FeedStatus
from tests.support import (
    column,
    make_df,
    make_history,
    hour,
    make_raw_readings,
    make_reading,
)


def message(message_id, received_hour, device_id, event_hour, power, topic="site"):
    measurements = {
        "voltage": 250,
        "current": power / 250,
        "power_factor": 1,
        "frequency": 50,
    }
    payload = json.dumps(
        {
            "device_id": device_id,
            "timestamp": hour(event_hour).isoformat(),
            **measurements,
        }
    )
    return message_id, topic, hour(received_hour), payload


def publish_and_subscribe(spark, feed_path, *messages):
    make_df(spark, MESSAGE_SCHEMA, messages).coalesce(1).write.mode("append").parquet(
        feed_path
    )
    return subscribe(spark, feed_path)


def stop(*arguments):
    raise OSError("stopped")


def test_interrupted_refresh_recovers_without_data_loss_or_duplicates(
    spark, history, tmp_path, monkeypatch
):
    dir_names = ("store", "processed", "model", "detector", "output")
    job = Refresh(spark, *(f"{tmp_path}/{name}" for name in dir_names))
    feed_path = f"{tmp_path}/feed"
    write_processed(
        make_history(spark, {"a": [100.0] * 24, "quiet": [50.0] * 24}), job.processed
    )
    stored_readings = [
        make_reading("a", hour(23), 690),
        make_reading("a", hour(24), 230),
        make_reading("a", hour(24), 920),
    ]
    ReadingStore(spark, job.store).insert(
        make_raw_readings(spark, stored_readings), arrival=["row_id"]
    )
    messages = publish_and_subscribe(
        spark,
        feed_path,
        message(1, 30, "a", 24, 1),
        message(2, 32, "a", 25, 2),
        message(3, 31, "a", 25, 500),
        (4, "site", hour(33), "{"),
    )
    with pytest.raises(ModelUnavailableError, match="'train' job"):
        job.run(messages)
    save_model(spark, LinearModel(("lag_1",), (0.0, 1.0)), job.model)
    flag_all_detector = replace(IsolationForest(n_trees=5).fit(history), threshold=0.0)
    save_detector(spark, flag_all_detector, job.detector)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("meterworks.jobs.refresh.forecast", stop)
        job.run(messages)
    summary_df = job.run(
        publish_and_subscribe(
            spark, feed_path, message(5, 40, "a", 25, 3), message(6, 41, "b", 9, 750)
        )
    )
    assert sorted(summary_df.collect()) == [
        ("a", 24, 1, 1, hour(25), pytest.approx(0.73), 2, pytest.approx(12)),
        ("b", 0, 0, 1, hour(9), 0.75, 1, None),
        ("quiet", 24, 0, 0, hour(23), 0, 0, pytest.approx(1.2)),
    ]
    assert column(ReadingStore(spark, job.store).read(), "reading_id") == list(
        range(1, 9)
    )


def test_feed_status_summarizes_messages_by_topic(spark, tmp_path):
    messages = publish_and_subscribe(
        spark,
        f"{tmp_path}/feed",
        message(1, 2, "a", 0, 100),
        (3, "site", hour(3), "[]"),
        (2, "site", hour(3), "{"),
        message(4, 1, "a", 0, 100),
        message(5, 9, "a", 0, 99_000, topic="broken"),
    )
    assert sorted(
        FeedStatus(spark, f"{tmp_path}/job").catch_up(messages).collect()
    ) == [
        ("broken", 0, 1, None, "out_of_range"),
        ("site", 2, 2, hour(2), "not_object"),
    ]
