import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnull, raise_error, rand

from meterworks.domain import DEFAULT_DEVICE
from meterworks.errors import ConcurrentWriteError, MissingInputError
from meterworks.jobs.reporting import read_report
from meterworks.jobs.store import export_csv, merge, upload
from meterworks.sources.files import Files
from meterworks.sources.processed import read_processed, write_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import READING_SCHEMA, read_table
from meterworks.sources.versions import Batch, VersionedTable, superseded
from tests.support import (
    EDGE_CASE_IDS,
    NAN,
    assert_same_table,
    column,
    make_df,
    make_history,
    hour,
    collect_single_row,
    get_physical_plan,
    make_raw_readings,
    make_reading,
    records,
)


def with_write_failure(df):
    """Add a filter that raises an error when the DataFrame is written."""
    return df.filter(isnull(raise_error("stopped")))


def make_stored_readings(spark, readings):
    return make_raw_readings(spark, readings).withColumnRenamed("row_id", "reading_id")


def test_writes_are_atomic_and_batch_replay_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.replace(spark.range(2))
    for write in (table.replace, lambda df: table.append(df, Batch("x", 1))):
        with pytest.raises(Exception, match="stopped"):
            write(with_write_failure(spark.range(9)))
        assert column(table.read(), "id") == [0, 1]
    batches = [Batch("x", 1), Batch("x", 1), Batch("y", 0), Batch("x", 11)]
    appended = [table.append(spark.range(5, 6), batch) for batch in batches]
    assert appended == [True, False, True, True]
    table.replace(table.read())
    assert not table.append(spark.range(9), Batch("x", 1))
    assert column(table.read(), "id") == [0, 1, 5, 5, 5]


def test_append_avoids_file_listing_and_has_constant_cost(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    original_exists = Files.exists
    exists_calls = []
    with monkeypatch.context() as patch:
        patch.delattr(Files, "find")
        patch.setattr(
            Files,
            "exists",
            lambda *args: exists_calls.append(batch_id) or original_exists(*args),
        )
        patch.setattr(DataFrameWriter, "parquet", lambda *_: None)
        for batch_id in range(100):
            table.append(spark.range(1), Batch("feed", batch_id))
    assert exists_calls.count(99) == exists_calls.count(2)
    assert VersionedTable(spark, str(tmp_path)).n_parts() == 100


def test_replay_is_idempotent_after_removing_superseded_directories(spark, tmp_path):
    store = ReadingStore(spark, f"{tmp_path}/store")
    readings_df = make_history(spark, {"a": [1.0] * 9})
    store.insert(readings_df, Batch("feed", 0))
    assert superseded(spark, store.path) == []
    store.compact()
    (superseded_path,) = superseded(spark, store.path)
    shutil.copytree(
        store.path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(Path(superseded_path).name),
    )
    vacuumed_store = ReadingStore(spark, f"{tmp_path}/copy")
    assert (
        vacuumed_store.insert(readings_df, Batch("feed", 0)),
        vacuumed_store.count(),
    ) == (0, 9)


def test_ids_follow_arrival_order_so_merge_keeps_first_duplicate(
    spark, tmp_path, any_size
):
    duplicates_df = make_raw_readings(
        spark, (make_reading("a", hour(i % 20), 1000 - i) for i in range(100))
    )
    for n_partitions in (2, 7):
        store = ReadingStore(spark, f"{tmp_path}/store-{n_partitions}")
        processed_path = f"{tmp_path}/dataset-{n_partitions}"
        store.insert(
            duplicates_df.repartition(n_partitions, "active_power"), arrival=["row_id"]
        )
        assert column(store.read(), "reading_id", "active_power") == list(
            range(100, 0, -1)
        )
        write_processed(make_history(spark, {}), processed_path)
        merged_df = merge(store.read(), processed_path, f"{tmp_path}/report")
        assert column(merged_df, "active_power", "ts") == list(range(1000, 980, -1))


def test_replace_fails_on_concurrent_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))

    def append_concurrently():
        VersionedTable(spark, str(tmp_path)).append(spark.range(1, 2))
        return {}

    with pytest.raises(ConcurrentWriteError):
        table.replace(table.read(), notes=append_concurrently)
    assert column(table.read(), "id") == [0, 1]


def test_processed_dataset_is_sorted_and_prunes_month_partitions(
    spark, history, tmp_path
):
    assert_same_table(write_processed(history.orderBy(rand(1)), str(tmp_path)), history)
    for path in tmp_path.rglob("*.parquet"):
        table = pq.ParquetFile(path).read()
        assert table == table.sort_by([("device_id", "ascending"), ("ts", "ascending")])
    september_df = read_processed(spark, str(tmp_path), "2025-09-10", "2025-09-11")
    assert september_df.count() == history.filter("month(ts) = 9").count()
    assert "PartitionFilters: []" not in get_physical_plan(september_df)


def test_unpartitioned_table_is_read_in_full(spark, history, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(history)
    assert_same_table(
        read_processed(spark, str(tmp_path), "2025-09-10", "2025-09-11"), history
    )


def test_missing_dataset_error_names_upstream_job(spark, history, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_processed(with_write_failure(history), f"{tmp_path}/unfinished")
    for name in ("absent", "unfinished"):
        with pytest.raises(MissingInputError, match="'preprocess' job"):
            read_processed(spark, f"{tmp_path}/{name}")
    with pytest.raises(MissingInputError, match="'preprocess' job"):
        read_table(spark, str(tmp_path), "meter_history")


def test_store_assigns_increasing_ids_across_compaction_and_clear(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    readings_df = make_history(spark, {"a": [1.0] * 9})
    schema = store.create().read().schema
    assert store.clear() == 0
    first_batch = Batch("feed", 0)
    assert [
        store.insert(readings_df, batch) for batch in (first_batch, first_batch, None)
    ] == [9, 0, 9]
    uncompacted_df = store.create().read()
    store.compact()
    assert_same_table(store.read(), uncompacted_df)
    reading_ids = column(uncompacted_df, "reading_id")
    assert len(set(reading_ids)) == 18 and None not in column(
        uncompacted_df, "created_at"
    )
    assert (store.clear(), store.count(), store.read().schema) == (18, 0, schema)
    assert store.insert(readings_df) == 9
    assert min(column(store.read(), "reading_id")) > max(reading_ids)


def test_upload_is_atomic_per_batch_and_idempotent(spark, tmp_path):
    sent_at = datetime(2025, 10, 1, 12, 0, 5, 900_000)
    batches = [
        (1, make_reading(None, None, active_power=0.0, energy=NAN)),
        (1, make_reading("a", hour(0), active_power=7.0, energy=0.0)),
        (2, make_reading("a", hour(1))),
        (2, make_reading("a", hour(2), frequency=NAN, voltage=None)),
        (3, make_reading("a", hour(0), voltage=999.0)),
    ]
    schema = f"upload_id long, batch_id long, sent_at timestamp_ntz, {READING_SCHEMA}"
    uploads_df = make_df(
        spark, schema, ((2**62 + i, b, sent_at, *r) for i, (b, r) in enumerate(batches))
    )
    store_path = f"{tmp_path}/store"
    report_path = f"{tmp_path}/report"
    attempts = [
        uploads_df.limit(0),
        uploads_df.filter("batch_id = 1"),
        uploads_df,
        uploads_df,
    ]
    assert [upload(df, store_path, report_path) for df in attempts] == [0, 2, 1, 0]
    rows = records(ReadingStore(spark, store_path).read(), "upload_id")
    assert [
        (r["device_id"], r["ts"], r["active_power"], r["energy"]) for r in rows
    ] == [
        (DEFAULT_DEVICE, sent_at.replace(microsecond=0), 460, 0.46),
        ("a", hour(0), 7, 0),
        ("a", hour(0), 460, 0.46),
    ]
    rejected_batch = collect_single_row(
        read_report(spark, report_path, "refused_batches")
    )
    assert (rejected_batch["batch_id"], rejected_batch["missing_fields"]) == (
        2,
        ["voltage", "frequency"],
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    device_ids = [
        *EDGE_CASE_IDS,
        " padded ",
        "#comment",
        "line\r\nbreak",
        "ends in \\",
        '"',
        "null",
    ]
    timestamps = [None, datetime(2025, 3, 9, 2, 30, 0, 123_456), datetime.min]
    readings_df = make_stored_readings(
        spark,
        (make_reading(device_id, ts) for device_id in device_ids for ts in timestamps),
    )
    export_csv(readings_df.limit(3), f"{tmp_path}/new/folder")
    assert_same_table(export_csv(readings_df, f"{tmp_path}/new/folder"), readings_df)
    assert export_csv(readings_df.limit(0), f"{tmp_path}/new/folder").isEmpty()


def test_merge_inserts_missing_readings_idempotently(spark, tmp_path):
    processed_path = f"{tmp_path}/processed"
    report_path = f"{tmp_path}/report"
    write_processed(make_history(spark, {"a": [1.0]}), processed_path)
    late_reading = make_reading("a", hour(-900), voltage=999.0)
    other_readings = [make_reading("a", ts) for ts in (hour(0), hour(-900), None)]
    live_df = make_stored_readings(spark, [late_reading, *other_readings])
    merged_df = merge(live_df, processed_path, report_path)
    assert column(merged_df, "active_power", "ts") == [540, 1]
    assert column(merged_df, "origin", "ts") == ["store", "history"]
    assert tuple(
        collect_single_row(read_report(spark, report_path, "merge")).values()
    ) == ("a", 4, 1, 1, 1, 1)
    assert_same_table(merge(live_df, processed_path, report_path), merged_df)
    assert collect_single_row(read_report(spark, report_path, "merge"))["added"] == 0
