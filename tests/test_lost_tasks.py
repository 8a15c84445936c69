"""Tests that results are unchanged when a task fails partway through and is retried."""

from pyspark import TaskContext

from meterworks.operators.features import training_features
from meterworks.sources.landing import read_landing, split_archive, unpack_archive
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import read_table
from tests.support import assert_same_table, column, settings


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(emit_then_fail, df.schema)


def test_insert_stores_and_counts_each_row_exactly_once(spark, history, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    assert store.insert(fail_first_attempt(history.repartition(3))) == history.count()
    assert_same_table(store.read().select(*history.columns), history)
    assert len(set(column(store.read(), "reading_id"))) == history.count()


def test_segment_assignment_is_deterministic_on_retry(history, as_if_huge):
    assert_same_table(
        training_features(fail_first_attempt(history)), training_features(history)
    )


def test_unpack_archive_leaves_no_duplicate_or_partial_files(spark, data_dir, tmp_path):
    archive_df = read_table(spark, data_dir, "csv_files")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        unpack_archive(fail_first_attempt(archive_df), f"{tmp_path}/landing")
    exports = read_landing(spark, f"{tmp_path}/landing")
    assert_same_table(exports.lines, split_archive(archive_df).lines)
