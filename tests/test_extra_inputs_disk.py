"""Test that datasets with extra input columns, and their features, are stored compactly."""

import pyarrow.parquet as pq
from pyspark.sql.functions import dayofmonth, expr, hour

from meterworks.models.training import prepare_features
from meterworks.operators.features import extra_feature_columns, training_features
from meterworks.sources.processed import write_processed
from tests.support import (
    assert_same_table,
    generate_hourly_loads,
    make_history,
    records,
)
from tests.test_training_disk import new_checkpoint_bytes, list_checkpoint_folders


def test_extra_inputs_stay_row_aligned_and_checkpoint_compactly(spark):
    extra_inputs = {
        "factor": expr("nullif(hour(ts), 3) / 7"),
        "floor": dayofmonth("ts"),
    }
    history_df = make_history(spark, {"a": generate_hourly_loads(5000, 1)}).withColumns(
        extra_inputs
    )
    extra_cols = extra_feature_columns(history_df)
    existing_checkpoints = list_checkpoint_folders(spark)
    result_df = prepare_features(history_df, extra_cols)
    expected_df = training_features(history_df, extra_cols)
    assert new_checkpoint_bytes(spark, existing_checkpoints) < 16 * 5000
    assert result_df.dtypes == expected_df.dtypes and records(
        result_df, "ts"
    ) == records(expected_df, "ts")


def test_processed_dataset_uses_zstd_compression(spark, tmp_path):
    history_df = make_history(spark, {"a": generate_hourly_loads(100, 1)}).withColumn(
        "floor", hour("ts")
    )
    assert_same_table(write_processed(history_df, str(tmp_path)), history_df)
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
