"""Read input tables from a data folder. Each table is one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.domain import MEASURES, READING_COLUMNS
from meterworks.errors import MissingInputError, require_columns
from meterworks.functions.clock import TimestampLike
from meterworks.sources.files import Files
from meterworks.sources.versions import VersionedTable

COLUMNS = {
    "meter_history": READING_COLUMNS,
    "raw_readings": ("row_id", *READING_COLUMNS),
    "csv_files": ("file_id", "device_id", "received_at", "file_text"),
    "node_messages": ("message_id", "topic", "received_at", "payload"),
    "reading_uploads": (
        "upload_id",
        "batch_id",
        "sent_at",
        *READING_COLUMNS,
        "anomaly_status",
    ),
    "stored_readings": ("reading_id", *READING_COLUMNS, "anomaly_status", "created_at"),
    "forecast_log": (
        "entry_id",
        "device_id",
        "model_name",
        "ts",
        "actual",
        "predicted",
    ),
    "meter_settings": ("device_id", "tariff_per_kwh", "base_load_w"),
    "hour_factors": ("hour_of_day", "factor"),
}

# Tables produced by jobs, mapped to (description, job name).
JOB_OUTPUTS = {
    "meter_history": ("processed dataset", "preprocess"),
    "stored_readings": ("readings table", "upload"),
}

READING_SCHEMA = "device_id string, ts timestamp_ntz, " + ", ".join(
    f"{m} double" for m in MEASURES
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession,
    path: str,
    like: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read plain Parquet or a versioned table, requiring the columns of the input table ``like``.

    For versioned tables, monthly partitions outside ``start`` to ``end`` are pruned. Timezone-aware
    timestamps are cast to ``timestamp_ntz`` in the session time zone.
    """
    files = Files(spark)
    table = VersionedTable(spark, path)
    if table.exists():
        df = table.read(start, end)
    elif files.exists(path) and not table.was_begun():
        df = spark.read.parquet(path)
    else:
        description, job = JOB_OUTPUTS.get(like, (f"{like} table", None))
        raise MissingInputError(description, path, job)
    require_columns(df, COLUMNS[like], f"the {like} table")
    tz_aware_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: df[name].cast("timestamp_ntz") for name in tz_aware_columns}
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read a table from a data folder, pruning partitions by ``start`` and ``end`` if possible."""
    return read_parquet(spark, table_path(data_dir, name), name, start, end)
