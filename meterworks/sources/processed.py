"""Read and write the processed dataset: cleaned readings, unique by meter and timestamp."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.errors import MissingInputError
from meterworks.functions.clock import TimestampLike
from meterworks.sources.tables import read_parquet
from meterworks.sources.versions import VersionedTable


def write_processed(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back."""
    table = VersionedTable(readings.sparkSession, path, by_month=True)
    table.replace(readings)
    return table.read()


def append_processed(readings: DataFrame, path: str) -> DataFrame:
    """Append readings to a dataset created by ``write_processed`` and return the full dataset."""
    table = VersionedTable(readings.sparkSession, path, by_month=True)
    if not table.exists():
        raise MissingInputError("processed dataset to add to", path, "preprocess")
    table.append(readings)
    return table.read()


def read_processed(
    spark: SparkSession,
    path: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read a dataset created by ``write_processed``, or plain Parquet with the same columns.

    ``start`` and ``end`` only prune monthly partitions. They do not filter individual rows.
    """
    return read_parquet(spark, path, "meter_history", start, end)
