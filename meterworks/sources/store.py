"""The live store, which holds every uploaded or streamed reading as received."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, struct

from meterworks.domain import MEASURES, READING_COLUMNS
from meterworks.errors import MissingInputError, require_columns
from meterworks.functions.clock import TimestampLike
from meterworks.plans.segments import Segments
from meterworks.plans.series import with_row_number
from meterworks.sources.versions import Batch, VersionedTable

STORE_TYPES = {
    "reading_id": "bigint",
    "device_id": "string",
    "ts": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
    "anomaly_status": "string",
    "anomaly_score": "double",
    "created_at": "timestamp_ntz",
    # Lineage columns identifying the row's source: an upload or the message feed.
    "upload_id": "bigint",
    "batch_id": "bigint",
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "mode": "string",
}


class ReadingStore:
    """A readings table with atomic inserts and truncation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._table = VersionedTable(spark, path, by_month=True)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def create(self) -> "ReadingStore":
        """Create the table if it does not exist. Existing rows are preserved."""
        if not self.exists():
            self._replace_with_nothing(next_id=1)
        return self

    def read(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Read the stored rows, using ``start`` and ``end`` to prune monthly partitions."""
        if not self.exists():
            raise MissingInputError("readings table", self.path, "upload")
        return self._table.read(start, end)

    def count(self) -> int:
        """Return the number of stored rows."""
        return self.read().count()

    def insert(
        self,
        readings: DataFrame,
        batch: Batch | None = None,
        arrival: Sequence[str] = READING_COLUMNS,
    ) -> int:
        """Append readings and return the number of rows written.

        Each row gets an insert timestamp and a sequential ID, ordered by the ``arrival`` columns.
        Replaying an already committed ``batch`` is a no-op.
        """
        require_columns(readings, READING_COLUMNS, "the readings table")
        if batch and self._table.has(batch):
            return 0
        first_id = self._table.notes()["next_id"] if self.exists() else 1
        column_exprs = {name: col(name) for name in readings.columns}
        column_exprs |= {
            "reading_id": first_id - 1 + col("position"),
            "created_at": localtimestamp(),
        }
        numbered_df = with_row_number(
            readings, Segments.of(readings, [], struct(*arrival))
        )
        write_metrics = Observation()
        output_df = self._in_store_layout(numbered_df, column_exprs).observe(
            write_metrics,
            F.count("*").alias("rows"),
            coalesce(F.max("reading_id") + 1, lit(first_id)).alias("next_id"),
        )
        appended = self._table.append(output_df, batch, lambda: write_metrics.get)
        return write_metrics.get["rows"] if appended else 0

    def clear(self) -> int:
        """Truncate the table and return the number of rows removed. IDs are not reused."""
        n_removed = self.count()
        self._replace_with_nothing(self._table.notes()["next_id"])
        return n_removed

    def compact(self) -> None:
        """Compact small files from streaming inserts into larger ones without changing any rows."""
        metadata = self._table.notes()
        self._table.replace(
            self.read().repartitionByRange("ts", "reading_id"), lambda: metadata
        )

    def _replace_with_nothing(self, next_id: int) -> None:
        empty_df = self._in_store_layout(self.spark.range(0), {})
        self._table.replace(empty_df, lambda: {"next_id": next_id})

    @staticmethod
    def _in_store_layout(df: DataFrame, column_exprs: dict[str, Column]) -> DataFrame:
        return df.select(
            *(
                column_exprs.get(c, lit(None)).cast(dtype).alias(c)
                for c, dtype in STORE_TYPES.items()
            )
        )
