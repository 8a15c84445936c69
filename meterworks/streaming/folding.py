"""Merge-on-read upserts on plain Parquet, for results that can be merged from partial results."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from meterworks.sources.files import Files
from meterworks.sources.versions import Batch, VersionedTable
from meterworks.streaming.feed import FeedJob

# Check whether compaction is worthwhile after this many appends, then each time the count doubles.
FIRST_CHECK = 16


class IncrementalMergeJob(FeedJob):
    """A job whose micro-batches append partial results that ``fold`` merges into the full result.

    A batch's cost depends only on its own rows. The table is compacted once the appends reach the
    size of the base data, so each row is rewritten a bounded number of times on average.
    Set ``by_month`` if rows never merge across months of ``ts``, to merge only changed partitions.
    """

    by_month: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/table", self.by_month)

    @abstractmethod
    def updates(self, messages: DataFrame) -> DataFrame:
        """Return the stream of rows to merge."""

    @abstractmethod
    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows, preserving the schema. Merging subsets first must give the same result."""

    def partial(self, batch: DataFrame, number: int) -> DataFrame:
        """Return the partial result to append for one micro-batch of ``updates``."""
        return self.fold(batch)

    def present(self, merged_df: DataFrame) -> DataFrame:
        """Transform the merged rows into the result returned to readers."""
        return merged_df

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._write(self.updates(messages), self._absorb, every)

    def read(self) -> DataFrame:
        return self.present(
            self._folded() if self.table.n_parts() > 1 else self.table.read()
        )

    def _folded(self) -> DataFrame:
        unchanged_df, changed_df = self.table.read_by_change()
        return (
            self.fold(changed_df)
            if unchanged_df is None
            else self.fold(changed_df).unionByName(unchanged_df)
        )

    def _absorb(self, rows: DataFrame, batch: Batch) -> None:
        if not self.table.append(self.partial(rows, batch.number), batch):
            # A replayed batch must still be computed, or Spark cannot commit its state.
            rows.write.format("noop").mode("append").save()
        n_appends = self.table.n_parts() - 1
        if n_appends >= FIRST_CHECK and n_appends.bit_count() == 1:
            files = Files(self.spark)
            base_part = self.table.parts()[0]
            if files.size(base_part.rpartition("/")[0]) >= 2 * files.size(base_part):
                self.table.replace(self._folded())


class UpsertJob(IncrementalMergeJob):
    """A job whose stream emits one full replacement row per ``key`` updated in a micro-batch."""

    key: ClassVar[str]

    def partial(self, batch: DataFrame, number: int) -> DataFrame:
        return batch.withColumn("_batch", lit(number).cast("bigint"))

    def fold(self, rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct("*"), "_batch").alias("row")
        return rows.groupBy(self.key).agg(latest_row).select("row.*")

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.drop("_batch")
