"""Streaming source for the message feed and the base class for jobs that consume it."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterworks.errors import MissingInputError
from meterworks.sources.files import Files, literal_path
from meterworks.sources.versions import Batch

MESSAGE_SCHEMA = (
    "message_id bigint, topic string, received_at timestamp_ntz, payload string"
)

BATCH_BYTES = 1 << 30

# A sink receives a micro-batch DataFrame and its identifier, which is stable across replays.
Sink = Callable[[DataFrame, Batch], None]


def subscribe(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the messages that the broker's receiver writes to ``path`` as Parquet.

    A backlog is split into micro-batches of at most ``batch_bytes``, or one file if that is larger.
    Jobs accept any stream with ``MESSAGE_SCHEMA``, so a Kafka topic can replace this source.
    """
    if not Files(spark).exists(path):
        raise MissingInputError("message feed", path)
    source_options = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**source_options)
    # The file source only accepts a single file as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    messages = reader.parquet(
        f"{literal_path(parent)}{separator}{{{literal_path(name)}}}"
    )
    # Parsing dominates the cost, so repartition if too few input splits would leave cores idle.
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = spark.read.schema(MESSAGE_SCHEMA).parquet(path).rdd.getNumPartitions()
    return (
        messages.repartition(n_cores, "message_id") if n_splits < n_cores else messages
    )


class FeedJob(ABC):
    """A streaming job that maintains a result under ``folder`` and resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def run(self, messages: DataFrame, every: str | None = None) -> None:
        """Start the job and block until it terminates."""
        query = self.start(messages, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.run(messages)
        return self.read()

    def _write(
        self, stream_df: DataFrame, sink: Sink, every: str | None
    ) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/checkpoint"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = Files(self.spark).read_json(f"{checkpoint_dir}/metadata")["id"]
            sink(batch_df, Batch(query_id, batch_id))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.foreachBatch(write_batch).trigger(**trigger).start()
