"""Ingest valid readings into the live store and rejected messages into a dead-letter table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import whole_seconds
from meterworks.models.detector import Detector
from meterworks.sources.store import ReadingStore
from meterworks.sources.versions import Batch, VersionedTable
from meterworks.streaming.feed import FeedJob
from meterworks.streaming.folding import UpsertJob
from meterworks.streaming.messages import (
    ARRIVAL_ORDER,
    select_accepted_readings,
    validate_messages,
    select_rejected_messages,
)

log = logging.getLogger(__name__)


class IngestJob(FeedJob):
    """Write each message exactly once, to either the live store or the dead-letter table.

    With a ``detector``, readings get an anomaly score and status; otherwise they are stored unscored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ReadingStore | None = None,
        detector: Detector | None = None,
    ):
        super().__init__(spark, folder)
        self.store = store or ReadingStore(spark, f"{folder}/readings")
        self.dead_letters = VersionedTable(spark, f"{folder}/rejects")
        self.detector = detector

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._write(messages, self.route, every)

    def read(self) -> DataFrame:
        return self.store.read()

    def route(
        self,
        messages: DataFrame,
        batch: Batch,
        then: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Store one micro-batch and pass its readings to ``then`` without reparsing or rescoring."""
        rejected_payload = when(isnotnull("reason"), col("payload"))
        validated_df = (
            validate_messages(messages)
            .withColumn("payload", rejected_payload)
            .persist()
        )
        readings = select_accepted_readings(validated_df)
        if self.detector:
            readings = self.detector.label(readings).persist()
        try:
            n_stored = self.store.insert(readings, batch, ARRIVAL_ORDER)
            reject_metrics = Observation()
            rejected_df = select_rejected_messages(validated_df).observe(
                reject_metrics, count("*").alias("rows")
            )
            if self.dead_letters.append(rejected_df, batch):
                n_rejected = reject_metrics.get["rows"]
                log.info(
                    "Batch %d: %d readings stored, %d rejected.",
                    batch.number,
                    n_stored,
                    n_rejected,
                )
            if then:
                then(readings)
        finally:
            readings.unpersist()
            validated_df.unpersist()


class FeedStatus(UpsertJob):
    """Track accepted and rejected counts, last valid message time and last error for each topic."""

    key = "topic"

    def updates(self, messages: DataFrame) -> DataFrame:
        is_valid = isnull("reason")
        last_reject = F.max(when(~is_valid, struct(*ARRIVAL_ORDER, "reason")))
        return (
            validate_messages(messages)
            .groupBy("topic")
            .agg(
                count_if(is_valid).alias("messages_received"),
                count_if(~is_valid).alias("messages_rejected"),
                whole_seconds(F.max(when(is_valid, col("received_at")))).alias(
                    "last_message_at"
                ),
                coalesce(last_reject["reason"], lit("")).alias("last_error"),
            )
        )
