"""Per-meter metrics and forecasts, updated as readings arrive. These jobs never train models.

Each job stores the most recent readings for every meter and derives its results from them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from meterworks.domain import ANOMALY, DEFAULT_TARIFF, NOT_SCORED
from meterworks.models.base import LoadModel
from meterworks.models.detector import Detector
from meterworks.models.forecasting import forecast
from meterworks.operators.cleaning import deduplicate_readings
from meterworks.operators.cost import estimate_cost
from meterworks.operators.features import WARM_UP_ROWS
from meterworks.plans.series import last_rows_per_group
from meterworks.sources.store import ReadingStore
from meterworks.sources.versions import Batch
from meterworks.streaming.folding import IncrementalMergeJob
from meterworks.streaming.ingest import IngestJob
from meterworks.streaming.messages import (
    ARRIVAL_ORDER,
    select_accepted_readings,
    validate_messages,
)
from meterworks.streaming.views import BUFFER_READINGS


class LiveMonitor(IncrementalMergeJob):
    """Store each reading with its anomaly status and aggregate each meter's latest readings.

    Without a ``detector``, readings are stored unscored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ReadingStore | None = None,
        detector: Detector | None = None,
        tariff: float = DEFAULT_TARIFF,
        size: int = BUFFER_READINGS,
    ):
        super().__init__(spark, folder)
        self.ingest = IngestJob(spark, f"{folder}/ingest", store, detector)
        self.detector = detector
        self.tariff = tariff
        self.size = size

    def updates(self, messages: DataFrame) -> DataFrame:
        return messages

    def partial(self, batch: DataFrame, number: int) -> DataFrame:
        status = col("anomaly_status") if self.detector else lit(NOT_SCORED)
        return self.fold(
            batch.select(
                "device_id",
                *ARRIVAL_ORDER,
                "active_power",
                "energy",
                status.alias("status"),
            )
        )

    def fold(self, rows: DataFrame) -> DataFrame:
        return last_rows_per_group(rows, ["device_id"], ARRIVAL_ORDER, self.size)

    def present(self, merged_df: DataFrame) -> DataFrame:
        latest = F.max(struct(*ARRIVAL_ORDER, "active_power", "status"))
        return merged_df.groupBy("device_id").agg(
            count("*").alias("n_readings"),
            F.sum("energy").alias("energy_kwh"),
            estimate_cost(F.sum("energy"), lit(self.tariff)).alias("estimated_cost"),
            count_if(col("status") == ANOMALY).alias("abnormal_count"),
            latest["message_id"].alias("latest_message_id"),
            latest["active_power"].alias("latest_power_w"),
            latest["status"].alias("latest_status"),
        )

    def _absorb(self, rows: DataFrame, batch: Batch) -> None:
        self.ingest.route(rows, batch, then=partial(super()._absorb, batch=batch))


class NextHourForecast(IncrementalMergeJob):
    """Forecast each live meter's load for the next hour. Late readings are ordered by event time."""

    def __init__(self, spark: SparkSession, folder: str, model: LoadModel):
        super().__init__(spark, folder)
        self.model = model

    def updates(self, messages: DataFrame) -> DataFrame:
        readings = select_accepted_readings(validate_messages(messages))
        return readings.select("device_id", "ts", *ARRIVAL_ORDER, "active_power")

    def fold(self, rows: DataFrame) -> DataFrame:
        return last_rows_per_group(
            deduplicate_readings(rows, ARRIVAL_ORDER).drop("copies"),
            ["device_id"],
            ["ts"],
            WARM_UP_ROWS,
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        forecast_df = forecast(self.model, merged_df, horizon=1)
        return forecast_df.drop("step").withColumnRenamed("ts", "next_ts")
