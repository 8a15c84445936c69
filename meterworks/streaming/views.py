"""Incrementally updated views: distinct readings, hourly energy and each meter's latest readings.

Without a watermark, state keyed by meter and time could never be evicted from Spark's state store.
These jobs keep their state in the target table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from meterworks.domain import MEASURES
from meterworks.functions.clock import hour_start
from meterworks.operators.cleaning import deduplicate_readings
from meterworks.operators.selection import latest_per_meter
from meterworks.plans.series import last_rows_per_group
from meterworks.streaming.folding import IncrementalMergeJob
from meterworks.streaming.messages import (
    ARRIVAL_ORDER,
    select_accepted_readings,
    validate_messages,
)

BUFFER_READINGS = 200


class DistinctReadings(IncrementalMergeJob):
    """Deduplicate readings by meter and time, keeping the first arrival regardless of lateness."""

    by_month = True

    def updates(self, messages: DataFrame) -> DataFrame:
        return select_accepted_readings(validate_messages(messages))

    def fold(self, df: DataFrame) -> DataFrame:
        readings = df.select("device_id", "ts", *ARRIVAL_ORDER, *MEASURES)
        return deduplicate_readings(readings, ARRIVAL_ORDER).drop("copies")

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.drop("received_at")


class HourlyEnergy(IncrementalMergeJob):
    """Aggregate energy and power per meter and event-time hour, including late readings."""

    by_month = True

    def updates(self, messages: DataFrame) -> DataFrame:
        return (
            select_accepted_readings(validate_messages(messages))
            .filter(isnotnull("ts"))
            .select(
                "device_id",
                hour_start("ts").alias("ts"),
                col("energy").alias("energy_kwh"),
                col("active_power").alias("sum_power_w"),
                col("active_power").alias("max_power_w"),
                lit(1).alias("samples"),
            )
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("device_id", "ts").agg(
            F.sum("energy_kwh").alias("energy_kwh"),
            F.sum("sum_power_w").alias("sum_power_w"),
            F.max("max_power_w").alias("max_power_w"),
            F.sum("samples").alias("samples"),
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        avg_power = (col("sum_power_w") / col("samples")).alias("avg_power_w")
        return merged_df.select(
            "device_id", "ts", "energy_kwh", avg_power, "max_power_w", "samples"
        ).withColumnRenamed("ts", "hour_start")


class LiveBuffer(IncrementalMergeJob):
    """Keep each meter's most recently received readings for the live chart, numbered by arrival."""

    def __init__(self, spark: SparkSession, path: str, size: int = BUFFER_READINGS):
        super().__init__(spark, path)
        self.size = size

    def updates(self, messages: DataFrame) -> DataFrame:
        readings = select_accepted_readings(validate_messages(messages))
        return readings.select(
            "device_id", *ARRIVAL_ORDER, "ts", "active_power", "energy"
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return last_rows_per_group(df, ["device_id"], ARRIVAL_ORDER, self.size)

    def present(self, merged_df: DataFrame) -> DataFrame:
        return latest_per_meter(merged_df, self.size, ARRIVAL_ORDER).select(
            "device_id", "position", "message_id", "ts", "active_power", "energy"
        )
