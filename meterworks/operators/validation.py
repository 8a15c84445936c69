"""Data quality checks that report defects in raw readings without modifying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from meterworks.domain import MEASURES, READING_COLUMNS, SAMPLING_SECONDS
from meterworks.errors import require_columns
from meterworks.functions.clock import seconds_between
from meterworks.functions.electrical import implied_power, is_out_of_range
from meterworks.functions.numeric import finite, known
from meterworks.operators.cleaning import normalize_nulls
from meterworks.plans.segments import Segments

POWER_TOLERANCE = 0.02


def _count_missing(measure: str) -> Column:
    return count_if(isnull(measure))


def _count_out_of_range(measure: str) -> Column:
    return count_if(is_out_of_range(measure))


def validation_report(
    readings: DataFrame, tolerance: float = POWER_TOLERANCE
) -> DataFrame:
    """Count each type of defect per meter in a single scan.

    A power mismatch is a reported power that differs from V * I * PF by more than ``tolerance``,
    relative to the magnitude of that product or 1 W, whichever is larger.
    """
    require_columns(readings, READING_COLUMNS, "validation")
    abs_error = F.abs(col("active_power") - implied_power())
    is_mismatch = (
        known(abs_error / greatest(F.abs(implied_power()), lit(1.0))) > tolerance
    )
    per_timestamp_df = (
        normalize_nulls(readings)
        .groupBy("device_id", "ts")
        .agg(
            count("*").alias("copies"),
            sum(_count_missing(m) for m in MEASURES).alias("missing_values"),
            sum(_count_out_of_range(m) for m in MEASURES).alias("out_of_range"),
            count_if(is_mismatch).alias("power_mismatches"),
        )
    )
    row_count = col("copies")
    is_null_ts = isnull("ts")
    return per_timestamp_df.groupBy("device_id").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(when(is_null_ts, row_count).otherwise(0)).alias("invalid_timestamps"),
        F.sum(when(is_null_ts, 0).otherwise(row_count - 1)).alias(
            "duplicate_timestamps"
        ),
        *(
            F.sum(c).alias(c)
            for c in ("missing_values", "out_of_range", "power_mismatches")
        ),
    )


def measure_findings(readings: DataFrame) -> DataFrame:
    """Count missing and out-of-range values per meter and measure, omitting those with none."""
    findings = (
        struct(
            lit(m).alias("measure"),
            _count_missing(m).alias("n_missing"),
            _count_out_of_range(m).alias("n_out_of_range"),
        )
        for m in MEASURES
    )
    return (
        normalize_nulls(readings)
        .groupBy("device_id")
        .agg(array(*findings).alias("findings"))
        .select("device_id", inline("findings"))
        .filter(col("n_missing") + col("n_out_of_range") > 0)
    )


def power_residuals(readings: DataFrame) -> DataFrame:
    """Summarise each meter's residuals (reported power minus V * I * PF) and find its worst row."""
    residual = col("residual")
    sort_key = when(
        residual.isNotNull(), struct((-F.abs(residual)).alias("size"), "row_id")
    )
    return (
        readings.withColumns({m: finite(m) for m in MEASURES})
        .withColumn("residual", col("active_power") - implied_power())
        .groupBy("device_id")
        .agg(
            count(residual).alias("n_checked"),
            avg(residual).alias("mean_residual_w"),
            F.max(F.abs(residual)).alias("max_abs_residual_w"),
            F.min(sort_key)["row_id"].alias("worst_row_id"),
        )
    )


def sampling_gaps(history: DataFrame) -> DataFrame:
    """Count how often each interval occurs between a meter's consecutive readings."""
    timestamps_df = history.select("device_id", "ts")
    segments = Segments.of(timestamps_df, ["device_id"], "ts", lookback=1)
    step_seconds = seconds_between(lag("ts").over(segments.window), "ts")
    return (
        segments.look_back(timestamps_df, {"step_seconds": step_seconds})
        .filter(isnotnull("step_seconds"))
        .groupBy("device_id", "step_seconds")
        .agg(count("*").alias("n_steps"), F.min("ts").alias("first_ts"))
        .withColumn("is_regular", col("step_seconds") == SAMPLING_SECONDS)
    )
