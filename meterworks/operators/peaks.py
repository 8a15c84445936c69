"""Peak load timing and magnitude. Ties always resolve to the earliest candidate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    hour,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from meterworks.functions import clock
from meterworks.functions.numeric import is_close
from meterworks.operators.consumption import PERIODS, resample
from meterworks.operators.profiling import SKETCH_ACCURACY
from meterworks.plans.quantiles import with_quantile
from meterworks.plans.spreading import coalesce_for_sketches

PEAK_QUANTILE = 0.9


def earliest_at_maximum(value_col: str, time_col: str) -> Column:
    """Aggregate to the earliest ``time_col`` at which ``value_col`` is highest.

    ``max_by`` would break ties arbitrarily.
    """
    return F.min(struct(-col(value_col), time_col))[time_col]


def peak_analysis(history: DataFrame) -> DataFrame:
    """Compute each meter's min and max load, peak time, peak hour of day and load factor."""
    hourly_df = history.groupBy("device_id", hour("ts").alias("hour")).agg(
        count("*").alias("n"),
        F.sum("active_power").alias("total"),
        F.min("active_power").alias("low"),
        F.max("active_power").alias("high"),
        earliest_at_maximum("active_power", "ts").alias("high_ts"),
    )
    mean = col("total") / col("n")
    is_peak_hour = is_close(mean, F.max(mean).over(Window.partitionBy("device_id")))
    return (
        hourly_df.withColumn("busiest_hour", when(is_peak_hour, col("hour")))
        .groupBy("device_id")
        .agg(
            F.max("high").alias("max_load_w"),
            (F.sum("total") / F.sum("n")).alias("avg_load_w"),
            F.min("low").alias("min_load_w"),
            earliest_at_maximum("high", "high_ts").alias("peak_ts"),
            F.min("busiest_hour").alias("peak_hour"),
            min_by(mean, "busiest_hour").alias("peak_hour_avg_power_w"),
        )
        .withColumn(
            "load_factor", coalesce(try_divide("avg_load_w", "max_load_w"), lit(0.0))
        )
    )


def period_peaks(history: DataFrame) -> DataFrame:
    """Return the day, week and month in which each meter used the most energy."""
    return period_peaks_from_daily(resample(history, "day"))


def period_peaks_from_daily(daily_df: DataFrame) -> DataFrame:
    """Compute ``period_peaks`` from readings that are already resampled by day."""
    labels = (
        struct(
            lit(period).alias("period"), label_fn("reading_date").alias("period_label")
        )
        for period, (_, label_fn) in PERIODS.items()
        if period != "hour"
    )
    max_energy = F.max("energy_kwh").over(Window.partitionBy("device_id", "period"))
    return (
        # Repartition once so that both aggregations and the window share a single shuffle.
        daily_df.repartition("device_id")
        .select("device_id", "energy_kwh", "max_power_w", inline(array(*labels)))
        .groupBy("device_id", "period", "period_label")
        .agg(
            F.sum("energy_kwh").alias("energy_kwh"),
            F.max("max_power_w").alias("max_power_w"),
        )
        .withColumn("is_top", is_close("energy_kwh", max_energy))
        .filter("is_top")
        .groupBy("device_id", "period")
        .agg(F.min(struct("period_label", "energy_kwh", "max_power_w")).alias("top"))
        .select("device_id", "period", "top.*")
    )


def peak_readings(history: DataFrame, quantile: float = PEAK_QUANTILE) -> DataFrame:
    """Return readings at or above their meter's exact load quantile, including ties."""
    loads = history.select("device_id", "ts", "active_power")
    with_threshold_df = with_quantile(
        loads, "device_id", "active_power", "threshold_w", quantile
    )
    return with_threshold_df.filter(col("active_power") >= col("threshold_w"))


def monthly_peak_threshold(
    history: DataFrame, quantile: float = PEAK_QUANTILE
) -> DataFrame:
    """Estimate the fleet's monthly load quantile, with exact totals for readings at or above it."""
    loads = history.select(
        clock.month_start("ts").alias("month_start"), "active_power", "energy"
    )
    # Safe to broadcast: one row per calendar month, regardless of fleet size.
    thresholds_df = (
        coalesce_for_sketches(loads)
        .groupBy("month_start")
        .agg(
            count("*").alias("n"),
            percentile_approx("active_power", quantile, SKETCH_ACCURACY).alias(
                "threshold_w"
            ),
        )
    )
    return (
        loads.join(broadcast(thresholds_df), "month_start")
        .filter(col("active_power") >= col("threshold_w"))
        .groupBy("month_start", "n", "threshold_w")
        .agg(count("*").alias("n_peak"), F.sum("energy").alias("peak_energy_kwh"))
    )
