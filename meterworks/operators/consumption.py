"""Energy and load aggregates by period, load profiles, and summary statistics.

Every operator starts with an aggregation that Spark partially computes before the shuffle. Later
steps process at most one row per meter and calendar day, regardless of the number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hour,
    isnotnull,
    lit,
    regr_slope,
    row_number,
    size,
    weekday,
    when,
)

from meterworks.functions import clock
from meterworks.functions.numeric import known

# Maps each period to its output column and the function that derives it from a timestamp.
PERIODS = {
    "hour": ("hour_start", clock.hour_start),
    "day": ("reading_date", clock.calendar_day),
    "week": ("week_end", clock.week_end),
    "month": ("month_start", clock.month_start),
}

MIN_TREND_DAYS = 3


def resample(readings: DataFrame, period: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate energy and power per meter and period, omitting periods with no power reading."""
    if period not in PERIODS:
        raise ValueError(
            f"The period must be one of {', '.join(PERIODS)}, not {period!r}."
        )
    period_col, to_period = PERIODS[period]
    return (
        readings.filter(isnotnull("ts"))
        .withColumns({m: known(m) for m in ("active_power", "energy")})
        .groupBy("device_id", to_period("ts").alias(period_col))
        .agg(
            coalesce(F.sum("energy"), lit(0.0)).alias("energy_kwh"),
            avg("active_power").alias("avg_power_w"),
            F.max("active_power").alias("max_power_w"),
            count("active_power").alias("samples"),
            *extra_aggs,
        )
        .filter(col("samples") > 0)
    )


def daily_loads(history: DataFrame) -> DataFrame:
    """Resample by day, adding ``sum_power`` and ``min_power`` for rollups to longer periods."""
    extra_aggs = F.sum("active_power").alias("sum_power"), F.min("active_power").alias(
        "min_power"
    )
    return resample(history, "day", *extra_aggs)


def roll_up_daily_loads(daily: DataFrame, period: str) -> DataFrame:
    """Roll up ``daily_loads`` by week or month. Matches ``resample`` for complete readings."""
    period_col, to_period = PERIODS[period]
    return daily.groupBy("device_id", to_period("reading_date").alias(period_col)).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        _mean_power_from_daily().alias("avg_power_w"),
        F.max("max_power_w").alias("max_power_w"),
        F.sum("samples").alias("samples"),
    )


def _mean_power_from_daily() -> Column:
    return F.sum("sum_power") / F.sum("samples")


def hourly_profile(history: DataFrame) -> DataFrame:
    """Return each meter's mean power and energy by hour of day."""
    return history.groupBy("device_id", hour("ts").alias("hour_of_day")).agg(
        avg("active_power").alias("avg_power_w"), avg("energy").alias("avg_energy_kwh")
    )


def weekday_profile(history: DataFrame) -> DataFrame:
    """Return each meter's mean power by day of week (Monday = 0)."""
    return _aggregate_by_weekday(history, "ts", avg("active_power"))


def weekday_profile_from_daily(daily: DataFrame) -> DataFrame:
    """Compute ``weekday_profile`` from the output of ``daily_loads``."""
    return _aggregate_by_weekday(daily, "reading_date", _mean_power_from_daily())


def _aggregate_by_weekday(
    df: DataFrame, time_col: str, mean_power: Column
) -> DataFrame:
    return (
        df.groupBy("device_id", weekday(time_col).alias("day_of_week"))
        .agg(mean_power.alias("avg_power_w"))
        .withColumn("day_name", clock.day_name("day_of_week"))
        .select("device_id", "day_of_week", "day_name", "avg_power_w")
    )


def energy_totals(history: DataFrame) -> DataFrame:
    """Return each meter's total energy, count of days with readings, and mean over those days."""
    return (
        history.groupBy("device_id")
        .agg(
            F.sum("energy").alias("total_energy_kwh"),
            count_distinct(clock.calendar_day("ts")).alias("n_days"),
        )
        .withColumn("avg_daily_kwh", col("total_energy_kwh") / col("n_days"))
    )


def _summarise_days(daily: DataFrame, *aggs: Column) -> DataFrame:
    """Compute ``aggs`` and the daily energy slope per meter, counting only days with readings."""
    day_number = row_number().over(
        Window.partitionBy("device_id").orderBy("reading_date")
    )
    trend = when(count("*") >= MIN_TREND_DAYS, regr_slope("energy_kwh", "ordinal"))
    return (
        daily.withColumn("ordinal", day_number)
        .groupBy("device_id")
        .agg(*aggs, trend.otherwise(0.0).alias("trend_kwh_per_day"))
    )


def consumption_summary(history: DataFrame) -> DataFrame:
    """Summarise each meter's total, daily, weekly and monthly energy and its daily trend."""
    total = F.sum("energy_kwh")
    return _summarise_days(
        resample(history, "day"),
        total.alias("total_energy_kwh"),
        count("*").alias("n_days"),
        avg("energy_kwh").alias("avg_daily_kwh"),
        F.max("energy_kwh").alias("max_daily_kwh"),
        F.min("energy_kwh").alias("min_daily_kwh"),
        (total / size(collect_set(clock.week_end("reading_date")))).alias(
            "avg_weekly_kwh"
        ),
        (total / size(collect_set(clock.month_start("reading_date")))).alias(
            "avg_monthly_kwh"
        ),
    )


def load_summary(history: DataFrame) -> DataFrame:
    """Summarise each meter's sample count, energy, load range and daily energy trend."""
    return load_summary_from_daily(daily_loads(history))


def load_summary_from_daily(daily: DataFrame) -> DataFrame:
    """Compute ``load_summary`` from the output of ``daily_loads``."""
    return _summarise_days(
        daily,
        F.sum("samples").alias("samples"),
        F.sum("energy_kwh").alias("total_energy_kwh"),
        count("*").alias("n_days"),
        F.max("max_power_w").alias("max_load_w"),
        _mean_power_from_daily().alias("avg_load_w"),
        F.min("min_power").alias("min_load_w"),
    )
