"""High-level summaries of meters, the live store, and anomaly detection results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, max_by, when

from meterworks.domain import ANOMALY, DEFAULT_TARIFF, MEASURES, NORMAL, NOT_SCORED
from meterworks.functions.clock import calendar_day
from meterworks.operators.cost import COST_PERIOD_DAYS, estimate_cost, with_tariff
from meterworks.operators.peaks import peak_analysis
from meterworks.operators.selection import first_rows, round_numeric


def meter_overview(
    history: DataFrame, settings: DataFrame, default: float = DEFAULT_TARIFF
) -> DataFrame:
    """Return each meter's latest reading, consumption, peak metrics and estimated monthly cost."""
    latest_values = [max_by(m, "ts").alias(m) for m in MEASURES]
    consumption = (
        history.groupBy("device_id", calendar_day("ts").alias("day"))
        .agg(F.max("ts").alias("ts"), *latest_values, F.sum("energy").alias("day_kwh"))
        .groupBy("device_id")
        .agg(
            F.max("ts").alias("latest_ts"),
            *latest_values,
            F.sum("day_kwh").alias("total_energy_kwh"),
            count("*").alias("n_days"),
            avg("day_kwh").alias("avg_daily_kwh"),
        )
    )
    peaks = peak_analysis(history).select(
        "device_id", "max_load_w", "peak_ts", "peak_hour", "load_factor"
    )
    monthly_kwh = col("avg_daily_kwh") * COST_PERIOD_DAYS["monthly_cost"]
    return (
        with_tariff(consumption.join(peaks, "device_id"), settings, default)
        .withColumn("monthly_cost", estimate_cost(monthly_kwh, "tariff_per_kwh"))
        .drop("tariff_per_kwh")
    )


def store_summary(stored: DataFrame) -> DataFrame:
    """Summarise the store in one row: reading count, time range, energy, load and anomaly count."""
    return stored.agg(
        count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        coalesce(F.sum("energy"), lit(0.0)).alias("total_energy_kwh"),
        avg("active_power").alias("avg_power_w"),
        F.max("active_power").alias("max_power_w"),
        F.min("active_power").alias("min_power_w"),
        avg("voltage").alias("avg_voltage"),
        avg("power_factor").alias("avg_power_factor"),
        count_if(col("anomaly_status") == ANOMALY).alias("anomaly_count"),
    )


def count_by_status(stored: DataFrame) -> DataFrame:
    """Count readings per meter and status. Anything but ``ANOMALY`` or ``NORMAL`` is unscored."""
    raw_status = col("anomaly_status")
    status = when(raw_status.isin(ANOMALY, NORMAL), raw_status).otherwise(NOT_SCORED)
    pct = (
        100.0
        * col("n_readings")
        / F.sum("n_readings").over(Window.partitionBy("device_id"))
    )
    return (
        stored.groupBy("device_id", status.alias("status"))
        .agg(count("*").alias("n_readings"), avg("active_power").alias("mean_power_w"))
        .select(
            "device_id", "status", "n_readings", pct.alias("percentage"), "mean_power_w"
        )
    )


def anomaly_summary(labelled: DataFrame) -> DataFrame:
    """Return each meter's anomaly counts and mean load per class (0 for an empty class)."""
    is_anomaly = col("is_anomaly")

    def mean_power_if(condition: Column) -> Column:
        return coalesce(avg(when(condition, col("active_power"))), lit(0.0))

    return labelled.groupBy("device_id").agg(
        count("*").alias("total_samples"),
        count_if(is_anomaly).alias("anomaly_count"),
        count_if(~is_anomaly).alias("normal_count"),
        (100.0 * count_if(is_anomaly) / count("*")).alias("anomaly_percentage"),
        mean_power_if(~is_anomaly).alias("mean_power_normal"),
        mean_power_if(is_anomaly).alias("mean_power_anomaly"),
    )


def select_top_anomalies(labelled: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` anomalies with the lowest scores, rounded for display."""
    display_cols = (
        "voltage",
        "current_a",
        "power_factor",
        "active_power",
        "anomaly_score",
    )
    # Anomalies score below all other rows, so filter after the limit to score each row only once.
    top_anomalies = first_rows(
        labelled, ["anomaly_score", "ts", "device_id"], n
    ).filter("is_anomaly")
    return round_numeric(
        top_anomalies.select("position", "device_id", "ts", *display_cols)
    )
