"""Exploratory data analysis queries: summary statistics, time slices and samples."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.functions.clock import TimestampLike
from meterworks.jobs.store import save_sample
from meterworks.operators import expectation, profiling, selection
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.tables import read_table

LOAD_CURVE_COLUMNS = ("device_id", "ts", "active_power")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each meter's raw readings: count, time range, data quality issues and energy."""
    return profiling.dataset_summary(read_table(spark, data_dir, "raw_readings"))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each measure over all raw readings."""
    return profiling.describe(read_table(spark, data_dir, "raw_readings"))


def describe_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each meter's measures."""
    return profiling.approximate_quartiles(read_table(spark, data_dir, "raw_readings"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the six measures to reveal redundancy and target leakage."""
    return profiling.correlation_matrix(read_table(spark, data_dir, "raw_readings"))


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute fleet-wide histograms of voltage and power factor."""
    history = read_table(spark, data_dir, "meter_history")
    values = profiling.finite_values(history, ["voltage", "power_factor"])
    return profiling.histogram(values, "measure", "value", bins)


def week_slice(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-03-03",
    end: TimestampLike = "2025-03-10",
) -> DataFrame:
    """Return each meter's load curve from ``start`` up to ``end``."""
    history = read_table(spark, data_dir, "meter_history", start, end)
    return selection.filter_time_range(history, start, end).select(*LOAD_CURVE_COLUMNS)


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the earliest raw readings as a sample file and read it back."""
    return save_sample(
        read_table(spark, data_dir, "raw_readings"), new_scratch_path(spark, "sample")
    )


def sample_operating_points(
    spark: SparkSession, data_dir: str, n: int = 2000
) -> DataFrame:
    """Return a reproducible random sample for plotting current against voltage."""
    history = read_table(spark, data_dir, "meter_history")
    return selection.random_sample(
        history.select("device_id", "ts", "voltage", "current_a"), n
    )


def recent_load_trend(
    spark: SparkSession, data_dir: str, n: int = 14 * 24
) -> DataFrame:
    """Return each meter's latest ``n`` load readings (by default, two weeks of hourly data)."""
    loads = read_table(spark, data_dir, "meter_history").select(*LOAD_CURVE_COLUMNS)
    latest_df = selection.latest_per_meter(loads, n)
    return latest_df.select("device_id", "position", "ts", "active_power")


def expected_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the expected load for its hour, weekday and season."""
    table_names = ("meter_history", "meter_settings", "hour_factors")
    return expectation.expected_load(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def load_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's voltage and power factor with the typical values for its load."""
    table_names = ("meter_history", "meter_settings")
    return expectation.load_deviation(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
