"""Energy consumption, peak load and cost queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterworks.jobs import reports
from meterworks.jobs.reporting import read_report, report_excluded_meters
from meterworks.operators import consumption, cost, overview, peaks
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_history")


def _read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_settings")


def _read_totals_with_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.energy_totals_with_tariff(
        _read_history(spark, data_dir), _read_settings(spark, data_dir)
    )


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading, consumption, peak metrics and monthly cost."""
    return overview.meter_overview(
        _read_history(spark, data_dir), _read_settings(spark, data_dir)
    )


def history_range_report(
    spark: SparkSession,
    data_dir: str,
    first_day: str | date = "2025-06-01",
    last_day: str | date = "2025-09-15",
    output: str | None = None,
) -> DataFrame:
    """Summarize each meter's energy, load and trend over a date range.

    The summary and its supporting tables (periods, profiles and peaks) are written to ``output``.
    """
    output = output or new_scratch_path(spark, "range-report")
    history = read_table(spark, data_dir, "meter_history", first_day, last_day)
    reports.range_report(history, first_day, last_day).save(spark, output)
    return read_report(spark, output, "summary")


def hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and power from the raw readings by meter and clock hour."""
    return consumption.resample(read_table(spark, data_dir, "raw_readings"), "hour")


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and power by meter and calendar day."""
    return consumption.resample(_read_history(spark, data_dir), "day")


def weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and power by meter and week, labelling each week by its Sunday."""
    return consumption.resample(_read_history(spark, data_dir), "week")


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and power by meter and calendar month."""
    return consumption.resample(_read_history(spark, data_dir), "month")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean load by hour of day."""
    return consumption.hourly_profile(_read_history(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean load by day of the week."""
    return consumption.weekday_profile(_read_history(spark, data_dir))


def consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each meter's key consumption metrics and drift."""
    return consumption.consumption_summary(_read_history(spark, data_dir))


def peak_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's minimum and maximum load, peak time, peak hour and load factor."""
    return peaks.peak_analysis(_read_history(spark, data_dir))


def period_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, week and month with the highest energy consumption for each meter."""
    return peaks.period_peaks(_read_history(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each meter's top load decile."""
    return peaks.peak_readings(_read_history(spark, data_dir))


def peak_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly fleet-wide peak threshold and the energy consumed at or above it."""
    return peaks.monthly_peak_threshold(_read_history(spark, data_dir))


def cost_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each meter's cost to date and per period. Write rejected meters to ``output``."""
    report = reports.build_cost_report(
        _read_history(spark, data_dir), _read_settings(spark, data_dir)
    )
    report_excluded_meters(
        report["refused_meters"], "a negative tariff or energy", output
    )
    return report["costs"]


def cost_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters excluded from cost estimation, with the reason for each."""
    return cost.refused_meters(_read_totals_with_tariff(spark, data_dir))


def daily_cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily energy and cost."""
    return cost.daily_costs(
        _read_history(spark, data_dir), _read_settings(spark, data_dir)
    )


def tariff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's cost at 0.5 to 1.5 times its tariff."""
    return cost.tariff_sensitivity(_read_totals_with_tariff(spark, data_dir))
