"""Standard reports. In each, the first table is the main result and the rest provide detail."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from meterworks.domain import DEFAULT_TARIFF
from meterworks.jobs.reporting import Report
from meterworks.operators import consumption, cost, evaluation, features, peaks
from meterworks.operators.selection import filter_date_range
from meterworks.plans.workspace import checkpoint, materialize


def range_report(
    history: DataFrame, start_date: str | date, end_date: str | date
) -> Report:
    """Build the historical analysis report from ``start_date`` through ``end_date``.

    Six tables share one materialized daily rollup, so only three scan the individual readings.
    """
    readings = filter_date_range(history, start_date, end_date)
    daily_loads = materialize(consumption.daily_loads(readings), "daily-loads")
    return Report(
        summary=lambda: consumption.load_summary_from_daily(daily_loads),
        daily=lambda: daily_loads.drop("sum_power", "min_power"),
        weekly=lambda: consumption.roll_up_daily_loads(daily_loads, "week"),
        monthly=lambda: consumption.roll_up_daily_loads(daily_loads, "month"),
        hourly_profile=lambda: consumption.hourly_profile(readings),
        weekday_profile=lambda: consumption.weekday_profile_from_daily(daily_loads),
        peak_analysis=lambda: peaks.peak_analysis(readings),
        peak_readings=lambda: peaks.peak_readings(readings),
        top_periods=lambda: peaks.period_peaks_from_daily(daily_loads),
    )


def build_cost_report(
    history: DataFrame, settings: DataFrame, default_tariff: float = DEFAULT_TARIFF
) -> Report:
    """Build a report of per-meter costs, tariff sensitivity, daily costs and rejected meters."""
    meter_totals = checkpoint(
        cost.energy_totals_with_tariff(history, settings, default_tariff)
    )
    return Report(
        costs=lambda: cost.cost_report(meter_totals),
        refused_meters=lambda: cost.refused_meters(meter_totals),
        sensitivity=lambda: cost.tariff_sensitivity(meter_totals),
        daily=lambda: cost.daily_costs(history, settings, default_tariff),
    )


def build_feature_report(history: DataFrame) -> Report:
    """Build a report of training and next-hour features, and of excluded rows and meters."""
    feature_names = posexplode(lit(list(features.FEATURE_COLUMNS))).alias(
        "position", "name"
    )
    coverage = features.history_coverage(history)
    return Report(
        training=lambda: features.training_features(history),
        next_step=lambda: features.next_step_features(
            features.recent_load(history)
        ).drop("recent"),
        inputs=lambda: history.sparkSession.range(1).select(feature_names),
        warm_up=lambda: coverage.select("device_id", "warm_up_rows", "feature_rows"),
        short_histories=lambda: coverage.filter(~col("can_forecast")),
    )


def build_evaluation_report(forecast_log: DataFrame) -> Report:
    """Build a report of the best logged model per meter and the supporting error metrics."""
    scores = checkpoint(evaluation.score_logged_models(forecast_log))
    return Report(
        best_models=lambda: evaluation.best_models(scores, ["device_id"]),
        meters_without_results=lambda: evaluation.meters_without_results(scores),
        metrics=lambda: evaluation.metrics(forecast_log, evaluation.METER_MODEL_KEYS),
        backtest=lambda: evaluation.backtest_metrics(
            forecast_log, evaluation.METER_MODEL_KEYS
        ),
        fleet_errors=lambda: evaluation.fleet_errors(forecast_log),
        error_by_hour=lambda: evaluation.error_by_hour(forecast_log),
        error_histogram=lambda: evaluation.error_histogram(forecast_log),
    )
