"""Evaluation queries for logged models and naive baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.jobs.reporting import report_excluded_meters
from meterworks.jobs.reports import build_evaluation_report
from meterworks.operators import evaluation
from meterworks.sources.tables import read_table


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and MAPE per meter and logged model."""
    return evaluation.metrics(
        _read_forecast_log(spark, data_dir), evaluation.METER_MODEL_KEYS
    )


def select_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best model per meter and metric. Write meters without results to ``output``."""
    report = build_evaluation_report(_read_forecast_log(spark, data_dir))
    report_excluded_meters(
        report["meters_without_results"], "having no usable prediction", output
    )
    return report["best_models"]


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error, maximum error and bias per meter and logged model."""
    return evaluation.backtest_metrics(
        _read_forecast_log(spark, data_dir), evaluation.METER_MODEL_KEYS
    )


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's error by hour of day."""
    return evaluation.error_by_hour(_read_forecast_log(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each logged model's errors."""
    return evaluation.error_histogram(_read_forecast_log(spark, data_dir))


def model_errors_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's fleet-wide MAE and RMSE in long format, one row per metric."""
    return evaluation.fleet_errors(_read_forecast_log(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the naive baseline forecasts for each meter."""
    return evaluation.baseline_errors(read_table(spark, data_dir, "meter_history"))
