"""Model evaluation. Inputs have the columns ``actual`` and ``predicted``, in watts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from meterworks.domain import SPLIT_DATE
from meterworks.functions.clock import TimestampLike, timestamp_literal
from meterworks.functions.numeric import is_finite, is_close
from meterworks.operators.features import TARGET, features_with_position
from meterworks.operators.profiling import histogram

METRICS = ("mae", "rmse", "r2", "mape")
HIGHER_IS_BETTER = ("r2",)
METER_MODEL_KEYS = ("device_id", "model_name")

# MAPE only includes rows whose actual load exceeds this threshold, in watts.
MAPE_FLOOR_W = 1.0


def _is_valid_prediction() -> Column:
    return is_finite("actual") & is_finite("predicted")


def _error() -> Column:
    return col("predicted") - col("actual")


def mae(error: Column) -> Column:
    """Return the mean absolute error aggregate."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the RMSE aggregate, floored at the MAE to guard against floating-point error."""
    return greatest(sqrt(avg(error * error)), mae(error))


def r2(actual: Column, error: Column) -> Column:
    """Return the R-squared aggregate. Constant actuals score 1 if predicted exactly, else 0."""
    is_constant = F.min(actual) == F.max(actual)
    return when(
        count(actual) > 1,
        when(is_constant, (F.max(F.abs(error)) == 0).cast("double")).otherwise(
            1 - try_divide(avg(error * error), var_pop(actual))
        ),
    )


def mape(actual: Column, error: Column) -> Column:
    """Return the MAPE aggregate, which is null if no actual load exceeds ``MAPE_FLOOR_W``."""
    return 100 * avg(when(F.abs(actual) > MAPE_FLOOR_W, F.abs(error / actual)))


def _all_metrics(actual: Column, error: Column) -> list[Column]:
    return [
        count(error).alias("n"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        r2(actual, error).alias("r2"),
        mape(actual, error).alias("mape"),
    ]


def with_errors(predictions: DataFrame) -> DataFrame:
    """Keep rows with finite values and add ``error`` (predicted minus actual) and ``abs_error``."""
    error = _error()
    return predictions.filter(_is_valid_prediction()).withColumns(
        {"error": error, "abs_error": F.abs(error)}
    )


def metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, RMSE, R-squared and MAPE per group in a single pass."""
    return (
        predictions.filter(_is_valid_prediction())
        .groupBy(*keys)
        .agg(*_all_metrics(col("actual"), _error()))
    )


def backtest_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, max absolute error and bias per group. Positive bias means overprediction."""
    return (
        with_errors(predictions)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg("abs_error").alias("mae"),
            F.max("abs_error").alias("max_abs_error"),
            avg("error").alias("bias"),
        )
    )


def score_logged_models(forecast_log: DataFrame) -> DataFrame:
    """Compute metrics and ``training_order`` per meter and model, even those with no valid rows."""
    actual, error = (
        when(_is_valid_prediction(), value) for value in (col("actual"), _error())
    )
    return forecast_log.groupBy(*METER_MODEL_KEYS).agg(
        F.min("entry_id").alias("training_order"), *_all_metrics(actual, error)
    )


def meters_without_results(scores: DataFrame) -> DataFrame:
    """Return the meters in ``score_logged_models`` for which no model has a valid prediction."""
    return (
        scores.groupBy("device_id")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") == 0)
        .drop("n")
    )


def best_models(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the best model per group and metric, breaking ties by earliest ``training_order``."""
    group_keys = [*keys, "metric"]
    value = col("value")
    loss = when(col("metric").isin(*HIGHER_IS_BETTER), -value).otherwise(value)
    candidates = (
        scores.unpivot(
            [*keys, "model_name", "training_order"], list(METRICS), "metric", "value"
        )
        .filter(value.isNotNull())
        .withColumn("loss", loss)
    )
    group_stats = candidates.groupBy(*group_keys).agg(
        F.min("loss").alias("least"), count("*").alias("n_models")
    )
    return (
        candidates.join(group_stats, group_keys)
        .filter(is_close("loss", col("least")))
        .groupBy(*group_keys, "n_models")
        .agg(F.min(struct("training_order", "model_name", "value")).alias("best"))
        .select(*group_keys, "best.model_name", "best.value", "n_models")
        .withColumnsRenamed({"model_name": "best_model", "value": "best_value"})
    )


def error_by_hour(predictions: DataFrame) -> DataFrame:
    """Compute each model's mean absolute error by hour of day."""
    return (
        predictions.filter(_is_valid_prediction())
        .groupBy("model_name", hour("ts").alias("hour_of_day"))
        .agg(count("*").alias("n"), mae(_error()).alias("mae"))
    )


def error_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of each model's errors."""
    return histogram(with_errors(predictions), "model_name", "error", bins)


def error_breakdowns(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Aggregate materialized ``with_errors`` output overall, by hour, and into equal-width bins.

    Empty bins are included. If the error is constant, the bins span a range of 1 centred on it.
    """
    low, high = (
        bound or 0.0 for bound in scored.agg(F.min("error"), F.max("error")).first()
    )
    low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
    bin_index = least(floor((col("error") - low) * bins / (high - low)), lit(bins - 1))
    buckets = {
        "overall": lit(0),
        "hour": hour("ts"),
        "histogram": bin_index.cast("int"),
    }
    all_bins = scored.sparkSession.range(bins, numPartitions=1).select(
        lit("histogram").alias("breakdown"), col("id").cast("int").alias("bucket")
    )

    def get_bin_edge(index: Column) -> Column:
        return when(col("breakdown") == "histogram", low + index * (high - low) / bins)

    return (
        scored.withColumns(buckets)
        .unpivot("error", list(buckets), "breakdown", "bucket")
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("breakdown", "bucket")
        .agg(
            get_bin_edge(col("bucket")).alias("bin_start"),
            get_bin_edge(col("bucket") + 1).alias("bin_end"),
            count("error").alias("n"),
            avg("error").alias("bias"),
            mae(col("error")).alias("mae"),
            F.max(F.abs("error")).alias("max_abs_error"),
        )
    )


def fleet_errors(predictions: DataFrame) -> DataFrame:
    """Return each model's MAE and RMSE in long format, for a grouped bar chart."""
    metric_cols = [col(name).alias(name.upper()) for name in ("mae", "rmse")]
    return metrics(predictions, ["model_name"]).unpivot(
        "model_name", metric_cols, "metric", "watts"
    )


def baseline_errors(
    history: DataFrame, split_date: TimestampLike = SPLIT_DATE
) -> DataFrame:
    """Evaluate three naive baselines per meter on feature rows at or after ``split_date``."""
    is_train = col("ts") < timestamp_literal(split_date)
    totals = {
        "n_train": is_train.cast("int"),
        "train_total": when(is_train, col(TARGET)),
    }
    forecasts = {
        "persistence": col("lag_1"),
        "seasonal_naive": col("lag_24"),
        "train_mean": try_divide("train_total", "n_train"),
    }
    errors = {name: forecast - col(TARGET) for name, forecast in forecasts.items()}
    scores = (
        struct(
            lit(name).alias("baseline"),
            count(error).alias("n"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
        )
        for name, error in errors.items()
    )
    return (
        features_with_position(history, totals)
        .filter(~is_train)
        .groupBy("device_id")
        .agg(array(*scores).alias("scores"))
        .select("device_id", inline("scores"))
        .filter(col("n") > 0)
    )


def compare_with_baselines(predicted_features: DataFrame) -> DataFrame:
    """Return one row comparing a model's errors with the naive baselines on the same data."""
    forecasts = {"persistence": "lag_1", "seasonal": "lag_24", "model": "predicted"}
    scores = (
        metric(col(column) - col(TARGET)).alias(f"{name}_{metric.__name__}")
        for name, column in forecasts.items()
        for metric in (mae, rmse)
    )
    beats_baselines = col("model_rmse") < least("persistence_rmse", "seasonal_rmse")
    return predicted_features.agg(count("*").alias("n_test"), *scores).withColumn(
        "beats_baselines", coalesce(beats_baselines, lit(False))
    )
