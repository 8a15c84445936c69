"""Feature engineering for the load models.

Features use only the calendar and the meter's past load. Voltage, current, power factor and
energy are measured at the same instant as the load and would cause target leakage.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_, mul
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    count_if,
    dayofmonth,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    sin,
    size,
    sort_array,
    struct,
    transform,
    weekday,
)
from pyspark.sql.types import NumericType

from meterworks.domain import READING_COLUMNS, SAMPLING_SECONDS
from meterworks.functions.clock import is_weekend, steps_after
from meterworks.functions.numeric import is_finite
from meterworks.plans.fences import block_filter_pushdown
from meterworks.plans.segments import OVERLAP, SEGMENT, Segments
from meterworks.plans.series import last_rows_per_group, with_row_number

TARGET = "active_power"

Load = TypeVar("Load", Column, np.ndarray)

# Lags and window sizes are measured in rows of a meter's series, not in elapsed time.
LAGS = (1, 2, 3, 24)
WINDOWS = (3, 24)
WARM_UP_ROWS = max(LAGS + WINDOWS)

CHUNK_ROWS = 128

CALENDAR_FEATURES = (
    "hour",
    "day",
    "month",
    "day_of_week",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
)
LOAD_FEATURES = (
    *(f"lag_{k}" for k in LAGS),
    *(f"rolling_{statistic}_{w}" for w in WINDOWS for statistic in ("mean", "std")),
)
FEATURE_COLUMNS = CALENDAR_FEATURES + LOAD_FEATURES


def extra_feature_columns(history: DataFrame) -> tuple[str, ...]:
    """Return the additional numeric columns to use as features, in schema order."""
    numeric = (
        field.name
        for field in history.schema
        if isinstance(field.dataType, NumericType)
    )
    return tuple(
        name for name in numeric if name not in READING_COLUMNS + FEATURE_COLUMNS
    )


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are finite."""
    return reduce(and_, map(is_finite, columns), lit(True))


def build_calendar_features(ts: Column | str) -> dict[str, Column]:
    """Build calendar features from a timestamp. Cyclical encoding keeps 23:00 close to 00:00."""
    hour, month = F.hour(ts), F.month(ts)
    return {
        "hour": hour,
        "day": dayofmonth(ts),
        "month": month,
        "day_of_week": weekday(ts),
        "is_weekend": is_weekend(ts).cast("int"),
        "hour_sin": sin(math.tau * hour / 24),
        "hour_cos": cos(math.tau * hour / 24),
        "month_sin": sin(math.tau * month / 12),
        "month_cos": cos(math.tau * month / 12),
    }


def build_load_features(
    past_loads: Sequence[Load],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> dict[str, Load]:
    """Build lag and rolling features from ``past_loads``, which is ordered newest first.

    Uses only arithmetic, so it works on Spark columns (training) and NumPy arrays (forecasting).
    Sums are centred on the latest load to keep the standard deviation of a constant load exact.
    """
    if min(lags, default=1) < 1 or min(windows, default=2) < 2:
        raise ValueError(
            "A lag must reach at least one row back, and a window at least two."
        )
    features = {f"lag_{k}": past_loads[k - 1] for k in lags}
    for w in windows:
        offsets = [load - past_loads[0] for load in past_loads[1:w]]
        total = reduce(add, offsets)
        sum_squares = reduce(add, map(mul, offsets, offsets))
        features[f"rolling_mean_{w}"] = past_loads[0] + total / w
        features[f"rolling_std_{w}"] = (
            (sum_squares - total * total / w) / (w - 1)
        ) ** 0.5
    return features


def with_segmented_lag_features(
    history: DataFrame,
    segments: Segments,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Like ``with_lag_features``, but use the given segments and keep them for later windows.

    Spark re-aggregates a sliding window frame for each row. Summing lags is several times cheaper.
    """
    offsets = range(1, max((*lags, *windows)) + 1)
    lag_cols = {f"_back_{k}": lag(TARGET, k).over(segments.window) for k in offsets}
    features = build_load_features([col(name) for name in lag_cols], lags, windows)
    return segments.look_back(history, lag_cols).withColumns(features).drop(*lag_cols)


def with_lag_features(
    history: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add lag and rolling features of past load. They are null until there is enough history."""
    segments = Segments.of(
        history, ["device_id"], "ts", lookback=max((*lags, *windows))
    )
    return with_segmented_lag_features(history, segments, lags, windows).drop(SEGMENT)


def drop_warm_up_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop warm-up rows, add calendar features, and select the target, features and ``keep``."""
    return (
        df.filter(isnotnull(f"lag_{WARM_UP_ROWS}"))
        .withColumns(build_calendar_features("ts"))
        .select("device_id", "ts", TARGET, *FEATURE_COLUMNS, *keep)
    )


def training_features(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the training feature table, excluding each meter's first ``WARM_UP_ROWS`` readings."""
    return drop_warm_up_rows(
        with_lag_features(history.select("device_id", "ts", TARGET, *keep)), keep
    )


def pack_load_chunks(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pack the input of ``training_features`` into sorted chunks, far smaller than its output.

    Each row holds ``ts`` and ``keep`` arrays for up to ``CHUNK_ROWS`` consecutive readings of a
    meter. The load array starts ``WARM_UP_ROWS`` readings earlier, so each chunk is self-contained.
    """
    loads = history.select("device_id", "ts", TARGET, *keep)
    segments = Segments.of(loads, ["device_id"], "ts", lookback=WARM_UP_ROWS)
    lookbacks = {"ts": 0, TARGET: WARM_UP_ROWS} | dict.fromkeys(keep, 0)
    series = (
        segments.with_lead_ins(loads)
        .repartition(*segments.parts)
        .groupBy(*segments.parts)
        .agg(
            sort_array(collect_list(struct(*lookbacks))).alias("_readings"),
            (greatest(count_if(OVERLAP), lit(WARM_UP_ROWS)) + 1)
            .cast("int")
            .alias("_first"),
            count("*").cast("int").alias("_last"),
        )
        .filter(col("_first") <= col("_last"))
    )

    def build_chunk(start: Column) -> Column:
        slices = {
            name: F.slice("_readings", start - n, CHUNK_ROWS + n)
            for name, n in lookbacks.items()
        }
        return struct(
            *(readings[name].alias(name) for name, readings in slices.items())
        )

    chunk_starts = sequence("_first", "_last", lit(CHUNK_ROWS))
    return series.select("device_id", inline(transform(chunk_starts, build_chunk)))


def features_from_chunks(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``pack_load_chunks`` output into ``training_features`` rows without a shuffle."""
    df = chunks.select("device_id", TARGET, *keep, posexplode("ts").alias("_at", "ts"))
    pos = col("_at")
    lag_cols = {
        f"_back_{k}": get(TARGET, pos + (WARM_UP_ROWS - k))
        for k in range(1, WARM_UP_ROWS + 1)
    }
    value_cols = {TARGET: get(TARGET, pos + WARM_UP_ROWS)} | {
        name: get(name, pos) for name in keep
    }
    features = build_load_features([col(name) for name in lag_cols])
    df = (
        df.withColumns(lag_cols | value_cols)
        .withColumns(features)
        .select("device_id", "ts", *value_cols, *features)
    )
    # A Python UDF filter must not be pushed down to where each row still holds its entire chunk.
    return drop_warm_up_rows(block_filter_pushdown(df, [*value_cols, *features]), keep)


def features_with_position(history: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Build feature rows with per-meter ``position`` and ``totals``, in a single shuffle."""
    loads = history.select("device_id", "ts", TARGET)
    segments = Segments.of(loads, ["device_id"], "ts", lookback=WARM_UP_ROWS)
    return with_row_number(
        drop_warm_up_rows(with_segmented_lag_features(loads, segments), keep=[SEGMENT]),
        segments,
        totals,
    )


def history_coverage(history: DataFrame) -> DataFrame:
    """Count each meter's warm-up and feature rows and flag if it has enough to forecast or train."""
    n = col("count")
    return (
        history.groupBy("device_id")
        .count()
        .select(
            "device_id",
            n.alias("n_readings"),
            least(n, lit(WARM_UP_ROWS)).alias("warm_up_rows"),
            greatest(n - WARM_UP_ROWS, lit(0)).alias("feature_rows"),
            (n >= WARM_UP_ROWS).alias("can_forecast"),
            (n >= WARM_UP_ROWS + 2).alias("can_train_alone"),
        )
    )


def recent_load(history: DataFrame) -> DataFrame:
    """Return each meter's latest ``ts`` and a ``recent`` array of its loads, newest first.

    ``recent`` holds the last ``WARM_UP_ROWS`` values, or all of them if the meter has fewer.
    """
    latest = last_rows_per_group(
        history.select("device_id", "ts", TARGET), ["device_id"], ["ts"], WARM_UP_ROWS
    )
    newest_first = sort_array(collect_list(struct("ts", TARGET)), asc=False)
    return latest.groupBy("device_id").agg(
        F.max("ts").alias("ts"), newest_first[TARGET].alias("recent")
    )


def has_full_history() -> Column:
    """Return whether a ``recent_load`` row has enough values to build features."""
    return size("recent") >= WARM_UP_ROWS


def next_step_features(
    recent_loads: DataFrame, seconds: int = SAMPLING_SECONDS
) -> DataFrame:
    """Advance ``recent_load`` rows by one interval and add the features for that timestamp."""
    past_loads = [col("recent")[k] for k in range(WARM_UP_ROWS)]
    return (
        recent_loads.filter(has_full_history())
        .withColumn("ts", steps_after("ts", 1, seconds))
        .withColumns(build_calendar_features("ts") | build_load_features(past_loads))
    )


def rolling_leakage(history: DataFrame, window: int = 3) -> DataFrame:
    """Compare the past-only rolling mean with a leaky one that includes the target row."""
    loads = history.select("device_id", "ts", TARGET)
    past_mean = col(f"rolling_mean_{window}")
    leakage = (col(TARGET) - col(f"lag_{window}")) / window
    lags = range(1, window + 1)
    leaky_mean = sum((col(f"lag_{k}") for k in lags[:-1]), col(TARGET)) / window
    output_cols = {"past_mean": past_mean, "leaky_mean": leaky_mean, "leak": leakage}
    lagged = with_lag_features(loads, lags, [window]).filter(isnotnull(f"lag_{window}"))
    return lagged.withColumns(output_cols).select(*loads.columns, *output_cols)
