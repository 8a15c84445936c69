"""Expected values for a standard household, and the deviation of actual readings from them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, dayofyear, hour, sin, when

from meterworks.domain import DEFAULT_BASE_LOAD_W
from meterworks.functions.clock import is_weekend
from meterworks.functions.numeric import clip, is_finite
from meterworks.plans.joins import lookup_join

# Load model: a weekend multiplier and an annual sinusoid that crosses its mean on day 60.
WEEKEND_FACTOR = 1.12
SEASONAL_SWING = 0.18
SEASON_START_DAY = 60

# Voltage model: drops by VOLTAGE_SAG per multiple of the base load, clipped to VOLTAGE_LIMITS.
NOMINAL_VOLTAGE = 230.0
VOLTAGE_SAG = 3.5
VOLTAGE_LIMITS = (200.0, 250.0)

# Power factor model: rises linearly from idle to full gain at FULL_RELATIVE_LOAD times base load.
IDLE_POWER_FACTOR = 0.80
POWER_FACTOR_GAIN = 0.14
FULL_RELATIVE_LOAD = 1.6


def _with_base_load(history: DataFrame, settings: DataFrame) -> DataFrame:
    valid = settings.filter(is_finite("base_load_w") & (col("base_load_w") > 0))
    joined = lookup_join(
        history, valid.select("device_id", "base_load_w"), "device_id", ["ts"]
    )
    return joined.fillna(DEFAULT_BASE_LOAD_W, "base_load_w")


def expected_load(
    history: DataFrame, settings: DataFrame, hour_factors: DataFrame
) -> DataFrame:
    """Compare each reading with the expected load for its meter, hour, weekday and season."""
    curve = hour_factors.filter(col("hour_of_day").between(0, 23)).select(
        "hour_of_day", "factor"
    )
    day_factor = when(is_weekend("ts"), WEEKEND_FACTOR).otherwise(1.0)
    season_factor = 1 + SEASONAL_SWING * sin(
        math.tau * (dayofyear("ts") - SEASON_START_DAY) / 365
    )
    expected = col("base_load_w") * col("factor") * day_factor * season_factor
    return (
        _with_base_load(history, settings)
        .join(broadcast(curve), hour("ts") == col("hour_of_day"), "left")
        .select("device_id", "ts", "active_power", expected.alias("expected_w"))
        .withColumn("deviation_w", col("active_power") - col("expected_w"))
    )


def load_deviation(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Compare each reading's voltage and power factor with the values expected at its load."""
    relative_load = col("active_power") / col("base_load_w")
    expected_voltage = clip(
        NOMINAL_VOLTAGE - VOLTAGE_SAG * (relative_load - 1), *VOLTAGE_LIMITS
    )
    gain = (
        POWER_FACTOR_GAIN
        * clip(relative_load, 0.0, FULL_RELATIVE_LOAD)
        / FULL_RELATIVE_LOAD
    )
    expected_power_factor = IDLE_POWER_FACTOR + gain
    return _with_base_load(history, settings).select(
        "device_id",
        "ts",
        relative_load.alias("relative_load"),
        expected_voltage.alias("expected_voltage"),
        expected_power_factor.alias("expected_power_factor"),
        (col("voltage") - expected_voltage).alias("voltage_deviation"),
        (col("power_factor") - expected_power_factor).alias("power_factor_deviation"),
    )
