"""Electrical formulas for a single-phase supply: P = V * I * PF and E = P * t."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from meterworks.domain import VALID_RANGES, DECIMALS, SAMPLING_SECONDS
from meterworks.functions.numeric import as_column, known, round_half_even


def implied_power() -> Column:
    """Compute active power (W) from voltage, current and power factor."""
    return col("voltage") * col("current_a") * col("power_factor")


def implied_current() -> Column:
    """Compute current (A) from active power, voltage and power factor; null on division by zero."""
    return known(try_divide("active_power", col("voltage") * col("power_factor")))


def interval_energy(power: Column | str, seconds: int = SAMPLING_SECONDS) -> Column:
    """Convert power (W) to energy (kWh) over one sampling interval of length ``seconds``."""
    return as_column(power) * (seconds / 3600) / 1000.0


def is_out_of_range(measure: str) -> Column:
    """Return whether a measure is strictly outside its valid range, or null if it is missing."""
    return ~known(measure).between(*VALID_RANGES[measure])


def at_sensor_precision(measure: str, value: Column | None = None) -> Column:
    """Round the ``measure`` column, or ``value`` if given, to that measure's sensor precision."""
    return round_half_even(measure if value is None else value, DECIMALS[measure])
