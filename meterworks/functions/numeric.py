"""Numeric column functions that treat NaN as a missing value and propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from meterworks.domain import SEED

# Relative tolerance for comparing aggregates, since floating-point sums are order-dependent.
TIE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def known(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even at ``decimals`` decimal places, scaling in double precision."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def is_close(value: Column | str, reference: Column) -> Column:
    """Return whether two aggregates are equal within floating-point tolerance."""
    value = as_column(value)
    return (value == reference) | (
        F.abs(value - reference) <= TIE_TOLERANCE * F.abs(reference)
    )


def lot(*key_columns: Column | str, seed: int = SEED) -> Column:
    """Hash the key columns and seed to a uniform value in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)
