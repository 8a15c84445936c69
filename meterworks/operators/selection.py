"""Select readings by time range, rank or random sampling, and round them for display."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, row_number

from meterworks.domain import MEASURES, SEED
from meterworks.functions.clock import TimestampLike, timestamp_literal
from meterworks.functions.electrical import at_sensor_precision
from meterworks.functions.numeric import lot, round_half_even
from meterworks.plans.series import last_rows_per_group, first_rows_per_group


def filter_time_range(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Filter readings to the half-open range ``[start, end)``, so adjacent ranges never overlap."""
    return readings.filter(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )


def filter_date_range(
    readings: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Filter readings to the full calendar days from ``first_day`` to ``last_day``, inclusive."""
    start_date, end_date = (
        date.fromisoformat(str(day)) for day in (first_day, last_day)
    )
    return filter_time_range(readings, start_date, end_date + timedelta(days=1))


def readings_between(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return stored readings from ``start`` to ``end``, inclusive, ordered by timestamp."""
    return readings.filter(
        col("ts").between(timestamp_literal(start), timestamp_literal(end))
    ).orderBy("ts", "reading_id")


def _with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a per-group row number as ``position``. Intended only for small, report-sized groups."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.select(row_number().over(window).alias("position"), "*")


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows of the whole table, with row numbers. Nulls sort last."""
    ascending = [asc_nulls_last(name) for name in order]
    return _with_position(first_rows_per_group(df, [], ascending, n), [], ascending)


def earliest_readings(readings: DataFrame, n: int = 500) -> DataFrame:
    """Return the ``n`` earliest raw readings across the fleet."""
    return first_rows(readings.filter(isnotnull("ts")), ["ts", "row_id"], n)


def recent_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` latest stored readings, oldest first. Null timestamps sort as oldest."""
    latest_df = last_rows_per_group(readings, [], ["ts", "reading_id"], n)
    return _with_position(latest_df, [], ["ts", "reading_id"])


def latest_per_meter(
    readings: DataFrame, n: int, order: Sequence[str] = ("ts",)
) -> DataFrame:
    """Return each meter's last ``n`` readings, numbered from the oldest."""
    return _with_position(
        last_rows_per_group(readings, ["device_id"], order, n), ["device_id"], order
    )


def random_sample(history: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` readings uniformly without replacement.

    The result is independent of row order and partitioning.
    """
    random_key = lot("device_id", "ts", seed=seed)
    candidates_df = history.filter(random_key < sampling_threshold(n, history.count()))
    return candidates_df.orderBy(random_key, "device_id", "ts").limit(n)


def sampling_threshold(sample_size: int, n_rows: int) -> float:
    """Return an upper bound on the ``sample_size`` lowest random keys among ``n_rows`` rows.

    Pre-filtering on it stops every partition from sending ``sample_size`` rows to the final sort.
    The margin exceeds ten standard deviations, so the probability of too few rows is below 1e-20.
    """
    return (sample_size + 12 * sample_size**0.5 + 100) / max(n_rows, 1)


def round_numeric(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Round every floating-point column, leaving other columns unchanged."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in float_columns}
    )


def round_to_sensor_precision(readings: DataFrame) -> DataFrame:
    """Round each measure to its sensor's decimal precision."""
    return readings.withColumns({m: at_sensor_precision(m) for m in MEASURES})
