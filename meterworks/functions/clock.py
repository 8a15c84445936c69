"""Date and time functions for timezone-naive meter timestamps.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    trunc,
    weekday,
)

from meterworks.domain import SAMPLING_SECONDS
from meterworks.functions.numeric import as_column

TimestampLike = str | date | datetime

DAY_SECONDS = 86_400
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates map to midnight; invalid input raises eagerly."""
    return lit(datetime.fromisoformat(str(value)).isoformat()).cast("timestamp_ntz")


def _same_day_at(ts: Column | str, *time_parts: Column) -> Column:
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), *time_parts)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return _same_day_at(ts, hour(ts))


def whole_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to the second."""
    return _same_day_at(ts, hour(ts), minute(ts), second(ts))


def calendar_day(ts: Column | str) -> Column:
    """Cast a timestamp to a date. Midnight counts as the start of the day."""
    return as_column(ts).cast("date")


def week_end(ts: Column | str) -> Column:
    """Return the last day of the timestamp's Monday-to-Sunday week."""
    return date_add(calendar_day(ts), 6 - weekday(ts))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(calendar_day(ts), "month")


def is_weekend(ts: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def day_name(day_of_week: Column | str) -> Column:
    """Return the abbreviated English weekday name (Monday is 0), regardless of locale."""
    return get(lit(list(DAY_NAMES)), as_column(day_of_week))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def steps_after(
    ts: Column | str, steps: Column | int, seconds: int = SAMPLING_SECONDS
) -> Column:
    """Add ``steps`` sampling intervals of length ``seconds`` to a timestamp."""
    return as_column(ts) + expr(f"INTERVAL {seconds} SECONDS") * steps


def steps_per_day(seconds: int = SAMPLING_SECONDS) -> int:
    """Return the number of sampling intervals in 24 hours."""
    if seconds < 1 or DAY_SECONDS % seconds:
        raise ValueError(
            f"The sampling interval must divide a day, unlike {seconds} seconds."
        )
    return DAY_SECONDS // seconds
