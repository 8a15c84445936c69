import csv
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from meterworks.functions import clock, numeric, text
from tests.support import INF, NAN, column, make_df


@pytest.fixture
def evaluate(spark):
    def apply(function, data_type, values):
        df = make_df(spark, f"i int, x {data_type}", enumerate(values))
        return column(df.withColumn("y", function(col("x"))), "y", "i")

    return apply


def test_known_nulls_nan_and_finite_also_nulls_infinity(evaluate):
    values = [1.5, NAN, None, INF, -INF]
    assert evaluate(numeric.known, "double", values) == [1.5, None, None, INF, -INF]
    assert evaluate(numeric.finite, "double", values) == [1.5, None, None, None, None]


def test_rounds_half_to_even_after_scaling(evaluate):
    rounded = evaluate(
        lambda x: numeric.round_half_even(x, 2), "double", [0.125, 0.375, 1.005]
    )
    assert rounded == [0.12, 0.38, 1.0]


def test_clip_preserves_null(evaluate):
    clipped = evaluate(
        lambda x: numeric.clip(x, 0.0, 1.0), "double", [-1.0, 0.5, INF, None]
    )
    assert clipped == [0.0, 0.5, 1.0, None]


def test_parse_decimal_accepts_only_decimal_literals(evaluate):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "1f",
        "1d",
        "0x10",
        "1,5",
        "1 2",
        "1\n",
        "٣",
        None,
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(text.parse_decimal, "string", [*valid, *invalid]) == expected


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    valid = ["2025-03-09 02:30:00", "2024-02-29T23:59:59", "0001-01-01 00:00:00"]
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2025-1-1 00:00:00",
        "2025-01-01",
        "2025-01-01 00:00:00Z",
        "2025-01-01 00:00:00.5",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(text.parse_time, "string", valid + invalid) == expected


def test_csv_cells_matches_csv_module(evaluate):
    lines = [
        "a,b",
        ",",
        'a,"b,c",',
        '"say ""hi""",""',
        'a"b,c"d',
        '"a"b,c',
        'a,"cut, off',
        '""""',
    ]
    lines.append('"' + "long, " * 20_000 + '",end')
    assert evaluate(text.csv_cells, "string", lines) == [
        next(csv.reader([x])) for x in lines
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    dst_gap = [datetime(2025, 3, 9, 2, 30, 15, 250_000)]
    assert evaluate(clock.hour_start, "timestamp_ntz", dst_gap) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(clock.whole_seconds, "timestamp_ntz", dst_gap) == [
        dst_gap[0].replace(microsecond=0)
    ]
    next_step = evaluate(lambda ts: clock.steps_after(ts, 1), "timestamp_ntz", dst_gap)
    assert next_step == [dst_gap[0].replace(hour=3)]
    elapsed_seconds = evaluate(
        lambda ts: clock.seconds_between(clock.timestamp_literal("2025-03-09"), ts),
        "timestamp_ntz",
        next_step,
    )
    assert elapsed_seconds == [3 * 3600 + 30 * 60 + 15]


def test_week_ends_on_sunday_across_year_boundary(evaluate):
    timestamps = [
        datetime(2024, 12, 30),
        datetime(2025, 1, 5, 23, 59),
        datetime(2025, 1, 6),
    ]
    sundays = [date(2025, 1, 5), date(2025, 1, 5), date(2025, 1, 12)]
    assert evaluate(clock.week_end, "timestamp_ntz", timestamps) == sundays


def test_sampling_interval_must_divide_day_evenly():
    assert (clock.steps_per_day(), clock.steps_per_day(900)) == (24, 96)
    with pytest.raises(ValueError, match="divide a day"):
        clock.steps_per_day(7 * 60)


def test_invalid_timestamp_literal_fails_fast(spark):
    with pytest.raises(ValueError):
        clock.timestamp_literal("next week")
