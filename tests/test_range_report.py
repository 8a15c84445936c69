from meterworks.jobs.reports import range_report
from meterworks.operators import consumption, peaks
from meterworks.operators.selection import filter_date_range
from tests.support import assert_same_table

DATE_RANGE = ("2025-06-04", "2025-09-16")


def test_daily_rollup_tables_match_direct_aggregation_of_readings(history):
    report = range_report(history, *DATE_RANGE)
    readings_df = filter_date_range(history, *DATE_RANGE)
    expected_tables = {
        "summary": consumption.load_summary(readings_df),
        "daily": consumption.resample(readings_df, "day"),
        "weekly": consumption.resample(readings_df, "week"),
        "monthly": consumption.resample(readings_df, "month"),
        "weekday_profile": consumption.weekday_profile(readings_df),
        "top_periods": peaks.period_peaks(readings_df),
    }
    for name, expected in expected_tables.items():
        assert set(report[name].inputFiles()).isdisjoint(history.inputFiles())
        assert_same_table(report[name], expected)


def test_range_without_readings_returns_empty_tables(history):
    assert all(
        table.isEmpty()
        for table in range_report(history, *reversed(DATE_RANGE)).values()
    )
