"""Tests for summary statistics on small inputs, with manually calculated expected values."""

import pytest
from pyspark.sql.functions import col, when

from meterworks.operators.evaluation import baseline_errors
from meterworks.operators.overview import meter_overview, store_summary
from meterworks.operators.profiling import dataset_summary
from tests.support import (
    NAN,
    make_df,
    make_history,
    hour,
    collect_single_row,
    make_raw_readings,
    make_reading,
)


def test_meter_overview_reports_usage_and_cost(spark):
    loads_by_hour = {0: 1000, 1: 4000, 24: 1000, 25: 2000}
    history_df = make_raw_readings(
        spark,
        (
            make_reading("a", hour(offset), load)
            for offset, load in loads_by_hour.items()
        ),
    )
    tariffs_df = make_df(spark, "device_id string, tariff_per_kwh double", [("a", 0.5)])
    actual = collect_single_row(meter_overview(history_df, tariffs_df))
    expected = {
        "latest_ts": hour(25),
        "active_power": 2000,
        "total_energy_kwh": 8,
        "n_days": 2,
        "avg_daily_kwh": 4,
        "max_load_w": 4000,
        "peak_ts": hour(1),
        "peak_hour": 1,
        "load_factor": 0.5,
        "monthly_cost": 4 * 30 * 0.5,
    }
    assert {name: actual[name] for name in expected} == expected


def test_dataset_summary_profiles_raw_readings(spark):
    rows = [
        make_reading("a", hour(0), 1000),
        make_reading("a", hour(0), 3000, voltage=NAN),
        make_reading("a", hour(71), 2000),
        make_reading("a", None, active_power=None, energy=None),
    ]
    assert dataset_summary(make_raw_readings(spark, rows)).collect() == [
        ("a", 4, hour(0), hour(71), 4, 1, 1000, 2000, 3000, 6, 2, 3)
    ]


def test_store_summary_aggregates_across_meters(spark):
    rows = [
        make_reading("a", hour(2), 500, voltage=220.0),
        make_reading("b", None, 1500, power_factor=0.5),
    ]
    status = when(col("row_id") == 1, "ANOMALY").otherwise("anomaly")
    assert store_summary(
        make_raw_readings(spark, rows).withColumn("anomaly_status", status)
    ).collect() == [(2, hour(2), hour(2), 2, 1000, 1500, 500, 225, 0.75, 1)]


def test_baseline_errors_reports_mae_and_rmse(spark):
    history_df = make_history(spark, {"a": [10.0] * 24 + [20.0, 40.0, 33.0, 37.0]})
    assert sorted(baseline_errors(history_df, hour(26)).collect()) == [
        ("a", "persistence", 2, 5.5, pytest.approx(((7**2 + 4**2) / 2) ** 0.5)),
        ("a", "seasonal_naive", 2, 25, pytest.approx(((23**2 + 27**2) / 2) ** 0.5)),
        ("a", "train_mean", 2, 5, pytest.approx(((3**2 + 7**2) / 2) ** 0.5)),
    ]
