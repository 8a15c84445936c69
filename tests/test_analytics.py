from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from meterworks.domain import MEASURES
from meterworks.operators import (
    consumption,
    cost,
    expectation,
    overview,
    peaks,
    profiling,
    selection,
)
from meterworks.queries import exploration, usage
from meterworks.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_same_table,
    column,
    make_df,
    make_history,
    hour,
    collect_single_row,
    make_raw_readings,
    make_reading,
    records,
)

SETTINGS_SCHEMA = "device_id string, tariff_per_kwh double, base_load_w double"


@pytest.mark.parametrize("period", consumption.PERIODS)
def test_resample_preserves_total_energy_and_reading_count(history, period):
    totals_df = consumption.resample(history, period).agg(
        F.sum("energy_kwh"), F.sum("samples")
    )
    assert totals_df.first() == pytest.approx(
        history.agg(F.sum("energy"), count("*")).first()
    )


def test_hourly_resample_requires_power_but_not_energy(spark):
    raw_df = make_raw_readings(
        spark,
        [
            make_reading("a", hour(0), active_power=NAN),
            make_reading("a", hour(1), energy=None),
            make_reading("a", hour(2), 1000.0),
            make_reading("a", hour(2.5), 500.0, active_power=None),
        ],
    )
    rows = [
        tuple(r.values())[1:]
        for r in records(consumption.resample(raw_df, "hour"), "hour_start")
    ]
    assert rows == [(hour(1), 0.0, 460.0, 460.0, 1), (hour(2), 1.5, 1000.0, 1000.0, 1)]


def test_trend_skips_empty_days_and_requires_three_days(spark):
    daily_loads = {"rising": {0: 1000, 1: 2000, 40: 3000}, "short": {0: 1000, 1: 5000}}
    rows = (
        make_reading(d, hour(24 * k), p)
        for d, loads in daily_loads.items()
        for k, p in loads.items()
    )
    summary_df = consumption.consumption_summary(make_raw_readings(spark, rows))
    assert column(summary_df, "trend_kwh_per_day", "device_id") == pytest.approx(
        [1.0, 0.0]
    )


def test_peak_ties_resolve_to_earliest(spark):
    history_df = make_history(
        spark, {"off": [0.0] * 30, "stuck": [0.1] * 24 * 21 + [0.1] * 5}
    )
    off, stuck = records(
        peaks.peak_analysis(history_df.orderBy(desc("ts"))), "device_id"
    )
    assert (off["load_factor"], off["peak_hour"], off["peak_ts"]) == (0.0, 0, hour(0))
    assert (stuck["peak_hour"], stuck["peak_ts"]) == (0, hour(0))
    peaks_df = peaks.period_peaks(history_df).where("device_id = 'stuck'")
    day = date(2025, 8, 25)
    month = date(2025, 9, 1)
    week = date(2025, 8, 31)
    assert column(peaks_df, "period_label", "period") == [day, month, week]


def test_peak_threshold_is_inclusive(spark, any_size):
    history_df = make_history(
        spark, {"one": [5.0], "stuck": [0.1] * 40, "ramp": range(11)}
    )
    peak_counts_df = (
        peaks.peak_readings(history_df).groupBy("device_id", "threshold_w").count()
    )
    assert set(peak_counts_df.collect()) == {
        ("one", 5, 1),
        ("stuck", 0.1, 40),
        ("ramp", 9, 2),
    }


def _within_rank_error(values, estimate, q):
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below <= (q + 0.001) * len(values) + 1
        and n_at_or_below >= (q - 0.001) * len(values) - 1
    )


def test_monthly_thresholds_are_within_rank_error_and_totals_are_exact(
    spark, larger_data_dir
):
    readings_pdf = (
        read_table(spark, larger_data_dir, "meter_history").toArrow().to_pandas()
    )
    monthly_rows = records(usage.peak_threshold_approx(spark, larger_data_dir))
    assert sum(row["n"] for row in monthly_rows) == len(readings_pdf)
    for row in monthly_rows:
        month_pdf = readings_pdf[readings_pdf.ts.dt.month == row["month_start"].month]
        peaks_pdf = month_pdf[month_pdf.active_power >= row["threshold_w"]]
        assert _within_rank_error(month_pdf.active_power, row["threshold_w"], 0.9)
        assert row["n_peak"] == len(peaks_pdf)
        assert row["peak_energy_kwh"] == pytest.approx(peaks_pdf.energy.sum())


def test_approximate_quartiles_are_within_rank_error(spark, larger_data_dir, any_size):
    raw_pdf = read_table(spark, larger_data_dir, "raw_readings").toArrow().to_pandas()
    groups = (
        raw_pdf.melt("device_id", list(MEASURES))
        .dropna()
        .groupby(["device_id", "variable"])
        .value
    )
    rows = records(exploration.describe_quartiles_approx(spark, larger_data_dir))
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row["device_id"], row["measure"]))
        assert row["n"] == len(values)
        assert (row["min_value"], row["max_value"]) == (min(values), max(values))
        assert all(
            _within_rank_error(values, row[n], q)
            for n, q in profiling.QUARTILES.items()
        )


def test_statistics_handle_constant_null_and_infinite_measures(spark):
    raw_df = make_raw_readings(
        spark, (make_reading("a", None, p, energy=None) for p in (100.0, 300.0, INF))
    )
    stats = {row["measure"]: row for row in records(profiling.describe(raw_df))}
    assert (stats["active_power"]["n"], stats["active_power"]["p25"]) == (2, 150.0)
    assert set(stats["energy"].values()) == {"energy", 0, None}
    matrix = {
        row[:2]: row[2:] for row in profiling.correlation_matrix(raw_df).collect()
    }
    assert matrix["current_a", "active_power"] == pytest.approx((2, 1.0))
    assert matrix["voltage", "active_power"] == (2, None)
    assert matrix["energy", "energy"] == (0, None)


def test_statistics_preserve_output_shape_on_empty_input(spark):
    empty_df = make_raw_readings(spark, [])
    assert column(profiling.describe(empty_df), "n") == [0] * 6
    assert column(profiling.correlation_matrix(empty_df), "n_pairs") == [0] * 36
    assert profiling.histogram(empty_df, "device_id", "voltage", 5).isEmpty()
    summary = collect_single_row(
        overview.store_summary(empty_df.withColumn("anomaly_status", lit("NORMAL")))
    )
    assert (summary["n_readings"], summary["total_energy_kwh"], summary["last_ts"]) == (
        0,
        0,
        None,
    )


def test_histogram_includes_empty_bins_and_upper_bound(spark):
    values_df = make_df(
        spark, "key string, x double", [("a", 0.0), ("a", 4.0), ("constant", 7.0)]
    )
    bins = records(profiling.histogram(values_df, "key", "x", 4), "key", "bin")
    assert [row["n"] for row in bins] == [1, 0, 0, 1, 0, 0, 1, 0]
    assert (bins[4]["bin_start"], bins[7]["bin_end"]) == (6.5, 7.5)


def test_constant_column_standardises_to_zero(spark):
    history_df = make_history(spark, {"a": [100.0, 300.0] * 7}).withColumn(
        "voltage", lit(230.1)
    )
    scaled_df = profiling.standardise(history_df, ["active_power", "voltage"])
    assert column(scaled_df, "z_active_power") == pytest.approx([-1] * 7 + [1] * 7)
    assert set(column(scaled_df, "z_voltage")) == {0.0}


def test_missing_tariffs_use_default_and_negative_values_are_rejected(spark):
    tariffs = {
        "free": 0.0,
        "nan": NAN,
        "null": None,
        "paid": -1.0,
        "exports": 2.0,
        "unused": 3.0,
    }
    settings_df = make_df(
        spark, SETTINGS_SCHEMA, ((d, t, None) for d, t in tariffs.items())
    )
    loads = dict.fromkeys(["free", "nan", "null", "paid", "unset"], [1000.0] * 2)
    meters_df = cost.energy_totals_with_tariff(
        make_history(spark, loads | {"exports": [-500.0]}), settings_df
    )
    yearly_costs = {
        row["device_id"]: row["yearly_cost"]
        for row in records(cost.cost_report(meters_df))
    }
    assert yearly_costs == {"free": 0, "nan": 5840, "null": 5840, "unset": 5840}
    rejection_reasons = column(cost.refused_meters(meters_df), "refusal", "device_id")
    assert rejection_reasons == ["negative_energy", "negative_tariff"]
    rates_df = cost.tariff_sensitivity(meters_df).where(
        "device_id IN ('free', 'unset')"
    )
    assert column(rates_df, "rate", "device_id", "position") == [0, 4, 6, 8, 10, 12]


def test_expected_load_defaults_invalid_base_loads_and_is_null_for_unmatched_hours(
    spark,
):
    base_loads = {"inf": INF, "nan": NAN, "own": 1800.0, "zero": 0.0}
    settings_df = make_df(
        spark, SETTINGS_SCHEMA, ((d, None, base) for d, base in base_loads.items())
    )
    history_df = make_history(spark, dict.fromkeys(base_loads, [1.0, 1.0]))
    factors_df = make_df(spark, "hour_of_day int, factor double", [(0, 0.5)])
    result_df = expectation.expected_load(history_df, settings_df, factors_df)
    default_load = 900 * 0.5 * (1 + 0.18 * np.sin(2 * np.pi * (237 - 60) / 365))
    expected = [
        default_load,
        default_load,
        2 * default_load,
        default_load,
        None,
        None,
        None,
        None,
    ]
    assert column(result_df, "expected_w", "ts", "device_id") == pytest.approx(expected)


def test_range_filters_differ_in_end_bound_handling(spark):
    readings_df = make_history(spark, {"a": [1.0] * 72}).withColumn(
        "reading_id", lit(1)
    )
    bounds = ("2025-08-25", date(2025, 8, 26))
    assert selection.filter_time_range(readings_df, *bounds).count() == 24
    assert selection.filter_date_range(readings_df, *bounds).count() == 48
    rows_in_range = records(
        selection.readings_between(readings_df.orderBy(desc("ts")), *bounds)
    )
    assert [row["ts"] for row in rows_in_range] == [hour(i) for i in range(25)]
    assert consumption.load_summary(
        selection.filter_date_range(readings_df, *reversed(bounds))
    ).isEmpty()


def test_recent_readings_treats_null_timestamp_as_oldest(spark):
    rows = [(1, hour(1)), (2, None), (3, hour(1))]
    readings_df = make_df(spark, "reading_id long, ts timestamp_ntz", rows)
    assert column(
        selection.recent_readings(readings_df, 2), "reading_id", "position"
    ) == [1, 3]
    assert column(
        selection.recent_readings(readings_df, 9), "reading_id", "position"
    ) == [2, 1, 3]


def test_random_sample_is_unbiased_and_independent_of_partitioning(
    spark, larger_data_dir
):
    history_df = read_table(spark, larger_data_dir, "meter_history")
    sample_df = selection.random_sample(history_df, 2000)
    assert_same_table(
        sample_df, selection.random_sample(history_df.repartition(7), 2000)
    )
    assert sample_df.intersect(history_df).count() == 2000
    assert (
        sample_df.intersect(selection.random_sample(history_df, 2000, seed=1)).count()
        < 400
    )
    assert selection.random_sample(history_df, 10**6).count() == history_df.count()
    sample_pdf = sample_df.toArrow().to_pandas()
    history_pdf = history_df.toArrow().to_pandas()
    for key_fn in (lambda pdf: pdf.device_id, lambda pdf: pdf.ts.dt.month):
        proportions = [
            key_fn(pdf).value_counts(normalize=True)
            for pdf in (sample_pdf, history_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.03


def test_round_numeric_preserves_integer_and_string_columns(spark):
    df = make_df(
        spark, "id long, name string, x double", [(2**62 + 1, "0.12345", 0.12345)]
    )
    assert tuple(collect_single_row(selection.round_numeric(df)).values()) == (
        2**62 + 1,
        "0.12345",
        0.123,
    )
