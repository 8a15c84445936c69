import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from meterworks.domain import MEASURES
from meterworks.operators import features, splits
from meterworks.operators.features import FEATURE_COLUMNS, LOAD_FEATURES
from tests.support import (
    assert_same_table,
    column,
    generate_hourly_loads,
    make_history,
    hour,
    collect_single_row,
    records,
)


def test_features_exclude_measures_taken_at_target_time():
    assert len(FEATURE_COLUMNS) == 17
    assert not set(FEATURE_COLUMNS) & set(MEASURES)


def test_load_change_affects_only_later_rows_of_same_meter(spark, any_size):
    loads = {"a": generate_hourly_loads(80, 1), "b": generate_hourly_loads(80, 2)}
    before_df = features.training_features(make_history(spark, loads)).drop(
        "active_power"
    )
    loads["a"][40] += 999
    after_df = features.training_features(make_history(spark, loads)).drop(
        "active_power"
    )
    changed = [
        (row["device_id"], row["ts"])
        for row in records(after_df.subtract(before_df), "ts")
    ]
    assert changed == [("a", hour(i)) for i in range(41, 65)]


def test_rolling_statistics_are_null_until_window_is_full(spark):
    lagged_df = features.with_lag_features(
        make_history(spark, {"a": [1, 2, 6, 9]}), [1], [3]
    )
    assert column(lagged_df, "lag_1", "ts") == [None, 1, 2, 6]
    assert column(lagged_df, "rolling_mean_3", "ts") == [None, None, None, 3]
    assert column(lagged_df, "rolling_std_3", "ts") == pytest.approx(
        [None, None, None, 7**0.5]
    )


def test_training_and_forecast_features_match(spark):
    loads = generate_hourly_loads(41, 3)
    train_df = features.training_features(make_history(spark, {"a": loads}))
    expected = train_df.orderBy(desc("ts")).limit(1).drop("active_power")
    recent_df = features.recent_load(
        make_history(spark, {"a": loads[:-1], "short": loads[:23]})
    )
    assert_same_table(features.next_step_features(recent_df).drop("recent"), expected)
    numpy_features = features.build_load_features(np.array([loads[-2::-1]]).T)
    row = collect_single_row(expected)
    assert [numpy_features[n][0] for n in LOAD_FEATURES] == pytest.approx(
        [row[n] for n in LOAD_FEATURES]
    )


@pytest.fixture(scope="module")
def readings(spark):
    return make_history(spark, dict.fromkeys(["b", "a", "B"], [1.0] * 33))


@pytest.fixture(scope="module")
def rows(readings):
    return features.training_features(readings)


def test_split_timestamp_belongs_to_test_set(rows, readings):
    split = splits.split_chronologically(rows, readings, hour(25))
    assert not split.used_fallback
    assert (max(column(split.train, "ts")), min(column(split.test, "ts"))) == (
        hour(24),
        hour(25),
    )


@pytest.mark.parametrize("split_date", [hour(24), "2099-01-01"])
def test_out_of_range_date_falls_back_to_positional_split(
    rows, readings, any_size, caplog, split_date
):
    split = splits.split_chronologically(rows, readings, split_date)
    assert split.used_fallback and "Splitting by position" in caplog.text
    last_train_rows = records(split.train, "ts", "device_id")[20:]
    assert [(row["ts"], row["device_id"]) for row in last_train_rows] == [
        (hour(30), "b")
    ]
    assert split.test.count() == 6


def test_single_row_is_assigned_to_test_set(spark):
    history = make_history(spark, {"a": [1.0] * 25})
    summary = collect_single_row(
        splits.split_chronologically(
            features.training_features(history), history
        ).describe()
    )
    assert (summary["side"], summary["used_fallback"]) == ("test", True)


def test_random_split_holds_out_20_percent_rounded_up_for_any_partitioning(
    rows, any_size
):
    test_df = splits.split_randomly(rows).test
    assert test_df.count() == 6
    assert min(column(test_df, "ts")) < hour(31)
    assert_same_table(test_df, splits.split_randomly(rows.repartition(5)).test)


def test_split_fallback_is_applied_per_meter(spark, any_size):
    lengths = {"both": 100, "early": 35, "least": 26, "short": 25}
    history = make_history(
        spark, {name: generate_hourly_loads(n, n) for name, n in lengths.items()}
    )
    split_df = splits.features_split_per_meter(history, hour(50))
    summary_df = split_df.groupBy("device_id", "side", "used_fallback").agg(
        count("*"), F.min("ts")
    )
    assert {tuple(row) for row in summary_df.collect()} == {
        ("both", "train", False, 26, hour(24)),
        ("both", "test", False, 50, hour(50)),
        ("early", "train", True, 8, hour(24)),
        ("early", "test", True, 3, hour(32)),
        ("least", "train", True, 1, hour(24)),
        ("least", "test", True, 1, hour(25)),
    }
