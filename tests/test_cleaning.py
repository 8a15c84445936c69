import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from meterworks.domain import VALID_RANGES, SENSOR_MEASURES
from meterworks.errors import MissingColumnsError
from meterworks.operators import cleaning, validation
from meterworks.sources.tables import read_table
from tests.support import (
    EDGE_CASE_IDS,
    INF,
    NAN,
    assert_same_table,
    column,
    hour,
    collect_single_row,
    make_raw_readings,
    make_reading,
    records,
)


@pytest.fixture(scope="module")
def dirty(spark):
    """Return synthetic readings covering each type of data quality issue."""
    return make_raw_readings(
        spark,
        [
            make_reading("a", hour(50), voltage=300.0),
            make_reading("a", hour(1), voltage=210.0),
            make_reading("a", hour(2), voltage=NAN),
            make_reading("a", hour(2), voltage=222.0),
            make_reading("a", hour(3), voltage=None),
            make_reading("a", hour(0), voltage=None, frequency=47.0),
            make_reading("a", hour(51), voltage=None, energy=11.0),
            make_reading("a", None),
            make_reading("no frequency", hour(0), frequency=None),
            make_reading("no time", None),
            make_reading("no time", None),
        ],
    )


def test_interpolates_gaps_by_row_position_before_clipping(dirty):
    cleaned_rows = records(cleaning.clean(dirty), "ts")
    assert [row["row_id"] for row in cleaned_rows] == [6, 2, 3, 5, 1, 7]
    assert [row["voltage"] for row in cleaned_rows] == [210, 210, 240, 270, 270, 270]
    assert [row["active_power"] for row in cleaned_rows] == [
        420,
        420,
        480,
        540,
        540,
        540,
    ]


def test_cleaning_report_counts_all_rows_and_changes(dirty):
    report = {tuple(row.values()) for row in records(cleaning.cleaning_report(dirty))}
    assert report == {
        ("a", "rows_in", "all", 8),
        ("a", "dropped_bad_time", "all", 1),
        ("a", "dropped_duplicate", "all", 1),
        ("a", "filled", "voltage", 4),
        ("a", "clipped", "voltage", 2),
        ("a", "clipped", "energy", 1),
        ("a", "rows_out", "all", 6),
        ("no frequency", "rows_in", "all", 1),
        ("no frequency", "filled", "frequency", 1),
        ("no frequency", "dropped_incomplete", "all", 1),
        ("no frequency", "rows_out", "all", 0),
        ("no time", "rows_in", "all", 2),
        ("no time", "dropped_bad_time", "all", 2),
        ("no time", "rows_out", "all", 0),
    }


def test_validation_report_counts_each_issue_type(dirty):
    report = [
        tuple(r.values())
        for r in records(validation.validation_report(dirty), "device_id")
    ]
    assert report == [
        ("a", 8, 1, 1, 4, 2, 3),
        ("no frequency", 1, 0, 0, 1, 0, 0),
        ("no time", 2, 2, 0, 0, 0, 0),
    ]


def test_casts_string_columns_and_treats_unparseable_values_as_null(dirty):
    string_cols = {name: col(name).cast("string") for name in ("ts", "voltage")}
    string_df = dirty.withColumns(string_cols).fillna("unknown", list(string_cols))
    assert_same_table(cleaning.clean(string_df), cleaning.clean(dirty))
    assert_same_table(
        validation.validation_report(string_df), validation.validation_report(dirty)
    )


def test_recomputed_power_may_exceed_valid_range(spark):
    raw_df = make_raw_readings(
        spark, [make_reading("a", hour(0), voltage=999.0, current_a=99.0)]
    )
    row = collect_single_row(cleaning.clean(raw_df))
    assert (row["active_power"], row["energy"]) == (10_800, 10.8)


def test_gaps_next_to_infinite_values_are_filled_with_range_bounds(spark):
    voltages = [INF, None, 230.0, None, -INF]
    raw_df = make_raw_readings(
        spark, (make_reading("a", hour(i), voltage=v) for i, v in enumerate(voltages))
    )
    assert column(cleaning.clean(raw_df), "voltage", "ts") == [270, 270, 230, 180, 180]


def test_cleaning_matches_pandas_on_randomly_corrupted_data(spark, any_size):
    rng = np.random.default_rng(1)

    def make_corrupted_reading(device_id):
        values = {
            m: rng.uniform(VALID_RANGES[m][0] - 1, VALID_RANGES[m][1] + 1)
            for m in SENSOR_MEASURES
        }
        values |= {
            m: rng.choice([None, NAN]) for m in SENSOR_MEASURES if rng.random() < 0.8
        }
        return make_reading(device_id, hour(int(rng.integers(90))), **values)

    raw_df = make_raw_readings(
        spark, (make_corrupted_reading(device_id) for device_id in EDGE_CASE_IDS * 100)
    )
    sorted_pdf = raw_df.toArrow().to_pandas().sort_values(["device_id", "ts", "row_id"])
    expected_pdf = sorted_pdf.drop_duplicates(["device_id", "ts"]).set_index("row_id")
    for m in SENSOR_MEASURES:
        by_meter = expected_pdf.groupby("device_id")[m]
        interpolated = by_meter.transform(pd.Series.interpolate, limit_direction="both")
        expected_pdf[m] = interpolated.clip(*VALID_RANGES[m])
    expected_pdf["active_power"] = expected_pdf.eval(
        "voltage * current_a * power_factor"
    ).round(2)
    expected_pdf["energy"] = (expected_pdf.active_power / 1000).round(5)
    result_pdf = cleaning.clean(raw_df).toArrow().to_pandas().set_index("row_id")
    pd.testing.assert_frame_equal(
        result_pdf.sort_index(), expected_pdf.sort_index(), rtol=1e-12
    )


def test_cleaning_is_idempotent(spark, data_dir):
    cleaned_df = cleaning.clean(read_table(spark, data_dir, "raw_readings"))
    assert_same_table(cleaning.clean(cleaned_df), cleaned_df, absolute=0)


def test_derives_current_only_when_missing_and_computable(spark):
    raw_df = make_raw_readings(
        spark,
        [
            make_reading("a", None, 1000.0, current_a=NAN),
            make_reading("a", None, current_a=-5.0),
            make_reading("a", None, current_a=None, voltage=0.0),
            make_reading("a", None, current_a=None, active_power=NAN),
        ],
    )
    rows = records(cleaning.derive_missing_current(raw_df), "row_id")
    expected = [(4.348, True), (-5.0, False), (None, False), (None, False)]
    assert [(row["current_a"], row["is_derived"]) for row in rows] == expected


def test_max_residual_ties_resolve_to_first_row(spark):
    powers = [460.0, 450.0, 470.0, INF]
    raw_df = make_raw_readings(
        spark, (make_reading("a", None, active_power=p) for p in powers)
    )
    assert tuple(collect_single_row(validation.power_residuals(raw_df)).values()) == (
        "a",
        3,
        0.0,
        10.0,
        2,
    )


@pytest.mark.parametrize("operator", [cleaning.clean, validation.validation_report])
def test_missing_column_error_includes_column_name(dirty, operator):
    with pytest.raises(MissingColumnsError, match="frequency"):
        operator(dirty.drop("frequency"))


@pytest.mark.parametrize(
    "operator", [cleaning.clean, cleaning.cleaning_report, cleaning.gap_replacements]
)
def test_empty_input_returns_no_rows(dirty, operator):
    assert operator(dirty.limit(0)).isEmpty()
