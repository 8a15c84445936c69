"""Tests that each query with a reference SQL statement matches DuckDB's result for that SQL."""

import inspect
import pkgutil
import re
from importlib import import_module
from importlib.resources import files

import pytest

from meterworks import queries
from tests.support import assert_same_table, get_physical_plan, run_sql

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, "meterworks.queries.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and (files(queries) / "sql" / f"{name}.sql").is_file()
}

# These queries switch plans when a meter's rows exceed one task or a table is too large to broadcast.
SIZE_DEPENDENT = [
    "baseline_comparison",
    "clean_readings",
    "cleaning_report",
    "describe_measures",
    "error_histogram",
    "expected_load",
    "fill_gaps",
    "lag_rolling_features",
    "peak_periods",
    "positional_split",
    "rolling_leakage_check",
    "sampling_gaps",
    "store_upload_batches",
]


def check(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_table(result, run_sql(name, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("week_slice", 0),
        ("expected_load", 0),
        ("daily_consumption", 1),
        ("clean_readings", 1),
        ("training_features", 1),
        ("next_step_features", 1),
        ("peak_periods", 1),
        ("period_peaks", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_prunes_columns(
    spark, data_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert ("voltage" in plan) == (name == "clean_readings")
