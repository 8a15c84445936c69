import pytest

from meterworks.jobs.reports import build_evaluation_report
from meterworks.operators import evaluation
from tests.support import INF, NAN, column, make_df, hour, collect_single_row, records

PREDICTIONS_SCHEMA = "actual double, predicted double"
FORECAST_LOG_SCHEMA = f"entry_id long, device_id string, model_name string, ts timestamp_ntz, {PREDICTIONS_SCHEMA}"


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 14), (20, 17), (30, 30)], (3, 7 / 3, (25 / 3) ** 0.5, 0.875, 55 / 3)),
        ([(10, 12), (None, 1), (1, NAN), (INF, 1)], (1, 2, 2, None, 20)),
        ([(0.1, 0.1)] * 3, (3, 0, 0, 1, None)),
        ([(1, 1), (1, 3)], (2, 1, 2**0.5, 0, None)),
    ],
    ids=["ordinary", "one usable row", "constant and hit", "constant and missed"],
)
def test_computes_regression_metrics(spark, pairs, expected):
    scores = collect_single_row(
        evaluation.metrics(make_df(spark, PREDICTIONS_SCHEMA, pairs))
    )
    assert tuple(scores.values()) == pytest.approx(expected)


def test_selects_best_model_per_metric_and_breaks_ties_by_training_order(spark):
    log_entries = [
        ("a", "z steady", None, 0),
        ("a", "copy", 100, 103),
        ("a", "copy", 200, 203),
        ("a", "spiky", 100, 100),
        ("a", "spiky", 200, 205),
        ("a", "z steady", 100, 103),
        ("a", "z steady", 200, 203 + 1e-12),
        ("silent", "copy", 100, None),
    ]
    rows = (
        (i, device_id, name, hour(i), *pair)
        for i, (device_id, name, *pair) in enumerate(log_entries)
    )
    report = build_evaluation_report(make_df(spark, FORECAST_LOG_SCHEMA, rows))
    best_models = {
        row["metric"]: row["best_model"] for row in records(report["best_models"])
    }
    assert best_models == {
        "mae": "spiky",
        "mape": "spiky",
        "rmse": "z steady",
        "r2": "z steady",
    }
    assert column(report["meters_without_results"], "device_id") == ["silent"]


def test_overprediction_has_positive_bias(spark):
    predictions_df = make_df(spark, PREDICTIONS_SCHEMA, [(10, 15), (10, 9)])
    expected = {"n": 2, "mae": 3, "max_abs_error": 5, "bias": 2}
    assert collect_single_row(evaluation.backtest_metrics(predictions_df)) == expected
