from dataclasses import replace

import pytest

from meterworks.domain import WIRE_NAMES
from meterworks.errors import MissingInputError
from meterworks.jobs import build as build_module
from meterworks.jobs.build import Build
from meterworks.jobs.reporting import read_report
from meterworks.models.boosting import GradientBoosting
from meterworks.models.forest import RandomForest
from meterworks.models.linear import LeastSquares
from meterworks.models.registry import load_model_metadata
from meterworks.operators.features import FEATURE_COLUMNS
from meterworks.sources.landing import unpack_archive
from tests.support import column, generate_hourly_loads, make_df, hour, records

HISTORY_LENGTHS = {"long": 300, "medium": 200, "just enough": 24, "short": 23}
CANDIDATES = {
    "linear": LeastSquares(),
    "forest": RandomForest(10),
    "boosted": GradientBoosting(5),
}


def export(n_rows: int) -> str:
    lines = (
        f"{hour(i)},230,{load / 230},1,50,,"
        for i, load in enumerate(generate_hourly_loads(n_rows, n_rows))
    )
    return "\n".join([",".join(WIRE_NAMES.values()), *lines])


def stop(*arguments):
    raise OSError("stopped")


def test_interrupted_build_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    files = (
        (i, device_id, export(n))
        for i, (device_id, n) in enumerate(HISTORY_LENGTHS.items())
    )
    archive_df = make_df(
        spark, "file_id long, device_id string, file_text string", files
    )
    unpack_archive(archive_df, f"{tmp_path}/in")
    build = Build(spark, f"{tmp_path}/in", f"{tmp_path}/out", CANDIDATES)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(build_module, "detect", stop)
        build.run()
    with pytest.raises(MissingInputError, match="'detect' job"):
        build.summary()

    monkeypatch.setattr(build_module, "preprocess", stop)
    monkeypatch.setattr(build_module, "train", stop)
    summary_rows = records(build.run())
    metadata = load_model_metadata(spark, build.path("model"))
    assert {row["device_id"]: row["n_rows"] for row in summary_rows} == HISTORY_LENGTHS
    assert sum(row["n_anomalies"] for row in summary_rows) == 11
    expected_daily_kwh = pytest.approx(19.2, rel=0.05)
    for row in summary_rows:
        assert row["n_train"] + row["n_test"] == max(row["n_rows"] - 24, 0)
        assert row["next_day_kwh"] == (
            None if row["n_rows"] < 24 else expected_daily_kwh
        )
        assert row["best_model"] == min(
            CANDIDATES, key=lambda name: metadata["metrics"][name]["rmse"]
        )
    assert metadata["inputs"] == list(FEATURE_COLUMNS)
    assert metadata["sides"]["train"]["n_rows"] == sum(
        row["n_train"] for row in summary_rows
    )
    assert metadata["sides"]["test"]["first_ts"] == "2025-09-01 00:00:00"
    short_histories_df = read_report(spark, build.path("forecast"), "short_histories")
    assert column(short_histories_df, "device_id") == ["short"]

    # Rerunning a completed build restarts from the first stage.
    with pytest.raises(OSError, match="stopped"):
        build.run()


@pytest.mark.parametrize(
    ("changed", "first_stage"),
    [
        ({}, "forecast"),
        ({"split_date": "2025-08-30"}, "train"),
        ({"landing": "b"}, "preprocess"),
    ],
)
def test_config_change_reruns_affected_stages(
    spark, tmp_path, monkeypatch, changed, first_stage
):
    def make_stage_stub(name):
        return lambda *_: executed_stages.append(name) or name == "forecast" and stop()

    build = Build(spark, "a", str(tmp_path))
    for name in build.stages():
        monkeypatch.setattr(build_module, name, make_stage_stub(name))
    for attempt in (build, replace(build, **changed)):
        executed_stages = []
        with pytest.raises(OSError, match="stopped"):
            attempt.run()
    assert executed_stages[0] == first_stage
