import numpy as np
import pytest
from pyspark.sql.functions import col, median

from meterworks.errors import MissingColumnsError, ModelUnavailableError
from meterworks.jobs.detect import detect
from meterworks.models.detector import DETECTOR_INPUTS, IsolationForest, load_detector
from meterworks.models.meter_anomalies import label_per_meter
from meterworks.queries import anomalies
from meterworks.sources.tables import READING_SCHEMA, table_path
from tests.support import (
    assert_same_table,
    column,
    make_df,
    make_history,
    hour,
    make_reading,
    records,
)

FEATURE_COLUMNS = list(DETECTOR_INPUTS)


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    return str(tmp_path_factory.mktemp("detector"))


@pytest.fixture(scope="module")
def labelled(spark, data_dir, saved, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("labelled"))
    return detect(spark, table_path(data_dir, "meter_history"), saved, output_dir)


def distance_ratio(pdf, centre, scale):
    """Return the ratio of anomalous to normal rows' mean scaled distance from ``centre``."""
    distance = np.linalg.norm(
        ((pdf[FEATURE_COLUMNS] - centre) / scale).fillna(0), axis=1
    )
    return distance[pdf.is_anomaly].mean() / distance[~pdf.is_anomaly].mean()


def test_flags_most_anomalous_two_percent(history, labelled):
    assert_same_table(labelled.select(*history.columns), history)
    pdf = labelled.toArrow().to_pandas()
    assert pdf.anomaly_score.between(-1, 0).all()
    assert pdf.is_anomaly.equals(pdf.anomaly_score < pdf.anomaly_score.quantile(0.02))
    assert pdf.is_anomaly.equals(pdf.anomaly_status == "ANOMALY")
    assert pdf.is_anomaly.mean() == pytest.approx(0.02, abs=0.002)
    assert (
        distance_ratio(
            pdf, pdf[FEATURE_COLUMNS].mean(), pdf[FEATURE_COLUMNS].std(ddof=0)
        )
        > 2
    )


def test_labels_are_stable_after_reload_or_repartitioned_refit(
    spark, history, labelled, saved
):
    for detector in (
        load_detector(spark, saved),
        IsolationForest().fit(history.repartition(3)),
    ):
        assert detector.label(history).exceptAll(labelled).isEmpty()


def test_labels_new_readings_using_saved_threshold(spark, history, labelled, saved):
    medians = dict(
        zip(FEATURE_COLUMNS, history.agg(*map(median, FEATURE_COLUMNS)).first())
    )
    new_readings = [
        make_reading("a", hour(0), **medians),
        make_reading("a", hour(1), 6500.0, voltage=195.0, power_factor=0.6),
        make_reading("a", hour(2), voltage=None),
    ]
    result_df = load_detector(spark, saved).label(
        make_df(spark, READING_SCHEMA, new_readings)
    )
    assert column(result_df, "anomaly_status", "ts") == ["NORMAL", "ANOMALY", None]


def test_anomaly_reports_match_labels(spark, data_dir, labelled, saved):
    pdf = labelled.toArrow().to_pandas()
    for row in records(anomalies.anomaly_report(spark, data_dir, saved)):
        meter_pdf = pdf[pdf.device_id == row["device_id"]]
        assert (row["total_samples"], row["anomaly_count"]) == (
            len(meter_pdf),
            meter_pdf.is_anomaly.sum(),
        )
        total_power = sum(
            row[f"{c}_count"] * row[f"mean_power_{c}"] for c in ("normal", "anomaly")
        )
        assert total_power == pytest.approx(meter_pdf.active_power.sum())
    anomalies_pdf = pdf[pdf.is_anomaly]
    expected_pdf = (
        anomalies_pdf.sort_values(["anomaly_score", "ts", "device_id"])
        .head(50)
        .round(3)
    )
    top_df = (
        anomalies.top_anomalies(spark, data_dir, saved)
        .orderBy("position")
        .drop("position")
    )
    assert records(top_df) == expected_pdf[top_df.columns].to_dict("records")


def test_missing_columns_data_or_model_raise_descriptive_errors(
    spark, history, tmp_path
):
    with pytest.raises(MissingColumnsError, match="power_factor"):
        IsolationForest().fit(history.drop("power_factor"))
    with pytest.raises(ValueError, match="no complete readings"):
        IsolationForest().fit(history.limit(0))
    with pytest.raises(ModelUnavailableError, match="'detect' job"):
        load_detector(spark, str(tmp_path))


@pytest.mark.parametrize(
    "forest",
    [IsolationForest(), IsolationForest(n_trees=10, tree_rows=100)],
    ids=["all readings", "a pool"],
)
def test_scores_each_meter_independently(spark, larger_data_dir, forest):
    history_df = spark.read.parquet(table_path(larger_data_dir, "meter_history"))
    result_df = label_per_meter(history_df, forest)
    pdf = (
        history_df.join(result_df.drop("active_power"), ["device_id", "ts"])
        .toArrow()
        .to_pandas()
    )
    by_meter = pdf.groupby("device_id")
    assert len(pdf) == history_df.count()
    thresholds = by_meter.anomaly_score.transform("quantile", 0.02)
    assert pdf.is_anomaly.equals(pdf.anomaly_score < thresholds)
    scale = by_meter[FEATURE_COLUMNS].transform("std").replace(0, 1)
    assert distance_ratio(pdf, by_meter[FEATURE_COLUMNS].transform("mean"), scale) > 2

    is_largest_meter = col("device_id") == by_meter.size().idxmax()
    single_meter_df = label_per_meter(
        history_df.where(is_largest_meter).repartition(3), forest, task_rows=700
    )
    assert_same_table(single_meter_df, result_df.where(is_largest_meter))


def test_meter_with_constant_readings_has_no_anomalies(spark):
    rows = records(
        label_per_meter(make_history(spark, {"stuck": [7.0] * 300, "single": [1.0]}))
    )
    assert {(row["anomaly_score"], row["is_anomaly"]) for row in rows} == {
        (-0.5, False)
    }
