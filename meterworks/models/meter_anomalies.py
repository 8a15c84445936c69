"""Per-meter isolation forests, which score each meter against its own history.

A regular meter is fitted, scored and flagged in a single group. A meter with too many readings for
one task is fitted on a random sample and scored in shards, and Spark computes its threshold.
Both paths use the same sample: the readings with the lowest sampling keys (``ticket``), in key
order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterworks.errors import require_columns
from meterworks.functions.numeric import lot
from meterworks.models.arrays import to_matrix, to_single_row_table
from meterworks.models.detector import IsolationForest
from meterworks.models.isolation import ISOLATION_SCHEMA, IsolationTrees
from meterworks.operators.selection import sampling_threshold
from meterworks.plans.joins import lookup_join
from meterworks.plans.quantiles import with_quantile
from meterworks.plans.spreading import (
    SHARD_ROWS,
    cogroup_in_shards,
    large_groups,
    repartition_by_keys,
)
from meterworks.plans.workspace import materialize

PASSTHROUGH_COLUMNS = ["device_id", "ts", "active_power"]
SCORED_SCHEMA = (
    "device_id string, ts timestamp_ntz, active_power double, anomaly_score double"
)


def label_per_meter(
    history: DataFrame,
    forest: IsolationForest = IsolationForest(),
    task_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Score every reading with its own meter's forest, and flag that meter's lowest scores.

    Split thresholds are sampled between each feature's min and max, so scaling is unnecessary.
    ``task_rows`` caps the readings scored per task and does not affect the results.
    """
    require_columns(history, forest.inputs, "anomaly detection")
    sample_key = lot("ts", seed=forest.seed).alias("ticket")
    readings = history.select(
        *dict.fromkeys([*PASSTHROUGH_COLUMNS, *forest.inputs]), sample_key
    )
    large_meters = large_groups(readings, "device_id", task_rows)
    if large_meters.isEmpty():
        return _label_unsharded(readings, forest)
    unsharded_df = _label_unsharded(
        lookup_join(readings, large_meters, "device_id", ["ts"], "anti"), forest
    )
    return unsharded_df.unionByName(
        _label_in_shards(readings, large_meters, forest, task_rows)
    )


def _grow(candidates: pa.Table, forest: IsolationForest) -> IsolationTrees:
    sample = candidates.sort_by([("ticket", "ascending"), ("ts", "ascending")])[
        : forest.pool_rows
    ]
    return forest.grow(to_matrix(sample, forest.inputs))


def _label_unsharded(readings: DataFrame, forest: IsolationForest) -> DataFrame:
    def label_meter(meter_rows: pa.Table) -> pa.Table:
        scores = _grow(meter_rows, forest).score(to_matrix(meter_rows, forest.inputs))
        is_anomaly = scores < np.quantile(scores, forest.contamination)
        scored = meter_rows.select(PASSTHROUGH_COLUMNS).append_column(
            "anomaly_score", pa.array(scores)
        )
        return scored.append_column("is_anomaly", pa.array(is_anomaly))

    return (
        repartition_by_keys(readings, "device_id", tasks_per_core=4)
        .groupBy("device_id")
        .applyInArrow(label_meter, f"{SCORED_SCHEMA}, is_anomaly boolean")
    )


def _label_in_shards(
    readings: DataFrame,
    large_meters: DataFrame,
    forest: IsolationForest,
    shard_rows: int,
) -> DataFrame:
    def fit_trees(key: tuple, sample: pa.Table) -> pa.Table:
        return to_single_row_table(
            device_id=key[0].as_py(), **_grow(sample, forest)._asdict()
        )

    def score_shard(shard: pa.Table, trees: pa.Table) -> pa.Table:
        scores = IsolationTrees.from_row(trees).score(to_matrix(shard, forest.inputs))
        return shard.select(PASSTHROUGH_COLUMNS).append_column(
            "anomaly_score", pa.array(scores)
        )

    rows = lookup_join(readings, large_meters, "device_id", ["ts"], "inner")
    forests = (
        rows.filter(
            col("ticket") * col("n_rows") < sampling_threshold(forest.pool_rows, 1)
        )
        .groupBy("device_id")
        .applyInArrow(fit_trees, f"device_id string, {ISOLATION_SCHEMA}")
    )
    shards = cogroup_in_shards(rows, forests, "device_id", ["ts"], shard_rows)
    scored = materialize(
        shards.applyInArrow(score_shard, SCORED_SCHEMA), "meter-scores"
    )
    return (
        with_quantile(
            scored, "device_id", "anomaly_score", "threshold", forest.contamination
        )
        .withColumn("is_anomaly", col("anomaly_score") < col("threshold"))
        .drop("threshold")
    )
