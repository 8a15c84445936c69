import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from meterworks.plans import segments as segments_module
from meterworks.plans.joins import lookup_join
from meterworks.plans.quantiles import exact_quantiles, with_quantile
from meterworks.plans.segments import SEGMENT, SEGMENT_ROWS_SETTING, Segments
from meterworks.plans.series import (
    last_rows_per_group,
    with_row_number,
    with_non_null_neighbours,
)
from meterworks.plans.spreading import cogroup_in_shards, repartition_by_keys
from meterworks.plans.workspace import (
    checkpoint_root,
    materialize_and_clean_up,
    materialize,
)
from meterworks.sources.files import Files
from tests.support import (
    assert_same_table,
    column,
    collect_single_row,
    get_physical_plan,
    records,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, a third of them under one hot key and most of those in a short time range."""
    return spark.range(3000).selectExpr(
        "IF(id < 1000, 'hot', concat('k', id DIV 50)) AS key",
        "IF(id < 900, id, id * 1000) AS t",
        "IF(hash(id) > 2e9 AND id NOT BETWEEN 100 AND 700, double(id), NULL) AS sparse",
        "IF(hash(id) > 0, 0D, double(hash(id) DIV 1000000)) AS tied",
    )


def test_only_hot_keys_are_split_into_balanced_segments(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id < 200000, -1, id DIV 5000) AS key", "IF(id < 190000, id, id * id) AS t"
    )
    sizes_df = Segments.of(df, ["key"], "t").assign(df).groupBy("key", SEGMENT).count()
    assert max(column(sizes_df, "count")) < 1.3 * segments_module.DEFAULT_SEGMENT_ROWS
    assert set(column(sizes_df.where(isnotnull(SEGMENT)), "key")) == {-1}


def test_segment_boundary_count_is_capped(skewed, as_if_huge, monkeypatch):
    monkeypatch.setattr(segments_module, "MAX_CUTS", 20)
    assert (
        sum(map(len, column(Segments.of(skewed, ["key"], "t").cuts, "_starts"))) <= 20
    )


@pytest.mark.parametrize("segment_rows", [3, 400, 10_000])
def test_look_back_matches_native_window_with_one_shuffle(spark, skewed, segment_rows):
    def build_columns(window):
        last_day = window.rowsBetween(-24, 0)
        return {"lag": lag("t", 24).over(window), "sum": F.sum("t").over(last_day)}

    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        segments = Segments.of(skewed, ["key"], "t", lookback=24)
    result = segments.look_back(skewed, build_columns(segments.window)).drop(SEGMENT)
    assert segments.any_cut == (segment_rows < 1000)
    assert len(re.findall(r"\bExchange ", get_physical_plan(result))) == 1
    assert_same_table(
        result,
        skewed.withColumns(build_columns(Window.partitionBy("key").orderBy("t"))),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_matches_native_window(skewed, any_size, keys):
    sort_key = struct("t", "key")
    window = Window.partitionBy(*keys)
    expected = skewed.withColumns(
        {
            "position": row_number().over(window.orderBy(sort_key)).cast("bigint"),
            "total": F.sum("sparse").over(window),
        }
    )
    result = with_row_number(
        skewed, Segments.of(skewed, keys, sort_key), {"total": col("sparse")}
    )
    assert_same_table(result, expected)


def test_non_null_neighbours_are_found_across_all_null_segments(skewed, any_size):
    result = with_non_null_neighbours(
        skewed, Segments.of(skewed, ["key"], "t"), ["sparse"]
    )
    rows = result.where("key = 'hot'").orderBy("t").collect()
    non_null_indices = [i for i, row in enumerate(rows) if row["sparse"] is not None]
    for i, row in enumerate(rows):
        nearest = {
            "before": max((k for k in non_null_indices if k < i), default=None),
            "after": min((k for k in non_null_indices if k > i), default=None),
        }
        for side, k in nearest.items():
            expected = None if k is None else (row["_position"] + k - i, k)
            assert row[f"sparse_{side}"] == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_quantiles_are_exact_with_many_ties(skewed, any_size, keys):
    probabilities = {"low": 0.0, "tenth": 0.1, "third": 1 / 3, "most": 0.9, "high": 1.0}
    input_rows = records(skewed)
    result = records(exact_quantiles(skewed, keys, "tied", probabilities))
    assert len(result) == (41 if keys else 1)
    for row in result:
        group_values = [
            r["tied"] for r in input_rows if all(r[key] == row[key] for key in keys)
        ]
        expected = np.quantile(group_values, list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(expected)


def test_quantile_keeps_hot_key_with_few_distinct_values_distributed(spark):
    df = spark.range(0, 120_000, 1, 4).selectExpr(
        "IF(id < 100000, -1, id) AS key", "7D AS x"
    )
    result = with_quantile(df, "key", "x", "median", 0.5)
    sizes_df = result.groupBy("median", spark_partition_id().alias("task")).count()
    assert (
        set(column(sizes_df, "median")) == {7}
        and max(column(sizes_df, "count")) == 30_000
    )


def test_quantiles_of_empty_input_are_empty(skewed):
    assert exact_quantiles(skewed.limit(0), [], "tied", {"median": 0.5}).isEmpty()


@pytest.mark.parametrize("n", [1, 60, 1000])
def test_last_rows_per_group_matches_native_window(skewed, n):
    recency_rank = row_number().over(Window.partitionBy("key").orderBy(desc("t")))
    expected = skewed.withColumn("age", recency_rank).where(col("age") <= n).drop("age")
    assert_same_table(last_rows_per_group(skewed, ["key"], ["t"], n), expected)


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = get_physical_plan(last_rows_per_group(skewed, ["key"], ["t"], 336))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("keys", [["key"], []])
def test_large_scan_uses_two_stage_group_limit_without_coalesce(spark, skewed, keys):
    one_stage_df = last_rows_per_group(skewed, keys, ["t"], 60)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1}):
        two_stage_df = last_rows_per_group(skewed, keys, ["t"], 60)
    assert [
        get_physical_plan(df).count("Exchange hash")
        for df in (one_stage_df, two_stage_df)
    ] == [
        len(keys),
        len(keys) + 1,
    ]
    assert "Coalesce" not in get_physical_plan(one_stage_df) + get_physical_plan(
        two_stage_df
    )
    assert_same_table(two_stage_df, one_stage_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_native_join(skewed, any_size, how):
    lookup_df = skewed.where("key < 'k4'").groupBy("key").count()
    assert_same_table(
        lookup_join(skewed, lookup_df, "key", ["t"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, skewed, as_if_huge
):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key", ["t"])
        partitions_df = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).where("key = 'hot'")
        assert (
            collect_single_row(partitions_df.agg(count_distinct("task").alias("n")))[
                "n"
            ]
            == 4
        )


def test_hot_key_shards_are_small_and_have_one_model_copy_each(skewed):
    def count_shard_rows(rows, models):
        return pa.table({"rows": [len(rows)], "models": [len(models)]})

    shards = cogroup_in_shards(
        skewed, skewed.groupBy("key").count(), "key", ["t"], shard_rows=45
    )
    result = (
        shards.applyInArrow(count_shard_rows, "rows long, models long")
        .toArrow()
        .to_pandas()
    )
    assert result.rows.sum() == 3000 and result.rows.max() < 90
    assert set(result.models) == {1}


def test_small_groups_stay_distributed_after_window_on_same_key(spark, skewed):
    def get_partition_id(rows):
        return pa.table({"task": [TaskContext.get().partitionId()]})

    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        windowed_df = skewed.withColumn("n", count("*").over(Window.partitionBy("key")))
        partitions_df = (
            repartition_by_keys(windowed_df, "key")
            .groupBy("key")
            .applyInArrow(get_partition_id, "task long")
        )
        assert len(set(column(partitions_df, "task"))) > 8


def test_materialize_writes_under_checkpoint_dir(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(skewed, "rows").inputFiles()
    )


def test_materialize_and_clean_up_deletes_only_its_own_intermediates(spark):
    existing_df = materialize(spark.range(3), "earlier")
    intermediates = []

    def compute():
        intermediates.append(
            materialize_and_clean_up(
                spark, lambda: materialize(existing_df, "inner"), "middle"
            )
        )
        return intermediates[0].selectExpr("id + 1 AS id")

    assert column(materialize_and_clean_up(spark, compute, "outer"), "id") == [1, 2, 3]
    assert [
        Files(spark).exists(df.inputFiles()[0]) for df in (existing_df, *intermediates)
    ] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
