"""Partitioning helpers that balance rows across tasks to maximize parallelism and limit skew."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from meterworks.plans.joins import lookup_join
from meterworks.plans.segments import segment_rows
from meterworks.plans.workspace import checkpoint

SHARD = "_shard"
SHARD_ROWS = 50_000

# Approximate number of upstream tasks whose partial results a single task merges.
FAN_IN = 1024
MAX_CONCURRENT_JOBS = 4

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run Spark actions concurrently, so that one job can use the cores another leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each action inherits the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _tasks(spark: SparkSession, tasks_per_core: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, spark.sparkContext.defaultParallelism * tasks_per_core
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_by_keys(
    df: DataFrame, *keys: str, tasks_per_core: int = 2
) -> DataFrame:
    """Repartition by ``keys`` so that a subsequent grouped UDF needs no further shuffle.

    Adaptive query execution sizes partitions by bytes and would coalesce small but expensive
    groups into a few tasks. It respects an explicit partition count, provided that the count
    differs from the default: Spark eliminates a shuffle identical to the preceding one.
    """
    return df.repartition(_tasks(df.sparkSession, tasks_per_core) + 1, *keys)


def estimate_scan_partitions(df: DataFrame) -> int:
    """Estimate the input partition count of ``df``. Unknown input sizes give a very large count."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        n_bytes
        // df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce a very large scan before a single-pass aggregation with large state.

    Every partition sends its sketch for a group to the same task. Coalescing makes both the number
    of sketches and the input partitions per task grow only with the square root of the table size.
    """
    n_partitions = estimate_scan_partitions(df)
    return (
        df.coalesce(math.isqrt(FAN_IN * n_partitions)) if n_partitions > FAN_IN else df
    )


def _group_sizes_above(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    return (
        df.groupBy(key).agg(count("*").alias("n_rows")).where(col("n_rows") > max_rows)
    )


def large_groups(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the keys that have more than ``max_rows`` rows, with their counts in ``n_rows``."""
    return checkpoint(_group_sizes_above(df, key, max_rows))


def split_by_group_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one segment and oversized groups (None if absent)."""
    # Segment size grows with the table, so the number of oversized keys to collect is bounded.
    large_keys = _group_sizes_above(
        df, key, segment_rows(df.sparkSession, df.count())
    ).toArrow()
    if len(large_keys) == 0:
        return df, None
    large_keys_df = broadcast(df.sparkSession.createDataFrame(large_keys))
    return df.join(large_keys_df, key, "anti"), df.join(large_keys_df, key, "semi")


def cogroup_in_shards(
    df: DataFrame,
    models: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    shard_rows: int = SHARD_ROWS,
) -> PandasCogroupedOps:
    """Cogroup ``df`` with ``models`` by ``key``, in shards of about ``shard_rows`` rows.

    Rows are assigned a ``SHARD`` by hashing ``salt_columns``. Each key's models are replicated to
    all of its shards.
    """
    counts = checkpoint(df.groupBy(key).agg(ceil(count("*") / shard_rows).alias("_n")))
    shard = pmod(xxhash64(*salt_columns), col("_n"))
    left = lookup_join(df, counts, key, salt_columns, "inner").withColumn(SHARD, shard)
    # Replicate the models in two stages, so that no single task creates all copies for a hot key.
    stride = ceil(sqrt("_n"))
    last_shard = col("_n") - 1
    right = models.join(counts, key).withColumn(
        SHARD, explode(sequence(lit(0), stride - 1))
    )
    right = repartition_by_keys(right, SHARD, key).withColumn(
        SHARD, explode(sequence(SHARD, last_shard, stride))
    )
    # Re-alias the columns to avoid self-join ambiguity if the models were derived from ``df``.
    right = right.toDF(*right.columns)
    left, right = (
        repartition_by_keys(side.drop("_n"), key, SHARD) for side in (left, right)
    )
    return left.groupBy(key, SHARD).cogroup(right.groupBy(key, SHARD))
