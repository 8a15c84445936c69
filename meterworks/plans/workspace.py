"""Checkpoint and materialize intermediate results on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterworks.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A row can be very large (e.g. a whole forest model), so Parquet must not buffer the default
# 100 rows before checking the page size.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": 1}

# Keep row groups small: readers load one at a time, and arrays are many times larger in memory.
COMPACT_WRITE_OPTIONS = LARGE_ROW_OPTIONS | {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
}

# Thread-local property: the subdirectory for intermediate tables in ``materialize_and_clean_up``.
INTERIM_PROPERTY = "meterworks.interimFolder"


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder,
    which goes away with the session.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            checkpoint_dir = f"file:{tempfile.mkdtemp(prefix='meterworks-')}"
            Files(spark).discard_on_exit(checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use for small or fully re-read results."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was just collected or checkpointed.

    Otherwise they stay on the executors' disks until a later garbage collection.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Use for large results that benefit from column pruning. The directory is deleted when the
    application exits.
    """
    subdir = df.sparkSession.sparkContext.getLocalProperty(INTERIM_PROPERTY)
    path = new_scratch_path(df.sparkSession, f"{subdir}/{name}" if subdir else name)
    df.write.options(**LARGE_ROW_OPTIONS).parquet(path)
    Files(df.sparkSession).discard_on_exit(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` for the duration of the block, deleting its shuffle files immediately."""
    checkpointed_df = checkpoint(df)
    checkpoint_dir = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        free_shuffles(df)
        yield checkpointed_df
    finally:
        Files(df.sparkSession).discard(checkpoint_dir)


def materialize_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Append one or more ``parts`` to a compressed Parquet table and read it back.

    Each part's shuffle files are deleted before the next part is computed.
    """
    path = None
    for part in parts:
        path = path or new_scratch_path(part.sparkSession, name)
        # A direct write replans the query, so its shuffles could not be freed through ``part``.
        with briefly_stored(part) as checkpointed_df:
            checkpointed_df.write.options(**COMPACT_WRITE_OPTIONS).parquet(
                path, "append"
            )
        Files(part.sparkSession).discard_on_exit(path)
    return part.sparkSession.read.schema(part.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoint for iterative computations that keeps only the latest result on disk."""

    def __init__(self, name: str):
        self._name, self._latest = name, None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous result, which can then no longer be read."""
        path = new_scratch_path(df.sparkSession, self._name)
        fs = Files(df.sparkSession)
        df.write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
        fs.discard_on_exit(path)
        if self._latest:
            fs.discard(self._latest)
        self._latest = path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate tables it materialized."""
    sc = spark.sparkContext
    interim_dir = new_scratch_path(spark, "interim")
    previous_subdir = sc.getLocalProperty(INTERIM_PROPERTY)
    sc.setLocalProperty(INTERIM_PROPERTY, interim_dir.rpartition("/")[2])
    try:
        df = compute()
    finally:
        sc.setLocalProperty(INTERIM_PROPERTY, previous_subdir)
    result = materialize(df, name)
    Files(spark).discard(interim_dir)
    return result
