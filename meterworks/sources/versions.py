"""Versioned outputs with atomic commits.

Each write goes to its own folder and finishes by creating a small commit file. Readers only see
committed folders, so an interrupted job has no effect and a rerun becomes visible as soon as it
commits. This module never deletes data: ``superseded`` lists obsolete folders. Each output supports
one writer at a time. There is no locking, but a table write fails if another writer commits first.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, year
from pyspark.sql.types import StructType

from meterworks.errors import ConcurrentWriteError, MissingInputError
from meterworks.functions.clock import TimestampLike, timestamp_literal
from meterworks.sources.files import Files, literal_path

COMPLETION_MARKER = "_COMPLETE"
COMMIT_LOG_DIR = "_log"
MONTH_COLUMN = "reading_month"


class Batch(NamedTuple):
    """A micro-batch identifier: the stream ID and a batch number that increases per stream."""

    stream: str
    number: int


def _name(prefix: str, version: int) -> str:
    return f"{prefix}{version:08d}-{uuid.uuid4().hex[:8]}"


def _version_number(folder: str) -> int:
    return int(re.search(r"(\d+)-\w+$", folder)[1])


class VersionedOutput:
    """Versioned output folders under ``root``. The latest committed folder is the current output."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = Files(spark)

    def latest(self) -> str | None:
        """Return the latest committed folder, or None if there is none."""
        markers = self._files.find(self.root, f"run-*/{COMPLETION_MARKER}")
        return markers[-1].rpartition("/")[0] if markers else None

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new output folder and commit it if the block exits without an error."""
        existing_versions = map(
            _version_number, self._files.find(self.root, "run-[0-9]*-*")
        )
        folder = f"{self.root}/{_name('run-', max(existing_versions, default=0) + 1)}"
        yield folder
        self._files.write_json(f"{folder}/{COMPLETION_MARKER}", {})


def _month_of(ts: Column) -> Column:
    return year(ts) * 100 + F.month(ts)


class VersionedTable:
    """A Parquet table under ``root``, consisting of the latest overwrite and subsequent appends.

    Each write adds a sequentially numbered commit log entry. Writers only need the latest entry,
    so append cost does not grow with the table's history. With ``by_month``, readings are
    partitioned by the month of ``ts``, and each file is sorted by meter and timestamp.
    """

    def __init__(self, spark: SparkSession, root: str, by_month: bool = False):
        self.spark = spark
        self.root = root
        self.by_month = by_month
        self._files, self._seen = Files(spark), 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() > 0

    def was_begun(self) -> bool:
        """Return whether any write has started, even if it never committed."""
        return bool(self._files.find(self.root, "run-*"))

    def replace(self, df: DataFrame, notes: Callable[[], dict] = dict) -> None:
        """Overwrite the table with ``df``. ``notes`` is called after the write for commit metadata."""
        self._write(df, None, notes, afresh=True)

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Callable[[], dict] = dict,
    ) -> bool:
        """Append ``df`` unless ``batch`` is already committed, and return whether it was appended.

        The table adopts the schema of ``df``. New columns are null in existing rows.
        """
        if batch and self.has(batch):
            return False
        self._write(df, batch, notes, afresh=not self.exists())
        return True

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed, including before the last ``replace``."""
        return (
            self.exists()
            and self._head()["batches"].get(batch.stream, -1) >= batch.number
        )

    def n_parts(self) -> int:
        """Return the number of parts: the latest overwrite plus each subsequent append."""
        return self._head()["n_parts"]

    def parts(self) -> list[str]:
        """Return the part folders in the current snapshot, oldest first."""
        head, parts = self._head(), []
        candidate_paths = self._files.find(f"{self.root}/{head['run']}", "part=*")
        for version, attempts in groupby(candidate_paths, _version_number):
            if version <= head["number"]:
                first_attempt, *retries = attempts
                run_dir = first_attempt.rpartition("/")[0]
                parts.append(
                    f"{run_dir}/{self._entry(version)['part']}"
                    if retries
                    else first_attempt
                )
        return parts

    def notes(self) -> dict:
        """Return the metadata recorded by the latest commit."""
        return self._head()["notes"]

    def read(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Read the table, pruning any monthly partitions outside ``start`` to ``end``."""
        month = col(MONTH_COLUMN).cast("int")
        partition_filter = lit(True)
        if start is not None:
            partition_filter &= month >= _month_of(timestamp_literal(start))
        if end is not None:
            partition_filter &= month <= _month_of(timestamp_literal(end))
        return self._scan(self.parts(), partition_filter)

    def read_by_change(self) -> tuple[DataFrame | None, DataFrame]:
        """Return rows from partitions with no appends (None if unpartitioned), and all other rows."""
        parts = self.parts()
        partition_dirs = self._files.find(
            parts[0].rpartition("/")[0], f"part=*/{MONTH_COLUMN}=*"
        )
        if not partition_dirs:
            return None, self._scan(parts, lit(True))
        changed_months = {
            path.rpartition("=")[2]
            for path in partition_dirs
            if not path.startswith(parts[0])
        }
        is_changed = col(MONTH_COLUMN).cast("string").isin(*changed_months) | isnull(
            MONTH_COLUMN
        )
        return self._scan(parts[:1], ~is_changed), self._scan(parts, is_changed)

    def _scan(self, parts: list[str], partition_filter: Column) -> DataFrame:
        schema = StructType.fromJson(self._head()["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", parts[0].rpartition("/")[0]
        )
        df = reader.parquet(*map(literal_path, parts))
        return (
            df.filter(partition_filter) if MONTH_COLUMN in df.columns else df
        ).select(*schema.names)

    def _entry_path(self, version: int) -> str:
        return f"{self.root}/{COMMIT_LOG_DIR}/{version:08d}.json"

    def _entry(self, version: int) -> dict:
        return self._files.read_json(self._entry_path(version))

    def _newest(self) -> int:
        """Find the latest committed version by exponential search from the last version seen."""
        step = 1
        while step:
            found = self._files.exists(self._entry_path(self._seen + step))
            self._seen, step = (
                (self._seen + step, step * 2) if found else (self._seen, step // 2)
            )
        return self._seen

    def _head(self) -> dict:
        if not self.exists():
            raise MissingInputError("table", self.root)
        return self._entry(self._seen)

    def _write(
        self,
        df: DataFrame,
        batch: Batch | None,
        notes: Callable[[], dict],
        afresh: bool,
    ) -> None:
        head = self._head() if self.exists() else {"number": 0, "batches": {}}
        version = head["number"] + 1
        run = _name("run-", version) if afresh else head["run"]
        part = _name("part=", version)
        if self.by_month:
            with_month_df = df.withColumn(MONTH_COLUMN, _month_of(col("ts")))
            sorted_df = with_month_df.sortWithinPartitions(
                MONTH_COLUMN, "device_id", "ts"
            )
            writer = sorted_df.write.option("compression", "zstd")
            writer.parquet(f"{self.root}/{run}/{part}", partitionBy=MONTH_COLUMN)
        else:
            df.write.parquet(f"{self.root}/{run}/{part}")
        entry = {
            "number": version,
            "run": run,
            "part": part,
            "n_parts": 1 if afresh else head["n_parts"] + 1,
            "batches": head["batches"] | dict([batch] if batch else []),
            "notes": notes(),
            "schema": df.schema.jsonValue(),
        }
        if not self._files.publish_json(self._entry_path(version), entry):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.root} meanwhile. Run again."
            )


def superseded(spark: SparkSession, root: str) -> list[str]:
    """List the output folders that a later write has replaced.

    They can be deleted once no job is reading them. Replay detection still works after deletion.
    """
    table = VersionedTable(spark, root)
    current = (
        table.parts()[0] if table.exists() else VersionedOutput(spark, root).latest()
    )
    runs = Files(spark).find(root, "run-[0-9]*-*")
    return [
        run
        for run in runs
        if current and _version_number(run) < _version_number(current)
    ]
