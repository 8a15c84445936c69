"""Read raw meter exports from CSV files in the landing folder.

The folder contains the ``*.csv`` files and a ``manifest`` folder that maps each ``file_name`` to
its ``file_id`` (arrival order) and ``device_id``. Without a manifest, files are assigned to the
default meter and ordered by name.

Spark's CSV source applies one header to all files and does not provide line numbers. Headers vary
between exports and deduplication keeps the first line, so files are read as numbered text lines.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from meterworks.domain import DEFAULT_DEVICE
from meterworks.errors import MissingInputError
from meterworks.functions.text import csv_cells
from meterworks.plans.batches import limit_arrow_batch_size
from meterworks.plans.joins import lookup_join
from meterworks.plans.segments import Segments
from meterworks.plans.series import with_row_number
from meterworks.plans.workspace import checkpoint, materialize
from meterworks.sources.csv_datasets import read_csv_files, write_csv_files
from meterworks.sources.files import Files

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file_name string, file_id bigint, device_id string"

WHOLE_FILE_BYTES = 32 << 20

# Target bytes per task for whole-file reads, and the estimated cost in bytes of opening a file.
TASK_BYTES = 32 << 20
FILE_HEAD_BYTES = 4096

# Selections of up to this many files are pruned by file name, so other files are never opened.
MAX_NAMED_FILES = 10_000

_ENCODED_FILE_NAME = "_metadata.file_name"


class Exports(NamedTuple):
    """Raw exports split into lines, with empty lines and byte-order marks removed.

    ``files`` has file_id, device_id, header (parsed cells; null for an empty file) and n_rows.
    ``all_lines`` has one row per line with these columns plus line_no and line. The header is line 0.
    """

    files: DataFrame
    all_lines: DataFrame

    @property
    def lines(self) -> DataFrame:
        """Data lines (excluding headers) with file_id, device_id, header, line_no and line."""
        return self.all_lines.filter(col("line_no") > 0).drop("n_rows")


def split_archive(archive_df: DataFrame) -> Exports:
    """Split an archive table, which stores each file's contents in ``file_text``, into lines."""
    text = regexp_replace(coalesce("file_text", lit("")), "\\A\ufeff", "")
    split_df = archive_df.select(
        "file_id",
        "device_id",
        array_remove(split(text, r"\r?(\n|\z)"), "").alias("lines"),
    ).withColumn("header", csv_cells(get("lines", 0)))
    # Count before exploding; otherwise every output row would carry its file's full lines array.
    split_df = split_df.withColumn(
        "n_rows", greatest(size("lines") - 1, lit(0)).cast("bigint")
    )
    file_columns = ["file_id", "device_id", "header", "n_rows"]
    lines_df = split_df.select(
        *file_columns, posexplode("lines").alias("line_no", "line")
    )
    lines_df = lines_df.withColumn("line_no", col("line_no").cast("bigint"))
    return Exports(split_df.select(*file_columns), lines_df)


class LandingFolder:
    """Reader that joins the files in a landing folder to its manifest.

    Files of up to ``whole_bytes`` are read by a single task, which numbers the lines locally.
    Larger files are read as blocks in parallel. Both paths produce the same lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, whole_bytes: int = WHOLE_FILE_BYTES
    ):
        if not Files(spark).exists(folder):
            raise MissingInputError("folder of raw CSV files", folder)
        self.spark = spark
        self.folder = folder
        self.whole_bytes = whole_bytes
        self._found = spark.read.load(folder, "binaryFile", pathGlobFilter="*.csv")
        sizes_df = self._found.select(
            _file_name(), "length", col(_ENCODED_FILE_NAME).alias("url_name")
        )
        not_in_manifest_error = raise_error(
            concat(lit("Not in the manifest: "), "file_name")
        )
        self.listed = checkpoint(
            _build_manifest(folder, sizes_df.select("file_name"))
            .join(sizes_df, "file_name", "full")
            .withColumn("file_id", coalesce("file_id", not_in_manifest_error))
        )
        is_large = col("length") > whole_bytes
        read_cost = F.sum(when(~is_large, col("length") + FILE_HEAD_BYTES))
        self._any_large, n_bytes = self.listed.agg(
            bool_or(is_large), zeroifnull(read_cost)
        ).first()
        self._tasks = max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES)

    def exports(self, file_ids: DataFrame | None = None) -> Exports:
        """Read all exports, or only those whose ``file_id`` is in ``file_ids``."""
        manifest_df = self.listed
        file_filter = lit(True)
        if file_ids is not None:
            manifest_df = checkpoint(manifest_df.join(file_ids, "file_id", "semi"))
            names = (
                manifest_df.select("url_name")
                .dropna()
                .limit(MAX_NAMED_FILES + 1)
                .collect()
            )
            if len(names) <= MAX_NAMED_FILES:
                file_filter = col(_ENCODED_FILE_NAME).isin([name for (name,) in names])
        lookup_df = manifest_df.select("file_name", "file_id", "device_id")

        contents_df = self._found.filter(
            file_filter & (col("length") <= self.whole_bytes)
        ).select(_file_name(), col("content").cast("string").alias("file_text"))
        # Spark assumes a 4 MB open cost per file, which creates too many tasks for small files.
        contents_df = contents_df.coalesce(self._tasks)
        small_exports = split_archive(
            lookup_join(contents_df, lookup_df, "file_name", ["file_name"], "inner")
        )
        empty_files_df = manifest_df.filter(isnull("length")).withColumn(
            "file_text", lit("")
        )
        exports = small_exports._replace(
            files=small_exports.files.union(split_archive(empty_files_df).files)
        )
        if not self._any_large:
            return exports
        return Exports(
            *map(
                DataFrame.unionByName, exports, self._in_blocks(file_filter, lookup_df)
            )
        )

    def _in_blocks(self, file_filter: Column, lookup_df: DataFrame) -> Exports:
        """Read large files, deriving headers and line numbers from block metadata to avoid a sort."""
        text_df = materialize(
            self.spark.read.text(self.folder, lineSep="\n", pathGlobFilter="*.csv")
            .filter(file_filter & (col("_metadata.file_size") > self.whole_bytes))
            .select(
                _file_name(),
                col("_metadata.file_block_start").alias("start"),
                regexp_replace("value", r"\r\z", "").alias("line"),
            )
            .filter(col("line") != "")
            .withColumn("serial", monotonically_increasing_id()),
            "export-lines",
        )
        block_key = concat_ws("@", "file_name", "start")
        file_columns = ["file_id", "device_id", "header", "n_rows"]
        file_window = Window.partitionBy("file_name").orderBy("start")
        line_offset = F.sum("n_lines").over(file_window) - col("n_lines")
        blocks_df = checkpoint(
            text_df.groupBy("file_name", "start")
            .agg(
                count("*").alias("n_lines"),
                F.min(struct("serial", "line")).alias("top"),
            )
            .withColumn("shift", line_offset - col("top.serial"))
            .withColumn("header", first("top.line").over(file_window))
            .withColumn("header", csv_cells(col("header")))
            .withColumn(
                "n_rows", F.sum("n_lines").over(Window.partitionBy("file_name")) - 1
            )
            .join(lookup_df, "file_name")
            .select(block_key.alias("block"), *file_columns, "n_lines", "shift")
        )
        lines_df = lookup_join(
            text_df.withColumn("block", block_key),
            blocks_df,
            "block",
            ["serial"],
            "inner",
        ).select(*file_columns, (col("serial") + col("shift")).alias("line_no"), "line")
        return Exports(blocks_df.select(*file_columns).distinct(), lines_df)


def read_landing(spark: SparkSession, folder: str) -> Exports:
    """Read all exports in a landing folder."""
    return LandingFolder(spark, folder).exports()


def _file_name() -> Column:
    """Return each row's decoded source file name. Spark reports it percent-encoded."""
    return url_decode(replace(_ENCODED_FILE_NAME, lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _build_manifest(folder: str, names_df: DataFrame) -> DataFrame:
    if Files(names_df.sparkSession).exists(f"{folder}/{MANIFEST}"):
        return read_csv_files(
            names_df.sparkSession, f"{folder}/{MANIFEST}", MANIFEST_SCHEMA
        )
    return with_row_number(names_df, Segments.of(names_df, [], "file_name")).select(
        "file_name",
        col("position").alias("file_id"),
        lit(DEFAULT_DEVICE).alias("device_id"),
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore archived exports to a new landing folder for reprocessing.

    Spark's writers cannot set file names, so tasks write the files through Arrow's filesystem API.
    """
    files = Files(archive_df.sparkSession)
    if files.exists(folder):
        raise FileExistsError(f"{folder} exists already. Unpack into a new folder.")
    # Hadoop and Arrow use different URI schemes for S3.
    uri = files.uri(folder).replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for batch in batches:
            for name, text in zip(
                batch["file_name"].to_pylist(), batch["file_text"].to_pylist()
            ):
                # A task may run twice, so write to a temporary file and rename it once complete.
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write((text or "").encode())
                fs.move(temp_path, f"{path}/{name}")
            yield batch.drop_columns("file_text")

    limit_arrow_batch_size(archive_df.sparkSession)
    files_df = archive_df.select(
        concat("file_id", lit(".csv")).alias("file_name"),
        "file_id",
        "device_id",
        "file_text",
    )
    write_csv_files(
        files_df.mapInArrow(write_files, MANIFEST_SCHEMA), f"{folder}/{MANIFEST}"
    )
