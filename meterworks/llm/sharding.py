"""Write a corpus as size-balanced shards and reshard it with minimal data movement.

A shard is a list of blocks, and a block is one Parquet file. Resharding plans the minimum-cost
byte transfers between shards. A block fully contained in one transfer is only reassigned in the
manifest. Only blocks that span a transfer boundary are read and rewritten.
"""

import math
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from meterworks.errors import MissingInputError
from meterworks.llm.transfers import Transfer, plan_transfers
from meterworks.plans.workspace import materialize
from meterworks.sources.files import Files, literal_path

ROW_OVERHEAD_BYTES = 16
BLOCK_BYTES = 256 << 20
MIN_BLOCKS_PER_SHARD = 3


def row_size(text: Column | str) -> Column:
    """Return a document's size: its UTF-8 text length (0 if null) plus 16 bytes of overhead."""
    return zeroifnull(octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


class Block(NamedTuple):
    """Metadata for one file: shard, relative folder, row count, total size and largest row size."""

    shard: int
    folder: str
    n_rows: int
    size: int
    largest_row: int


@dataclass(frozen=True)
class ShardSet:
    """One version of a sharded corpus. Older versions and their files stay readable."""

    spark: SparkSession
    path: str
    version: int
    schema: StructType
    n_shards: int
    blocks: tuple[Block, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Load the latest version of the shard set at ``path``."""
        manifest_paths = Files(spark).find(path, "manifest-*.json")
        if not manifest_paths:
            raise MissingInputError("shard set", path)
        manifest = Files(spark).read_json(manifest_paths[-1])
        schema = StructType.fromJson(manifest["schema"])
        blocks = map(Block._make, manifest["blocks"])
        return cls(
            spark,
            path,
            manifest["version"],
            schema,
            manifest["n_shards"],
            tuple(blocks),
        )

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, n_shards: int, block_bytes: int = BLOCK_BYTES
    ) -> "ShardSet":
        """Write all rows of ``docs`` (``doc_id``, ``text``, ...) as a new set of balanced shards.

        Rows are hash-partitioned into blocks by text, and ``reshard`` then rebalances the shards.
        Identical texts share a shard unless their combined size exceeds that of the largest row.
        Null and empty texts, null ids and duplicate rows get no special handling. With too few
        rows, some shards stay empty. All columns are preserved, except that ``shard`` and ``slot``
        are replaced.
        """
        if n_shards < 1:
            raise ValueError(f"There must be at least one shard, not {n_shards}.")
        docs = docs.drop("shard", "slot")
        hashed_df = docs.select(
            struct("*").alias("row"), xxhash64("text").alias("content")
        )
        group_sizes_df = materialize(
            hashed_df.groupBy("content").agg(F.sum(row_size("row.text")).alias("size")),
            "text-groups",
        )
        shard_bytes = (group_sizes_df.agg(F.sum("size")).first()[0] or 0) / n_shards
        n_blocks = n_shards * max(
            MIN_BLOCKS_PER_SHARD, math.ceil(shard_bytes / block_bytes)
        )
        # Safe to broadcast: each group exceeds the average block size, so there are < n_blocks.
        oversized_df = broadcast(
            group_sizes_df.filter(col("size") > min(shard_bytes, block_bytes))
        )
        row_hash = xxhash64("content", when(col("size").isNotNull(), col("row.doc_id")))
        block_id = pmod(row_hash, n_blocks)
        assigned_df = hashed_df.join(oversized_df, "content", "left").withColumn(
            "block", block_id
        )

        empty_set = cls(docs.sparkSession, path, 0, docs.schema, n_shards, ())
        blocks = empty_set._write_blocks(
            assigned_df, [i % n_shards for i in range(n_blocks)]
        )
        return empty_set._with_blocks(blocks).reshard([1] * n_shards)

    @property
    def sizes(self) -> list[int]:
        """The size of each shard in bytes."""
        sizes = [0] * self.n_shards
        for block in self.blocks:
            sizes[block.shard] += block.size
        return sizes

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, the zero-based position in the shard."""
        positions = {}
        for shard, blocks in groupby(self.blocks, lambda block: block.shard):
            slot = 0
            for block in blocks:
                positions[block.folder], slot = (shard, slot), slot + block.n_rows
        df = self._read_blocks(positions, "shard int, first_slot long")
        return df.select(
            "row.*", "shard", (col("first_slot") + col("place")).alias("slot")
        )

    def reshard(
        self, capacities: Sequence[float], costs: np.ndarray | None = None
    ) -> "ShardSet":
        """Write the next version, with shard sizes proportional to ``capacities``.

        See ``plan_transfers`` for ``costs``. Each split deviates from its planned byte offset by
        at most half the largest row's size. A group of identical texts that is no larger than
        that row is never split.
        """
        reused_blocks, splits, target_shards = [], {}, []
        for block, offsets, shards in self._pieces(
            plan_transfers(self.sizes, capacities, costs)
        ):
            if offsets:
                splits[block.folder] = (len(target_shards), offsets)
                target_shards += shards
            else:
                reused_blocks.append(block._replace(shard=shards[0]))
        new_blocks = (
            self._write_blocks(self._cut(splits), target_shards) if splits else []
        )

        resized = replace(self, version=self.version + 1, n_shards=len(capacities))
        result = resized._with_blocks(reused_blocks + new_blocks)
        manifest = {
            field: getattr(result, field) for field in ("version", "n_shards", "blocks")
        }
        manifest["schema"] = self.schema.jsonValue()
        manifest_path = f"{self.path}/manifest-{result.version:06}.json"
        if not Files(self.spark).publish_json(manifest_path, manifest):
            raise FileExistsError(
                f"{manifest_path} exists already. Use a new path or the newest version."
            )
        return result

    def _with_blocks(self, blocks: list[Block]) -> "ShardSet":
        return replace(
            self, blocks=tuple(sorted(blocks, key=lambda block: block.shard))
        )

    def _pieces(
        self, transfers: list[Transfer]
    ) -> list[tuple[Block, list[int], list[int]]]:
        """Return each block with its split offsets in bytes and the target shard of each piece.

        A shard's blocks form one contiguous byte range: retained data first, then each transfer.
        """
        outgoing, split_plan = defaultdict(list), []
        for transfer in transfers:
            outgoing[transfer.giver].append(transfer)
        sizes = self.sizes
        for shard, blocks in groupby(self.blocks, lambda block: block.shard):
            transfer_sizes = [transfer.size for transfer in outgoing[shard]]
            ends = list(
                accumulate(transfer_sizes, initial=sizes[shard] - sum(transfer_sizes))
            )
            shards, start = [
                shard,
                *(transfer.taker for transfer in outgoing[shard]),
            ], 0
            for block in blocks:
                first, last = bisect_right(ends, start), bisect_left(
                    ends, start + block.size
                )
                offsets = [end - start for end in ends[first:last]]
                split_plan.append((block, offsets, shards[first : last + 1]))
                start += block.size
        return split_plan

    def _cut(self, splits: dict[str, tuple[int, list[int]]]) -> DataFrame:
        """Read the blocks to be split and add each row's output block index as ``block``."""
        size = row_size("row.text")
        group_window = Window.partitionBy("folder", "content")
        df = (
            self._read_blocks(splits, "first_piece int, offsets array<long>")
            .withColumn("content", xxhash64("row.text"))
            .withColumn(
                "end", F.sum(size).over(Window.partitionBy("folder").orderBy("place"))
            )
            .withColumns(
                {
                    "group_end": F.max("end").over(group_window),
                    "group": F.sum(size).over(group_window),
                }
            )
        )
        is_small_group = col("group") <= max(block.largest_row for block in self.blocks)
        midpoint = when(is_small_group, col("group_end") - col("group") / 2).otherwise(
            col("end") - size / 2
        )
        split_index = F.size(F.filter("offsets", lambda offset: offset <= midpoint))
        return df.withColumn("block", col("first_piece") + split_index)

    def _read_blocks(
        self, metadata: dict[str, tuple], metadata_schema: str
    ) -> DataFrame:
        """Read the block folders in ``metadata`` and join each folder's values to its rows."""
        df = self._scan([literal_path(f"{self.path}/{folder}") for folder in metadata])
        metadata_rows = [(folder, *values) for folder, values in metadata.items()]
        metadata_df = self.spark.createDataFrame(
            metadata_rows, f"folder string, {metadata_schema}"
        )
        return df.join(broadcast(metadata_df), "folder")

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*folders)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            struct("*").alias("row"),
            substring_index(substring_index(metadata.file_path, "/", -3), "/", 2).alias(
                "folder"
            ),
            metadata.row_index.alias("place"),
        )

    def _write_blocks(self, df: DataFrame, shards: list[int]) -> list[Block]:
        """Write the ``row`` structs to one file per ``block`` and return each file's metadata."""
        partition_col = "block"
        existing_cols = {name.lower() for name in self.schema.names}
        while partition_col in existing_cols:
            partition_col += "_"
        folder = f"{self.path}/blocks-{uuid.uuid4().hex[:12]}"
        (
            df.select("row.*", col("block").cast("int").alias(partition_col))
            .repartitionById(len(shards), partition_col)
            .sortWithinPartitions(partition_col, xxhash64("text"), "doc_id")
            .write.option("maxRecordsPerFile", 0)
            .parquet(folder, partitionBy=partition_col)
        )
        size = row_size("row.text")
        stats_df = (
            self._scan([literal_path(folder)])
            .groupBy(substring_index("folder", "=", -1).cast("int"), "folder")
            .agg(count("*"), F.sum(size), F.max(size))
        )
        return [
            Block(shards[block_id], *rest)
            for block_id, *rest in sorted(stats_df.collect())
        ]
