"""Encode training rows as compact binned records for tree training.

Each feature is discretized into 128 bins of roughly equal frequency, and the target is quantized
to an integer. Integer sums are exact in any order, so the trained model is the same regardless of
the number of tasks or how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from meterworks.models.arrays import (
    to_matrix,
    to_single_row_table,
    group_indices_by_key,
)
from meterworks.models.base import NoTrainingRowsError
from meterworks.models.trees import LEAF, Trees
from meterworks.operators.features import TARGET
from meterworks.plans.batches import limit_arrow_batch_size
from meterworks.plans.workspace import briefly_stored, checkpoint, free_shuffles

BINS = 128
TARGET_STEPS = 2**22

# Bin edges are quantiles of all values after rounding them up to this many significant bits.
EDGE_BITS = 12

BLOCK_ROWS = 131_072
MIN_PARTITION_ROWS = 4096
MAX_PARTITION_ROWS = 4_000_000

# Column identifying the model a row belongs to, and its value when there is only one model.
GROUP = "model_number"
FLEET_GROUP_ID = 0

BLOCKS_SCHEMA = f"{GROUP} long, records binary"


def ticket() -> Column:
    """Return the row hash used as the key for all random sampling of feature rows."""
    return F.hash("device_id", "ts").alias("ticket")


def binned_row_dtype(n_inputs: int) -> np.dtype:
    """Return the structured dtype of a binned row."""
    return np.dtype([("bins", "u1", (n_inputs,)), ("target", "<i4"), ("ticket", "<u4")])


def _count_rounded_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mantissas, exponents = np.frexp(values)
    rounded = np.ldexp(np.ceil(mantissas * 2**EDGE_BITS), exponents - EDGE_BITS)
    return np.unique(rounded, return_counts=True)


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute upper bin edges from sorted distinct values, with one bin per value if they fit."""
    if len(values) > BINS:
        ranks = np.arange(1, BINS + 1) * counts.sum()
        values = np.unique(values[np.searchsorted(counts.cumsum() * BINS, ranks)])
    return np.pad(values, (0, BINS - len(values)), "edge")


class Grid(NamedTuple):
    """Quantization grid holding the bin edges of each feature and the target range."""

    edges: np.ndarray
    low: float
    high: float

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> "Grid":
        """Compute the grid from in-memory data within a single task."""
        return cls(
            np.stack(
                [_compute_bin_edges(*_count_rounded_values(values)) for values in x.T]
            ),
            y.min(),
            y.max(),
        )

    @property
    def step(self) -> float:
        """The quantization step size of the target."""
        return (self.high - self.low) / TARGET_STEPS

    def encode(
        self, x: np.ndarray, y: np.ndarray, row_hashes: np.ndarray
    ) -> np.ndarray:
        """Encode rows as ``binned_row_dtype`` records."""
        records = np.empty(len(y), binned_row_dtype(len(self.edges)))
        records["bins"] = np.column_stack(list(map(np.searchsorted, self.edges, x.T)))
        records["target"], records["ticket"] = (
            np.rint((y - self.low) / (self.step or 1)),
            row_hashes,
        )
        return records

    def decode(self, trees: Trees) -> Trees:
        """Convert trees fitted on binned records to raw units, with outputs relative to ``low``."""
        is_split = trees.feature != LEAF
        value = trees.value * self.step
        value[is_split] = self.edges[
            trees.feature[is_split], trees.value[is_split].astype(int)
        ]
        return trees._replace(value=value)


class BinnedRows(NamedTuple):
    """Binned training data: each group's grid, row count and serialized record blocks."""

    grids: dict[int, Grid]
    sizes: dict[int, int]
    blocks: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, inputs: Sequence[str]) -> "BinnedRows":
        """Bin materialized feature rows per ``GROUP``, which must have low cardinality."""
        binned = cls._planned(rows, inputs)
        checkpointed_df = checkpoint(binned.blocks)
        free_shuffles(binned.blocks)
        return binned._replace(blocks=checkpointed_df)

    @classmethod
    @contextmanager
    def briefly(cls, rows: DataFrame, inputs: Sequence[str]) -> Iterator["BinnedRows"]:
        """Bin all rows as the single group ``FLEET_GROUP_ID`` and remove the records on exit."""
        binned = cls._planned(rows.withColumn(GROUP, lit(FLEET_GROUP_ID)), inputs)
        with briefly_stored(binned.blocks) as stored_df:
            yield binned._replace(blocks=stored_df)

    @classmethod
    def _planned(cls, rows: DataFrame, inputs: Sequence[str]) -> "BinnedRows":
        """Build a plan that encodes rows map-side and evenly repartitions only the records."""
        limit_arrow_batch_size(rows.sparkSession)
        rows = rows.select(GROUP, *inputs, TARGET, ticket())
        group_stats = (
            rows.groupBy(GROUP).agg(count("*"), F.min(TARGET), F.max(TARGET)).collect()
        )
        if not group_stats:
            raise NoTrainingRowsError
        edges = _compute_edges_by_group(rows, inputs)
        grids = {
            group: Grid(edges[group], low, high) for group, _, low, high in group_stats
        }
        sizes = {group: n for group, n, _, _ in sorted(group_stats)}
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        n_rows = sum(sizes.values())
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = 1 + max(
            n_rows // MAX_PARTITION_ROWS, min(n_cores - 1, n_rows // MIN_PARTITION_ROWS)
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, block in _iter_group_blocks(batches):
                columns = (np.asarray(block[name]) for name in (TARGET, "ticket"))
                records = grids[group].encode(to_matrix(block, inputs), *columns)
                positions = offsets[group] + (
                    records["ticket"] / 2**32 * sizes[group]
                ).astype(int)
                partition_ids, row_indices = zip(
                    *group_indices_by_key(positions * n_partitions // n_rows)
                )
                payloads = [records[indices].tobytes() for indices in row_indices]
                keys = {
                    "task": np.array(partition_ids, np.int32),
                    GROUP: [group] * len(partition_ids),
                }
                yield pa.record_batch({**keys, "records": payloads})

        def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, block in coalesce_blocks(
                batches, BLOCK_ROWS * binned_row_dtype(len(inputs)).itemsize
            ):
                yield pa.record_batch({GROUP: [group], "records": [bytes(block)]})

        blocks_df = (
            rows.mapInArrow(encode_batches, f"task int, {BLOCKS_SCHEMA}")
            .repartitionById(n_partitions, "task")
            .drop("task")
        )
        if len(sizes) > 1:
            blocks_df = blocks_df.sortWithinPartitions(GROUP)
        return cls(grids, sizes, blocks_df.mapInArrow(merge_blocks, BLOCKS_SCHEMA))


def coalesce_blocks(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, bytearray]]:
    """Concatenate consecutive blocks of the same group up to roughly ``target_bytes``."""
    current_group, buffer = None, bytearray()
    for batch in batches:
        for group, records in zip(batch[GROUP].to_pylist(), batch["records"]):
            if buffer and (group != current_group or len(buffer) >= target_bytes):
                yield current_group, buffer
                buffer = bytearray()
            current_group = group
            buffer += records.as_py()
    if buffer:
        yield current_group, buffer


def _iter_group_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Buffer batches up to roughly ``BLOCK_ROWS`` rows, then yield the buffered rows by group."""
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < BLOCK_ROWS
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        table = pa.Table.from_batches(buffer)
        yield from (
            (group, table.take(indices))
            for group, indices in group_indices_by_key(np.asarray(table[GROUP]))
        )


def _compute_edges_by_group(
    rows: DataFrame, inputs: Sequence[str]
) -> dict[int, np.ndarray]:
    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, block in _iter_group_blocks(batches):
            for feature, column in enumerate(to_matrix(block, inputs).T):
                values, counts = _count_rounded_values(column)
                keys = {
                    GROUP: np.full(len(counts), group),
                    "feature": np.full(len(counts), feature),
                }
                yield pa.record_batch({**keys, "value": values, "n": counts})

    def compute_quantiles(key: tuple, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        edges = _compute_bin_edges(np.asarray(counts["value"]), np.asarray(counts["n"]))
        return to_single_row_table(
            group=key[0].as_py(), feature=key[1].as_py(), edges=edges
        )

    edges_df = (
        rows.mapInArrow(
            count_values, f"{GROUP} long, feature long, value double, n long"
        )
        .groupBy(GROUP, "feature", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy(GROUP, "feature")
        .applyInArrow(
            compute_quantiles, "group long, feature long, edges array<double>"
        )
    )
    edges = {}
    for group, feature, values in edges_df.collect():
        edges.setdefault(group, np.empty((len(inputs), BINS)))[feature] = values
    return edges
