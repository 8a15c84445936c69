"""Salting and tiling helpers that split arbitrarily large groups into task-sized chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterworks.plans.spreading import repartition_by_keys

# Only the largest groups are salted. Every other group has less than 1 / SALTED_GROUPS of the rows.
SALTED_GROUPS = 4096
ROWS_PER_SALT = 128
MAX_SALTS = 1024


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per ``key``, salting skewed keys.

    ``groups_df.n_rows`` is the row count of each key in ``df``. Rows in large groups are salted
    with a hash of ``spread_by``.
    """
    required_salts = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        groups_df.filter(required_salts > 1)
        .orderBy(desc("n_rows"), key)
        .limit(SALTED_GROUPS)
        .select(key, required_salts.alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    left = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    right = groups_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def replicate_to_tiles(
    df: DataFrame,
    group: Sequence[str],
    inner: Column,
    chunks: Sequence[Column],
    spread_by: str,
) -> DataFrame:
    """Replicate rows so each inner row is paired with each row of its group in exactly one tile.

    ``chunks`` gives the number of chunks that a group's inner and outer rows are hashed into. A
    tile pairs two chunks, whose rows are flagged ``left`` and ``right``, or an inner chunk with
    itself, whose rows have both flags. Outer rows are never paired with each other.
    """
    (n_inner, n_outer), row_hash = chunks, xxhash64(spread_by, *group)
    chunk_id = when(inner, pmod(row_hash, n_inner)).otherwise(
        n_inner + pmod(row_hash, n_outer)
    )
    other_chunk_ids = sequence(
        lit(0), when(inner, n_inner + n_outer).otherwise(n_inner) - 1
    )
    tile_columns = {
        "tile": xxhash64(*group, least("_own", "_other"), greatest("_own", "_other")),
        "left": col("_own") <= col("_other"),
        "right": col("_own") >= col("_other"),
    }
    paired_df = df.withColumn("_own", chunk_id).withColumn(
        "_other", explode(other_chunk_ids)
    )
    return paired_df.withColumns(tile_columns).drop("_own", "_other")


def sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return a tile's left and right row indices, and whether both sides are the same rows."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(False)) for side in ("left", "right")
    )
    return left, right, len(left) + len(right) > len(tile)


def map_tiles(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the rows of each ``tile``.

    Most tiles are tiny, so they are sliced from sorted batches to avoid an Arrow stream per tile.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, current_tile_id = [], None
        for batch in batches:
            tile_ids, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            results = []
            for tile_id, start, stop in zip(
                tile_ids, starts, [*starts[1:], len(batch)]
            ):
                if buffer and tile_id != current_tile_id:
                    results.append(kernel(pa.concat_batches(buffer)))
                    buffer = []
                buffer.append(batch[start:stop])
                current_tile_id = tile_id
            if results:
                yield pa.concat_batches(results)
        if buffer:
            yield kernel(pa.concat_batches(buffer))

    return (
        repartition_by_keys(df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
