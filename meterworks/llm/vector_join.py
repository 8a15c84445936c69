"""Exact cosine similarity self-join of a vector table, using pivot-based partitioning.

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most
``r = sqrt(2 - 2t)``. Each vector's home cell is the Voronoi cell of its nearest pivot. By the
triangle inequality, it can match a vector in another cell only if that cell's pivot is at most
``2r`` further away than its own, and it lies within ``r`` of the hyperplane between the two. It is
then replicated to that cell as a "visitor". Replication goes in only one direction between any two
cells, so each candidate pair is compared exactly once and cells are joined independently.

The choice of pivots affects pruning but never the result. Pruning works well on clustered vectors.
It is ineffective on uniformly distributed high-dimensional vectors, where the cost is quadratic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    md5,
    size,
    unhex,
    when,
    zeroifnull,
)

from meterworks.llm.arrays import lengths_to_offsets, explode_indices
from meterworks.llm.components import connected_components, merge_labels
from meterworks.llm.tiles import replicate_to_tiles, salted_join, map_tiles, sides
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import materialize

CHUNK_VECTORS = 4096
MAX_PIVOTS = 2048
PIVOT_DIMENSIONS = 4096
MATMUL_BATCH_ROWS = 256

# Upper bounds on rounding error: for a cosine or squared distance, and for a distance near zero.
ROUNDING_TOLERANCE = 1e-9
SQRT_ROUNDING_TOLERANCE = 1e-6


def find_similar_vectors(
    embeddings_df: DataFrame, threshold: float = 0.9, chunk_vectors: int = CHUNK_VECTORS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. ``component_id`` is the lowest ID in the connected component, and that
    vector is marked as ``kept``. A vector has no links if it or its ID is null, if it is empty or
    all zeros, or if it contains a null or non-finite value. Vectors of different lengths are never
    linked. Identical vectors, including duplicate rows, are linked to each other and deduplicated
    before the join. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}.")
    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < float("inf"))
        & exists("embedding", lambda x: x != 0)
    )
    hashed_df = embeddings_df.select(
        col("vec_id").cast("long"),
        "embedding",
        when(is_valid, unhex(md5(col("embedding").cast("string")))).alias("digest"),
    )
    distinct_df = materialize(
        hashed_df.filter(col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("n_rows")),
        "vectors",
    )
    tiles_df = _build_cell_tiles(distinct_df, (2 - 2 * threshold) ** 0.5, chunk_vectors)
    links_df = materialize(
        map_tiles(
            tiles_df,
            partial(_join_tile, threshold),
            "node long, n_links long, lowest long",
        ),
        "vector-links",
    )
    components_df = connected_components(
        links_df.selectExpr("node AS a", "lowest AS b")
    )
    labelled_df = materialize(
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(components_df, "node", "left")
        .drop("embedding"),
        "labelled-vectors",
    )
    valid_df = hashed_df.filter(col("digest").isNotNull()).drop("embedding")
    all_rows_df = salted_join(valid_df, labelled_df, "digest", "vec_id").unionByName(
        hashed_df.filter(col("digest").isNull()).select("vec_id"),
        allowMissingColumns=True,
    )
    component_id = coalesce("component", "node", "vec_id")
    return all_rows_df.select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("n_rows") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_cell_tiles(
    distinct_df: DataFrame, radius: float, chunk_vectors: int
) -> DataFrame:
    """Replicate each vector to the tiles of its home cell and its assigned neighboring cells."""
    n_pivots = min(MAX_PIVOTS, distinct_df.count() // chunk_vectors + 2)
    pivot_sample = (
        distinct_df.orderBy("digest").limit(n_pivots).select("embedding").toArrow()
    )
    pivots = _normalize_rows(
        _to_scaled_matrix(pivot_sample["embedding"].combine_chunks())
    )[:, :PIVOT_DIMENSIONS]
    vectors_df = distinct_df.select("node", "n_rows", "embedding")
    schema = f"{vectors_df.schema.toDDL()}, home long, cells array<long>"
    assigned_df = (
        materialize(
            vectors_df.mapInArrow(
                partial(_assign_cells_in_batches, pivots, radius), schema
            ),
            "placed-vectors",
        )
        .withColumn("pivot", explode("cells"))
        .withColumn("at_home", col("pivot") == col("home"))
        .withColumn("cell", size("embedding").cast("long") * MAX_PIVOTS + col("pivot"))
        .select(*vectors_df.columns, "cell", "at_home")
    )
    is_home_cell = col("at_home")
    cell_sizes_df = assigned_df.groupBy("cell").agg(
        ceil(count_if(is_home_cell) / chunk_vectors).alias("home_chunks"),
        ceil(count_if(~is_home_cell) / chunk_vectors).alias("visitor_chunks"),
    )
    nonempty_cells_df = materialize(
        cell_sizes_df.filter(col("home_chunks") > 0), "cells"
    )
    return replicate_to_tiles(
        lookup_join(assigned_df, nonempty_cells_df, "cell", ["node"], "inner"),
        group=["cell"],
        inner=is_home_cell,
        chunks=[col("home_chunks"), col("visitor_chunks")],
        spread_by="node",
    ).select("tile", "left", "right", *vectors_df.columns)


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two to keep squares finite."""
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=1)))
    matrix[explode_indices(lengths)] = column.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_norm_sums = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)
    return np.maximum(sq_norm_sums - 2 * points @ pivots[:, : points.shape[1]].T, 0)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a mask of all cells it is assigned to."""
    sq_dists = _squared_distances(points, pivots)
    home_cell = sq_dists.argmin(axis=1)[:, None]
    home_sq_dist = sq_dists.min(axis=1)[:, None]
    pivot_dists = np.sqrt(_squared_distances(pivots[home_cell[:, 0]], pivots))
    margin = 2 * radius + SQRT_ROUNDING_TOLERANCE
    in_range = np.sqrt(sq_dists) - np.sqrt(home_sq_dist) <= margin
    in_range &= (
        sq_dists - home_sq_dist
        <= margin * (pivot_dists + SQRT_ROUNDING_TOLERANCE) + ROUNDING_TOLERANCE
    )
    cells = np.arange(len(pivots))
    can_replicate = (cells < home_cell) == ((cells + home_cell) % 2 == 1)
    return home_cell[:, 0], in_range & can_replicate | (cells == home_cell)


def _assign_cells_in_batches(
    pivots: np.ndarray, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MATMUL_BATCH_ROWS):
            rows = batch[start : start + MATMUL_BATCH_ROWS]
            # Dropping dimensions can only reduce distances, so no matches are missed.
            points = _normalize_rows(_to_scaled_matrix(rows["embedding"]))[
                :, : pivots.shape[1]
            ]
            home_cell, mask = assign_cells(points, pivots, radius)
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1]
            )
            yield rows.append_column("home", pa.array(home_cell)).append_column(
                "cells", cells
            )


def _join_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the linked row count and lowest reachable ID for each linked vector in a tile."""
    tile = tile.sort_by("node")
    left, right, is_self_join = sides(tile)
    vectors = _to_scaled_matrix(tile["embedding"])
    row_counts = tile["n_rows"].to_numpy()
    unit_vectors = _normalize_rows(vectors)
    sq_norms = (vectors**2).sum(axis=1)
    right_matrix = unit_vectors[right].T
    labels = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)

    for start in range(0, len(left), MATMUL_BATCH_ROWS):
        left_rows = left[start : start + MATMUL_BATCH_ROWS]
        right_offset = start * is_self_join
        cosines = unit_vectors[left_rows] @ right_matrix[:, right_offset:]
        candidates = np.flatnonzero(cosines >= threshold - ROUNDING_TOLERANCE)
        i, j = np.divmod(candidates, max(cosines.shape[1], 1))
        a, b = left_rows[i], right[right_offset + j]
        is_linked = (a < b) | (not is_self_join)
        # Recompute borderline pairs so the result does not depend on matmul summation order.
        borderline = np.flatnonzero(
            cosines.ravel()[candidates] < threshold + ROUNDING_TOLERANCE
        )
        for chunk in np.array_split(borderline, len(borderline) // CHUNK_VECTORS + 1):
            dot_products = (vectors[a[chunk]] * vectors[b[chunk]]).sum(axis=1)
            is_linked[chunk] &= (
                dot_products / np.sqrt(sq_norms[a[chunk]] * sq_norms[b[chunk]])
                >= threshold
            )
        a, b = a[is_linked], b[is_linked]
        np.add.at(n_links, a, row_counts[b])
        np.add.at(n_links, b, row_counts[a])
        merge_labels(labels, a, b)

    nodes = tile["node"].to_numpy()
    result = pa.record_batch(
        {"node": nodes, "n_links": n_links, "lowest": nodes[labels]}
    )
    return result.filter(n_links > 0)
