"""Near-duplicate detection using locality-sensitive hashing (LSH) over shingle sets.

1. Group documents with identical shingle sets into equivalence classes, one representative each.
2. Hash each signature band to a bucket and compare its members with the leader (the minimum id).
   This takes linear time and resolves a cluster of near duplicates of any size.
3. Process buckets that still span multiple components in tiles: compare members outside the largest
   component with each other and with that component. No bucket is capped or skipped.
   When a shared passage makes a bucket large, an exact filter first prunes members with too many
   unique shingles to match. Heavily overlapping buckets are pooled so that their members are not
   reshuffled for every band.

Candidate pairs in a tile are filtered by signature before texts are joined in to verify them on
full shingle sets. Each tile emits a spanning forest instead of all matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from meterworks.llm.arrays import (
    binary_to_rows,
    list_sums,
    lengths_to_offsets,
    explode_indices,
)
from meterworks.llm.components import connected_components, merge_labels
from meterworks.llm.minmax_hash import MinMaxHash
from meterworks.llm.texts import blocks
from meterworks.llm.tiles import replicate_to_tiles, salted_join, map_tiles, sides
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import materialize_and_clean_up, materialize

# Target number of documents per tile side. Long documents are weighted as multiple documents.
CHUNK_DOCS = 256
SHINGLES_PER_DOC = 2048

# A bucket is large if it has more than this many chunks outside its largest component.
LARGE_BUCKET_CHUNKS = 8


def near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash(), chunk_docs: int = CHUNK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and that document is kept.
    Texts are compared in full. Null texts and texts without words never match. Rows with a null id
    never match and are kept. Duplicate rows get the same result. Other columns are ignored.
    ``chunk_docs`` affects how the work is partitioned, but not the result.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = materialize(
        texts.select("doc_id", scheme.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        ),
        "sketches",
    )
    classes = materialize(
        sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("node"), count("*").alias("n_rows")
        ),
        "classes",
    )
    nodes = classes.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    texts = texts.withColumnRenamed("doc_id", "node")
    labelled_classes = materialize_and_clean_up(
        docs.sparkSession,
        lambda: classes.join(
            _find_duplicate_components(nodes, texts, scheme, chunk_docs), "node", "left"
        ).select(
            "fingerprint", "n_rows", coalesce("component", "node").alias("component")
        ),
        "labelled-classes",
    )
    is_unmatchable = col("doc_id").isNull() | (col("n_shingles") == 0)
    component = when(is_unmatchable, col("doc_id")).otherwise(col("component"))
    return salted_join(sketches, labelled_classes, "fingerprint", "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by ``near_duplicates``, preserving all columns.

    Duplicate rows are reduced to one. Different texts sharing an id are kept or dropped together.
    """
    duplicate_ids = materialize_and_clean_up(
        docs.sparkSession,
        lambda: near_duplicates(docs, scheme)
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("doc_id").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1)),
        "exceptions",
    )
    kept_docs = lookup_join(
        docs, duplicate_ids.select("doc_id"), "doc_id", ["text"], "anti"
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_kept_ids.isEmpty():
        deduplicated = lookup_join(
            docs, repeated_kept_ids, "doc_id", ["text"], "semi"
        ).dropDuplicates(["doc_id", "text"])
        kept_docs = kept_docs.unionByName(deduplicated)
    return kept_docs.to(docs.schema)


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, scheme: MinMaxHash, chunk_docs: int
) -> DataFrame:
    members = _get_bucket_members(nodes, scheme)
    candidate_ids = materialize(members.select("node").distinct(), "candidate-ids")
    signatures = materialize(
        nodes.join(candidate_ids, "node").select("node", "signature"), "signatures"
    )
    texts = materialize(
        lookup_join(texts, candidate_ids, "node", ["text"], "semi").distinct(),
        "candidates",
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        schema = "tile long, left boolean, right boolean, band int, node long, component long"
        rows = tiles.select("tile", "left", "right", "band", "node", "component")
        with_signatures = rows.join(signatures, "node").select(
            *rows.columns, "signature"
        )
        candidates = map_tiles(
            with_signatures,
            partial(_filter_candidate_rows, scheme),
            f"{schema}, signature binary",
        )
        with_texts = candidates.join(texts, "node")
        return map_tiles(with_texts, partial(confirm_links, scheme), "a long, b long")

    initial_components = connected_components(
        find_edges(_build_leader_tiles(members, chunk_docs))
    )
    unresolved = filter_multi_component_buckets(
        members.filter(col("n_rows") > 2)
        .join(initial_components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    is_large_bucket = col("inner_weight") > LARGE_BUCKET_CHUNKS * chunk_docs
    if not unresolved.filter(is_large_bucket).isEmpty():
        large_bucket_docs = (
            unresolved.filter(is_large_bucket)
            .select("node", "component")
            .distinct()
            .join(texts, "node")
        )
        pruned = unresolved.filter(is_large_bucket).join(
            find_cross_component_candidates(large_bucket_docs, scheme), "node", "semi"
        )
        unresolved = filter_multi_component_buckets(
            materialize(
                unresolved.filter(~is_large_bucket).unionByName(pruned),
                "thinned-members",
            )
        )
    remaining_edges = find_edges(build_cross_component_tiles(unresolved, chunk_docs))
    return connected_components(
        initial_components.toDF("a", "b").union(remaining_edges)
    )


def _get_bucket_members(nodes: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's leader, size and weight."""
    band_values = substring(
        "signature", col("band") * scheme.band_rows + 1, scheme.band_rows
    )
    band_index = explode(sequence(lit(0), lit(scheme.bands - 1)))
    bands = nodes.withColumn("band", band_index).select(
        xxhash64("band", band_values).alias("bucket"),
        "band",
        "node",
        ceil(col("n_shingles") / SHINGLES_PER_DOC).alias("weight"),
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        count("*").alias("n_rows"),
        F.sum("weight").alias("bucket_weight"),
    )
    candidate_buckets = materialize(buckets.filter(col("n_rows") > 1), "buckets")
    return materialize(
        salted_join(bands, candidate_buckets, "bucket", "node"), "members"
    )


def _build_leader_tiles(members: DataFrame, chunk_docs: int) -> DataFrame:
    """Build tiles with a bucket leader on the left and a chunk of its members on the right."""
    # Round up to a power of four so that a pair sharing many buckets maps to only a few tiles.
    min_tiles = ceil(col("bucket_weight") / chunk_docs)
    n_tiles = F.pow(4, ceil(log(4.0, min_tiles))).cast("long")
    return (
        members.filter(col("node") != col("leader"))
        .withColumn(
            "tile", xxhash64("leader", n_tiles, pmod(xxhash64("node"), n_tiles))
        )
        .selectExpr("tile", "stack(2, leader, true, node, false) AS (node, left)")
        .distinct()
        .withColumns({"right": ~col("left"), "band": lit(0), "component": col("node")})
    )


def filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds each bucket's ``largest`` component and ``inner_weight``, the total weight of the others.
    """
    members = members.select("bucket", "band", "node", "weight", "component")
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_rows")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component")).alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("inner_weight"),
        F.sum("n_rows").alias("n_rows"),
    )
    multi_component_buckets = materialize(
        buckets.filter(col("inner_weight") > 0), "divided-buckets"
    )
    return materialize(
        salted_join(members, multi_component_buckets, "bucket", "node"),
        "unsettled-members",
    )


def build_cross_component_tiles(unresolved: DataFrame, chunk_docs: int) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its ``largest`` component.

    A near-duplicate cluster collides with texts just below the threshold in almost every band, so
    buckets with the same largest component are pooled whenever that reduces row replication.
    """
    members = unresolved.withColumns(
        {"centre": col("largest.component"), "outer_weight": col("largest.weight")}
    ).drop("n_rows")
    weight = col("weight")
    is_inner = col("component") != col("centre")
    weight_cols = ["inner_weight", "outer_weight"]
    chunk_counts = [ceil(col(name) / chunk_docs) for name in weight_cols]
    pool = struct(
        xxhash64("centre").alias("bucket"), lit(0).alias("band"), *weight_cols
    )
    pools = (
        members.groupBy("centre", "node", "component", "weight")
        .agg(F.sum(chunk_counts[0]).alias("copies"), count("*").alias("n_rows"))
        .groupBy("centre")
        .agg(
            F.sum(when(is_inner, weight)).alias("inner_weight"),
            F.sum(when(~is_inner, weight)).alias("outer_weight"),
            (F.sum(weight * col("copies")) / F.sum(weight)).alias("copies_apart"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(chunk_counts[0] < col("copies_apart"))
        .select("centre", "n_rows", pool.alias("pool"))
    )
    pooled_members = (
        salted_join(members, materialize(pools, "pools"), "centre", "node", "left")
        .withColumn("pool", coalesce("pool", struct("bucket", "band", *weight_cols)))
        .select("node", "component", "centre", "pool.*")
        .distinct()
    )
    return replicate_to_tiles(
        pooled_members, ["bucket"], is_inner, chunk_counts, spread_by="node"
    )


def find_cross_component_candidates(docs: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Return each ``node`` that could match a document in another component.

    ``docs`` has ``node``, ``component`` and ``text`` columns. A match covers at least ``percent``
    of a text's shingles, so at least that many must also occur in other components.
    """
    shingle_sets = docs.select(
        "node", "component", scheme.shingles("text").alias("set")
    )
    shingle_col = explode_outer("set").alias("shingle")
    shingles = materialize(
        shingle_sets.select(
            "node", "component", size("set").alias("size"), shingle_col
        ),
        "shingles",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n_rows"),
        (F.min("component") != F.max("component")).alias("shared"),
    )
    return (
        salted_join(
            shingles,
            materialize(shingle_stats.filter("shared"), "shared"),
            "shingle",
            "node",
        )
        .groupBy("node", "size")
        .count()
        .filter(100 * col("count") >= scheme.percent * col("size").cast("long"))
        .select("node")
    )


def _find_candidate_pairs(
    scheme: MinMaxHash, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass the signature filter, sorted by left index.

    A pair must share a band. Pairs that share a band earlier than the tile's are handled there.
    """
    left, right, is_self_join = sides(tile)
    signatures = binary_to_rows(tile["signature"], np.uint8, scheme.width)
    components = tile["component"].to_numpy()
    hash_matches = signatures[left, None] == signatures[right]
    is_candidate = hash_matches.sum(axis=2, dtype=np.uint16) >= scheme.least_agreement
    is_candidate &= components[left, None] != components[right]
    a, b = np.nonzero(np.triu(is_candidate) if is_self_join else is_candidate)
    band_matches = (
        hash_matches[a, b].reshape(-1, scheme.bands, scheme.band_rows).all(axis=2)
    )
    is_first_match = band_matches.any(axis=1) & (
        band_matches.argmax(axis=1) >= tile["band"][0].as_py()
    )
    return left[a[is_first_match]], right[b[is_first_match]]


def _filter_candidate_rows(scheme: MinMaxHash, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows of a tile that belong to a candidate pair."""
    return tile.take(np.union1d(*_find_candidate_pairs(scheme, tile)))


def _encode_shingle_sets(
    scheme: MinMaxHash, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles encoded by rank across all texts, and the size of each shingle set.

    Hashing uses many times the input size in memory, so texts are processed in small blocks.
    """
    block_shingles, block_offsets = zip(*map(scheme.shingle_sets, blocks(column)))
    sorted_shingles = np.concatenate(block_shingles)
    sorted_shingles.sort()
    ranks = [
        np.searchsorted(sorted_shingles, shingles).astype(np.int32)
        for shingles in block_shingles
    ]
    return np.concatenate(ranks), np.concatenate(
        [np.diff(offsets) for offsets in block_offsets]
    )


def confirm_links(scheme: MinMaxHash, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by Jaccard similarity and return a spanning forest over components."""
    a, b = _find_candidate_pairs(scheme, tile)
    shingles, sizes = _encode_shingle_sets(scheme, tile["text"])
    offsets = lengths_to_offsets(sizes)
    component_ids, components = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    labels = np.arange(len(component_ids))
    row_by_shingle = np.full(len(shingles), -1, np.int32)

    rows, starts = np.unique(a, return_index=True)
    for row, candidates in zip(rows, np.split(b, starts[1:])):
        candidates = candidates[
            labels[components[candidates]] != labels[components[row]]
        ]
        row_by_shingle[shingles[offsets[row] : offsets[row + 1]]] = row
        parent_indices, element_indices = explode_indices(sizes[candidates])
        is_shared = (
            row_by_shingle[
                shingles[offsets[candidates][parent_indices] + element_indices]
            ]
            == row
        )
        n_shared = list_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            100 * n_shared
            >= scheme.percent * (sizes[row] + sizes[candidates] - n_shared)
        ]
        merge_labels(
            labels, np.full(len(matches), components[row]), components[matches]
        )
    relabelled = np.flatnonzero(labels != np.arange(len(component_ids)))
    return pa.record_batch(
        {"a": component_ids[relabelled], "b": component_ids[labels[relabelled]]}
    )
