"""Mix corpus sources according to target weights, with a cap on epochs per source.

Target sizes are computed by capped water-filling. Each document is repeated once per full epoch
of its source, and a seeded sample of documents makes up the remaining fractional epoch.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterworks.plans.joins import lookup_join
from meterworks.plans.segments import Segments
from meterworks.plans.series import with_row_number
from meterworks.plans.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Maps a source's name and rank columns to its weight. Ranks are 0-based, by code point, nulls last.
Weights = Callable[[Column, Column], Column]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    return lambda source, rank: coalesce(
        *(when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to the sorted sources in round-robin order."""
    return lambda source, rank: get(
        lit(list(weights)), (rank % len(weights)).cast("int")
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


def water_fill(sources_df: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a materialized DataFrame of each source's ``source_size`` and ``weight``.

    A budget of ``epochs`` times the total size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed until none exceeds its
    cap. If all sources with a positive weight are capped, the mix is smaller than requested.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = level * weight > cap
        total_size, capped_size, uncapped_weight, n_capped, n_invalid = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
            count("*") - count_if((weight >= 0) & (weight < float("inf"))),
        ).first()
        if n_invalid:
            raise ValueError("Every source needs a finite weight of at least 0.")
        if not uncapped_weight or n_capped == prev_n_capped:
            return sources_df.withColumn(
                "target", least(cap, level * weight).cast("double")
            )
        level = max(level, (epochs * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row in ``docs_df`` (``doc_id``, ``source``, ``text``).

    The result also includes ``doc_id``, ``source``, the row's ``size`` in words, and its source's
    ``source_size`` and ``target``. Each source is within half a document of its target, and
    ``copies`` never exceeds ``ceil(max_epochs)``. Null is treated as a separate source. Null and
    empty texts have size 0 and are included only in full epochs. Rows with the same id, source
    and text are sampled together as one document. Other columns are ignored.
    """
    sizes_df = _compute_doc_sizes(docs_df, seed)
    joined_df = lookup_join(
        sizes_df,
        _build_sampling_rules(sizes_df, weights, epochs, max_epochs),
        "key",
        ["draw"],
        "inner",
    )
    copies = _copy_count(col("size") > 0).alias("copies")
    return joined_df.select("doc_id", "source", "size", "source_size", "target", copies)


def mix(
    docs_df: DataFrame,
    weights: Weights,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs_df`` by its ``plan_mix`` copy count, preserving all columns.

    Each row needs only its source's sampling rule, which avoids a document-level join on the texts.
    """
    rules_df = _build_sampling_rules(
        _compute_doc_sizes(docs_df, seed), weights, epochs, max_epochs
    )
    joined_df = lookup_join(
        docs_df.select(struct("*").alias("row"), *_marks(seed)),
        rules_df,
        "key",
        ["draw"],
    )
    repeats = array_repeat(lit(0), _copy_count(col("row.text").rlike(WORD)).cast("int"))
    return joined_df.withColumn("repeat", explode(repeats)).select("row.*")


def _marks(seed: int) -> list[Column]:
    """Return the source's null-safe join ``key`` (nulls sort last) and the sampling hash ``draw``."""
    key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    return [key.alias("key"), xxhash64(lit(seed), key, "doc_id", "text").alias("draw")]


def _compute_doc_sizes(docs_df: DataFrame, seed: int) -> DataFrame:
    size = word_count("text").alias("size")
    return materialize(docs_df.select("doc_id", "source", size, *_marks(seed)), "sizes")


def _copy_count(has_words: Column) -> Column:
    doc_hash = col("draw")
    bucket = pmod("draw", "n_lots")
    boundary_bucket = col("cut_lot")
    in_boundary_sample = (doc_hash < col("first_skipped")) != array_contains(
        "flipped", doc_hash
    )
    is_sampled = (bucket < boundary_bucket) | (
        bucket == boundary_bucket
    ) & in_boundary_sample
    return col("whole") + when(is_sampled & has_words, 1).otherwise(0)


def _build_sampling_rules(
    sizes_df: DataFrame, weights: Weights, epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of full epochs and fractional-epoch cutoff."""
    if min(epochs, max_epochs) < 0:
        raise ValueError("Epochs cannot be negative.")
    totals_df = materialize(
        sizes_df.groupBy("key", "source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        ),
        "sources",
    )
    weight = weights(col("source"), col("position") - 1).cast("double")
    weighted_df = with_row_number(
        totals_df, Segments.of(totals_df, [], "key")
    ).withColumn("weight", weight)
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    sources_df = water_fill(
        materialize(weighted_df, "weights"), epochs, max_epochs
    ).select(
        "key",
        "source_size",
        "target",
        full_epochs.alias("whole"),
        (col("target") - full_epochs * col("source_size")).alias("wanted"),
        # Scaling with sqrt(n_docs) bounds both the number of buckets and their size.
        ceil(sqrt("n_docs") / 16).alias("n_lots"),
    )
    joined_df = lookup_join(sizes_df, sources_df, "key", ["draw"], "inner")
    cutoffs_df = _compute_sampling_cutoffs(
        joined_df.withColumn("lot", pmod("draw", "n_lots"))
    )
    return materialize(sources_df.join(cutoffs_df, "key", "left"), "rules")


def _compute_sampling_cutoffs(bucketed_df: DataFrame) -> DataFrame:
    """Compute the sampling cutoff for each source's fractional epoch.

    Documents are hashed into buckets (``lot``), and whole buckets are selected while they fit the
    budget. Only the boundary bucket, the first that does not fit, is sampled per document.
    """
    cumulative_size = F.sum("lot_size").over(Window.partitionBy("key").orderBy("lot"))
    remaining_budget = col("wanted") - cumulative_size + col("lot_size")
    boundary_buckets_df = materialize(
        bucketed_df.groupBy("key", "wanted", "lot")
        .agg(F.sum("size").alias("lot_size"))
        .select(
            "key",
            col("lot").alias("cut_lot"),
            "lot_size",
            remaining_budget.alias("room"),
        )
        .filter((col("room") >= 0) & (col("room") < col("lot_size"))),
        "cut-lots",
    )
    return (
        lookup_join(bucketed_df, boundary_buckets_df, "key", ["draw"], "inner")
        .filter((col("lot") == col("cut_lot")) & (col("size") > 0))
        .groupBy("key", "cut_lot", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("key")
        .applyInArrow(
            _sample_boundary_bucket,
            "key string, cut_lot long, first_skipped long, flipped array<long>",
        )
    )


def _first_fit(sizes: dict[int, int], budget: float) -> tuple[set[int], float]:
    """Greedily select documents that fit, in order; return their hashes and the remaining budget."""
    selected = set()
    for doc_hash, size in sizes.items():
        if size <= budget:
            budget -= size
            selected.add(doc_hash)
    return selected, budget


def _sample_boundary_bucket(lot: pa.Table) -> pa.Table:
    """Select documents first-fit in hash order, then swap one in if that is closer to the target.

    Returns the first skipped hash as a cutoff, and the few exceptions to that cutoff as ``flipped``.
    """
    sizes = dict(sorted(zip(lot["draw"].to_pylist(), lot["size"].to_pylist())))
    selected, shortfall = _first_fit(sizes, lot["room"][0].as_py())
    skipped = [doc_hash for doc_hash in sizes if doc_hash not in selected]
    smallest_skipped = min(skipped, key=sizes.get)
    reversed_selection = {
        doc_hash: sizes[doc_hash] for doc_hash in sorted(selected, reverse=True)
    }
    evicted, overshoot = _first_fit(
        reversed_selection, sizes[smallest_skipped] - shortfall
    )
    if overshoot < shortfall:
        selected = selected - evicted | {smallest_skipped}
    exceptions = [
        doc_hash
        for doc_hash in sizes
        if (doc_hash in selected) != (doc_hash < skipped[0])
    ]
    cutoff = lot.select(["key", "cut_lot"])[:1].append_column(
        "first_skipped", [skipped[:1]]
    )
    return cutoff.append_column("flipped", pa.array([exceptions], pa.list_(pa.int64())))
