"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    lit,
    row_number,
    xxhash64,
)

MAX_CLASSES = 1000


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold, assigned by CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_per_class(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int, seed: int
) -> DataFrame:
    """Return ``ticket``, ``label`` and ``text`` for up to ``max_per_class`` documents per label.

    ``labels_df`` has ``doc_id`` and ``label``. Duplicates and rows with a null in either column
    are dropped. The documents with the lowest ``ticket``, a seeded hash of the id, are selected,
    so the sample is independent of partitioning. Ids are sampled first so that only the selected
    texts are shuffled.
    """
    valid_labels_df = labels_df.select("doc_id", "label").dropna()
    counts_df = valid_labels_df.groupBy("label").agg(
        approx_count_distinct("doc_id").alias("n_docs")
    )
    class_counts = counts_df.limit(MAX_CLASSES + 1).toArrow()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"A classifier can learn at most {MAX_CLASSES} different labels."
        )

    # Pre-filter by hash, with a safety margin, so the exact ranking sorts few rows per class.
    is_candidate = col("ticket") / 2.0**64 + 0.5 <= (
        1.25 * max_per_class + 100
    ) / col("n_docs")
    rank = row_number().over(Window.partitionBy("label").orderBy("ticket", "doc_id"))
    sampled_df = (
        valid_labels_df.join(
            broadcast(docs_df.sparkSession.createDataFrame(class_counts)), "label"
        )
        .withColumn("ticket", xxhash64("doc_id", lit(seed)))
        .filter(is_candidate)
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_per_class)
    )
    texts_df = docs_df.select("doc_id", col("text").cast("string"))
    return (
        texts_df.join(broadcast(sampled_df), "doc_id")
        .select("ticket", "label", "text")
        .distinct()
    )
