"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from meterworks.llm.phrase_index import PhraseIndex
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import materialize_and_clean_up

WINDOW_WORDS = 10


def contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for each indexed document.

    ``n_hit`` is the number of words covered by benchmark n-gram matches, counting overlaps once.
    ``item_ids`` holds the sorted, distinct ids of the matched items. Items with a null id count
    towards ``n_hit`` but are not listed. An empty benchmark produces no matches.
    """
    match_window = Window.partitionBy("segment", "place").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_df = (
        index.search(benchmark_df, ngram_size, slop)
        .withColumn(
            "fresh", greatest(col("stop") - greatest("start", prev_max_stop), lit(0))
        )
        .groupBy("segment", "place")
        .agg(F.sum("fresh").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    return index.documents.join(matches_df, ["segment", "place"], "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns.

    Each row is matched on its own text, even if its id is null or duplicated. Null texts are kept.
    """
    doc_key = concat_ws(":", "doc_id", xxhash64("text")).alias("doc_id")

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(docs_df.select(doc_key, "text"))
        return index.search(benchmark_df, ngram_size, slop).select("doc_id").distinct()

    contaminated_df = materialize_and_clean_up(
        docs_df.sparkSession, find_contaminated_keys, "contaminated"
    )
    keyed_df = docs_df.select(doc_key, struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_df, "doc_id", ["doc_id"], "anti").select(
        "row.*"
    )
