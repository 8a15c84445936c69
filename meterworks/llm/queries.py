"""Corpus operators with default settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from meterworks.llm.decontamination import contamination
from meterworks.llm.examples import held_out
from meterworks.llm.language import LanguageIdentifier
from meterworks.llm.minmax_hash import MinMaxHash
from meterworks.llm.mixing import plan_mix, round_robin_weights
from meterworks.llm.near_duplicates import near_duplicates
from meterworks.llm.phrase_index import PhraseIndex
from meterworks.llm.quality import QualityClassifier
from meterworks.llm.sharding import ShardSet, row_size
from meterworks.llm.site_templates import extract_main_text
from meterworks.llm.token_counts import Vocabulary, count_tokens
from meterworks.llm.toxicity import ToxicityModel
from meterworks.llm.vector_join import find_similar_vectors
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.plans.workspace import new_scratch_path
from meterworks.sources.tables import table_path

DECISION_SCORE = 0.7

# (number of folds, held-out fold) for each classifier.
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)

# The training mix is 1.5 times the corpus size, with at most two epochs of any source.
SOURCE_WEIGHTS = round_robin_weights((5, 2, 1))
MIX_EPOCHS = 1.5
MAX_EPOCHS = 2

N_SHARDS = 40


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _training_labels(df: DataFrame, label_col: str, fold: tuple[int, int]) -> DataFrame:
    return df.filter(~held_out(*fold)).select("doc_id", col(label_col).alias("label"))


def _apply_decision_threshold(
    scored: DataFrame, fold: tuple[int, int], *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*fold).alias("held_out"), "score", predicted, *extra_cols
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on ``data_dir``, excluding the held-out fold."""
    labels = _training_labels(read(spark, data_dir, "labels"), "toxic", TOXICITY_FOLD)
    return ToxicityModel.fit(read(spark, data_dir, "documents"), labels)


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on ``data_dir``, excluding the held-out fold."""
    labels = _training_labels(read(spark, data_dir, "labels"), "quality", QUALITY_FOLD)
    return QualityClassifier.fit(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and a summary of its offending sentences."""
    assessment = fit_toxicity(spark, data_dir).assess("text").alias("found")
    scored = ensure_min_partitions(read(spark, data_dir, "documents")).select(
        "doc_id", assessment
    )
    return _apply_decision_threshold(
        scored.select("doc_id", "found.*"),
        TOXICITY_FOLD,
        size("offending").alias("n_offending"),
        array_max("offending")["sentence"].alias("worst_sentence"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether it was held out from training."""
    score = fit_quality(spark, data_dir).score("text").alias("score")
    scored = ensure_min_partitions(read(spark, data_dir, "documents")).select(
        "doc_id", score
    )
    return _apply_decision_threshold(scored, QUALITY_FOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count and unigram token count using the default vocabulary."""
    return ensure_min_partitions(read(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", Vocabulary.load()).alias("n_tokens"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read(spark, data_dir, "documents")
    identifier = LanguageIdentifier.fit(
        docs, _training_labels(docs, "lang", LANGUAGE_FOLD)
    )
    predictions = ensure_min_partitions(docs).select(
        "doc_id", identifier.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out(*LANGUAGE_FOLD).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word bigram Jaccard similarity and flag the one kept per cluster."""
    docs = ensure_min_partitions(read(spark, data_dir, "documents"))
    return near_duplicates(docs, MinMaxHash(shingle_words=2))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the length of its site template text."""
    return extract_main_text(
        ensure_min_partitions(read(spark, data_dir, "pages"))
    ).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its source's target."""
    docs = ensure_min_partitions(read(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_EPOCHS, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, cluster and representative flag."""
    return find_similar_vectors(read(spark, data_dir, "embeddings"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards of roughly equal byte size and read back each document's shard and slot."""
    docs = read(spark, data_dir, "documents")
    return (
        ShardSet.write(docs, new_scratch_path(spark, "shards"), N_SHARDS)
        .read()
        .select(
            "doc_id",
            row_size("text").alias("size"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PhraseIndex.build(ensure_min_partitions(read(spark, data_dir, "documents")))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
