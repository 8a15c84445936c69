"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the labels and the benchmark. Every stage handles nulls in any column, duplicate rows, arbitrary
extra columns and empty input. Usage: ``corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterworks.llm import queries
from meterworks.llm.decontamination import drop_contaminated
from meterworks.llm.mixing import mix
from meterworks.llm.near_duplicates import drop_near_duplicates
from meterworks.llm.sharding import ShardSet
from meterworks.plans.spreading import ensure_min_partitions
from meterworks.plans.workspace import materialize, new_scratch_path
from meterworks.session import get_or_create_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null text or no words."""
    quality_score = queries.fit_quality(spark, sf_dir).score("text")
    return ensure_min_partitions(docs).filter(quality_score >= queries.DECISION_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_EPOCHS, queries.MAX_EPOCHS)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write shards balanced by byte size and return their rows with ``shard`` and ``slot``."""
    return ShardSet.write(
        docs, output or new_scratch_path(spark, "shards"), queries.N_SHARDS
    ).read()


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Shards are written to the new directory ``output``, by default under ``spark.checkpoint.dir``.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return shard(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    shards = run(get_or_create_session(), args.data_dir, args.output)
    print(f"Wrote {shards.count()} documents to {args.output}.")


if __name__ == "__main__":
    main()
