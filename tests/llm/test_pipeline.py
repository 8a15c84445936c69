from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

import corpus_pipeline
from meterworks.llm import queries
from meterworks.llm.sharding import ShardSet
from tests.llm.corpora import with_clashing_columns
from tests.support import column, make_df


def make_data_folder(spark, data_dir, target_dir, docs):
    docs.write.parquet(f"{target_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        queries.read(spark, data_dir, name).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality = docs.join(labels, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND n_chars > 2000"
    )
    # Synthetic data: unique high-quality texts, plus variants that should be filtered out.
    a, b, c = (
        " ".join(text.split()[::-1])
        for text in column(high_quality, "text", "doc_id")[:3]
    )
    benchmark_text = column(queries.read(spark, data_dir, "benchmark"), "text")[0]
    injected = {
        -9: a,
        -8: a,
        -7: a + " Postscript.",
        -6: f"{b} {benchmark_text}",
        -5: c,
    }
    injected |= {-4: "!! ".join(c.upper().split()), -3: None, -2: ""}
    rows = [
        (doc_id, text, None, "planted", None)
        for doc_id, text in [*injected.items(), (-5, c)]
    ]
    docs = with_clashing_columns(docs.union(make_df(spark, docs.schema.toDDL(), rows)))

    input_dir = make_data_folder(spark, data_dir, tmp_path, docs)
    result = corpus_pipeline.run(spark, input_dir, f"{input_dir}/shards")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.drop("shard", "slot").subtract(docs).isEmpty()
    doc_counts = Counter(column(result, "doc_id"))
    assert {doc_id: n for doc_id, n in doc_counts.items() if doc_id < 0} == {
        -9: 2,
        -5: 2,
    }
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > 100
    shards = ShardSet.open(spark, f"{input_dir}/shards")
    assert sum(shards.sizes) == result.agg(F.sum(octet_length("text") + 16)).first()[0]


def test_empty_corpus_produces_empty_shards(spark, data_dir, tmp_path):
    docs = queries.read(spark, data_dir, "documents").limit(0)
    result = corpus_pipeline.run(
        spark, make_data_folder(spark, data_dir, tmp_path, docs)
    )
    assert result.columns == [*docs.columns, "shard", "slot"] and result.collect() == []
