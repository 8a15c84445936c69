import pyarrow as pa
from pyspark.sql.functions import rpad

from meterworks.llm.texts import map_texts
from tests.support import column, settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_sizes(spark):
    """Return the Arrow batch size in bytes seen by the UDF for each of 2,000 texts of 10 kB."""
    docs_df = spark.range(2000, numPartitions=1).select(
        rpad("id", 10_000, "x").alias("text")
    )
    size_col = map_texts(
        "text", lambda texts: pa.array([len(texts.data)] * len(texts)), "long", 2**30
    )
    return column(docs_df.select(size_col.alias("size")), "size")


def test_default_arrow_batch_size_is_under_three_megabytes(spark):
    sizes = batch_sizes(spark)
    assert len(sizes) == 2000 and max(sizes) < 3_000_000


def test_respects_session_batch_size_config(spark):
    with settings(spark, {BATCH_SETTING: 8_000_000}):
        assert 7_000_000 < max(batch_sizes(spark)) < 9_000_000
