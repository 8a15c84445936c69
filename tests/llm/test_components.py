import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id

from meterworks.llm.components import connected_components, merge_labels
from meterworks.llm.tiles import replicate_to_tiles, salted_join, map_tiles, sides
from tests.llm.corpora import reference_components
from tests.support import make_df, settings


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_merge_labels_assigns_min_reachable_index(edges):
    labels = np.arange(30)
    for batch in (edges[::2], edges[1::2]):
        merge_labels(labels, *np.array(batch, int).reshape(-1, 2).T)
    assert labels.tolist() == list(reference_components(range(30), edges).values())


def test_connected_components_handles_shuffled_chain_large_star_and_edge_cases(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(100, 500)),
        (7, 7),
        (900, 901),
    ]
    result = connected_components(
        make_df(spark, "a long, b long", [*edges, *edges, (None, 3)])
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(result.collect()) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    key_counts = df.groupBy("key").agg(count("*").alias("n_rows"))
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 20,
    }
    with settings(spark, shuffle_conf):
        joined = salted_join(df, key_counts, "key", "id")
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_tiles_pair_each_inner_row_with_each_row_exactly_once(spark):
    def generate_pairs(tile):
        left, right, is_self_join = sides(tile)
        ids = tile["id"].to_numpy()
        pairs = [
            sorted((ids[a], ids[b]))
            for a in left
            for b in right
            if a < b or not is_self_join
        ]
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    df = spark.range(40).withColumn("group", col("id") % 2)
    tiles = replicate_to_tiles(df, ["group"], col("id") < 24, [lit(3), lit(2)], "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        actual = sorted(map_tiles(tiles, generate_pairs, "a long, b long").collect())
    assert actual == [
        (a, b) for a, b in combinations(range(40), 2) if a < 24 and a % 2 == b % 2
    ]
