import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meterworks.errors import MissingInputError
from meterworks.llm import queries
from meterworks.llm.sharding import ShardSet
from meterworks.llm.transfers import plan_transfers, allocate_quotas
from tests.llm.corpora import DOCS_SCHEMA, make_docs, with_clashing_columns
from tests.support import assert_same_table, make_df


def assert_contiguous_slots(pdf):
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@given(
    st.lists(st.integers(0, 10**14), max_size=8),
    st.lists(st.integers(0, 5), min_size=1, max_size=8).filter(any),
)
def test_transfers_meet_quotas_and_move_only_surplus(sizes, capacities):
    before, quotas = (
        np.array((x + [0] * 8)[:8])
        for x in (sizes, allocate_quotas(sum(sizes), capacities))
    )
    after = before.copy()
    transfers = plan_transfers(sizes, capacities)
    for source, target, size in transfers:
        after[[source, target]] += -size, size
    assert (after == quotas).all()
    assert (
        sum(transfer.size for transfer in transfers)
        == np.maximum(before - quotas, 0).sum()
    )


@pytest.mark.parametrize("seed", range(20))
def test_transfer_cost_matches_brute_force_minimum(seed):
    costs = np.random.default_rng(seed).integers(1, 20, (6, 6))
    transfers = plan_transfers([3, 2, 1], [0, 0, 0, 1, 2, 3], costs)
    min_cost = min(
        costs[[0, 0, 0, 1, 1, 2], targets].sum()
        for targets in permutations([3, 4, 4, 5, 5, 5])
    )
    assert (
        sum(size * costs[source, target] for source, target, size in transfers)
        == min_cost
    )


def test_resharding_limits_data_movement_and_file_rewrites(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        f"{i} " * rng.randrange(20) if i % 3 else "the same text" * 4
        for i in range(6000)
    ]
    docs = make_docs(spark, texts)
    path = str(tmp_path / "set [1]")
    original = ShardSet.write(docs, path, 4, block_bytes=16_000)
    assert max(block.size for block in original.blocks) < 24_000
    grown = ShardSet.open(spark, path).reshard([1] * 5)
    assert ShardSet.open(spark, path) == grown
    assert (
        len({b.folder for b in original.blocks} - {b.folder for b in grown.blocks}) <= 4
    )

    before, after = (
        shards.read().orderBy("doc_id").toPandas() for shards in (original, grown)
    )
    assert after.text.tolist() == texts
    assert set(after.shard[after.shard != before.shard]) == {4}
    assert (after.text.str.len() + 16).groupby(
        after.shard
    ).sum().tolist() == grown.sizes
    assert_contiguous_slots(after)

    shrunk = grown.reshard([3, 0, 1])
    total_bytes = sum(original.sizes)
    for shards, shares in (
        (original, [1 / 4] * 4),
        (grown, [1 / 5] * 5),
        (shrunk, [3 / 4, 0, 1 / 4]),
    ):
        assert shards.sizes == pytest.approx(
            [share * total_bytes for share in shares], abs=222
        )
    assert_same_table(shrunk.read().select(docs.columns), docs)


def test_round_trip_preserves_edge_case_rows_and_columns(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "é"), (3, "x"), (3, "x"), (4, "long " * 400_000)]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    shards = ShardSet.write(docs.withColumn("Shard", lit("old")), str(tmp_path), 8)
    assert shards.read().columns == [*docs.columns, "shard", "slot"]
    assert_same_table(shards.read().drop("shard", "slot", "a.b"), docs.drop("a.b"))
    assert_contiguous_slots(shards.read().toPandas())
    assert sum(shards.sizes) == 6 * 16 + 2 + 1 + 1 + 2_000_000


def test_raises_on_missing_shard_set_or_invalid_capacities(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ShardSet.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="capacity"):
        plan_transfers([1], [0, 0])


def test_shard_layout_balances_forty_shards(spark, larger_data_dir):
    docs = (
        queries.read(spark, larger_data_dir, "documents").orderBy("doc_id").toPandas()
    )
    result = queries.shard_layout(spark, larger_data_dir).orderBy("doc_id").toPandas()
    assert result.doc_id.tolist() == docs.doc_id.tolist()
    assert result["size"].tolist() == [len(text.encode()) + 16 for text in docs.text]
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    shard_sizes = result.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result["size"].max()
    text_groups = result.groupby(docs.text).agg({"shard": "nunique", "size": "sum"})
    assert (text_groups["size"][text_groups.shard > 1] > result["size"].max()).all()
    assert_contiguous_slots(result)
