import random
from collections import Counter

import pytest

from meterworks.llm import queries
from meterworks.llm.mixing import (
    weights_by_source,
    mix,
    plan_mix,
    round_robin_weights,
    water_fill,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import column, make_df

SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize(
    ("sources", "epochs", "targets"),
    [
        ([(100, 1.0), (100, 3.0)], 1, [50, 150]),
        # Redistributing the first source's excess pushes the second over its cap as well.
        ([(10, 5.0), (40, 2.0), (150, 1.0)], 1.5, [20, 80, 200]),
        ([(10, 1.0), (0, 1.0), (90, 0.0)], 1, [20, 0, 0]),
        ([(10, 1.0), (30, 2.0)], 5, [20, 60]),
    ],
)
def test_water_filling(spark, sources, epochs, targets):
    rows = [(i, *source) for i, source in enumerate(sources)]
    sources_df = make_df(spark, "n int, source_size long, weight double", rows)
    assert column(water_fill(sources_df, epochs, 2), "target", "n") == pytest.approx(
        targets
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        water_fill(make_df(spark, "source_size long, weight double", [(1, -1.0)]), 1, 2)


def test_large_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    source_names = ["hot", "hot", "hot", "Z", "é", "", None]
    rows = [
        (i, rng.choice(source_names), "w " * rng.randrange(60)) for i in range(6000)
    ]
    docs = make_df(spark, SCHEMA, rows)
    weights = round_robin_weights((5, 2, 1))
    baseline, repartitioned, reseeded = (
        plan_mix(docs.repartition(n), weights, 1.5, 2, seed)
        .orderBy("doc_id")
        .toPandas()
        for n, seed in ((1, 0), (5, 0), (5, 1))
    )
    assert (
        baseline.copies.tolist()
        == repartitioned.copies.tolist()
        != reseeded.copies.tolist()
    )
    for _, source in baseline.groupby("source", dropna=False):
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= 3
        assert source.copies.max() <= min(2, source.copies.min() + 1)
    # Sorted by code point with nulls last, the sources get weights 5, 2, 1, 5 and 2.
    epochs = (
        (baseline.target / baseline.source_size)
        .groupby(baseline.source.fillna("null"))
        .first()
    )
    assert epochs.drop("hot").tolist() == [2] * 4 and 0.5 < epochs["hot"] < 1


def test_mix_resamples_rows_and_preserves_columns(spark, as_if_huge):
    rows = [
        (1, "twice", "w " * 100_000),
        (2, "twice", None),
        (3, "twice", ""),
        (None, None, "a b"),
        (4, None, "a\tb"),
        (4, None, "a\tb"),
        (5, "unwanted", "a b c"),
    ]
    docs = with_clashing_columns(make_df(spark, SCHEMA, rows))
    mixed = mix(docs, weights_by_source({"twice": 1, None: 1}), epochs=3, max_epochs=2)
    assert mixed.columns == docs.columns and mixed.subtract(docs).isEmpty()
    assert Counter(column(mixed, "doc_id")) == {1: 2, 2: 2, 3: 2, None: 2, 4: 4}


def test_source_mix_allocates_epoch_budget_by_weight(spark, larger_data_dir):
    result = queries.source_mix(spark, larger_data_dir).orderBy("doc_id").toPandas()
    texts = column(queries.read(spark, larger_data_dir, "documents"), "text", "doc_id")
    assert result["size"].tolist() == [len(text.encode().split()) for text in texts]
    assert (result.taken <= 2 * result["size"]).all()
    sources = result.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.02)
    weights = ([5, 2, 1] * 7)[: len(sources)]
    target_per_weight = (sources.target / weights)[sources.target < 2 * sources["size"]]
    assert target_per_weight.max() == pytest.approx(target_per_weight.min())
