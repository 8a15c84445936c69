import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterworks.llm import queries
from meterworks.llm.minmax_hash import MinMaxHash
from meterworks.llm.near_duplicates import (
    drop_near_duplicates,
    build_cross_component_tiles,
    filter_multi_component_buckets,
    find_cross_component_candidates,
    near_duplicates,
)
from meterworks.llm.texts import Texts
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs,
    reference_components,
    generate_text,
    with_clashing_columns,
)
from tests.support import column, make_df


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (n_shared := len(a & b)) >= 80 * (len(a) + len(b) - n_shared)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i) for i in components
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@given(
    st.lists(st.none() | st.text("aAb \n", max_size=30), max_size=5), st.integers(1, 5)
)
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, width):
    values, offsets = MinMaxHash(width).shingle_sets(
        Texts.of(pa.array(texts, pa.string()))
    )
    hashed = [values[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    unhashed = [shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed[i]) & set(hashed[j])) == len(unhashed[i] & unhashed[j])


def test_signatures_estimate_similarity_without_bias_and_bands_collide_as_predicted():
    hasher = MinMaxHash(shingle_words=1)
    starts = (100 * i + shift for i in range(1500) for shift in (0, 5))
    texts = [make_numbered_words(start, start + 45) for start in starts]
    signatures = hasher.signatures(*hasher.shingle_sets(Texts.of(pa.array(texts))))
    matches = signatures[::2] == signatures[1::2]
    expected = 0.8 + 0.2 / 256
    for half in np.split(matches, 2, axis=1):
        assert half.mean() == pytest.approx(expected, abs=0.004)
    assert matches.mean(axis=1).var() < 1.1 * expected * (1 - expected) / hasher.width
    collisions = matches.reshape(-1, hasher.bands, hasher.band_rows).all(axis=2)
    assert (
        collisions.mean() == pytest.approx(expected**6, abs=0.01)
        and collisions.any(axis=1).all()
    )
    assert matches.sum(axis=1).min() >= hasher.least_agreement


@pytest.mark.parametrize("wrong", [{"bands": 3}, {"percent": 0}, {"shingle_words": 0}])
def test_rejects_invalid_hash_parameters(wrong):
    with pytest.raises(ValueError):
        MinMaxHash(**wrong)


def test_large_buckets_chains_thresholds_and_edge_cases_match_brute_force(
    spark, as_if_huge
):
    rng = random.Random(5)
    base_words = generate_text(100, 1).split()
    # Variants on both sides of the threshold, so comparing with bucket leaders resolves few pairs.
    variants = [
        " ".join(
            f"x{rng.randrange(3)}" if i % 8 == 0 and rng.random() < 0.75 else word
            for i, word in enumerate(base_words)
        )
        for _ in range(120)
    ]
    chain = [make_numbered_words(8 * i, 8 * i + 100) for i in (3, 0, 5, 1, 4, 2)]
    at_threshold = [
        make_numbered_words(500, 511),
        make_numbered_words(500, 509),
        make_numbered_words(600, 701),
        make_numbered_words(600, 680),
    ]
    long_text = generate_text(60_000, 2)
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "One",
        "one ",
        "É",
        "é",
        long_text,
        long_text + " end",
        long_text[:100_000],
    ]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *edge_cases,
        *[generate_text(30, 3)] * 150,
    ]
    result = near_duplicates(
        make_docs(spark, texts), MinMaxHash(shingle_words=2), chunk_docs=3
    )
    expected = brute_force_duplicate_groups(texts, 2)
    assert sorted(result.collect()) == expected
    assert 5 < len({row[2] for row in expected[:120]}) < 100


def test_prunes_candidates_that_share_only_boilerplate(spark):
    def make_text_with_suffix(start, n_words):
        return f"{make_numbered_words(0, 80)} {make_numbered_words(start, start + n_words)}"

    rows = [(i, i, make_text_with_suffix(1000 * i, 21)) for i in range(1, 300)]
    # Add a same-component duplicate, a text at the threshold and a cross-component duplicate.
    rows += [
        (300, 1, rows[0][2]),
        (301, 301, make_text_with_suffix(100, 20)),
        (302, 302, rows[1][2]),
    ]
    bucket_docs = make_df(spark, "node long, component long, text string", rows)
    assert column(
        find_cross_component_candidates(bucket_docs, MinMaxHash(shingle_words=1)),
        "node",
    ) == [2, 301, 302]


def test_merges_buckets_only_to_reduce_replication_and_preserves_all_pairs(spark):
    # Component 0 collides with the same two nodes in ten bands; component 100 with a new one in each.
    buckets = [{0: 0, 1: 0, 2: 0, 10: 10, 11: 11}] * 10
    buckets += [
        {start: 100, start + 1: 100, start + 2: start + 2}
        for start in range(100, 130, 3)
    ]
    rows = [
        (bucket_id, bucket_id, node, 1, component)
        for bucket_id, bucket in enumerate(buckets)
        for node, component in bucket.items()
    ]
    members = make_df(
        spark, "bucket long, band int, node long, weight long, component long", rows
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in build_cross_component_tiles(
        filter_multi_component_buckets(members), chunk_docs=2
    ).collect():
        tiles[row.tile].append(row)
    for tile in tiles.values():
        pairs = ((a.node, b.node) for a, b in product(tile, tile) if a.left and b.right)
        pair_counts.update(
            {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
        )
    expected = {
        (a, b)
        for bucket in buckets
        for a, b in combinations(bucket, 2)
        if bucket[a] != bucket[b]
    }
    assert pair_counts == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a = generate_text(200, 1)
    b = generate_text(200, 2)
    rows = [(5, a), (3, a + " more"), (9, b), (9, b), (None, a), (7, None), (8, None)]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert column(deduplicated, "doc_id") == [None, 3, 7, 8, 9]
    assert deduplicated.exceptAll(docs).isEmpty()


def test_near_duplicate_groups_matches_brute_force(spark, data_dir):
    texts = column(queries.read(spark, data_dir, "documents"), "text", "doc_id")
    assert sorted(
        queries.near_duplicate_groups(spark, data_dir).collect()
    ) == brute_force_duplicate_groups(texts, 2)
