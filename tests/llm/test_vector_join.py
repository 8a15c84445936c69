import numpy as np
import pytest

from meterworks.llm.vector_join import assign_cells, find_similar_vectors
from tests.llm.corpora import reference_components, with_clashing_columns
from tests.support import INF, NAN, make_df

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_close_pairs_are_compared_in_exactly_one_cell_and_distant_cells_are_pruned():
    points = l2_normalise(np.random.default_rng(0).normal(size=(1500, 3)))
    primary_cell, cell_mask = assign_cells(points, points[:60], 0.2)
    probe_mask = cell_mask[:, primary_cell]
    is_close = np.linalg.norm(points[:, None] - points, axis=2) <= 0.2
    assert (probe_mask ^ probe_mask.T)[
        is_close & (primary_cell[:, None] != primary_cell)
    ].all()
    assert cell_mask.sum(axis=1).mean() < 4


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=6) + 0.05 * rng.normal(size=(300, 6))
    vectors = np.vstack(
        [rng.normal(size=(300, 6)), cluster, np.repeat(cluster[:2], 150, axis=0)]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.9
    )
    component_ids = reference_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    vectors_df = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    actual = sorted(find_similar_vectors(vectors_df, chunk_vectors=40).collect())
    assert actual == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0]),
        (23, [3e300, 1e300]),
        (24, [3e-300, 1e-300]),
        (25, [-1.0, 0.0]),
        (25, [-1.0, 0.0]),
        (26, [-1.0, -0.0]),
        (None, [3.0, 1.0]),
    ]
    result_df = find_similar_vectors(
        with_clashing_columns(make_df(spark, SCHEMA, rows))
    )
    assert result_df.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 2, 22, True),
        (23, 2, 22, False),
        (24, 2, 22, False),
        (25, 2, 25, True),
        (25, 2, 25, True),
        (26, 2, 25, False),
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = find_similar_vectors(make_df(spark, SCHEMA, []))
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


def test_rejects_out_of_range_cosine_threshold(spark):
    with pytest.raises(ValueError, match="cosine"):
        find_similar_vectors(make_df(spark, SCHEMA, []), 1.5)
