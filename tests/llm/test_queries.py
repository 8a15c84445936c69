"""Check that every query returns its schema and one row per input row on empty and edge-case data."""

import pytest

from meterworks.llm import queries
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import make_df, get_physical_plan

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
RESULT_SCHEMAS = {
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, "
    "kept boolean",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.similar_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.quality_scores: SCORES_SCHEMA,
    queries.shard_layout: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint",
    queries.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
}

# Schema and one valid synthetic row (without its ID) for each table.
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        (generate_text(30, 1), "x", "a"),
    ),
    "labels": ("doc_id long, quality int, toxic int", (1, 0)),
    "benchmark": ("item_id long, text string", (generate_text(12, 1),)),
    "pages": ("page_id long, url string, html string", ("http://a.example", "<p>text")),
    "embeddings": ("vec_id long, embedding array<float>", ([1.0, 2.0],)),
}


@pytest.fixture(scope="module", params=[0, 6], ids=["empty", "odd"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, (schema, valid) in TABLES.items():
        nulls = [None] * len(valid)
        rows = [
            (1, *valid),
            (1, *valid),
            (2, *valid),
            (None, *valid),
            (3, *nulls),
            (None, *nulls),
        ]
        df = with_clashing_columns(make_df(spark, schema, rows[: request.param]))
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path), request.param


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
def test_query_returns_expected_schema_and_row_count(spark, folder, query):
    result = query(spark, folder[0])
    assert ", ".join(map(" ".join, result.dtypes)).startswith(RESULT_SCHEMAS[query])
    assert len(result.collect()) == folder[1]
    assert not any(
        node in get_physical_plan(result)
        for node in ("Cartesian", "NestedLoop", "BatchEval")
    )
