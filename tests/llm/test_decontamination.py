import hashlib
import random
import re

import numpy as np
import pytest

from meterworks.llm import queries
from meterworks.llm.decontamination import contamination, drop_contaminated
from meterworks.llm.phrase_index import PhraseIndex
from meterworks.llm.texts import BLOCK_BYTES
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs,
    generate_text,
    with_clashing_columns,
)
from tests.support import column, make_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def ngrams_by_first_word(items, width):
    ngrams = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            ngrams.setdefault(words[i], []).append((item_id, words[i : i + width]))
    return ngrams


def brute_force_contamination(text, ngrams, slop=0):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for start, word in enumerate(words):
        for item_id, ngram in ngrams.get(word, ()):
            n_matched = 0
            for position in range(start, min(len(words), start + len(ngram) + slop)):
                n_matched += words[position] == ngram[n_matched]
                if n_matched == len(ngram):
                    hit_positions.update(range(start, position + 1))
                    item_ids.add(item_id)
                    break
    return len(words), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(("width", "slop"), [(6, 0), (7, 2)])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, width, slop):
    rng = random.Random(width)

    def make_text(n_words):
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice("aAbcdé") + rng.choice(separators) for _ in range(n_words)
        )

    texts = [make_text(rng.randrange(60)) for _ in range(200)] + [
        None,
        "",
        "?!",
        "a " * 3000,
        "solo",
    ]
    items = [(i, make_text(rng.randrange(4, 14))) for i in range(20)]
    items += [
        items[0],
        (20, None),
        (21, "..."),
        (22, "a " * 12),
        (None, "SOLO"),
        (1, "unseen a"),
    ]
    PhraseIndex.build(
        with_clashing_columns(make_docs(spark, texts)), str(tmp_path / "index"), 4000
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    result = contamination(index, make_df(spark, ITEMS_SCHEMA, items), width, slop)
    ngrams = ngrams_by_first_word(items, width)
    expected = [
        (i, *brute_force_contamination(text, ngrams, slop))
        for i, text in enumerate(texts)
    ]
    assert sorted(result.collect()) == expected
    assert 20 < sum(row[2] > 0 for row in expected) < 190


def test_multi_block_segment_indexes_every_position_once(spark):
    punctuation = "?" * BLOCK_BYTES
    texts = [
        punctuation,
        generate_text(BLOCK_BYTES // 4, 1),
        None,
        punctuation,
        generate_text(50, 2),
        "",
        generate_text(9, 3),
    ]
    expected = {}
    for position, word in enumerate(
        word for text in texts for word in split_words(text)
    ):
        expected.setdefault(word.decode(), []).append(position)
    index = PhraseIndex.build(make_docs(spark, texts).coalesce(1))
    postings = index.table.select("term", "gaps").dropna().collect()
    actual = [
        (term, np.frombuffer(gaps, "<u4").cumsum().tolist()) for term, gaps in postings
    ]
    assert sorted(actual) == sorted(expected.items())


def test_search_returns_match_positions_within_document_boundaries(spark):
    docs = make_docs(
        spark, ["x one two", None, "three x", "x one two three four x one two three"]
    )
    rows = [("q", "One, two; three four!"), ("r", "x")]
    items = make_df(spark, "item_id string, text string", rows)
    matches = PhraseIndex.build(docs.coalesce(1)).search(
        items, window=3, block_bytes=10
    )
    assert sorted(matches.select("item_id", "doc_id", "start", "stop").collect()) == [
        ("q", 3, 1, 5),
        ("q", 3, 6, 9),
        ("r", 0, 0, 1),
        ("r", 2, 1, 2),
        ("r", 3, 0, 1),
        ("r", 3, 5, 6),
    ]


def test_drops_only_rows_with_ten_word_benchmark_overlap(spark, any_size):
    item_words = generate_text(20, 1).split()
    ten_gram = " ".join(item_words[3:13])
    nine_gram = " ".join(item_words[3:12])
    rows = [
        (1, nine_gram),
        (2, f"{generate_text(300_000, 2)} {ten_gram}"),
        (3, ten_gram),
        (3, "clean"),
        (4, None),
    ]
    rows += [(None, ten_gram.upper()), (None, "clean"), (5, ""), (5, "")]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    clean_docs = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(0, " ".join(item_words))])
    )
    assert clean_docs.columns == docs.columns
    assert column(clean_docs, "text", "doc_id") == [
        "clean",
        nine_gram,
        "clean",
        None,
        "",
        "",
    ]


def test_empty_benchmark_produces_no_matches(spark):
    index = PhraseIndex.build(make_docs(spark, ["a b"]))
    result = contamination(index, make_df(spark, ITEMS_SCHEMA, []))
    assert result.collect() == [(0, 2, 0, [])]


def test_benchmark_overlap_matches_brute_force(spark, larger_data_dir):
    ngrams = ngrams_by_first_word(
        queries.read(spark, larger_data_dir, "benchmark").collect(), 10
    )
    expected = []
    for doc in (
        queries.read(spark, larger_data_dir, "documents").orderBy("doc_id").collect()
    ):
        n_words, n_hit, item_ids = brute_force_contamination(doc.text, ngrams)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc.doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert (
        sorted(queries.benchmark_overlap(spark, larger_data_dir).collect()) == expected
    )
    assert any(row[-1] for row in expected)
