import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterworks.llm.arrays import list_sums, slice_by_budget
from meterworks.llm.examples import sample_per_class
from meterworks.llm.texts import ALPHANUMERIC, NOT_SPACE, Texts, blocks
from tests.llm.corpora import LABELS_SCHEMA, make_docs
from tests.support import make_df, records

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x00_.é 語", max_size=40), max_size=6
)


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    for alphabet, pattern in (
        (NOT_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        words = Texts.of(pa.array(["skipped", *texts])[1:]).words(alphabet)
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        assert words.counts.tolist() == [len(matches) for matches in expected]
        assert words.strings().to_pylist() == sum(expected, [])


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=30))
def test_hashes_are_equal_iff_words_are_equal(words):
    words += [word + "x" * 20 for word in words] + words
    hashes = Texts.of(pa.array([" ".join(words)])).words(NOT_SPACE).hashes().tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    )


def test_blocks_are_size_bounded_without_splitting_texts():
    texts = pa.array(["a" * 600, "b" * 300, "c" * 5000, None, "d"])
    assert [len(block.data) for block in blocks(texts, 1000)] == [900, 5000, 1]
    assert list(slice_by_budget(np.array([], int), 5)) == []


def test_empty_lists_sum_to_zero():
    assert list_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3])).tolist() == [
        0,
        3,
        0,
        3,
    ]


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs_df = make_docs(spark, map(str, range(2000)))
    rows = [(i, int(i < 5)) for i in range(2000)] + [(0, 1), (None, 1), (7, None)]
    labels_df = make_df(spark, LABELS_SCHEMA, rows)
    first_sample, second_sample = (
        records(
            sample_per_class(docs_df.repartition(n), labels_df.repartition(n), 20, 3),
            "ticket",
        )
        for n in (1, 5)
    )
    assert first_sample == second_sample
    assert sorted(row["label"] for row in first_sample) == [0] * 20 + [1] * 5
