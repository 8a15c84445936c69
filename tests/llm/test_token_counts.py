import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from meterworks.llm import queries
from meterworks.llm.texts import Texts
from meterworks.llm.token_counts import (
    DEFAULT_MODEL,
    TokenCounter,
    Vocabulary,
    count_tokens,
)
from tests.llm.corpora import make_docs, generate_text, with_clashing_columns
from tests.support import column


def tokenized_lengths(vocabulary, texts):
    """Return the token count of each full text using an independent unigram tokenizer."""
    min_score = min(vocabulary.scores.values())
    fallbacks = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", min_score), *vocabulary.scores.items(), *fallbacks]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return [
        len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0
        for text in texts
    ]


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.text("abé語 x", min_size=1, max_size=30), max_size=4),
)
def test_counts_match_reference_with_ties_and_unknown_tokens(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(
        {piece: float(score) for piece, score in scores.items()}, byte_fallback
    )
    prefixed_texts = pa.array([f" {text}" for text in texts], pa.string())
    counts = TokenCounter(vocabulary)(Texts.of(prefixed_texts))
    assert counts.to_pylist() == tokenized_lengths(vocabulary, texts)


def test_score_ties_prefer_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert TokenCounter(Vocabulary(scores, False))(
        Texts.of(pa.array(["abcd"]))
    ).to_pylist() == [3]


def test_counts_match_sentencepiece_in_unigram_mode():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    # Later protobuf fields override earlier ones, so append one that sets the model type to unigram.
    tokenizer = SentencePieceProcessor(model_proto=model_bytes + b"\x12\x02\x18\x01")
    # Compare per word: on longer texts, SentencePiece's float32 scores miss the best segmentation.
    texts = [*generate_text(4000, 0).split(), "Déjà", "2025,", "naïve?"]
    counts = TokenCounter(Vocabulary.load())(
        Texts.of(pa.array([f" {text}" for text in texts]))
    )
    assert counts.to_pylist() == list(map(len, tokenizer.encode(texts)))


def test_counts_tokens_in_edge_case_and_very_long_texts(spark):
    vocabulary = Vocabulary.load()
    texts = [
        None,
        "",
        " ",
        "a  b   \n\n\tc ",
        "▁marked▁",
        "🜁語\x00",
        "</s>",
        "ab" * 50_000,
    ]
    texts += [generate_text(100_000, 1)] * 2
    docs_df = with_clashing_columns(make_docs(spark, texts))
    counts_df = docs_df.withColumn("n_tokens", count_tokens("text", vocabulary))
    assert column(counts_df, "n_tokens", "doc_id") == tokenized_lengths(
        vocabulary, texts
    )
    assert make_docs(spark, []).select(count_tokens("text", vocabulary)).collect() == []


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError, match="piece"):
        Vocabulary({}, False)


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    texts = column(queries.read(spark, data_dir, "documents"), "text", "doc_id")
    counts = column(queries.token_counts(spark, data_dir), "n_tokens", "doc_id")
    assert counts == tokenized_lengths(Vocabulary.load(), texts)
