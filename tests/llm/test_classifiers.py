"""Classifier tests. The low-quality texts, insults and languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterworks.errors import ModelUnavailableError
from meterworks.llm import queries
from meterworks.llm.language import (
    MAX_FILTER_WIDTH,
    WINDOW_BYTES,
    ByteNetwork,
    LanguageIdentifier,
    extract_windows,
)
from meterworks.llm.quality import QualityClassifier, predict_knn
from meterworks.llm.texts import Texts
from meterworks.llm.toxicity import Bags, ToxicityModel, noisy_or_gradients
from meterworks.plans.workspace import new_scratch_path
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_docs,
    generate_text,
    with_clashing_columns,
)
from tests.support import column, make_df


def fit_and_reload(model_cls, spark, examples, schema=LABELS_SCHEMA, **options):
    """Fit a model with duplicate and edge-case rows added, then save, reload and return it."""
    edge_cases = (
        [(None, examples[0][1]), ("", examples[0][1]), ("Unlabelled.", None)]
        if examples
        else []
    )
    texts = [text for text, _ in examples + edge_cases]
    labels = [label for _, label in examples + edge_cases]
    docs = with_clashing_columns(make_docs(spark, texts))
    model = model_cls.fit(
        docs.union(docs), make_df(spark, schema, [*enumerate(labels)] * 2), **options
    )
    model.save(spark, path := new_scratch_path(spark, "classifier"))
    np.testing.assert_equal(vars(reloaded := model_cls.load(spark, path)), vars(model))
    return reloaded


def apply_to_texts(spark, column_fn, texts):
    docs = with_clashing_columns(make_docs(spark, texts))
    return column(docs.withColumn("result", column_fn("text")), "result", "doc_id")


def numerical_gradient(loss_fn, array, index, step=1e-6):
    losses = []
    for delta in (step, -2 * step, step):
        array[index] += delta
        losses.append(loss_fn())
    return (losses[0] - losses[1]) / (2 * step)


def test_knn_predictions_match_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 4))
    examples = rng.normal(size=(40, 4))
    labels = rng.random(40)
    nearest = [sorted(zip(examples @ vector, labels))[-5:] for vector in vectors]
    expected = [
        sum(w * label for w, label in top_k) / sum(w for w, _ in top_k)
        for top_k in nearest
    ]
    assert predict_knn(vectors, examples, labels, 5) == pytest.approx(expected)


def test_knn_includes_tied_neighbours_and_ignores_opposite_vectors():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]])
    labels = np.array([1.0, 1, 0, 0])
    scores = predict_knn(np.array([[1.0, 0], [-1, 0]]), examples, labels, 1)
    assert scores[0] == pytest.approx(2 / 3) and np.isnan(scores[1])


def test_quality_classifier_separates_junk_from_prose_using_full_text(spark):
    def generate_junk(seed):
        words = generate_text(60, seed).split()
        return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60)][
            seed % 3
        ]

    examples = [(generate_text(60, i), 1) for i in range(40)] + [
        (generate_junk(i), 0) for i in range(40)
    ]
    model = fit_and_reload(QualityClassifier, spark, examples)
    prose_then_junk = generate_text(2000, 99) + " " + generate_junk(100) * 2000
    texts = [
        generate_text(50, 90),
        generate_text(200_000, 91),
        *map(generate_junk, (93, 94, 95)),
        prose_then_junk,
    ]
    texts += [None, "", " "]
    assert apply_to_texts(spark, model.score, texts) == pytest.approx(
        [1, 1, 0, 0, 0, 0, 0, 0, 0], abs=0.2
    )
    assert apply_to_texts(spark, model.score, []) == []


def test_noisy_or_gradients_match_finite_differences():
    bags = Bags(3, np.array([0, 0, 2]), np.array([0, 0, 1, 2]), np.array([0, 1, 1, 0]))
    n_featureless = np.array([2, 5, 0])
    labels = np.array([1, 1, 0])
    weights = np.array([0.7, 1.9])
    bias = np.array([-2.0])

    def loss():
        weight_sums = [[weights.sum(), weights[1], 0, 0], [0] * 5, [weights[0]]]
        p_nontoxic = np.array(
            [np.prod(1 / (1 + np.exp(bias + doc))) for doc in weight_sums]
        )
        return -np.log(np.where(labels, 1 - p_nontoxic, p_nontoxic)).sum()

    expected = [
        numerical_gradient(loss, weights, 0),
        numerical_gradient(loss, weights, 1),
        numerical_gradient(loss, bias, 0),
    ]
    actual = np.concatenate(
        noisy_or_gradients(bags, n_featureless, labels, weights, bias)
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_toxic_sentences_are_located_from_document_labels(spark):
    def make_text(seed, word):
        before = generate_text(40, seed, 300)
        after = generate_text(40, 999 + seed, 300)
        return f"{before} {generate_text(5, -seed, 300)[:-1]} {word}. {after}"

    insults = ["grobnik", "zarflo", "zarfli"]
    examples = [(make_text(i, insults[i % 3]), 1) for i in range(60)]
    model = fit_and_reload(
        ToxicityModel,
        spark,
        examples + [(make_text(i, "ba"), 0) for i in range(60, 300)],
    )

    toxic_at_end = generate_text(8000, 7, 300) + " Grobnik!"
    texts = ["Déjà vu. You GROBNIK, go!\nBa de.", "Such zarflu, zarfla.", toxic_at_end]
    texts += [generate_text(80, 5, 300), None, ""]
    scores, flagged = zip(
        *(result.values() for result in apply_to_texts(spark, model.assess, texts))
    )
    assert min(scores[:3]) > 0.7 and scores[3] < 0.1 and scores[4:] == (0, 0)
    assert [
        [(s["start"], s["sentence"]) for s in sentences] for sentences in flagged
    ] == [
        [(11, "You GROBNIK, go")],
        [(0, "Such zarflu, zarfla")],
        [(len(toxic_at_end) - 8, "Grobnik")],
        [],
        [],
        [],
    ]
    once, twice = apply_to_texts(spark, model.assess, ["zarflu", "zarflu. zarflu"])
    assert twice["score"] == pytest.approx(1 - (1 - once["score"]) ** 2)


def test_windows_cover_every_byte_without_crossing_text_boundaries():
    texts = ["Ab" * WINDOW_BYTES + "c", None, "d", "é" * (WINDOW_BYTES // 2)]
    windows, text_indices = extract_windows(Texts.of(pa.array(texts)))
    assert (
        text_indices.tolist() == [0, 0, 0, 2, 3]
        and not windows[2:, WINDOW_BYTES:].any()
    )
    for i, text in enumerate(texts):
        joined = windows[text_indices == i, :WINDOW_BYTES].tobytes()
        assert joined.rstrip(b"\0") == (text or "").lower().encode()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = [
        param.astype(float) for param in vars(ByteNetwork.random(3, rng)).values()
    ]
    network = ByteNetwork(*params)
    labels = np.array([0, 1, 2, 1])
    windows = rng.integers(97, 105, (4, WINDOW_BYTES + MAX_FILTER_WIDTH - 1), np.uint8)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for param, gradient in zip(params, network.gradients(windows, labels), strict=True):
        for index in map(tuple, rng.permutation(np.argwhere(gradient))[:10]):
            assert gradient[index] == pytest.approx(
                numerical_gradient(loss, param, index), abs=1e-7
            )


def test_identifies_language_from_byte_sequences_using_full_text(spark):
    def make_text(syllables, n_words, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    languages = {
        "aa": ["ka", "lo", "mi"],
        "bb": ["ko", "li", "ma"],
        "cc": ["жа", "бу", "ди"],
    }
    examples = [
        (make_text(syllables, 30, i), lang)
        for lang, syllables in languages.items()
        for i in range(20)
    ]
    model = fit_and_reload(
        LanguageIdentifier, spark, examples, "doc_id long, label string", steps=80
    )
    mixed_text = (
        make_text(languages["aa"], 3000, 1)
        + " "
        + make_text(languages["bb"], 100_000, 2)
    )
    texts = [
        *(make_text(syllables, 3, 50) for syllables in languages.values()),
        mixed_text,
    ]
    texts += [None, "", "12 — €"]
    results = apply_to_texts(spark, model.identify, texts)
    assert [result["lang"] for result in results] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert (
        all(0.8 < result["score"] <= 1 for result in results[:4])
        and results[4]["score"] == 0
    )


def test_models_without_training_data_return_defaults(spark):
    assert apply_to_texts(
        spark, fit_and_reload(QualityClassifier, spark, []).score, ["a", None]
    ) == [1, 0]
    assess = fit_and_reload(ToxicityModel, spark, []).assess
    assert apply_to_texts(spark, assess, ["a"]) == [{"score": 0, "offending": []}]
    identify = fit_and_reload(
        LanguageIdentifier, spark, [], "doc_id long, label string"
    ).identify
    assert apply_to_texts(spark, identify, ["a"]) == [{"lang": "und", "score": 0}]


def test_load_raises_on_missing_model_or_wrong_model_type(spark, tmp_path):
    with pytest.raises(ModelUnavailableError, match="No ToxicityModel"):
        ToxicityModel.load(spark, str(tmp_path))
    LanguageIdentifier((), ()).save(spark, str(tmp_path))
    with pytest.raises(ModelUnavailableError, match="No ToxicityModel"):
        ToxicityModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "fold", "least_recall"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.8),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.95),
        (queries.languages, "documents", "lang", "lang_pred", (4, 2), 0.95),
    ],
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, larger_data_dir, query, table, truth, prediction, fold, least_recall
):
    result = query(spark, larger_data_dir).toPandas()
    assert len(result) == queries.read(spark, larger_data_dir, "documents").count()
    assert result.score.between(0, 1).all()
    fold_ids = [zlib.crc32(str(doc_id).encode()) % fold[0] for doc_id in result.doc_id]
    assert result.held_out.tolist() == [fold_id == fold[1] for fold_id in fold_ids]
    held_out = result[result.held_out].merge(
        queries.read(spark, larger_data_dir, table).toPandas()
    )
    assert (held_out[truth] == held_out[prediction]).groupby(
        held_out[truth]
    ).mean().min() >= least_recall
