"""Detect toxic documents and sentences using multiple-instance learning on document labels.

A document is a bag of sentences. A logistic model gives each sentence a toxicity probability, and
these are combined with a noisy-OR: the document is toxic if any sentence is. Training maximises
the likelihood of the document labels, so no sentence-level labels are needed.

A sentence ends at ``.``, ``!``, ``?`` or a line break. Its features are its words and their
prefixes, which let inflections of the same stem share weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from meterworks.functions.hashing import GOLDEN_GAMMA
from meterworks.llm.arrays import lengths_to_offsets
from meterworks.llm.descent import Adam
from meterworks.llm.examples import sample_per_class
from meterworks.llm.saving import Savable
from meterworks.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    blocks,
    map_texts,
    make_struct_array,
)
from meterworks.plans.workspace import materialize

STEM_BYTES = (4, 5, 6, 7)
SIEVE_BITS = 18

# A cue is a feature that is at least MIN_LIFT times as frequent in toxic documents, with a
# G statistic of at least MIN_EVIDENCE. Counts are capped at MAX_REPEATS per document, and a single
# document is never enough to select a cue.
MIN_LIFT = 4.0
MIN_EVIDENCE = 20.0
MAX_REPEATS = 3

# Gaussian priors. A weight's prior mean is half its cue's log lift, because a word's cues overlap.
PRIOR_BIAS = -7.0
WEIGHT_PRECISION = 0.05

STEPS = 400
LEARNING_RATE = 0.25

_STOPS = bytes(byte in b".!?\n\r" for byte in range(256))


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and 64-bit feature hashes for whole words, then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes()
    prefixes = words.heads()
    for size in STEM_BYTES:
        word_ids = np.flatnonzero(words.lengths >= size)
        yield word_ids, (prefixes[word_ids] & (1 << 8 * size) - 1) * GOLDEN_GAMMA


@dataclass(frozen=True)
class Bags:
    """Documents represented as bags of sentences, with the cues in each sentence.

    ``owners`` maps each sentence to its document index. ``sentences`` and ``cues`` are parallel
    arrays with the sentence index and cue index of each occurrence.
    """

    n_docs: int
    owners: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the log odds that each sentence is toxic."""
        return bias + np.bincount(self.sentences, weights[self.cues], len(self.owners))

    def hazards(self, logits: np.ndarray) -> np.ndarray:
        """Return each document's negative log probability of having no toxic sentence."""
        return np.bincount(self.owners, np.logaddexp(0, logits), self.n_docs).astype(
            float
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _read(texts: Texts, cues: np.ndarray) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Return the texts as bags, with the start and end byte offsets of each sentence's words."""
    words = texts.words(ALPHANUMERIC)
    terminators = np.flatnonzero(np.frombuffer(texts.data.translate(_STOPS), bool))
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[np.searchsorted(words.starts, terminators)] = is_boundary[
        words.offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1

    prefilter = np.zeros(1 << SIEVE_BITS, bool)
    prefilter[cues >> 64 - SIEVE_BITS] = True
    pairs = []
    for word_ids, hashes in _features(words):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - SIEVE_BITS).view(np.int64)]
        )
        cue_ids = np.minimum(np.searchsorted(cues, hashes[candidates]), len(cues) - 1)
        sentence_ids = np.searchsorted(first_words, word_ids[candidates], "right") - 1
        pairs.append(
            (sentence_ids << 32 | cue_ids)[cues[cue_ids] == hashes[candidates]]
        )
    sentence_ids, cue_ids = np.divmod(np.sort(np.concatenate(pairs)), 1 << 32)

    doc_ids = np.searchsorted(words.offsets, first_words, "right") - 1
    ends = words.starts[last_words] + words.lengths[last_words]
    return (
        Bags(len(texts), doc_ids, sentence_ids, cue_ids),
        words.starts[first_words],
        ends,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts for each block of examples with the same label."""
    for batch in batches:
        for label in (0, 1):
            for texts in blocks(
                batch["text"].filter(pc.equal(batch["label"], label)), 1 << 21
            ):
                words = texts.words(ALPHANUMERIC)
                for word_ids, hashes in _features(words):
                    hashes, feature_ids = np.unique(hashes, return_inverse=True)
                    pairs, n = np.unique(
                        feature_ids << 32 | words.owners[word_ids], return_counts=True
                    )
                    counts = np.bincount(
                        pairs >> 32, np.minimum(n, MAX_REPEATS)
                    ).astype(np.int64)
                    class_counts = {
                        "toxic": counts * label,
                        "clean": counts * (1 - label),
                    }
                    yield pa.record_batch(
                        {"code": hashes.view(np.int64), **class_counts}
                    )


def _select_cues(sample_df: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by G statistic and return their sorted hashes and log lifts."""
    counts_df = materialize(
        sample_df.mapInArrow(_count_features, "code long, toxic long, clean long")
        .groupBy("code")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "feature-counts",
    )
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = counts_df.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.uint64), np.zeros(0)

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    top_features = (
        counts_df.withColumn(
            "lift", (toxic + 0.5) / (clean + 0.5) * (total_clean / total_toxic)
        )
        .withColumn(
            "evidence",
            g_test_term(toxic, total_toxic) + g_test_term(clean, total_clean),
        )
        .filter((toxic > MAX_REPEATS) & (col("lift") >= MIN_LIFT))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "code")
        .limit(max_cues)
        .toArrow()
    )
    hashes = top_features["code"].to_numpy().view(np.uint64)
    return np.sort(hashes), np.log(top_features["lift"].to_numpy())[np.argsort(hashes)]


def _collect_bags(
    sample_df: DataFrame, cues: np.ndarray, max_occurrences: int
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Collect each example's sentences with cues, its count of cue-free sentences and its label."""

    def find_occurrences(texts: Texts) -> pa.Array:
        bags, _, _ = _read(texts, cues)
        n_sentences = np.bincount(bags.owners, minlength=len(texts))
        doc_ids = bags.owners[bags.sentences]
        offsets = lengths_to_offsets(np.bincount(doc_ids, minlength=len(texts)))
        positions = bags.sentences - lengths_to_offsets(n_sentences)[doc_ids]
        return make_struct_array(
            n_sentences=n_sentences,
            places=pa.ListArray.from_arrays(offsets, positions),
            cues=pa.ListArray.from_arrays(offsets, bags.cues),
        )

    bag = map_texts(
        "text",
        find_occurrences,
        "n_sentences long, places array<long>, cues array<long>",
    )
    size_window = Window.orderBy(F.size("cues"), "ticket", "label")
    table = (
        sample_df.select("ticket", "label", bag.alias("bag"))
        .select("ticket", "label", "bag.*")
        .withColumn("so_far", F.sum(F.size("cues")).over(size_window))
        .filter(col("so_far") <= max_occurrences)
        .toArrow()
    )
    positions, cue_ids = (table[name].combine_chunks() for name in ("places", "cues"))
    keys = (
        positions.value_parent_indices().to_numpy() << 32
        | positions.flatten().to_numpy()
    )
    unique_keys, sentence_ids = np.unique(keys, return_inverse=True)
    bags = Bags(
        len(table), unique_keys >> 32, sentence_ids, cue_ids.flatten().to_numpy()
    )
    n_cue_free = table["n_sentences"].to_numpy() - np.bincount(
        bags.owners, minlength=len(table)
    )
    return bags, n_cue_free, table["label"].to_numpy()


def noisy_or_gradients(
    bags: Bags,
    n_cue_free: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log likelihood with respect to the weights and bias.

    ``n_cue_free`` is the number of additional sentences in each document that contain no cue.
    """
    logits = bags.logits(weights, bias)
    hazards = bags.hazards(logits) + n_cue_free * np.logaddexp(0, bias)
    hazard_grad = np.where(labels == 1, -1 / np.expm1(hazards.clip(1e-12, 50)), 1.0)
    logit_grad = hazard_grad[bags.owners] * _sigmoid(logits)
    weight_grad = np.bincount(bags.cues, logit_grad[bags.sentences], len(weights))
    return weight_grad, logit_grad.sum() + hazard_grad @ n_cue_free * _sigmoid(bias)


@dataclass(frozen=True)
class ToxicityModel(Savable):
    """A noisy-OR classifier: sorted cue hashes, their weights and a sentence-level bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 6000,
        max_cues: int = 4096,
        max_occurrences: int = 1_000_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

        Up to ``examples_per_class`` whole documents are sampled per label. Spark counts their
        features and selects up to ``max_cues``. Only occurrences of those cues are collected to
        the driver; above ``max_occurrences``, the examples with the most occurrences are dropped.
        Null labels are ignored. If either class has no examples, no cues are selected and every
        text scores 0.
        """
        valid_labels_df = labels.filter(col("label").isin(0, 1))
        sample_df = materialize(
            sample_per_class(docs, valid_labels_df, examples_per_class, seed),
            "examples",
        )
        cues, log_lifts = _select_cues(sample_df, max_cues)
        if len(cues) == 0:
            return cls(cues, log_lifts, -np.inf)
        weights = log_lifts / 2
        bias = np.array([PRIOR_BIAS])
        examples = _collect_bags(sample_df, cues, max_occurrences)
        optimiser = Adam(weights, bias)
        for step in range(STEPS):
            weight_grad, bias_grad = noisy_or_gradients(*examples, weights, bias)
            optimiser.step(
                LEARNING_RATE * (1 - step / STEPS),
                weight_grad + WEIGHT_PRECISION * (weights - log_lifts / 2),
                bias_grad + bias - PRIOR_BIAS,
            )
            # Keep weights non-negative so no word can offset a toxic cue in the same sentence.
            np.maximum(weights, 0, out=weights)
        return cls(cues[weights > 0], weights[weights > 0], float(bias[0]))

    def assess(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct with the full text's toxicity ``score`` and its ``offending`` sentences.

        The score is the probability that any sentence is toxic. Sentences scoring at least
        ``threshold`` are listed in order, each with its own ``score``, its zero-based UTF-8 byte
        offset ``start``, and the ``sentence`` from its first word to its last. Null text or text
        with no words scores 0.
        """

        def score_texts(texts: Texts) -> pa.Array:
            bags, starts, ends = _read(texts, self.cues)
            logits = bags.logits(self.weights, self.bias)
            flagged = np.flatnonzero(_sigmoid(logits) >= threshold)
            excerpts = [
                texts.data[starts[i] : ends[i]].decode(errors="replace")
                for i in flagged
            ]
            sentences = make_struct_array(
                score=_sigmoid(logits[flagged]),
                start=starts[flagged] - texts.offsets[bags.owners[flagged]],
                sentence=pa.array(excerpts, pa.string()),
            )
            offsets = lengths_to_offsets(
                np.bincount(bags.owners[flagged], minlength=len(texts))
            )
            offending = pa.ListArray.from_arrays(offsets, sentences)
            return make_struct_array(
                score=1 - np.exp(-bags.hazards(logits)), offending=offending
            )

        sentence_type = "struct<score: double, start: long, sentence: string>"
        return map_texts(
            text, score_texts, f"score double, offending array<{sentence_type}>"
        )
