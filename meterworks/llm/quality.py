"""Text quality scoring with a k-nearest neighbours (k-NN) classifier.

Texts are compared in a latent semantic space spanned by the top singular vectors of the labelled
examples' TF-IDF matrix. Terms include both words and word shapes, because case, punctuation and
repetition are stronger signals of low-quality text than vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterworks.functions.hashing import mix64
from meterworks.llm.arrays import binary_to_rows, rows_to_binary
from meterworks.llm.examples import sample_per_class
from meterworks.llm.saving import Savable
from meterworks.llm.texts import NOT_SPACE, Texts, map_texts

WORD_TERMS = 512
SHAPE_TERMS = 512
TERMS = WORD_TERMS + SHAPE_TERMS

MATMUL_BATCH_ROWS = 64
TIE_TOLERANCE = 1e-9


def _char_class(byte: int) -> str:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_CHAR_CLASSES = bytes(ord(_char_class(byte)) for byte in range(256))


def term_counts(texts: Texts) -> np.ndarray:
    """Count the hashed word and word shape features in each text.

    A shape is the character class of a word's first, middle and last byte, plus its binned length.
    A word that repeats the previous one gets a dedicated shape and is excluded from word counts.
    """
    words = texts.words(NOT_SPACE)
    hashes = words.hashes()
    text_indices = words.owners
    is_run_start = np.ones(len(hashes), bool)
    is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )

    char_classes = np.frombuffer(texts.data.translate(_CHAR_CLASSES), np.uint8)
    shapes = np.minimum(words.lengths // 4, 2).astype(np.uint64)
    for offset in (0, (words.lengths - 1) // 2, words.lengths - 1):
        shapes = shapes << 8 | char_classes[words.starts + offset]
    shape_terms = WORD_TERMS + is_run_start * (
        1 + mix64(shapes) % (SHAPE_TERMS - 1)
    ).astype(np.int64)
    word_terms = (hashes % WORD_TERMS).astype(np.int64)

    flat_indices = np.concatenate(
        (
            (text_indices * TERMS + word_terms)[is_run_start],
            text_indices * TERMS + shape_terms,
        )
    )
    return np.bincount(flat_indices, minlength=len(texts) * TERMS).reshape(
        len(texts), TERMS
    )


def _pack_sqrt_term_counts(texts: Texts) -> pa.Array:
    return rows_to_binary(np.sqrt(term_counts(texts)).astype(np.float16))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's nearest neighbours.

    Examples tied with the k-th neighbour are included, and those with non-positive similarity are
    excluded. The result is NaN if no neighbour qualifies.
    """
    scores = np.full(len(vectors), np.nan)
    if len(examples) == 0:
        return scores
    kth_index = max(len(examples) - neighbours, 0)
    for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
        rows = slice(start, start + MATMUL_BATCH_ROWS)
        similarities = vectors[rows] @ examples.T
        threshold = (
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
            - TIE_TOLERANCE
        )
        similarities *= similarities > np.maximum(threshold, TIE_TOLERANCE)
        weight_sums = similarities.sum(axis=1)
        np.divide(
            similarities @ labels, weight_sums, out=scores[rows], where=weight_sums > 0
        )
    return scores


@dataclass(frozen=True)
class QualityClassifier(Savable):
    """A k-NN model: a projection from term weights to latent space, and labelled vectors in it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 2000,
        dimensions: int = 32,
        neighbours: int = 7,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

        ``examples_per_class`` caps the sample size, and so the data collected (2 kB per example)
        and broadcast. Null labels are ignored, and examples without words are never neighbours.
        """
        binary_labels = labels.filter(col("label").isin(0, 1))
        packed_counts = map_texts("text", _pack_sqrt_term_counts, "binary").alias(
            "roots"
        )
        sample = (
            sample_per_class(docs, binary_labels, examples_per_class, seed)
            .select("ticket", col("label").cast("double"), packed_counts)
            .toArrow()
            .sort_by([(name, "ascending") for name in ("ticket", "label", "roots")])
        )
        sqrt_counts = binary_to_rows(sample["roots"], np.float16, TERMS)
        idf = 1 + np.log(
            (1 + len(sqrt_counts)) / (1 + np.count_nonzero(sqrt_counts, axis=0))
        )
        batches = np.array_split(sqrt_counts, len(sqrt_counts) // TERMS + 1)
        gram = sum(
            weights.T @ weights
            for weights in (_normalize_rows(batch * idf) for batch in batches)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        projection = (
            idf[:, None] * eigenvectors[:, eigenvalues > TIE_TOLERANCE][:, -dimensions:]
        )
        examples = _normalize_rows(
            np.concatenate([batch @ projection for batch in batches])
        )
        return cls(projection, examples, sample["label"].to_numpy(), neighbours)

    def score(self, text: Column | str) -> Column:
        """Score each full text from 0 to 1 as the weighted fraction of neighbours with label 1.

        Every text is compared with every example. Null texts and texts without words score 0.
        Other texts default to 1 if no example is similar or the model has no examples, since
        there is no evidence of low quality.
        """
        sc = SparkSession.active().sparkContext
        neighbours = self.neighbours
        broadcast_model = sc.broadcast((self.projection, self.examples, self.labels))

        def score_batch(texts: Texts) -> pa.Array:
            projection, examples, labels = broadcast_model.value
            counts = term_counts(texts)
            scores = predict_knn(
                _normalize_rows(np.sqrt(counts) @ projection),
                examples,
                labels,
                neighbours,
            )
            return pa.array(
                np.where(np.isnan(scores), counts.any(axis=1), scores.round(9))
            )

        return map_texts(text, score_batch, "double")
