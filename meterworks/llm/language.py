"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Each window passes through convolution filters of
several widths, global max pooling and a softmax layer. The window probabilities are then averaged
per text, weighted by letter count.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_like,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from meterworks.llm.arrays import explode_indices
from meterworks.llm.descent import Adam
from meterworks.llm.examples import sample_per_class
from meterworks.llm.saving import Savable
from meterworks.llm.texts import Texts, map_texts, make_struct_array

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOWS_PER_PASS = 1024

WINDOWS_PER_EXAMPLE = 4
BATCH_SIZE = 128
LEARNING_RATE = 0.03

# Filters are padded to the maximum width. The mask marks each filter's active taps.
_FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH)[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
)[:, None, :]
_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter, or false if it is null."""
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def extract_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, ASCII-lowercased byte windows and the text index of each window.

    Each window includes the trailing bytes needed to apply the filters at its last positions.
    """
    text_indices, positions = explode_indices(
        -(-np.diff(texts.offsets) // WINDOW_BYTES)
    )
    starts = texts.offsets[text_indices] + WINDOW_BYTES * positions
    padded_width = WINDOW_BYTES + MAX_FILTER_WIDTH - 1
    data = np.frombuffer(texts.data.lower() + bytes(padded_width), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, padded_width)[starts]
    return (
        windows
        * (
            np.arange(padded_width)
            < (texts.offsets[text_indices + 1] - starts)[:, None]
        ),
        text_indices,
    )


@dataclass(frozen=True)
class ByteNetwork:
    """CNN over one-hot bytes: ``filters[tap, byte, filter]`` plus softmax weights and biases."""

    filters: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        """Create a randomly initialized network."""
        n_filters = _FILTER_MASK.shape[2]
        filters = (
            0.1
            * rng.standard_normal((MAX_FILTER_WIDTH, 256, n_filters), np.float32)
            * _FILTER_MASK
        )
        weights = 0.1 * rng.standard_normal((n_filters, n_classes), np.float32)
        return cls(filters, weights, np.zeros(n_classes, np.float32))

    def _responses(self, columns: np.ndarray, position: int) -> np.ndarray:
        responses = self.filters[0].take(columns[position], axis=0)
        for tap in range(1, MAX_FILTER_WIDTH):
            responses += self.filters[tap].take(columns[position + tap], axis=0)
        return responses

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled.astype(float) @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        # Initializing the running maximum to zero is equivalent to applying ReLU.
        pooled = np.zeros((len(windows), len(self.weights)), self.filters.dtype)
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            columns = np.ascontiguousarray(windows[batch].T, np.intp)
            running_max = pooled[batch]
            for position in range(WINDOW_BYTES):
                np.maximum(
                    running_max, self._responses(columns, position), out=running_max
                )
        return self._softmax(pooled)

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss for the filters, weights and biases."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        responses = np.stack(
            [self._responses(columns, position) for position in range(WINDOW_BYTES)]
        )
        max_positions = responses.argmax(axis=0)
        pooled = np.maximum(responses.max(axis=0), 0)
        grad_logits = (self._softmax(pooled) - np.eye(len(self.biases))[targets]) / len(
            windows
        )
        grad_pooled = (grad_logits @ self.weights.T * (pooled > 0)).ravel()

        grad_filters = np.empty_like(self.filters)
        n_filters = len(self.weights)
        for tap in range(MAX_FILTER_WIDTH):
            input_bytes = np.take_along_axis(columns.T, max_positions + tap, axis=1)
            flat_indices = (input_bytes * n_filters + np.arange(n_filters)).ravel()
            grad_filters[tap] = np.bincount(
                flat_indices, grad_pooled, 256 * n_filters
            ).reshape(256, n_filters)
        return (
            grad_filters * _FILTER_MASK,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def _train(
    windows: np.ndarray, targets: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(targets.max() + 1, rng)
    optimizer = Adam(network.filters, network.weights, network.biases)
    sample_weights = 1 / np.bincount(targets)[targets]
    batches = rng.choice(
        len(windows), (steps, BATCH_SIZE), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches):
        # Randomly truncate about half of the windows to simulate short texts.
        length_mask = np.arange(windows.shape[1]) < rng.integers(
            4, 2 * WINDOW_BYTES, (BATCH_SIZE, 1)
        )
        gradients = network.gradients(windows[batch] * length_mask, targets[batch])
        optimizer.step(LEARNING_RATE * (1 - step / steps), *gradients)
    return network


@dataclass(frozen=True)
class LanguageIdentifier(Savable):
    """Language classifier holding the sorted language labels and trained network parameters."""

    languages: tuple[str, ...]
    network: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 3000,
        steps: int = 600,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on ``docs_df`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

        Samples up to ``examples_per_class`` documents per language and collects four windows from
        each, at seeded random offsets. Null labels and texts without letters are ignored.
        """
        max_start = greatest(octet_length("text") - WINDOW_BYTES, lit(1))
        start = pmod(xxhash64("ticket", "draw"), max_start).cast("int") + 1
        window = substring(col("text").cast("binary"), start, lit(WINDOW_BYTES))
        sample = (
            sample_per_class(docs_df, labels, examples_per_class, seed)
            .filter(has_letter("text"))
            .withColumn("draw", explode(sequence(lit(1), lit(WINDOWS_PER_EXAMPLE))))
            .select("label", window.alias("window"))
            .toArrow()
            .sort_by([("label", "ascending"), ("window", "ascending")])
        )
        if len(sample) == 0:
            return cls((), ())
        encoded_labels = sample["label"].combine_chunks().dictionary_encode()
        windows, _ = extract_windows(Texts.of(sample["window"].combine_chunks()))
        network = _train(windows, encoded_labels.indices.to_numpy(), steps, seed)
        return cls(tuple(encoded_labels.dictionary.to_pylist()), astuple(network))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's predicted ``lang`` and its mean probability, ``score``.

        Ties are broken by language sort order. Returns ``und`` with score 0 for null texts and
        texts without letters, and for all texts if the model had no training data.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined

        def predict_batch(texts: Texts) -> pa.Array:
            windows, text_indices = extract_windows(texts)
            letter_counts = _IS_LETTER[windows[:, :WINDOW_BYTES]].sum(axis=1)
            weighted_probs = (
                ByteNetwork(*self.network).probabilities(windows).T * letter_counts
            )
            class_totals = np.stack(
                [np.bincount(text_indices, row, len(texts)) for row in weighted_probs],
                axis=1,
            )
            scores = class_totals.max(axis=1) / np.maximum(
                class_totals.sum(axis=1), 0.5
            )
            predicted_langs = pa.array(self.languages).take(class_totals.argmax(axis=1))
            return make_struct_array(lang=predicted_langs, score=scores.round(9))

        prediction = map_texts(text, predict_batch, "lang string, score double")
        return when(has_letter(text), prediction).otherwise(undetermined)
