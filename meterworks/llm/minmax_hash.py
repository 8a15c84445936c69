"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and likewise the same maximum. Using both halves the permutations needed.
The two events are negatively correlated, so the estimator stays unbiased and has lower variance.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from meterworks.functions.hashing import GOLDEN_GAMMA, mix64
from meterworks.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    rows_to_binary,
    explode_indices,
)
from meterworks.llm.texts import NOT_SPACE, Texts, map_texts, make_struct_array

# Probability that signature screening rejects a pair exactly at the similarity threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and locality-sensitive hashing (LSH) for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. They are a candidate pair if their signatures match
    in all ``band_rows`` of any band. With the defaults, the false negative rate is 3e-6 at 80%
    similarity and 2e-9 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Sizes must be positive, and percent at most 100: {self}")
        if self.bands % 2:
            raise ValueError(
                "Half of the bands hold minima and half maxima: give an even number."
            )

    @property
    def width(self) -> int:
        """Number of one-byte values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching signature values to pass screening at ``SCREENING_FALSE_NEGATIVE_RATE``."""
        n, p = self.width, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf > SCREENING_FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the set offsets.

        Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle of all its words; a text with no words yields none.
        """
        words = texts.words(NOT_SPACE)
        padding = self.shingle_words - 1
        # Zero-pad after each text so that short texts still form a full shingle.
        padded_hashes = np.zeros(
            len(words.starts) + padding * (len(texts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(words.starts)) + padding * words.owners] = (
            words.hashes()
        )
        rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded_hashes[shift : shift + len(rolling_hashes)]
            )

        shingle_counts = np.maximum(words.counts - padding, words.counts > 0)
        text_indices, positions = explode_indices(shingle_counts)
        shingles = mix64(
            rolling_hashes[
                words.offsets[text_indices] + padding * text_indices + positions
            ]
        )
        offsets = lengths_to_offsets(shingle_counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = positions == 0
        is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
        return shingles[is_first_occurrence], lengths_to_offsets(
            list_sums(is_first_occurrence, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's signature: one byte per permutation minimum, then one per maximum."""
        n_permutations = self.width // 2
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        hashes = (shingles >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        extrema = np.zeros((self.width, len(offsets) - 1), np.uint64)
        for i, multiplier in enumerate(multipliers):
            permuted = hashes * multiplier
            extrema[i, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[n_permutations + i, non_empty] = np.maximum.reduceat(
                permuted, starts
            )
        return mix64(extrema).astype(np.uint8).T

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""

        def compute_shingles(texts: Texts) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

        return map_texts(text, compute_shingles, "array<long>")

    def sketch(self, text: Column | str) -> Column:
        """Return ``n_shingles``, ``signature`` and a 128-bit ``fingerprint`` of the shingle set."""

        def compute_sketches(texts: Texts) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            fingerprint_halves = [
                list_sums(values, offsets) for values in (shingles, mix64(shingles))
            ]
            return make_struct_array(
                n_shingles=np.diff(offsets),
                signature=rows_to_binary(self.signatures(shingles, offsets)),
                fingerprint=rows_to_binary(np.column_stack(fingerprint_halves)),
            )

        return map_texts(
            text,
            compute_sketches,
            "n_shingles long, signature binary, fingerprint binary",
        )
