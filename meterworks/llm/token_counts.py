"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi pass over
those matches tracks only the best score and its piece count, so no backtracking is needed.

No piece can span two bytes that are never adjacent within a piece. Texts are split at all such
boundaries, which preserves the count, and each distinct fragment is counted once per task.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, replace, when

from meterworks.llm.arrays import list_sums, to_binary
from meterworks.llm.texts import Texts, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# The vocabulary's space marker, and how far an unknown character scores below the worst piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

BLOCK_BYTES = 1 << 22
CACHED_FRAGMENTS = 400_000
CACHED_FRAGMENT_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """The score of each piece, and whether unknown characters use byte fallback.

    Without byte fallback, consecutive unknown characters count as one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError(
                "A vocabulary needs at least one piece, and none may be empty."
            )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the non-special pieces of a SentencePiece model, by default from ``TOKENIZER_DIR``.

        Only pieces and scores are read. Other model types are therefore treated as unigram
        models, and the resulting counts differ from those of their native algorithm.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)))


class TokenCounter:
    """Counts tokens in blocks of texts that use literal spaces rather than ``SPACE_MARK``."""

    def __init__(self, vocabulary: Vocabulary):
        self._scores = {
            p.replace(SPACE_MARK, " "): s for p, s in vocabulary.scores.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._solved: dict[bytes, int] = {}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """A mask of the adjacent byte pairs that no token spans, indexed by little-endian value."""
        can_split = np.ones((256, 256), bool)
        if not self._byte_fallback:
            in_vocab = np.array(
                [byte < 0x80 and chr(byte) in self._scores for byte in range(256)]
            )
            can_split = in_vocab[:, None] | in_vocab
        can_split[0x80:0xC0] = False
        encoded_pieces = [piece.encode() for piece in self._scores]
        second_bytes = np.frombuffer(
            b"".join(piece[1:] for piece in encoded_pieces), np.uint8
        )
        first_bytes = np.frombuffer(
            b"".join(piece[:-1] for piece in encoded_pieces), np.uint8
        )
        can_split[second_bytes, first_bytes] = False
        return can_split.ravel()

    def _viterbi(self, fragment: str) -> int:
        # Matches are ordered by end position, longest first. Ties keep the earlier match.
        matches = self._automaton.iter(fragment)
        sentinel = (-1, (0, 0.0))
        end, (length, score) = next(matches, sentinel)
        scores, counts, last_unknown = [0.0], [0], -2
        for position, character in enumerate(fragment):
            best_score, count, min_length = -np.inf, 0, 0
            while end == position:
                if (total := scores[-length] + score) > best_score:
                    best_score, count = total, counts[-length] + 1
                min_length = length
                end, (length, score) = next(matches, sentinel)
            if (
                min_length != 1
                and (total := scores[-1] + self._unknown_score) > best_score
            ):
                n_bytes = len(character.replace(" ", SPACE_MARK).encode())
                n_added = (
                    n_bytes if self._byte_fallback else last_unknown != position - 1
                )
                best_score = total
                count = counts[-1] + n_added
                last_unknown = position
            scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def _solve(self, fragment: bytes) -> int:
        count = self._viterbi(fragment.decode(errors="replace"))
        if (
            len(fragment) <= CACHED_FRAGMENT_BYTES
            and len(self._solved) < CACHED_FRAGMENTS
        ):
            self._solved[fragment] = count
        return count

    def __call__(self, texts: Texts) -> pa.Array:
        byte_pairs = np.ndarray(
            len(texts.data) + 1, "<u2", b"\0" + texts.data + b"\0", strides=(1,)
        )
        is_boundary = self._may_cut[byte_pairs]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary(texts.data, boundaries).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._solved.get
        counts = np.array(
            [get_cached(fragment) or self._solve(fragment) for fragment in distinct],
            np.int64,
        )
        fragment_offsets = np.searchsorted(boundaries, texts.offsets)
        return pa.array(
            list_sums(counts[fragments.indices.to_numpy()], fragment_offsets)
        )


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the highest-scoring segmentation of the full text.

    As in SentencePiece, a leading space is added; no other normalisation is applied. As in the
    ``tokenizers`` library, scores are summed in double precision. As in both, ties go to the longer
    final piece. Special token names are treated as plain text. Null or empty text has 0 tokens.
    """
    prefixed = concat(lit(" "), replace(text, lit(SPACE_MARK), lit(" ")))
    prepared = when(octet_length(text) > 0, prefixed)
    return map_texts(prepared, TokenCounter(vocabulary), "long", BLOCK_BYTES)
