"""Vectorised tokenization and hashing of text blocks in a task, with no Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from meterworks.functions.hashing import GOLDEN_GAMMA, mix64
from meterworks.llm.arrays import slice_by_budget, to_binary, explode_indices
from meterworks.plans.batches import limit_arrow_batch_size

# Sized so that the arrays derived from one block fit in the CPU cache.
BLOCK_BYTES = 1 << 19
ROW_COST = 256

# Lookup tables for ``bytes.translate`` that flag the bytes belonging to a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if len(column) == 0:
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, alphabet: bytes) -> "Words":
        """Split each text into maximal runs of ``alphabet`` bytes, lowercasing ASCII letters."""
        in_word = np.frombuffer(b"\0" + self.data.translate(alphabet) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        ends = np.flatnonzero(prev_in_word & is_boundary)
        word_offsets = np.searchsorted(starts, self.offsets)
        return Words(self.data.lower(), starts, ends - starts, word_offsets)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` has the words at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def _packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._packed(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        sums = mix64(self.heads()) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_word_ids = np.flatnonzero(self.lengths > 8)
        word_ids, chunk_ids = explode_indices((self.lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[word_ids]
        byte_offsets = 8 * (chunk_ids + 1)
        chunks = self._packed(
            self.starts[word_ids] + byte_offsets, self.lengths[word_ids] - byte_offsets
        )
        np.add.at(sums, word_ids, mix64(mix64(chunks) + byte_offsets.astype(np.uint64)))
        return mix64(sums)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.column_stack((self.starts, self.starts + self.lengths)).ravel()
        with_separators = to_binary(self.data, np.append(boundaries, len(self.data)))
        return with_separators.take(np.arange(0, len(boundaries), 2))


def block_slices(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice an array of texts into blocks of bounded size. Individual texts are never split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    return slice_by_budget(np.maximum(sizes, ROW_COST), block_bytes)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Iterate over an array of texts one block at a time."""
    return (
        Texts.of(column[row_slice]) for row_slice in block_slices(column, block_bytes)
    )


def map_texts(
    text: Column | str,
    kernel: Callable[[Texts], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of whole texts in an Arrow UDF, producing one value per text."""

    def apply_kernel(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for texts in blocks(column, block_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    column = col(text) if isinstance(text, str) else text
    return arrow_udf(apply_kernel, result_type)(column.cast("string"))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()
