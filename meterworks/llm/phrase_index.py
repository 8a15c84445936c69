"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each segment contains a few megabytes of whole documents with
consecutive word positions, and stores one posting list row per term. The segment size therefore
bounds the posting list of even the most frequent term, and segments are searched independently.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from meterworks.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    to_binary,
    explode_indices,
)
from meterworks.llm.texts import ALPHANUMERIC, Texts, block_slices, blocks
from meterworks.plans.spreading import repartition_by_keys
from meterworks.plans.workspace import materialize

SEGMENT_BYTES = 1 << 23
QUERY_BLOCK_BYTES = 1 << 24
PROBE_BATCH_SIZE = 1 << 20

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """An index table with one row per segment and term, plus one row per document.

    Term rows have ``gaps``: delta-encoded positions, stored as 32-bit integers.
    Document rows have ``doc_id``, ``place`` (the ordinal within the segment) and ``n_words``.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word of ``docs`` (``doc_id``, ``text``) in one pass without a shuffle.

        The index is written to the new directory ``path`` if given, and otherwise materialized for
        the lifetime of the application. Each row is a separate document, regardless of its id.
        Null texts have no words. A very long text gets its own segment. Other columns are ignored.
        """
        rows = docs.select("doc_id", col("text").cast("string"))
        id_type = rows.schema["doc_id"].dataType.simpleString()
        doc_fields = f"doc_id {id_type}, place long, n_words long"
        schema = f"segment long, term binary, gaps binary, {doc_fields}"
        table = rows.mapInArrow(partial(_build_inverted_index, segment_bytes), schema)
        table = table.withColumn("term", col("term").cast("string"))
        if path is None:
            return cls(materialize(table, "phrase-index"))
        table.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The ``segment``, ``place``, ``doc_id`` and ``n_words`` of every indexed document."""
        doc_rows = self.table.filter(col("place").isNotNull())
        return doc_rows.select("segment", "place", "doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find matches for any ``window`` consecutive words of ``items`` (``item_id``, ``text``).

        A shorter item is a single window; an item without words has none. With ``slop``, a window's
        words must occur in order with at most that many intervening words in total. Each result has
        a document's ``segment``, ``place`` and ``doc_id``, an ``item_id``, and the word span
        ``[start, stop)`` formed by merging overlapping matches of that item's windows.
        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                f"A window needs a word and no negative slop: {window}, {slop}."
            )
        items = items.select("item_id", col("text").cast("string")).distinct()
        n_blocks = (
            items.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // block_bytes + 1
        block_id = pmod(xxhash64("item_id", "text"), n_blocks)
        matches = (
            self._search(items.filter(block_id == n), window, slop)
            for n in range(n_blocks)
        )
        return reduce(DataFrame.union, matches)

    def _search(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark, block = items.sparkSession, items.toArrow()
        words = Texts.of(block["text"].combine_chunks()).words(ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        broadcast_items = spark.sparkContext.broadcast(
            (block["item_id"], encoded, words.offsets)
        )

        # No word is empty, so the empty term is a sentinel that selects document rows in the same scan.
        query_terms = pa.table(
            {"term": pa.concat_arrays([encoded.dictionary, pa.array([b""])])}
        )
        rows = self.table.withColumn(
            "term", coalesce("term", lit("")).cast("binary")
        ).join(broadcast(spark.createDataFrame(query_terms)), "term", "semi")
        key_fields = self.table.select("segment", "place", "doc_id").schema.toDDL()
        schema = f"{key_fields}, {items.select('item_id').schema.toDDL()}, start long, stop long"
        by_segment = repartition_by_keys(rows, "segment").groupBy("segment")
        return by_segment.applyInArrow(
            lambda segment: _find_matches(segment, broadcast_items, window, slop),
            schema,
        )


def _encode_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words in order, and the word count of each text.

    Tokenization uses many times the input size in memory, so texts are processed in small blocks.
    """
    tokenized = (texts.words(ALPHANUMERIC) for texts in blocks(column))
    encoded, counts = zip(
        *((words.strings().dictionary_encode(), words.counts) for words in tokenized)
    )
    return pa.concat_arrays(encoded), np.concatenate(counts)


def _build_posting_lists(column: pa.Array) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return a segment's posting lists (``term``, ``gaps``) and the word count of each text."""
    encoded, counts = _encode_words(column)
    keys = encoded.indices.to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(np.bincount(keys))
    keys <<= 32
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    gaps = keys.astype("<u4")
    first_positions = gaps[offsets[:-1]]
    gaps[1:] -= gaps[:-1]
    gaps[offsets[:-1]] = first_positions
    return {"term": encoded.dictionary, "gaps": to_binary(gaps, 4 * offsets)}, counts


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows, segment_id in zip(
            block_slices(batch["text"], segment_bytes), segment_ids
        ):
            postings, n_words = _build_posting_lists(batch["text"][rows])
            doc_indices = np.arange(len(n_words))
            documents = {
                "doc_id": batch["doc_id"][rows],
                "place": doc_indices,
                "n_words": n_words,
            }
            table = pa.concat_tables(
                map(pa.table, (postings, documents)), promote_options="default"
            )
            yield from table.add_column(
                0, "segment", [np.full(len(table), segment_id)]
            ).to_batches()


class _Postings:
    """A segment's posting lists, packed into one sorted array of ``list_id << 32 | position``."""

    def __init__(self, gaps: pa.Array):
        gap_lists = Texts.of(gaps)
        self.offsets = gap_lists.offsets // 4
        self.sizes = np.diff(self.offsets)
        prefix_sums = lengths_to_offsets(np.frombuffer(gap_lists.data, "<u4"))
        bases = (np.arange(len(gap_lists)) << 32) - prefix_sums[self.offsets[:-1]]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes), len(gap_lists) << 32
        )

    def positions(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode posting lists into parallel arrays of indices into ``list_ids`` and positions."""
        parent_indices, element_indices = explode_indices(self.sizes[list_ids])
        return (
            parent_indices,
            self._keys[self.offsets[list_ids][parent_indices] + element_indices]
            & _POSITION_MASK,
        )

    def next_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one.

        An exhausted list yields a value greater than any valid position.
        """
        return self._keys[np.searchsorted(self._keys, list_ids << 32 | positions)] - (
            list_ids << 32
        )


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase index, start and stop of each match, in batches.

    Each row of ``phrases`` is a sequence of posting list ids. Candidate start positions come from
    the rarest term and are filtered by the remaining terms in order of increasing frequency.
    """
    term_order = np.argsort(postings.sizes[phrases], axis=1, kind="stable")
    rarest_terms = np.take_along_axis(phrases, term_order[:, :1], axis=1)[:, 0]
    for batch in slice_by_budget(
        postings.sizes[rarest_terms] * (slop + 1), PROBE_BATCH_SIZE
    ):
        phrase, position = postings.positions(rarest_terms[batch])
        phrase = np.repeat(phrase + batch.start, slop + 1)
        start = (position[:, None] - np.arange(slop + 1)).ravel() - term_order[
            phrase, 0
        ]
        phrase = phrase[start >= 0]
        start = start[start >= 0]
        for rank in range(1, phrases.shape[1]):
            offset = term_order[phrase, rank]
            min_position = start + offset
            within_slop = (
                postings.next_from(phrases[phrase, offset], min_position)
                <= min_position + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]

        stop = start
        for offset in range(phrases.shape[1]):
            position = postings.next_from(phrases[phrase, offset], stop)
            in_order = position <= start + (offset + slop if offset else 0)
            phrase = phrase[in_order]
            start = start[in_order]
            stop = position[in_order] + 1
        yield phrase, start, stop


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. Each input and output column is (item, start, stop)."""
    starts, stops = spans[0] << 32 | spans[1:]
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_first = starts >= np.append(-1, max_stops)[:-1]
    is_last = np.roll(is_first, -1)
    return np.stack(
        (
            starts[is_first] >> 32,
            starts[is_first] & _POSITION_MASK,
            max_stops[is_last] & _POSITION_MASK,
        )
    )


def _find_matches(
    segment: pa.Table, broadcast_items: Broadcast, window: int, slop: int
) -> pa.Table:
    item_ids, item_words, item_offsets = broadcast_items.value
    terms = segment.filter(pc.is_valid(segment["gaps"]))
    documents = segment.filter(pc.is_valid(segment["place"])).sort_by("place")
    postings = _Postings(terms["gaps"].combine_chunks())
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())

    term_indices = pc.index_in(
        item_words.dictionary, terms["term"].combine_chunks()
    ).fill_null(-1)
    list_ids = term_indices.to_numpy().astype(np.int64)[item_words.indices.to_numpy()]
    lengths = np.diff(item_offsets)
    item_indices, window_offsets = explode_indices(
        np.maximum(lengths - window + 1, lengths > 0)
    )
    window_starts = item_offsets[item_indices] + window_offsets
    widths = np.minimum(lengths, window)[item_indices]
    cumulative_missing = lengths_to_offsets(list_ids < 0)
    has_all_terms = (
        cumulative_missing[window_starts + widths] == cumulative_missing[window_starts]
    )

    spans = [np.zeros((3, 0), np.int64)]
    for width in np.unique(widths[has_all_terms]):
        windows = np.flatnonzero(has_all_terms & (widths == width))
        for batch in np.array_split(
            windows, len(windows) * width // PROBE_BATCH_SIZE + 1
        ):
            phrases = list_ids[window_starts[batch, None] + np.arange(width)]
            for phrase, start, stop in _intersect_postings(postings, phrases, slop):
                within_doc = (
                    stop <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
                )
                spans.append(
                    _merge_overlapping_spans(
                        np.stack((item_indices[batch[phrase]], start, stop))[
                            :, within_doc
                        ]
                    )
                )

    item, start, stop = _merge_overlapping_spans(np.concatenate(spans, axis=1))
    doc_indices = np.searchsorted(doc_offsets, start, "right") - 1
    matches = documents.select(["segment", "place", "doc_id"]).take(doc_indices)
    matches = matches.append_column("item_id", item_ids.take(item))
    matches = matches.append_column("start", [start - doc_offsets[doc_indices]])
    return matches.append_column("stop", [stop - doc_offsets[doc_indices]])
