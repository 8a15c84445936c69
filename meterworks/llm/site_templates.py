"""Extract the main text of web pages by removing site-level boilerplate.

Every element subtree is hashed, Spark counts how many pages of a host contain each hash, and
frequent subtrees are removed. Menus and adverts often rotate, so no single variant is frequent.
These are detected by their slot: a DOM path that occurs exactly once on nearly all pages of the
host and whose subtrees recur across pages. Any subtree in such a slot is removed too.

Frequency counts cannot detect unique boilerplate, such as reader comments, or anything on a host
with very few pages. The remaining text is therefore also filtered by markup: elements marked as
boilerplate are dropped, as is text outside a declared article.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    sort_array,
    when,
)

from meterworks.llm.outline import ARTICLE, FURNITURE, LINK, MAIN, Outline
from meterworks.llm.texts import block_slices
from meterworks.plans.joins import lookup_join
from meterworks.plans.workspace import materialize

PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th tr".split())


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Minimum count and share of a host's distinct pages that must contain a template subtree.

    Articles also repeat stock phrases, so a content-like subtree (a paragraph, part of the declared
    article, or most of the page's text) must reach the much higher ``content_share``.
    A slot must reach that share too, and on at least ``rotating_share`` of its pages it must hold
    a subtree that also appears on another page.
    """

    pages: int = 3
    share: float = 0.02
    content_pages: int = 10
    content_share: float = 0.8
    rotating_share: float = 0.25


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    pattern = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return coalesce(lower(regexp_extract(url, pattern, 1)), lit(""))


def detect_site_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return each ``host`` that has a template, with its subtree and slot hashes as ``template``.

    Duplicates of an article count as one page. Pages without a host have no template.
    """
    with_host_df = pages.select(
        extract_host("url").alias("host"), col("html").cast("string")
    )
    hashed_df = with_host_df.filter(col("host") != "").mapInArrow(
        _hash_pages, "host string, article long, digests array<long>, slots array<long>"
    )
    # Each page's digests include a null sentinel, whose count gives the host's total pages.
    counts_df = materialize(
        hashed_df.select("host", "article", inline(arrays_zip("digests", "slots")))
        .groupBy("host", "digests", "slots")
        .agg(count_distinct("article").alias("n"))
        .selectExpr(
            "host", "n", "stack(2, digests, false, slots, true) AS (hash, is_slot)"
        )
        .filter("hash IS NOT NULL OR NOT is_slot")
        .groupBy("host", "hash", "is_slot")
        .agg(
            F.sum("n").alias("n_pages"), expr("sum(IF(n > 1, n, 0))").alias("n_repeats")
        )
        .filter(col("n_pages") >= min(thresholds.pages, thresholds.content_pages)),
        "subtree-counts",
    )
    totals_df = counts_df.filter(col("hash").isNull()).selectExpr(
        "host", "n_pages AS host_pages"
    )

    def meets_threshold(min_pages: int, min_share: float) -> Column:
        return col("n_pages") >= greatest(lit(min_pages), min_share * col("host_pages"))

    meets_content_threshold = meets_threshold(
        thresholds.content_pages, thresholds.content_share
    )
    is_rotating = col("n_repeats") >= thresholds.rotating_share * col("n_pages")
    is_template = (
        when(col("is_slot"), meets_content_threshold & is_rotating)
        .when(col("hash") % 2 != 0, meets_content_threshold)
        .otherwise(meets_threshold(thresholds.pages, thresholds.share))
    )
    return (
        lookup_join(counts_df.dropna(), totals_df, "host", ["hash"], "inner")
        .filter(is_template)
        .groupBy("host")
        .agg(sort_array(collect_list("hash")).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_chars`` for each row of ``pages``.

    ``text`` has one line per block, with HTML entities decoded and whitespace collapsed.
    ``n_template_chars`` counts the characters removed by the host's template. ``templates`` is the
    output of ``detect_site_templates``, computed from ``pages`` by default. Pages are parsed in
    full regardless of length or depth. Null or empty ``html`` gives empty text. Other columns are
    ignored.
    """
    templates = materialize(
        detect_site_templates(pages) if templates is None else templates, "templates"
    )
    html_df = pages.select("page_id", "url", col("html").cast("string"))
    with_host_df = html_df.withColumn("host", extract_host("url"))
    key_schema = pages.select("page_id", "url").schema.toDDL()
    return lookup_join(with_host_df, templates, "host", ["page_id", "url"]).mapInArrow(
        _extract_text_batches, f"{key_schema}, text string, n_template_chars long"
    )


def _hash_subtrees(page: Outline) -> Iterator[tuple[int, int | None]]:
    """Yield ``(digest, slot)`` per subtree. The digest's lowest bit flags content-like subtrees.

    The slot is None if the subtree is content-like or shares its path with another element.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    article_cumsum = [
        0,
        *accumulate(b.marks & (ARTICLE | FURNITURE) == ARTICLE for b in page.blocks),
    ]
    path_counts = Counter(subtree.path for subtree in page.subtrees)
    for digest, path, tag, first, stop in page.subtrees:
        has_most_text = (
            2 * (char_offsets[stop] - char_offsets[first]) > char_offsets[-1]
        )
        is_content = (
            tag in PROSE_TAGS
            or has_most_text
            or article_cumsum[stop] > article_cumsum[first]
        )
        yield digest & ~1 | is_content, (
            None if is_content or path_counts[path] > 1 else path
        )


def _content_candidate_mask(page: Outline) -> list[bool]:
    """Return a mask of the blocks whose markup makes them candidates for main text."""
    if landmark := page.landmarks & ARTICLE or page.landmarks & MAIN:
        return [
            block.marks & (landmark | FURNITURE) == landmark for block in page.blocks
        ]
    return [not block.marks & (FURNITURE | LINK) for block in page.blocks]


def _in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Outline]]]:
    for batch in batches:
        for row_slice in block_slices(batch["html"]):
            raw_pages = (
                batch["html"][row_slice]
                .cast(pa.large_binary())
                .fill_null(b"")
                .to_pylist()
            )
            yield batch[row_slice], [
                Outline(html.decode(errors="replace")) for html in raw_pages
            ]


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_article(page: Outline) -> int:
        text = "\n".join(
            block.text for block in compress(page.blocks, _content_candidate_mask(page))
        )
        return int.from_bytes(
            blake2b(text.encode(), digest_size=8).digest(), signed=True
        )

    for batch, pages in _in_blocks(batches):
        slot_maps, list_type = [
            {None: None, **dict(_hash_subtrees(page))} for page in pages
        ], pa.list_(pa.int64())
        columns = {
            "host": batch["host"],
            "article": pa.array(map(hash_article, pages), pa.int64()),
            "digests": pa.array([list(slot_map) for slot_map in slot_maps], list_type),
            "slots": pa.array(
                [list(slot_map.values()) for slot_map in slot_maps], list_type
            ),
        }
        yield pa.record_batch(columns)


def _strip_boilerplate(page: Outline, template: set[int]) -> tuple[str, int]:
    """Return a page's main text and the number of characters in its template subtrees."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for hashes, subtree in zip(_hash_subtrees(page), page.subtrees):
        if not template.isdisjoint(hashes):
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.stop] -= 1
    template_depths = list(accumulate(depth_deltas))
    keep_mask = (
        is_candidate and not depth
        for is_candidate, depth in zip(_content_candidate_mask(page), template_depths)
    )
    text = "\n".join(block.text for block in compress(page.blocks, keep_mask))
    return text, sum(
        len(block.text) for block in compress(page.blocks, template_depths)
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, pages in _in_blocks(batches):
        hosts = batch["host"].to_pylist()
        last_row_by_host = {host: i for i, host in enumerate(hosts)}
        digest_lists = (
            batch["template"].take(list(last_row_by_host.values())).to_pylist()
        )
        templates = {
            host: set(digests or ())
            for host, digests in zip(last_row_by_host, digest_lists)
        }
        texts, removed_chars = zip(
            *(
                _strip_boilerplate(page, templates[host])
                for page, host in zip(pages, hosts)
            )
        )
        columns = {"text": pa.array(texts), "n_template_chars": pa.array(removed_chars)}
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **columns}
        )
