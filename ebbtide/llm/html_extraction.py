"""Extract the article text of each web page by removing its site's template.

Every block of a page, including its descendants, is hashed twice: with its text and by structure
alone. Spark counts how many of a host's pages contain each hash, and frequently recurring blocks
are treated as the template, regardless of their names (Bar-Yossef and Rajagopalan, 2002; Gibson,
Punera and Tomkins, 2005). Structural hashes catch menus, ads and footers whose text varies between
pages. The article container also recurs, but is identified by holding most of the host's
non-recurring text.

Markup heuristics apply only to the remaining content, and to hosts with too few pages for template
detection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.frames import stage_table
from ebbtide.llm.html_page import Page, Template
from ebbtide.llm.text import iter_chunks, text_or_empty
from ebbtide.operators.joins import join_dimension
from ebbtide.tasks import map_batches

# A path is an article body if its blocks exceed this share of a host's non-recurring text. The
# first _LABEL_CHARS characters of each block are ignored, so menu entries contribute nothing.
_BODY_SHARE, _LABEL_CHARS = 0.2, 20

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count and share of a host's pages on which a template block must appear."""

    pages: int
    share: float

    def reached(self) -> Column:
        """Return whether a row's ``pages`` meets the threshold, given its ``host_pages``."""
        return F.col("pages") >= F.greatest(
            F.lit(self.pages), F.col("host_pages") * self.share
        )


def extract_articles(
    pages: DataFrame,
    around_article: RecurrenceThreshold = RecurrenceThreshold(3, 0.5),
    inside_article: RecurrenceThreshold = RecurrenceThreshold(10, 0.8),
    markup: bool = True,
) -> DataFrame:
    """Extract the main text of each page, removing its host's template.

    Returns one row per row of ``pages``, with ``page_id``, ``url`` and ``text``. Character
    references are decoded, and whitespace and block boundaries collapse to single spaces.
    ``template_chars`` and ``markup_chars`` count the characters removed by each of the two steps.

    Null HTML gives empty text, and malformed or very long HTML is parsed in full. A page whose URL
    is null or has no host has no template, and is cleaned by markup heuristics alone. Null ids pass
    through. Duplicate rows and pages with identical text are all returned but count as one page.
    If two declared articles have equal length and are not siblings, the first is used. Empty input
    gives an empty result, and other columns are ignored.

    Args:
        around_article: the threshold for classifying a block as part of the template.
        inside_article: the threshold within a declared ``<article>``, where authors repeat
            themselves and more evidence is needed.
        markup: whether to use tags, roles and class names in addition to block frequencies.
    """
    url = F.col("url").cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    with_host_df = pages.select(
        F.col("page_id").cast("long"),
        url,
        host.alias("host"),
        text_or_empty("html").alias("html"),
    )
    templates_df = detect_site_templates(
        with_host_df, around_article, inside_article, markup
    )
    return map_batches(
        join_dimension(with_host_df, templates_df, "host"),
        partial(_extract_article_batches, markup),
        "page_id long, url string, text string, template_chars long, markup_chars long",
    )


def detect_site_templates(
    pages: DataFrame,
    around: RecurrenceThreshold,
    inside: RecurrenceThreshold,
    markup: bool = True,
) -> DataFrame:
    """Compute the :class:`~ebbtide.llm.html_page.Template` fields for each ``host``.

    Regardless of a host's page count, list sizes are bounded by the average number of hashes per
    page divided by the threshold share.
    """
    blocks_df = map_batches(
        pages.filter(F.isnotnull("host")).select("host", "html"),
        partial(_hash_blocks, markup),
        "host string, page long, blocks array<struct<digest: long, path: long, chars: int>>",
    )
    is_recurring = F.col("pages") >= min(around.pages, inside.pages)
    block_stats_df = (
        blocks_df.select("host", "page", F.inline("blocks"))
        .groupBy("host", "digest")
        .agg(F.count_distinct("page").alias("pages"), F.min("path"), F.max("chars"))
        .toDF("host", "digest", "pages", "path", "chars")
    )
    # Keep one row per recurring block, and aggregate all other blocks by path.
    keys = F.when(is_recurring, F.col("digest")), F.when(~is_recurring, F.col("path"))
    aggs = F.max(F.when(is_recurring, F.col("pages"))), F.sum(
        F.when(~is_recurring, F.col("chars"))
    )
    counts_df = block_stats_df.groupBy("host", *keys).agg(*aggs)
    counts_df = stage_table(
        counts_df.toDF("host", "digest", "path", "pages", "chars"), "block-counts"
    )

    totals = [F.max("pages").alias("host_pages"), F.sum("chars").alias("host_chars")]
    is_body = F.col("chars") > _BODY_SHARE * F.col("host_chars")
    templates_df = (
        join_dimension(
            counts_df,
            stage_table(counts_df.groupBy("host").agg(*totals), "host-totals"),
            "host",
        )
        .filter(
            F.isnotnull("host_pages") & (around.reached() | inside.reached() | is_body)
        )
        .groupBy("host")
        .agg(
            F.collect_list(F.when(around.reached(), F.col("digest"))).alias("around"),
            F.collect_list(F.when(inside.reached(), F.col("digest"))).alias("inside"),
            F.collect_list(F.when(is_body, F.col("path"))).alias("body_paths"),
        )
    )
    return stage_table(templates_df, "templates")


def _hash_blocks(markup: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Compute the content and structural hashes of each page's blocks.

    A null digest represents the page itself, so one aggregation counts both blocks and pages.
    """
    for chunk in iter_chunks(batches, "html"):
        page_hashes, page_blocks = [], []
        for html in chunk["html"].to_pylist():
            page = Page(html, markup)
            blocks = page.blocks()
            content_rows = {
                (b.digest, b.path, max(b.own_chars - _LABEL_CHARS, 0)) for b in blocks
            }
            structure_rows = {(block.shape, None, 0) for block in blocks}
            page_hashes.append(page.content_hash())
            page_blocks.append([(None, None, 0), *content_rows, *structure_rows])
        yield {"host": chunk["host"], "page": page_hashes, "blocks": page_blocks}


def _extract_article_batches(
    markup: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in iter_chunks(batches, "html"):
        results = []
        for html, *fields in zip(
            *[chunk[name].to_pylist() for name in ("html", *Template._fields)]
        ):
            page = Page(html, markup)
            template_chars = page.remove_template(
                Template(*[set(hashes or ()) for hashes in fields])
            )
            results.append((template_chars, page.remove_by_markup(), page.text()))
        columns = dict(zip(("template_chars", "markup_chars", "text"), zip(*results)))
        yield {"page_id": chunk["page_id"], "url": chunk["url"], **columns}
