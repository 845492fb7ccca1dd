"""Extract the main text of web pages by removing each site's template.

The first pass hashes the DOM subtrees of every page and counts how many pages of the same host
contain each one. The second pass removes the recurring subtrees. Frequency alone cannot detect the
template of a host with only one or two pages, or ads and comments that differ on every page, so
blocks that the markup identifies as boilerplate are removed as well.
"""

from collections import Counter
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from hirelake.llm.frames import (
    column,
    project,
    reliable_checkpoint,
    batched_text_udf,
    join_results,
)
from hirelake.llm.html_blocks import Block, parse_page
from hirelake.operators.relational import null_safe_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_OUTLINE_TYPE = pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64()))])


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _select_candidate_blocks(blocks: list[Block]) -> list[int]:
    """Return indices of non-boilerplate blocks: those in an article if any, otherwise all but link-only blocks."""
    content_indices = [i for i, block in enumerate(blocks) if not block.furniture]
    article_indices = [i for i in content_indices if blocks[i].in_article]
    return article_indices or [i for i in content_indices if not blocks[i].only_links]


def _find_main_content_range(blocks: list[Block], candidates: list[int]) -> range:
    """Return the block range of the article, falling back to the container with the most text."""
    if candidates and not blocks[candidates[0]].in_article:
        text_lengths = Counter()
        for i in candidates:
            text_lengths[blocks[i].container] += len(blocks[i].text)
        [(largest_container, _)] = text_lengths.most_common(1)
        candidates = [i for i in candidates if blocks[i].container == largest_container]
    return range(candidates[0], candidates[-1] + 1) if candidates else range(0)


def _build_outline(html: str | None) -> tuple[int, list[int]]:
    page = parse_page(html)
    candidates = _select_candidate_blocks(page.blocks)
    content = "\n".join(page.blocks[i].text for i in candidates)
    return xxh3_64_intdigest(content.encode()) >> 1, list(
        {subtree.hash for subtree in page.subtrees}
    )


def _build_outlines(htmls: pa.Array) -> pa.Array:
    return pa.array(list(map(_build_outline, htmls.to_pylist())), _OUTLINE_TYPE)


def main_text(
    html: str | None, recurring: Collection[int] = (), pervasive: Collection[int] = ()
) -> str:
    """Extract page text, dropping ``recurring`` subtrees outside the main content and ``pervasive`` ones within it."""
    page = parse_page(html)
    candidates = _select_candidate_blocks(page.blocks)
    main_range = _find_main_content_range(page.blocks, candidates)
    is_removed = bytearray(len(page.blocks))
    for subtree in page.subtrees:
        overlaps_main = (
            subtree.start < main_range.stop and main_range.start < subtree.stop
        )
        if subtree.hash in (pervasive if overlaps_main else recurring):
            is_removed[subtree.start : subtree.stop] = b"\1" * (
                subtree.stop - subtree.start
            )
    return " ".join(page.blocks[i].text for i in candidates if not is_removed[i])


def detect_site_templates(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.05,
    core_pages: int = 8,
    core_share: float = 0.8,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the hashes of the ``recurring`` and ``pervasive`` subtrees for each ``host``.

    A subtree is recurring if it appears on at least ``min_pages`` pages and ``min_share`` of the
    host's pages. Articles quote one another, so a subtree is removed from the main content only if
    it is pervasive, meaning it also meets ``core_pages`` and ``core_share``. Pages with identical
    content, including duplicate rows, count once, so an article with many URLs is not mistaken for
    a template. The share threshold bounds the size of a host's lists regardless of its page count.
    Pages without a host are ignored, and empty input produces no rows.
    """
    outline_udf = batched_text_udf(
        _build_outlines, "content bigint, subtrees array<bigint>"
    )
    valid_pages = project(
        pages, host=extract_host(column(url_col)), html=column(html_col)
    ).dropna()
    outlines = reliable_checkpoint(
        valid_pages.select("host", outline_udf("html").alias("outline")).select(
            "host", "outline.*"
        )
    )
    page_counts = outlines.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    subtrees = outlines.withColumn("subtree", explode("subtrees"))
    subtrees = subtrees.groupBy("host", "subtree").agg(
        count_distinct("content").alias("pages")
    )

    def meets_threshold(min_count: int, min_fraction: float) -> Column:
        return (col("pages") >= min_count) & (
            col("pages") >= min_fraction * col("host_pages")
        )

    templates = (
        null_safe_join(subtrees, page_counts, ["host"])
        .filter(meets_threshold(min_pages, min_share))
        .groupBy("host")
    )
    pervasive = collect_list(
        when(meets_threshold(core_pages, core_share), col("subtree"))
    )
    return reliable_checkpoint(
        templates.agg(
            collect_list("subtree").alias("recurring"), pervasive.alias("pervasive")
        )
    )


def _extract_main_text_batch(
    htmls: pa.Array, recurring: pa.Array, pervasive: pa.Array
) -> pa.Array:
    def to_hash_set(hashes: pa.ListScalar) -> set[int]:
        return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()

    texts = map(
        main_text,
        htmls.to_pylist(),
        map(to_hash_set, recurring),
        map(to_hash_set, pervasive),
    )
    return pa.array(list(texts), pa.string())


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with all of the page's non-template blocks, joined by spaces in page order.

    ``templates`` is the output of ``detect_site_templates`` for these pages or an earlier crawl. Null
    or empty HTML produces an empty string. Pages with a null URL, or whose host has no template, are
    filtered by markup alone. All rows are preserved, including duplicates.
    """
    extract_udf = batched_text_udf(_extract_main_text_batch, "string")

    def build_output_columns(template: Column) -> dict[str, Column]:
        return {
            "text": extract_udf(
                column(html_col), template["recurring"], template["pervasive"]
            )
        }

    return join_results(
        pages, templates, {"host": extract_host(column(url_col))}, build_output_columns
    )
