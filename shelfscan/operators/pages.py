"""Stored product pages: challenge detection, visible text, pruning, Markdown and field parsing."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.batches import slices
from shelfscan.functions.html_prune import prune_and_render
from shelfscan.functions.parse import COUNT_PATTERN, has_bestseller_badge, parse_count, price_values
from shelfscan.functions.text import (WS, compact_lines, decode_entities, is_challenge_title, page_title,
                                      short_overview, strip_hidden, visible_text)
from shelfscan.operators.common import rows_where
from shelfscan.sources.tables import read_table

_BLOCK_TAG = (r"(?i)</?(?:p|div|h[1-6]|li|tr|br|table|ul|ol|section|article|main|header|footer|nav|aside"
              r"|title|body|head|html|td|th|dt|dd)\b[^>]*>")


def blocked_pages(pages: DataFrame) -> DataFrame:
    """Flag bot-challenge pages by the text of their first ``<title>``."""
    return pages.select("page_id", "url", is_challenge_title(page_title(F.col("html"))).alias("blocked"))


def rendered_text(html) -> F.Column:
    """Visible text with block elements on their own lines and runs of spaces collapsed."""
    body = F.regexp_replace(strip_hidden(html), r"(?is)<head\b[^>]*>.*?</head\s*>", " ")
    lines = F.regexp_replace(body, _BLOCK_TAG, "\n")
    inline = decode_entities(F.regexp_replace(lines, r"(?s)<[^>]*>", " "))
    return compact_lines(F.regexp_replace(inline, r"[ \t\x{A0}]+", " "))


def page_text(pages: DataFrame, max_chars: int = 8000) -> DataFrame:
    """Visible text of each page before pruning, first ``max_chars`` characters."""
    return pages.where(F.col("html").isNotNull()).select(
        "page_id", F.substring(rendered_text(F.col("html")), 1, max_chars).alias("text"))


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", 2 << 20):
        rendered = [prune_and_render(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), *(pa.array([r[k] for r in rendered], pa.string()) for k in (0, 1))],
            names=["page_id", "pruned_html", "markdown"])


def pruned_pages(pages: DataFrame) -> DataFrame:
    """Body HTML without boilerplate subtrees, and its Markdown (uncut), per page."""
    return pages.select("page_id", "html").mapInArrow(
        _prune_batches, "page_id long, pruned_html string, markdown string")


def prune_boilerplate(pages: DataFrame) -> DataFrame:
    return pruned_pages(pages.where(F.col("html").isNotNull())).select("page_id", "pruned_html")


def page_markdown(pages: DataFrame, max_chars: int | None = 15000) -> DataFrame:
    """Compact Markdown of the pruned page, first ``max_chars`` characters or, with None, all."""
    md = pruned_pages(pages.where(F.col("html").isNotNull()))
    cleaned = compact_lines(F.regexp_replace("markdown", r"[ \t\x{A0}]+", " "))
    return md.select("page_id", (cleaned if max_chars is None else F.substring(cleaned, 1, max_chars)).alias("markdown"))


def parse_counts(pages: DataFrame) -> DataFrame:
    """The first review count written like ``(5,5tr đánh giá)`` or ``(12 reviews)`` on each page."""
    text = visible_text(F.col("html"))
    first = F.slice(F.regexp_extract_all(text, F.lit(COUNT_PATTERN), 1), 1, 1)
    found = pages.select("page_id", F.explode(first).alias("count_text"))
    return found.select("page_id", "count_text", parse_count(F.col("count_text")).alias("review_count"))


def parse_prices(pages: DataFrame) -> DataFrame:
    """The largest price on a page as list price and the smallest as current price."""
    prices = pages.select("page_id", price_values(visible_text(F.col("html"))).alias("p"))
    return prices.select("page_id", rows_where(F.size("p") > 0, F.array_max("p").alias("standard_price_vnd"),
                                               F.array_min("p").alias("current_price_vnd")))


def bestseller_badges(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull()).select(
        "page_id", has_bestseller_badge(visible_text(F.col("html"))).alias("is_bestseller"))


def compact_overviews(observations: DataFrame) -> DataFrame:
    overviews = observations.where(F.col("overview").isNotNull()).select("overview").distinct()
    return overviews.select("overview", compact_lines(F.col("overview")).alias("compact"))


def short_overviews(observations: DataFrame) -> DataFrame:
    overviews = observations.where(F.col("overview").isNotNull()).select("overview").distinct()
    return overviews.select("overview", short_overview(F.col("overview")).alias("short"))


# ---- jobs -----------------------------------------------------------------------------------

def _pages(spark, root):
    return read_table(spark, root, "product_pages")


def blocked_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return blocked_pages(_pages(spark, root))


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    return page_text(_pages(spark, root))


def prune_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    return prune_boilerplate(_pages(spark, root))


def page_markdown_job(spark: SparkSession, root: str) -> DataFrame:
    return page_markdown(_pages(spark, root))


def parse_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_counts(_pages(spark, root))


def parse_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_prices(_pages(spark, root))


def bestseller_badges_job(spark: SparkSession, root: str) -> DataFrame:
    return bestseller_badges(_pages(spark, root))


def compact_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return compact_overviews(read_table(spark, root, "book_observations"))


def short_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return short_overviews(read_table(spark, root, "book_observations"))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------

WS_SQL = r"[\t\n\x0B\f\r\x{85}\pZ]"
VISIBLE_TEXT_SQL = r"""replace(replace(replace(replace(replace(replace(replace(
  regexp_replace(regexp_replace(html,
    '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->', ' ', 'g'),
    '(?s)<[^>]*>', ' ', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')"""
TITLE_SQL = r"""CASE WHEN regexp_matches(html, '(?is)<title\b[^>]*>.*?</title\s*>')
  THEN regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1) END"""

BLOCKED_PAGES_SQL = f"""
SELECT page_id, url, coalesce(contains(t, 'Just a moment') OR contains(t, 'Access Denied') OR contains(t, 'Cloudflare'),
                              false) AS blocked
FROM (SELECT page_id, url, {TITLE_SQL} AS t FROM product_pages)"""

BESTSELLER_BADGES_SQL = f"""
SELECT page_id, coalesce(regexp_matches(nfc_normalize(txt),
         '(^|[^\\pL\\pN\\pM_])(best seller|top 10|bán chạy)($|[^\\pL\\pN\\pM_])', 'i'), false) AS is_bestseller
FROM (SELECT page_id, {VISIBLE_TEXT_SQL} AS txt FROM product_pages WHERE html IS NOT NULL)"""

PARSE_COUNTS_SQL = f"""
WITH found AS (
  SELECT page_id, regexp_extract({VISIBLE_TEXT_SQL},
           '\\(([0-9][0-9.,]*(?i:k|tr|m)?) (?:đánh giá|reviews)\\)', 1) AS count_text
  FROM product_pages)
SELECT page_id, count_text,
       CASE WHEN regexp_matches(lower(count_text), '(k|tr|m)$')
            THEN TRY_CAST(round(TRY_CAST(replace(regexp_extract(lower(count_text), '^([0-9.,]*)', 1), ',', '.')
                                          AS DECIMAL(38, 6))
                                * CASE WHEN lower(count_text) LIKE '%k' THEN 1000 ELSE 1000000 END, 0) AS BIGINT)
            ELSE TRY_CAST(regexp_replace(count_text, '[.,]', '', 'g') AS BIGINT) END AS review_count
FROM found WHERE count_text <> ''"""

PARSE_PRICES_SQL = f"""
WITH prices AS (
  SELECT page_id, list_transform(
           regexp_extract_all(regexp_replace({VISIBLE_TEXT_SQL}, '(đ)(\\pL)', 'x\\2', 'g'),
                              '([0-9]+(?:\\.[0-9]{{3}})*)\\s*[₫đ]', 1),
           lambda p: TRY_CAST(replace(p, '.', '') AS BIGINT)) AS p
  FROM product_pages)
SELECT page_id, list_max(p) AS standard_price_vnd, list_min(p) AS current_price_vnd FROM prices WHERE len(p) > 0"""

COMPACT_LINES_SQL = f"""
SELECT overview, array_to_string(list_filter(list_transform(string_split_regex(overview, '\\r?\\n'),
         lambda l: regexp_replace(l, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')), lambda l: l <> ''), chr(10)) AS compact
FROM (SELECT DISTINCT overview FROM book_observations WHERE overview IS NOT NULL)"""

SHORT_OVERVIEW_SQL = f"""
SELECT overview, regexp_replace(CASE WHEN head = '' THEN overview ELSE head END,
                                '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS short
FROM (SELECT overview, regexp_extract(overview,
        '(?s)^((?:.*?[.!?](?:{WS_SQL}|$)){{2}}.*?[.!?])(?:{WS_SQL}|$)', 1) AS head
      FROM (SELECT DISTINCT overview FROM book_observations WHERE overview IS NOT NULL))"""
