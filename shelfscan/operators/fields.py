"""Rule-based reading of book fields and demand metrics from product pages.

The default, offline method behind the model-backed extractors: the title is the
first Markdown heading, labelled fields come from the specification table through a
bilingual label list, and counts, prices, ratings and badges use the parsing rules.
Everything is array and map expressions on one row per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.inference import heading_model, infer_json
from shelfscan.functions.parse import COUNT_PATTERN, has_bestseller_badge, normalize_rating, parse_count, price_values
from shelfscan.functions.text import short_overview
from shelfscan.operators.pages import page_markdown, rendered_text
from shelfscan.sources.tables import read_table

# Specification-table labels (Vietnamese and English, lower case) and the field each fills.
LABELS = {
    "tác giả": "author", "author": "author",
    "nhà xuất bản": "publisher", "publisher": "publisher",
    "ngày xuất bản": "publish_date", "publication date": "publish_date",
    "loại bìa": "cover_type", "cover": "cover_type",
    "số trang": "page_count", "pages": "page_count",
}
# Line prefixes of the keyword list and the heading that opens the description.
KEYWORD_PREFIXES = ["Từ khóa:", "Keywords:"]
DESCRIPTION_HEADINGS = ["## Giới thiệu sách", "## Description"]

_RATING = r"([0-9]+(?:[.,][0-9]+)?)\s*/\s*(5|10|100)\b"


def _rating(text) -> F.Column:
    value = F.regexp_extract(text, _RATING, 1)
    return F.when(value != "", normalize_rating(F.replace(value, F.lit(","), F.lit(".")).try_cast("double")))


def _first(pairs: F.Column, name: str) -> F.Column:
    return F.get(F.filter(pairs, lambda p: p["k"] == name), F.lit(0))["v"]


def extract_book_fields(pages: DataFrame) -> DataFrame:
    """The 13 book fields of each page's Markdown; missing fields are NULL, review count 0."""
    md = page_markdown(pages, max_chars=None)
    lines = F.split(F.col("markdown"), "\n")
    label_map = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])
    rows = F.filter(lines, lambda line: line.rlike(r"^\| [^|]+ \| [^|]* \|$"))
    pairs = F.transform(rows, lambda line: F.struct(
        F.element_at(label_map, F.lower(F.trim(F.regexp_extract(line, r"^\| ([^|]+) \|", 1)))).alias("k"),
        F.trim(F.regexp_extract(line, r"^\| [^|]+ \| ([^|]*) \|$", 1)).alias("v")))
    known = F.filter(pairs, lambda p: p["k"].isNotNull())
    # The first row of a field wins, whether it stands under one label or two.
    first = {name: _first(known, name) for name in set(LABELS.values())}
    heading = F.filter(lines, lambda line: line.startswith("# "))
    kw_line = F.filter(lines, lambda line: F.exists(F.array(*[F.lit(p) for p in KEYWORD_PREFIXES]),
                                                     lambda p: line.startswith(p)))
    keywords = F.transform(F.split(F.regexp_replace(F.element_at(kw_line, 1), r"^[^:]*:\s*", ""), ","),
                           lambda k: F.trim(k))
    desc_at = F.array_position(F.transform(lines, lambda line: line.isin(*DESCRIPTION_HEADINGS)), F.lit(True))
    description = F.when(desc_at > 0, F.array_join(F.slice(lines, desc_at.cast("int") + 1, F.size(lines)), " "))
    prices = price_values(F.col("markdown"))
    count_text = F.regexp_extract(F.col("markdown"), COUNT_PATTERN, 1)
    return md.select(
        "page_id",
        F.when(F.size(heading) > 0, F.regexp_replace(F.element_at(heading, 1), "^# ", "")).alias("title"),
        first["author"].alias("author"),
        first["publisher"].alias("publisher"),
        first["publish_date"].alias("publish_date"),
        first["cover_type"].alias("cover_type"),
        F.regexp_replace(first["page_count"], r"[^0-9]", "").try_cast("bigint").alias("page_count"),
        F.when(F.size(prices) > 0, F.array_max(prices)).alias("standard_price_vnd"),
        F.when(F.size(prices) > 0, F.array_min(prices)).alias("current_price_vnd"),
        short_overview(description).alias("overview"),
        F.when(F.size(kw_line) > 0, F.filter(keywords, lambda k: k != "")).alias("keywords"),
        _rating(F.col("markdown")).alias("rating_score"),
        F.coalesce(F.when(count_text != "", parse_count(count_text)), F.lit(0).cast("bigint")).alias("review_count"),
        has_bestseller_badge(F.col("markdown")).alias("is_bestseller"),
    )


def extract_demand_metrics(pages: DataFrame) -> DataFrame:
    """Rating (to five points), review count and bestseller flag from each page's unpruned text."""
    text = rendered_text(F.col("html"))
    scoped = pages.where(F.col("html").isNotNull()).select("page_id", text.alias("text"))
    count_text = F.regexp_extract("text", COUNT_PATTERN, 1)
    return scoped.select(
        "page_id", _rating(F.col("text")).alias("rating_score"),
        F.when(count_text != "", parse_count(count_text)).alias("review_count"),
        has_bestseller_badge(F.col("text")).alias("is_bestseller"))


def extract_book_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_book_fields(read_table(spark, root, "product_pages"))


def extract_demand_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_demand_metrics(read_table(spark, root, "product_pages"))


def infer_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Inference over every page's Markdown with the offline heading model."""
    md = page_markdown(read_table(spark, root, "product_pages"), max_chars=None)
    return infer_json(md, F.col("markdown"), heading_model, ["page_id"])
