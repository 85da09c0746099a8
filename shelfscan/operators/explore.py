"""Catalog exploration: the dashboard's table, facets, price range, KPIs, shares, filters and price history.

Every number is computed over the whole distributed catalog; only one-row or
few-row results ever reach the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.operators import catalog as cat
from shelfscan.operators.common import latest_by, ranked_top
from shelfscan.sources.tables import read_table

def catalog_page_order() -> list:
    return [F.desc("is_bestseller"), F.desc("review_count"), F.asc("title"), F.asc_nulls_last("category")]


def catalog_page(catalog: DataFrame, k: int = 1000) -> DataFrame:
    top = ranked_top(catalog, catalog_page_order(), k)
    return top.select("rank", "title", "author_name", "publisher_name", "category", "publish_date",
                      "current_price_vnd", "rating_score", "review_count", "is_bestseller")


def facet_values(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL categories, authors and publishers, as (facet, value) rows."""
    pairs = catalog.select(F.col("category"), F.col("author_name").alias("author"),
                           F.col("publisher_name").alias("publisher"))
    long = pairs.unpivot([], ["category", "author", "publisher"], "facet", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def price_bounds(catalog: DataFrame) -> DataFrame:
    """Lowest and highest current price; 0 and 1,000,000 for an empty catalog."""
    return catalog.agg(F.coalesce(F.min("current_price_vnd"), F.lit(0).cast("bigint")).alias("min_price"),
                       F.coalesce(F.max("current_price_vnd"), F.lit(1000000).cast("bigint")).alias("max_price"))


def catalog_kpis(catalog: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Books, bestsellers, and max, median and min of positive ratings, rounded to one decimal.

    The exact median keeps a count per distinct rating (ratings have few distinct
    values) and merges partial counts across tasks; ``approx_accuracy`` switches to a
    bounded-memory quantile sketch whose rank error is at most ``1/approx_accuracy``.
    """
    positive = F.when(F.col("rating_score") > 0, F.col("rating_score"))
    median = (F.median(positive) if approx_accuracy is None
              else F.percentile_approx(positive, 0.5, approx_accuracy))
    return catalog.agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.coalesce(F.col("is_bestseller"), F.lit(False))).alias("bestsellers"),
        F.round(F.max(positive), 1).alias("max_rating"),
        F.round(median.cast("decimal(20,6)"), 1).cast("double").alias("median_rating"),  # 3.85 as a double is below the half
        F.round(F.min(positive), 1).alias("min_rating"))


def category_share(catalog: DataFrame) -> DataFrame:
    """Rows per non-NULL category and their percentage of all categorized rows."""
    counts = catalog.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("book_count"))
    # The window sees one row per category, a small table.
    total = F.sum("book_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("book_count") / total)


def filter_catalog(catalog: DataFrame, categories: Sequence[str] = (), authors: Sequence[str] = (),
                   publishers: Sequence[str] = (), price_range: tuple[int, int] | None = None,
                   only_bestsellers: bool = False) -> DataFrame:
    """AND of three IN-lists (empty means no filter), an inclusive price range and the bestseller flag."""
    cond = F.lit(True)
    for column, values in (("category", categories), ("author_name", authors), ("publisher_name", publishers)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    if price_range is not None:
        cond = cond & F.col("current_price_vnd").between(price_range[0], price_range[1])
    if only_bestsellers:
        cond = cond & F.col("is_bestseller")
    return catalog.where(F.coalesce(cond, F.lit(False)))


def largest_categories(catalog: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` categories with the most catalog rows (ties by name); ``n`` values reach the driver."""
    counts = catalog.where(F.col("category").isNotNull()).groupBy("category").count()
    return [r["category"] for r in counts.orderBy(F.desc("count"), F.asc("category")).limit(n).collect()]


def price_history(observations: DataFrame, titles: DataFrame) -> DataFrame:
    """Every raw price observation of the given titles, oldest first; no dedup, no defaults."""
    chosen = observations.join(titles.select("title").distinct(), "title", "left_semi")
    return (chosen.select("title", "current_price_vnd", "extracted_at", "seq")
            .orderBy(F.asc_nulls_last("extracted_at"), F.asc("seq")))


def most_observed_titles(observations: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` titles with the most observations (ties by title): a table of at most ``n`` rows."""
    counts = observations.where(F.col("title").isNotNull()).groupBy("title").count()
    return counts.orderBy(F.desc("count"), F.asc("title")).limit(n).select("title")


def price_drops(observations: DataFrame) -> DataFrame:
    """Titles whose latest observation's current price is below the previous observation's.

    Latest and previous follow the latest-observation order (extracted_at, then current
    price, then seq; NULLs last); copies of the latest row are not a previous
    observation. The two are the first ranks of each title, and a limit on a rank is
    applied in every task before the shuffle, so a title holding a large share of all
    rows sends two of them from each task.
    """
    order = ["extracted_at", "current_price_vnd", "seq"]
    rows = observations.where(F.col("title").isNotNull()).select("title", *order)
    newest = Window.partitionBy("title").orderBy(*[F.desc_nulls_last(c) for c in order])
    top = rows.withColumn("place", F.dense_rank().over(newest)).where(F.col("place") <= 2).distinct()
    pairs = top.where("place = 1").alias("l").join(top.where("place = 2").alias("p"), "title")
    drop = F.col("p.current_price_vnd") - F.col("l.current_price_vnd")
    return pairs.where(drop > 0).select(
        "title", F.col("p.current_price_vnd").alias("previous_price_vnd"),
        F.col("l.current_price_vnd").alias("current_price_vnd"), drop.alias("drop_vnd"),
        F.round(F.lit(100.0) * drop / F.col("p.current_price_vnd"), 1).alias("drop_pct"),
        F.col("p.extracted_at").alias("previous_at"), F.col("l.extracted_at").alias("latest_at"))


#: Parts that the rows of one title are dealt into.
SALTS = 32


def seller_spread(observations: DataFrame, days: int = 30) -> DataFrame:
    """Per title, the spread of current prices over the ``days`` up to its latest observation.

    Observations carry no shop, so two shops' prices for one title form one series; a
    wide spread in a short window means shops disagree. Only rows with a time and a
    price count; copies of one row count once; titles need two distinct observations.
    Rows are first reduced per title and salt, so no task sees all rows of a title.
    """
    rows = observations.where(F.col("title").isNotNull() & F.col("extracted_at").isNotNull()
                              & F.col("current_price_vnd").isNotNull()).select(
        "title", "extracted_at", "current_price_vnd", "seq", F.pmod(F.xxhash64("seq"), F.lit(SALTS)).alias("salt"))
    last = rows.groupBy("title").agg(F.max("extracted_at").alias("latest_at"))
    last = last.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    recent = rows.join(last, ["title", "salt"]).where(
        F.col("extracted_at") >= F.col("latest_at") - F.make_dt_interval(F.lit(days)))
    # Copies of a row share its salt, so distinct rows add up over the salts.
    salted = recent.groupBy("title", "salt", "latest_at").agg(
        F.count_distinct("seq").alias("n"), F.min("current_price_vnd").alias("low"), F.max("current_price_vnd").alias("high"))
    agg = salted.groupBy("title", "latest_at").agg(
        F.sum("n").alias("observations"), F.min("low").alias("min_price_vnd"), F.max("high").alias("max_price_vnd"))
    spread = F.col("max_price_vnd") - F.col("min_price_vnd")
    return agg.where(F.col("observations") >= 2).select(
        "title", "observations", "min_price_vnd", "max_price_vnd", spread.alias("spread_vnd"),
        F.when(F.col("max_price_vnd") > 0, F.round(F.lit(100.0) * spread / F.col("max_price_vnd"), 1)).alias("spread_pct"),
        "latest_at")


# ---- jobs --------------------------------------------------------------------------------

DASHBOARD_PRICE_RANGE = (50000, 300000)


def catalog_page_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_page(cat.load_master_catalog(spark, root))


def facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_values(cat.load_master_catalog(spark, root))


def price_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return price_bounds(cat.load_master_catalog(spark, root))


def catalog_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_kpis(cat.load_master_catalog(spark, root))


def approx_catalog_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_kpis(cat.load_master_catalog(spark, root), approx_accuracy=10000)


def category_share_job(spark: SparkSession, root: str) -> DataFrame:
    return category_share(cat.load_master_catalog(spark, root))


def _dashboard_filter(spark: SparkSession, root: str, only_bestsellers: bool) -> DataFrame:
    catalog = cat.load_master_catalog(spark, root)
    return filter_catalog(catalog, categories=largest_categories(catalog), price_range=DASHBOARD_PRICE_RANGE,
                          only_bestsellers=only_bestsellers)


def filter_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """The two largest categories priced 50,000 to 300,000 VND."""
    return _dashboard_filter(spark, root, only_bestsellers=False)


def filtered_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_kpis(_dashboard_filter(spark, root, only_bestsellers=True))


def _bestseller_view(spark: SparkSession, root: str) -> DataFrame:
    return filter_catalog(cat.load_master_catalog(spark, root), price_range=DASHBOARD_PRICE_RANGE, only_bestsellers=True)


def filtered_category_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Category shares among bestsellers priced 50,000 to 300,000 VND."""
    return category_share(_bestseller_view(spark, root))


def filtered_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles of bestsellers priced 50,000 to 300,000 VND: the choices for a price history."""
    return _bestseller_view(spark, root).select("title").distinct()


def price_drops_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles now cheaper than at their previous observation, for procurement timing."""
    return price_drops(read_table(spark, root, "book_observations"))


def seller_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Price spread per title over the 30 days up to its latest observation."""
    return seller_spread(read_table(spark, root, "book_observations"))


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Price history of the three most observed titles."""
    observations = read_table(spark, root, "book_observations")
    return price_history(observations, most_observed_titles(observations))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------

M = "WITH " + cat.MASTER_CATALOG_CTE

CATALOG_PAGE_SQL = M + """
SELECT CAST(row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, title, category NULLS LAST) AS INTEGER)
         AS rank, title, author_name, publisher_name, category, publish_date, current_price_vnd, rating_score,
       review_count, is_bestseller
FROM master_catalog ORDER BY is_bestseller DESC, review_count DESC, title, category NULLS LAST LIMIT 1000"""

FACET_VALUES_SQL = M + """
SELECT DISTINCT facet, value FROM (
  SELECT 'category' AS facet, category AS value FROM master_catalog
  UNION ALL SELECT 'author', author_name FROM master_catalog
  UNION ALL SELECT 'publisher', publisher_name FROM master_catalog) WHERE value IS NOT NULL"""

PRICE_BOUNDS_SQL = M + """
SELECT coalesce(min(current_price_vnd), 0) AS min_price, coalesce(max(current_price_vnd), 1000000) AS max_price
FROM master_catalog"""

KPIS_SELECT = """
SELECT count(*) AS books, count(*) FILTER (WHERE is_bestseller) AS bestsellers,
       round(max(rating_score) FILTER (WHERE rating_score > 0), 1) AS max_rating,
       round(median(rating_score) FILTER (WHERE rating_score > 0), 1) AS median_rating,
       round(min(rating_score) FILTER (WHERE rating_score > 0), 1) AS min_rating
FROM {source}"""

CATALOG_KPIS_SQL = M + KPIS_SELECT.format(source="master_catalog")

CATEGORY_SHARE_SQL = M + """
SELECT category, count(*) AS book_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM master_catalog WHERE category IS NOT NULL GROUP BY category"""

_FILTERED = M + """,
top_categories AS (
  SELECT category FROM master_catalog WHERE category IS NOT NULL GROUP BY category
  ORDER BY count(*) DESC, category LIMIT 2),
filtered AS (
  SELECT * FROM master_catalog WHERE category IN (SELECT category FROM top_categories)
    AND current_price_vnd BETWEEN 50000 AND 300000 {extra})"""

FILTER_CATALOG_SQL = _FILTERED.format(extra="") + "\nSELECT * FROM filtered"
FILTERED_KPIS_SQL = _FILTERED.format(extra="AND is_bestseller") + KPIS_SELECT.format(source="filtered")

_BESTSELLERS = M + """,
bestsellers AS (
  SELECT * FROM master_catalog WHERE is_bestseller AND current_price_vnd BETWEEN 50000 AND 300000)"""
FILTERED_CATEGORY_SHARE_SQL = _BESTSELLERS + """
SELECT category, count(*) AS book_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM bestsellers WHERE category IS NOT NULL GROUP BY category"""
FILTERED_TITLES_SQL = _BESTSELLERS + "\nSELECT DISTINCT title FROM bestsellers"

PRICE_HISTORY_SQL = """
WITH chosen AS (
  SELECT title FROM book_observations WHERE title IS NOT NULL GROUP BY title ORDER BY count(*) DESC, title LIMIT 3)
SELECT title, current_price_vnd, extracted_at, seq FROM book_observations
WHERE title IN (SELECT title FROM chosen) ORDER BY extracted_at NULLS LAST, seq"""

PRICE_DROPS_SQL = """
WITH ranked AS (
  SELECT title, current_price_vnd, extracted_at,
         row_number() OVER (PARTITION BY title
                            ORDER BY extracted_at DESC NULLS LAST, current_price_vnd DESC NULLS LAST, seq DESC) AS rn
  FROM (SELECT DISTINCT title, current_price_vnd, extracted_at, seq FROM book_observations WHERE title IS NOT NULL)),
latest AS (SELECT * FROM ranked WHERE rn = 1),
previous AS (SELECT * FROM ranked WHERE rn = 2)
SELECT l.title, p.current_price_vnd AS previous_price_vnd, l.current_price_vnd,
       p.current_price_vnd - l.current_price_vnd AS drop_vnd,
       round(100.0 * (p.current_price_vnd - l.current_price_vnd) / p.current_price_vnd, 1) AS drop_pct,
       p.extracted_at AS previous_at, l.extracted_at AS latest_at
FROM latest l JOIN previous p ON p.title = l.title
WHERE p.current_price_vnd - l.current_price_vnd > 0"""

SELLER_SPREAD_SQL = """
WITH rows AS (
  SELECT title, extracted_at, current_price_vnd, seq FROM book_observations
  WHERE title IS NOT NULL AND extracted_at IS NOT NULL AND current_price_vnd IS NOT NULL),
last AS (SELECT title, max(extracted_at) AS latest_at FROM rows GROUP BY title),
agg AS (
  SELECT r.title, l.latest_at, count(DISTINCT r.seq) AS observations,
         min(r.current_price_vnd) AS min_price_vnd, max(r.current_price_vnd) AS max_price_vnd
  FROM rows r JOIN last l ON l.title = r.title
  WHERE r.extracted_at >= l.latest_at - INTERVAL 30 DAY GROUP BY r.title, l.latest_at)
SELECT title, observations, min_price_vnd, max_price_vnd, max_price_vnd - min_price_vnd AS spread_vnd,
       CASE WHEN max_price_vnd > 0 THEN round(100.0 * (max_price_vnd - min_price_vnd) / max_price_vnd, 1) END AS spread_pct,
       latest_at
FROM agg WHERE observations >= 2"""

