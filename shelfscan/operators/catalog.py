"""The catalog model: latest observation per title, cleaned books, star schema, master catalog.

Books are identified by their exact title. Dimension and fact keys are MD5 hashes of
the names, so the fact table and the master catalog project the keys directly
instead of joining names to ids and back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.keys import surrogate_key
from shelfscan.operators.common import latest_by, latest_rows
from shelfscan.sources.tables import read_table

OBSERVATION_COLUMNS = [
    "title", "author", "publisher", "publish_date", "cover_type", "page_count", "standard_price_vnd",
    "current_price_vnd", "overview", "keywords", "extracted_at", "rating_score", "review_count",
    "is_bestseller",
]

MASTER_COLUMNS = [
    "book_id", "title", "author_name", "publisher_name", "udc_code", "category", "categorized_at",
    "publish_date", "standard_price_vnd", "current_price_vnd", "rating_score", "review_count",
    "is_bestseller", "all_keywords",
]

# The nine Universal Decimal Classification main classes (there is no class 4).
SUBJECT_CLASSES = [
    ("0", "Science and Knowledge. Computer Science"),
    ("1", "Philosophy. Psychology"),
    ("2", "Religion. Theology"),
    ("3", "Social Sciences"),
    ("5", "Mathematics. Natural Sciences"),
    ("6", "Applied Sciences. Medicine. Technology"),
    ("7", "The Arts. Recreation. Entertainment. Sport"),
    ("8", "Language. Linguistics. Literature"),
    ("9", "Geography. Biography. History"),
]
KNOWN_CODES = [code for code, _ in SUBJECT_CLASSES]


def subject_classes(spark: SparkSession) -> DataFrame:
    """The nine-row ``udc_code, udc_name`` lookup."""
    return spark.createDataFrame(SUBJECT_CLASSES, "udc_code string, udc_name string")


def latest_observations(observations: DataFrame, pick: Callable[..., DataFrame] = latest_rows) -> DataFrame:
    """Newest whole row per non-NULL title: greatest extracted_at, then current price, then seq (NULLs last).

    With ``pick=latest_by`` the table is scanned once, which suits callers that don't use the long overviews.
    """
    titled = observations.where(F.col("title").isNotNull())
    return pick(titled, ["title"], ["extracted_at", "current_price_vnd", "seq"])


def clean_books(observations: DataFrame, pick: Callable[..., DataFrame] = latest_rows) -> DataFrame:
    """Latest observation per title, found by ``pick``, with the catalog's defaults filled in."""
    latest = latest_observations(observations, pick)
    return latest.select(
        "title",
        F.coalesce("author", F.lit("Unknown Author")).alias("author"),
        F.coalesce("publisher", F.lit("Unknown Publisher")).alias("publisher"),
        F.coalesce("publish_date", F.lit("Unknown Date")).alias("publish_date"),
        F.coalesce("cover_type", F.lit("Unknown Type")).alias("cover_type"),
        F.coalesce("page_count", F.lit(0).cast("bigint")).alias("page_count"),
        F.coalesce("standard_price_vnd", F.lit(0).cast("bigint")).alias("standard_price_vnd"),
        F.coalesce("current_price_vnd", F.lit(0).cast("bigint")).alias("current_price_vnd"),
        "overview", "keywords", "extracted_at", "rating_score", "review_count", "is_bestseller",
    )


def author_dim(books: DataFrame) -> DataFrame:
    names = books.select(F.col("author").alias("author_name")).distinct()
    return names.select(surrogate_key("author_name").alias("author_id"), "author_name")


def publisher_dim(books: DataFrame) -> DataFrame:
    names = books.select(F.col("publisher").alias("publisher_name")).distinct()
    return names.select(surrogate_key("publisher_name").alias("publisher_id"), "publisher_name")


def keyword_dim(books: DataFrame) -> DataFrame:
    """Distinct keyword elements as written; a NULL element gives a NULL name and id."""
    names = books.select(F.explode("keywords").alias("keyword_name")).distinct()
    return names.select(surrogate_key("keyword_name").alias("keyword_id"), "keyword_name")


def keyword_bridge(books: DataFrame) -> DataFrame:
    """One row per keyword occurrence; repeats kept, NULL or empty arrays give nothing."""
    occurrences = books.select(surrogate_key("title").alias("book_id"), F.explode("keywords").alias("keyword"))
    return occurrences.select("book_id", surrogate_key("keyword").alias("keyword_id"))


def keyword_list(keywords) -> F.Column:
    """Keywords sorted by code point and joined by ``, ``; NULL when there is none."""
    present = F.filter(keywords, lambda k: k.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(F.array_sort(present), ", "))


def keyword_lists(books: DataFrame) -> DataFrame:
    return books.select(surrogate_key("title").alias("book_id"),
                        keyword_list(F.col("keywords")).alias("all_keywords"))


def book_facts(books: DataFrame) -> DataFrame:
    """One row per cleaned book with author and publisher keys; metrics keep their NULLs."""
    return books.select(
        surrogate_key("title").alias("book_id"), "title",
        surrogate_key("author").alias("author_id"), surrogate_key("publisher").alias("publisher_id"),
        "publish_date", "cover_type", "page_count", "standard_price_vnd", "current_price_vnd",
        "overview", "rating_score", "review_count", "is_bestseller",
    )


def master_catalog(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Every cleaned book joined to its category rows (one row per category row, or one
    row with NULL category fields), with defaulted demand metrics and keyword list."""
    facts = books.select(
        surrogate_key("title").alias("book_id"), "title",
        F.col("author").alias("author_name"), F.col("publisher").alias("publisher_name"),
        "publish_date", "standard_price_vnd", "current_price_vnd",
        F.coalesce("rating_score", F.lit(0.0)).alias("rating_score"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce("is_bestseller", F.lit(False)).alias("is_bestseller"),
        keyword_list(F.col("keywords")).alias("all_keywords"),
    )
    cats = categories.select("book_id", "udc_code", F.col("udc_name").alias("category"), "categorized_at")
    return facts.join(cats, "book_id", "left").select(*MASTER_COLUMNS)


def surrogate_keys(books: DataFrame) -> DataFrame:
    """Deterministic keys of every title, cleaned author, cleaned publisher and keyword."""
    values = (books.select(F.lit("title").alias("kind"), F.col("title").alias("value"))
              .unionByName(books.select(F.lit("author").alias("kind"), F.col("author").alias("value")))
              .unionByName(books.select(F.lit("publisher").alias("kind"), F.col("publisher").alias("value")))
              .unionByName(books.select(F.lit("keyword").alias("kind"), F.explode("keywords").alias("value"))))
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distinct.select("kind", "value", surrogate_key("value").alias("key"))


# ---- jobs over a folder of stored tables ---------------------------------------------

def load_clean_books(spark: SparkSession, root: str, pick: Callable[..., DataFrame] = latest_rows) -> DataFrame:
    return clean_books(read_table(spark, root, "book_observations"), pick)


def load_master_catalog(spark: SparkSession, root: str) -> DataFrame:
    return master_catalog(load_clean_books(spark, root, latest_by), read_table(spark, root, "book_categories"))


def _as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a derived table to ad hoc SQL under its name."""
    df.createOrReplaceTempView(name)
    return df


def latest_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest whole observation of each title."""
    return latest_observations(read_table(spark, root, "book_observations"))


def clean_books_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned book list every catalog view starts from; also registered for SQL."""
    return _as_view(load_clean_books(spark, root), "clean_books")


def author_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(author_dim(load_clean_books(spark, root, latest_by)), "author_dim")


def publisher_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(publisher_dim(load_clean_books(spark, root, latest_by)), "publisher_dim")


def keyword_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(keyword_dim(load_clean_books(spark, root, latest_by)), "keyword_dim")


def keyword_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(keyword_bridge(load_clean_books(spark, root, latest_by)), "keyword_bridge")


def keyword_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_lists(load_clean_books(spark, root, latest_by))


def book_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(book_facts(load_clean_books(spark, root)), "book_facts")


def master_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(load_master_catalog(spark, root), "master_catalog")


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return surrogate_keys(load_clean_books(spark, root, latest_by))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------

LATEST_OBSERVATIONS_CTE = """latest_observations AS (
  SELECT title, author, publisher, publish_date, cover_type, page_count, standard_price_vnd,
         current_price_vnd, overview, keywords, extracted_at, rating_score, review_count,
         is_bestseller, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY title
                   ORDER BY extracted_at DESC NULLS LAST, current_price_vnd DESC NULLS LAST, seq DESC) AS rn
        FROM book_observations WHERE title IS NOT NULL)
  WHERE rn = 1)"""

CLEAN_BOOKS_CTE = LATEST_OBSERVATIONS_CTE + """,
clean_books AS (
  SELECT title, coalesce(author, 'Unknown Author') AS author,
         coalesce(publisher, 'Unknown Publisher') AS publisher,
         coalesce(publish_date, 'Unknown Date') AS publish_date,
         coalesce(cover_type, 'Unknown Type') AS cover_type,
         coalesce(page_count, 0) AS page_count, coalesce(standard_price_vnd, 0) AS standard_price_vnd,
         coalesce(current_price_vnd, 0) AS current_price_vnd, overview, keywords, extracted_at,
         rating_score, review_count, is_bestseller
  FROM latest_observations)"""

MASTER_CATALOG_CTE = CLEAN_BOOKS_CTE + """,
master_catalog AS (
  SELECT md5(b.title) AS book_id, b.title, b.author AS author_name, b.publisher AS publisher_name,
         c.udc_code, c.udc_name AS category, c.categorized_at, b.publish_date,
         b.standard_price_vnd, b.current_price_vnd,
         coalesce(b.rating_score, 0.0) AS rating_score, coalesce(b.review_count, 0) AS review_count,
         coalesce(b.is_bestseller, false) AS is_bestseller,
         CASE WHEN len(list_filter(b.keywords, lambda k: k IS NOT NULL)) > 0
              THEN array_to_string(list_sort(list_filter(b.keywords, lambda k: k IS NOT NULL)), ', ') END AS all_keywords
  FROM clean_books b LEFT JOIN book_categories c ON c.book_id = md5(b.title))"""

LATEST_OBSERVATIONS_SQL = "WITH " + LATEST_OBSERVATIONS_CTE + "\nSELECT * FROM latest_observations"
CLEAN_BOOKS_SQL = "WITH " + CLEAN_BOOKS_CTE + "\nSELECT * FROM clean_books"
AUTHOR_DIM_SQL = "WITH " + CLEAN_BOOKS_CTE + "\nSELECT DISTINCT md5(author) AS author_id, author AS author_name FROM clean_books"
PUBLISHER_DIM_SQL = ("WITH " + CLEAN_BOOKS_CTE
                     + "\nSELECT DISTINCT md5(publisher) AS publisher_id, publisher AS publisher_name FROM clean_books")
KEYWORD_DIM_SQL = "WITH " + CLEAN_BOOKS_CTE + """
SELECT DISTINCT md5(k) AS keyword_id, k AS keyword_name FROM (SELECT unnest(keywords) AS k FROM clean_books)"""
KEYWORD_BRIDGE_SQL = "WITH " + CLEAN_BOOKS_CTE + """
SELECT md5(title) AS book_id, md5(k) AS keyword_id FROM (SELECT title, unnest(keywords) AS k FROM clean_books)"""
KEYWORD_LISTS_SQL = "WITH " + CLEAN_BOOKS_CTE + """
SELECT md5(title) AS book_id,
       CASE WHEN len(list_filter(keywords, lambda k: k IS NOT NULL)) > 0
            THEN array_to_string(list_sort(list_filter(keywords, lambda k: k IS NOT NULL)), ', ') END AS all_keywords
FROM clean_books"""
BOOK_FACTS_SQL = "WITH " + CLEAN_BOOKS_CTE + """
SELECT md5(title) AS book_id, title, md5(author) AS author_id, md5(publisher) AS publisher_id,
       publish_date, cover_type, page_count, standard_price_vnd, current_price_vnd, overview,
       rating_score, review_count, is_bestseller
FROM clean_books"""
MASTER_CATALOG_SQL = "WITH " + MASTER_CATALOG_CTE + "\nSELECT * FROM master_catalog"
SURROGATE_KEYS_SQL = "WITH " + CLEAN_BOOKS_CTE + """
SELECT DISTINCT kind, value, md5(value) AS key FROM (
  SELECT 'title' AS kind, title AS value FROM clean_books
  UNION ALL SELECT 'author', author FROM clean_books
  UNION ALL SELECT 'publisher', publisher FROM clean_books
  UNION ALL SELECT 'keyword', unnest(keywords) FROM clean_books)
WHERE value IS NOT NULL"""
