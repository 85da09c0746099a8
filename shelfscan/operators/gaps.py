"""Collection gaps: what the market offers that the library does not own.

Ownership comes from two places: the legacy ``owned_books`` holdings (any row, even
with 0 copies, means owned) and the purchase ledger, where a title is owned while its
latest action is BUY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions.keys import surrogate_key
from shelfscan.operators import catalog as cat
from shelfscan.operators.common import latest_by, ranked_top
from shelfscan.sources.tables import read_table


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def owned_titles(ledger: DataFrame) -> DataFrame:
    """Titles whose latest action (greatest action_at, then seq) is BUY, with that action's time."""
    latest = latest_by(ledger.select("title", "action", "action_at", "seq"), ["title"], ["action_at", "seq"])
    return latest.where(F.col("action") == "BUY").select("title", "action_at")


def holdings_titles(holdings: DataFrame) -> DataFrame:
    """Distinct non-NULL titles of the holdings import."""
    return holdings.where(F.col("title").isNotNull()).select("title").distinct()


def category_gaps(catalog: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per non-NULL category: supply, owned and gap after a left join of catalog rows to holdings rows.

    Holdings are pre-aggregated to a row count per title before the join, so the join
    carries one row per catalog row; a title listed twice still counts twice.
    """
    per_title = holdings.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    joined = catalog.where(F.col("category").isNotNull()).select("category", "title").join(per_title, "title", "left")
    agg = joined.groupBy("category").agg(
        F.sum(F.coalesce("_n", F.lit(1))).cast("bigint").alias("total_market_supply"),
        F.sum(F.coalesce("_n", F.lit(0))).cast("bigint").alias("library_owned_count"))
    return agg.withColumn("collection_gap_volume", F.col("total_market_supply") - F.col("library_owned_count"))


def category_gaps_with_purchases(catalog: DataFrame, holdings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Category gaps where holdings and ledger purchases both count as owned, each title once."""
    owned = holdings_titles(holdings).unionByName(owned_titles(ledger).select("title")).distinct()
    flagged = (catalog.where(F.col("category").isNotNull()).select("category", "title")
               .join(owned.withColumn("_owned", F.lit(1)), "title", "left"))
    agg = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_market_supply"),
        F.count("_owned").alias("library_owned_count"))
    return agg.withColumn("collection_gap_volume", F.col("total_market_supply") - F.col("library_owned_count"))


def top_category_gaps(gaps: DataFrame, k: int = 10) -> DataFrame:
    positive = gaps.where(F.col("collection_gap_volume") > 0)
    top = ranked_top(positive, [F.desc("collection_gap_volume"), F.asc("category")], k)
    return top.select("rank", "category", "collection_gap_volume")


def unowned_books(catalog: DataFrame, holdings: DataFrame) -> DataFrame:
    """Catalog rows whose exact title is in no holdings row (copies are ignored)."""
    return catalog.join(holdings_titles(holdings), "title", "left_anti").select(*cat.MASTER_COLUMNS)


def book_gap_order() -> list:
    return [F.desc("is_bestseller"), F.desc("review_count"), F.desc("publish_date"),
                  F.asc("title"), F.asc_nulls_last("category")]


def book_gaps(catalog: DataFrame, holdings: DataFrame, k: int = 100, parse_dates: bool = False) -> DataFrame:
    """The top ``k`` unowned books: bestsellers, then most reviewed, then publish-date text.

    Dates sort as text by default, so ``Unknown Date`` ranks first and ``12/2023`` below
    ``2019``; ``parse_dates=True`` sorts by the parsed date (newest first, unparsable last).
    """
    order = book_gap_order()
    if parse_dates:
        parsed = F.coalesce(F.try_to_timestamp("publish_date", F.lit("yyyy-MM-dd")),
                            F.try_to_timestamp("publish_date", F.lit("dd/MM/yyyy")),
                            F.try_to_timestamp("publish_date", F.lit("MM/yyyy")),
                            F.try_to_timestamp("publish_date", F.lit("yyyy")))
        order = order[:2] + [parsed.desc_nulls_last()] + order[2:]
    top = ranked_top(unowned_books(catalog, holdings), order, k)
    return top.select("rank", "title", "author_name", "category", "publish_date", "current_price_vnd",
                      "rating_score", "review_count", "is_bestseller")


def open_book_gaps(gaps: DataFrame, ledger: DataFrame, k: int = 50) -> DataFrame:
    """Book gaps without titles bought through the ledger, in gap order, first ``k``.

    The gap list is cut before purchases are removed, so fewer than ``k`` may remain.
    """
    remaining = gaps.join(owned_titles(ledger).select("title"), "title", "left_anti")
    top = ranked_top(remaining.withColumnRenamed("rank", "_gap_rank"), [F.asc("_gap_rank")], k)
    return top.select("rank", "title", "author_name", "category", "publish_date", "rating_score",
                      "review_count", "is_bestseller")


def _rating_text(c):
    return c.cast("string")


def gap_briefs(top_gaps: DataFrame, open_gaps: DataFrame) -> DataFrame:
    """The two text briefs of the buying report: one line per category gap and per open book gap.

    With no open book gap there is no report, so no rows at all.
    """
    spark = top_gaps.sparkSession
    macro_lines = top_gaps.select(
        F.lit("macro").alias("kind"), F.col("rank").cast("int").alias("rank"),
        F.format_string("- %s: Missing %d books", F.col("category"), F.col("collection_gap_volume")).alias("line"))
    tag = F.when(F.col("is_bestseller"), F.lit("[BESTSELLER]")).otherwise(F.lit(""))
    reviews = F.when(F.coalesce(F.col("review_count"), F.lit(0)) == 0, F.lit("(New/No Reviews)")).otherwise(
        F.format_string("(%d reviews, %s stars)", F.col("review_count"), _rating_text(F.col("rating_score"))))
    micro_lines = open_gaps.select(
        F.lit("micro").alias("kind"), F.col("rank").cast("int").alias("rank"),
        F.concat(F.lit("- "), F.col("title"), F.lit(" by "), F.col("author_name"), F.lit(" | "),
                 F.coalesce(F.col("category"), F.lit("None")), F.lit(" | "), F.col("publish_date"),
                 F.lit(" "), tag, F.lit(" "), reviews).alias("line"))
    headers = spark.createDataFrame(
        [("macro", 0, "MACRO CATEGORY GAPS (Highest Volume Missing):"),
         ("micro", 0, "MICRO BOOK GAPS (Top 50 Priority Targets):")], "kind string, rank int, line string")
    lines = headers.unionByName(macro_lines).unionByName(micro_lines)
    # Keep the lines only when at least one book line exists. The window sees at most
    # 2 + 10 + 50 rows (headers, top categories, open gaps).
    has_books = F.max((F.col("kind") == "micro") & (F.col("rank") > 0)).over(Window.partitionBy())
    return lines.withColumn("_has_books", has_books).where("_has_books").drop("_has_books")


def top_book_order() -> list:
    return [F.desc("is_bestseller"), F.desc("review_count"), F.desc("rating_score"),
                  F.asc("title"), F.asc_nulls_last("category")]


def top_books(catalog: DataFrame, k: int = 100) -> DataFrame:
    candidates = catalog.where((F.col("review_count") > 0) | F.col("is_bestseller"))
    top = ranked_top(candidates, top_book_order(), k)
    return top.select("rank", "title", "author_name", "category", "all_keywords", "rating_score",
                      "review_count", "is_bestseller", "current_price_vnd")


def procurement_alerts(catalog: DataFrame, min_discount: float = 0.20) -> DataFrame:
    """Catalog rows at least ``min_discount`` below list price, with savings and discount.

    The threshold uses the unrounded ratio; the shown percentage is rounded half up to
    one decimal in exact integer arithmetic.
    """
    std, cur = F.col("standard_price_vnd"), F.col("current_price_vnd")
    savings = std - cur
    deal = (std > 0) & (cur > 0) & (cur < std) & (F.try_divide(savings.cast("double"), std) >= F.lit(min_discount))
    tenths = F.expr("(2000 * (standard_price_vnd - current_price_vnd) + standard_price_vnd) div (2 * standard_price_vnd)")
    return catalog.where(deal).select(
        "title", "author_name", "category", "standard_price_vnd", "current_price_vnd",
        savings.alias("savings_vnd"), (tenths / F.lit(10.0)).alias("discount_percentage"),
        F.col("categorized_at").alias("deal_spotted_at"))


def unowned_deals(catalog: DataFrame, holdings: DataFrame, ledger: DataFrame, min_discount: float = 0.20) -> DataFrame:
    """Discount alerts for titles neither held nor bought."""
    alerts = procurement_alerts(catalog, min_discount)
    return (alerts.join(holdings_titles(holdings), "title", "left_anti")
            .join(owned_titles(ledger).select("title"), "title", "left_anti")
            .select(*alerts.columns))


def holdings_by_title(holdings: DataFrame) -> DataFrame:
    return (holdings.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("owned_copies").cast("bigint").alias("copies")))


def duplicate_categories(categories: DataFrame) -> DataFrame:
    """Books with two or more category rows, their distinct codes and whether they conflict."""
    grouped = categories.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("udc_code")).alias("codes"))
    return grouped.where(F.col("rows") >= 2).withColumn("conflicting", F.size("codes") > 1)


def unlinked_categories(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Category rows whose key is the MD5 of no cleaned title; flags legacy integer keys."""
    keys = books.select(surrogate_key("title").alias("book_id"))
    orphans = categories.join(keys, "book_id", "left_anti")
    return orphans.select("book_id", "udc_code", "udc_name", "categorized_at",
                          F.coalesce(F.col("book_id").rlike(r"^[+-]?[0-9]+$"), F.lit(False)).alias("legacy_key"))


def uncategorized_books(books: DataFrame, categories: DataFrame, limit: int | None = None) -> DataFrame:
    """Cleaned books with a non-empty overview and no category row, the classifier's work list.

    ``limit`` takes the first books by key, for a bounded classification run.
    """
    with_overview = books.where(F.col("overview").isNotNull() & (F.col("overview") != "")).select(
        surrogate_key("title").alias("book_id"), "title", "overview")
    todo = with_overview.join(categories.select("book_id"), "book_id", "left_anti")
    return todo if limit is None else todo.orderBy("book_id").limit(limit)


# ---- jobs over a folder of stored tables ---------------------------------------------

def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def category_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    (holdings,) = _tables(spark, root, "owned_books")
    return _as_view(category_gaps(cat.load_master_catalog(spark, root), holdings), "category_gaps")


def category_gaps_with_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    holdings, ledger = _tables(spark, root, "owned_books", "purchase_ledger")
    return category_gaps_with_purchases(cat.load_master_catalog(spark, root), holdings, ledger)


def top_category_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    (holdings,) = _tables(spark, root, "owned_books")
    return top_category_gaps(category_gaps(cat.load_master_catalog(spark, root), holdings))


def unowned_books_job(spark: SparkSession, root: str) -> DataFrame:
    (holdings,) = _tables(spark, root, "owned_books")
    return unowned_books(cat.load_master_catalog(spark, root), holdings)


def book_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    (holdings,) = _tables(spark, root, "owned_books")
    return _as_view(book_gaps(cat.load_master_catalog(spark, root), holdings), "book_gaps")


def owned_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return owned_titles(read_table(spark, root, "purchase_ledger"))


def open_book_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    holdings, ledger = _tables(spark, root, "owned_books", "purchase_ledger")
    return open_book_gaps(book_gaps(cat.load_master_catalog(spark, root), holdings), ledger)


def gap_briefs_job(spark: SparkSession, root: str) -> DataFrame:
    holdings, ledger = _tables(spark, root, "owned_books", "purchase_ledger")
    catalog = cat.load_master_catalog(spark, root)
    return gap_briefs(top_category_gaps(category_gaps(catalog, holdings)),
                      open_book_gaps(book_gaps(catalog, holdings), ledger))


def top_books_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(top_books(cat.load_master_catalog(spark, root)), "top_books")


def procurement_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_view(procurement_alerts(cat.load_master_catalog(spark, root)), "procurement_alerts")


def unowned_deals_job(spark: SparkSession, root: str) -> DataFrame:
    holdings, ledger = _tables(spark, root, "owned_books", "purchase_ledger")
    return unowned_deals(cat.load_master_catalog(spark, root), holdings, ledger)


def holdings_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    return holdings_by_title(read_table(spark, root, "owned_books"))


def duplicate_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_categories(read_table(spark, root, "book_categories"))


def unlinked_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return unlinked_categories(cat.load_clean_books(spark, root, latest_by), read_table(spark, root, "book_categories"))


def uncategorized_books_job(spark: SparkSession, root: str) -> DataFrame:
    return uncategorized_books(cat.load_clean_books(spark, root), read_table(spark, root, "book_categories"))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------

OWNED_TITLES_CTE = """owned_titles AS (
  SELECT title, action_at FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY action_at DESC, seq DESC) AS rn
    FROM purchase_ledger)
  WHERE rn = 1 AND action = 'BUY')"""

CATEGORY_GAPS_CTE = cat.MASTER_CATALOG_CTE + """,
category_gaps AS (
  SELECT m.category, count(*) AS total_market_supply, count(o.title) AS library_owned_count,
         count(*) - count(o.title) AS collection_gap_volume
  FROM master_catalog m LEFT JOIN owned_books o ON o.title = m.title
  WHERE m.category IS NOT NULL GROUP BY m.category)"""

TOP_CATEGORY_GAPS_CTE = CATEGORY_GAPS_CTE + """,
top_category_gaps AS (
  SELECT CAST(row_number() OVER (ORDER BY collection_gap_volume DESC, category) AS INTEGER) AS rank,
         category, collection_gap_volume
  FROM category_gaps WHERE collection_gap_volume > 0
  ORDER BY collection_gap_volume DESC, category LIMIT 10)"""

UNOWNED_BOOKS_CTE = cat.MASTER_CATALOG_CTE + """,
unowned_books AS (
  SELECT * FROM master_catalog m
  WHERE NOT EXISTS (SELECT 1 FROM owned_books o WHERE o.title = m.title))"""

BOOK_GAPS_CTE = UNOWNED_BOOKS_CTE + """,
book_gaps AS (
  SELECT CAST(row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, publish_date DESC,
                                 title, category NULLS LAST) AS INTEGER) AS rank,
         title, author_name, category, publish_date, current_price_vnd, rating_score, review_count, is_bestseller
  FROM unowned_books
  ORDER BY is_bestseller DESC, review_count DESC, publish_date DESC, title, category NULLS LAST LIMIT 100)"""

OPEN_BOOK_GAPS_CTE = BOOK_GAPS_CTE + ",\n" + OWNED_TITLES_CTE + """,
open_book_gaps AS (
  SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS rank, title, author_name, category,
         publish_date, rating_score, review_count, is_bestseller
  FROM book_gaps g WHERE NOT EXISTS (SELECT 1 FROM owned_titles t WHERE t.title = g.title)
  ORDER BY g.rank LIMIT 50)"""

CATEGORY_GAPS_SQL = "WITH " + CATEGORY_GAPS_CTE + "\nSELECT * FROM category_gaps"
TOP_CATEGORY_GAPS_SQL = "WITH " + TOP_CATEGORY_GAPS_CTE + "\nSELECT * FROM top_category_gaps"
UNOWNED_BOOKS_SQL = "WITH " + UNOWNED_BOOKS_CTE + "\nSELECT * FROM unowned_books"
BOOK_GAPS_SQL = "WITH " + BOOK_GAPS_CTE + "\nSELECT * FROM book_gaps"
OWNED_TITLES_SQL = "WITH " + OWNED_TITLES_CTE + "\nSELECT * FROM owned_titles"
OPEN_BOOK_GAPS_SQL = "WITH " + OPEN_BOOK_GAPS_CTE + "\nSELECT * FROM open_book_gaps"

GAP_BRIEFS_SQL = "WITH " + OPEN_BOOK_GAPS_CTE + """,
top_category_gaps AS (
  SELECT CAST(row_number() OVER (ORDER BY collection_gap_volume DESC, category) AS INTEGER) AS rank,
         category, collection_gap_volume
  FROM (SELECT m.category, count(*) - count(o.title) AS collection_gap_volume
        FROM master_catalog m LEFT JOIN owned_books o ON o.title = m.title
        WHERE m.category IS NOT NULL GROUP BY m.category)
  WHERE collection_gap_volume > 0 ORDER BY collection_gap_volume DESC, category LIMIT 10),
lines AS (
  SELECT 'macro' AS kind, 0 AS rank, 'MACRO CATEGORY GAPS (Highest Volume Missing):' AS line
  UNION ALL SELECT 'micro', 0, 'MICRO BOOK GAPS (Top 50 Priority Targets):'
  UNION ALL SELECT 'macro', rank, '- ' || category || ': Missing ' || CAST(collection_gap_volume AS VARCHAR) || ' books'
  FROM top_category_gaps
  UNION ALL SELECT 'micro', rank,
    '- ' || title || ' by ' || author_name || ' | ' || coalesce(category, 'None') || ' | ' || publish_date || ' '
    || CASE WHEN is_bestseller THEN '[BESTSELLER]' ELSE '' END || ' '
    || CASE WHEN coalesce(review_count, 0) = 0 THEN '(New/No Reviews)'
            ELSE '(' || CAST(review_count AS VARCHAR) || ' reviews, ' || CAST(rating_score AS VARCHAR) || ' stars)' END
  FROM open_book_gaps)
SELECT kind, CAST(rank AS INTEGER) AS rank, line FROM lines WHERE EXISTS (SELECT 1 FROM open_book_gaps)"""

TOP_BOOKS_SQL = "WITH " + cat.MASTER_CATALOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, rating_score DESC,
                               title, category NULLS LAST) AS INTEGER) AS rank,
       title, author_name, category, all_keywords, rating_score, review_count, is_bestseller, current_price_vnd
FROM master_catalog WHERE review_count > 0 OR is_bestseller
ORDER BY is_bestseller DESC, review_count DESC, rating_score DESC, title, category NULLS LAST LIMIT 100"""

PROCUREMENT_ALERTS_CTE = cat.MASTER_CATALOG_CTE + """,
procurement_alerts AS (
  SELECT title, author_name, category, standard_price_vnd, current_price_vnd,
         standard_price_vnd - current_price_vnd AS savings_vnd,
         ((2000 * (standard_price_vnd - current_price_vnd) + standard_price_vnd) // (2 * standard_price_vnd)) / 10.0
           AS discount_percentage,
         categorized_at AS deal_spotted_at
  FROM master_catalog
  WHERE standard_price_vnd > 0 AND current_price_vnd > 0 AND current_price_vnd < standard_price_vnd
    AND (standard_price_vnd - current_price_vnd) / standard_price_vnd >= 0.20)"""

PROCUREMENT_ALERTS_SQL = "WITH " + PROCUREMENT_ALERTS_CTE + "\nSELECT * FROM procurement_alerts"

UNOWNED_DEALS_SQL = "WITH " + PROCUREMENT_ALERTS_CTE + ",\n" + OWNED_TITLES_CTE + """
SELECT * FROM procurement_alerts a
WHERE NOT EXISTS (SELECT 1 FROM owned_books o WHERE o.title = a.title)
  AND NOT EXISTS (SELECT 1 FROM owned_titles t WHERE t.title = a.title)"""

CATEGORY_GAPS_WITH_PURCHASES_SQL = "WITH " + cat.MASTER_CATALOG_CTE + ",\n" + OWNED_TITLES_CTE + """,
owned AS (SELECT title FROM owned_books WHERE title IS NOT NULL UNION SELECT title FROM owned_titles)
SELECT m.category, count(*) AS total_market_supply, count(o.title) AS library_owned_count,
       count(*) - count(o.title) AS collection_gap_volume
FROM master_catalog m LEFT JOIN owned o ON o.title = m.title
WHERE m.category IS NOT NULL GROUP BY m.category"""

HOLDINGS_BY_TITLE_SQL = """
SELECT title, count(*) AS entries, CAST(sum(owned_copies) AS BIGINT) AS copies
FROM owned_books WHERE title IS NOT NULL GROUP BY title"""

DUPLICATE_CATEGORIES_SQL = """
SELECT book_id, count(*) AS "rows",
       coalesce(list_sort(list_distinct(list(udc_code) FILTER (WHERE udc_code IS NOT NULL))), []) AS codes,
       count(DISTINCT udc_code) > 1 AS conflicting
FROM book_categories GROUP BY book_id HAVING count(*) >= 2"""

UNLINKED_CATEGORIES_SQL = "WITH " + cat.CLEAN_BOOKS_CTE + """
SELECT book_id, udc_code, udc_name, categorized_at,
       coalesce(regexp_full_match(book_id, '[+-]?[0-9]+'), false) AS legacy_key
FROM book_categories c WHERE NOT EXISTS (SELECT 1 FROM clean_books b WHERE md5(b.title) = c.book_id)"""

UNCATEGORIZED_BOOKS_SQL = "WITH " + cat.CLEAN_BOOKS_CTE + """
SELECT md5(title) AS book_id, title, overview FROM clean_books b
WHERE overview IS NOT NULL AND overview <> ''
  AND NOT EXISTS (SELECT 1 FROM book_categories c WHERE c.book_id = md5(b.title))"""
