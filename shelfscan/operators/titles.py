"""Matching of a book's title across shops, holdings and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.text import WS, nfc, strip_ws
from shelfscan.operators.common import latest_by
from shelfscan.operators.gaps import holdings_titles
from shelfscan.sources.tables import read_table


def match_titles(observations: DataFrame, holdings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every distinct title with the book it names and whether the library owns that book.

    Titles name one book if they differ only in case, Unicode form and white space. ``book_title`` is the
    spelling with the most observations (ties go to the first in code point order), and ``hidden_owned``
    tells a title whose book is owned under another spelling only.
    """
    shops = (observations.where("title is not null").select("title", "seq").distinct().groupBy("title")
             .agg(F.count("*").alias("n")).select("title", "n", F.lit(True).alias("market"), F.lit(False).alias("owned")))
    latest = latest_by(ledger.where("title is not null").select("title", "action", "action_at", "seq"), ["title"], ["action_at", "seq"])
    held = (holdings_titles(holdings).withColumn("owned", F.lit(True))
            .unionByName(latest.select("title", (F.col("action") == "BUY").alias("owned")))
            .select("title", F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("market"), "owned"))
    titles = shops.unionByName(held).groupBy("title").agg(
        F.sum("n").alias("n"), F.max("market").alias("market"), F.max("owned").alias("owned"))
    titles = titles.withColumn("name", F.regexp_replace(strip_ws(nfc(F.lower("title"))), f"{WS}+", " "))
    books = titles.groupBy("name").agg(
        F.min_by("title", F.struct(-F.col("n"), "title")).alias("book_title"), F.count("*").alias("spellings"),
        F.max("market").alias("on_market"), F.max("owned").alias("book_owned"))
    return titles.join(books, "name").select(
        "title", "book_title", "spellings", "on_market", F.col("book_owned").alias("owned"),
        (F.col("book_owned") & ~F.col("owned")).alias("hidden_owned"))


def match_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored titles matched, so that owned books stop showing up as gaps."""
    return match_titles(*[read_table(spark, root, name) for name in ("book_observations", "owned_books", "purchase_ledger")])


#: The same result written in SQL (DuckDB dialect), used by the tests.
MATCH_TITLES_SQL = r"""
WITH shops AS (SELECT title, count(DISTINCT seq) AS n FROM book_observations WHERE title IS NOT NULL GROUP BY title),
bought AS (
  SELECT title, action = 'BUY' AS owned FROM purchase_ledger WHERE title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY action_at DESC, seq DESC) = 1),
listed AS (SELECT DISTINCT title FROM owned_books WHERE title IS NOT NULL),
titles AS (
  SELECT t.title, coalesce(n, 0) AS n, s.title IS NOT NULL AS market, coalesce(b.owned, false) OR l.title IS NOT NULL AS owned,
         regexp_replace(regexp_replace(nfc_normalize(lower(t.title)), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                        '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g') AS name
  FROM (SELECT title FROM shops UNION SELECT title FROM bought UNION SELECT title FROM listed) t
  LEFT JOIN shops s ON s.title = t.title LEFT JOIN bought b ON b.title = t.title LEFT JOIN listed l ON l.title = t.title)
SELECT title, first_value(title) OVER (PARTITION BY name ORDER BY n DESC, title) AS book_title, count(*) OVER (PARTITION BY name) AS spellings,
       bool_or(market) OVER (PARTITION BY name) AS on_market, bool_or(owned) OVER (PARTITION BY name) AS owned,
       bool_or(owned) OVER (PARTITION BY name) AND NOT owned AS hidden_owned
FROM titles"""
