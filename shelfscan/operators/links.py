"""Link discovery on stored listing pages.

A listing page belongs to the site whose seed URLs contain its URL. Anchors are read
from the page in document order and matched against the site's link rule, which has
one of two forms: ``a[href*='X'][href*='Y']`` (the href contains every quoted string)
or ``a.C`` (C is one of the anchor's class tokens). All per-page work is array
expressions on one row, so only the join to the small site table moves data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.parse import normalize_url
from shelfscan.functions.text import is_challenge_title, page_title
from shelfscan.operators.common import now_literal, rows_where
from shelfscan.sources.sites import site_seeds
from shelfscan.sources.tables import read_table

_HIDDEN_MARKUP = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
# Possessive runs, so that a tag of any length is read without backtracking.
_ANCHOR = r"""(?i)<a\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Product-looking substrings used to sample hrefs on pages where the rule found nothing.
PRODUCT_HINTS = [".html", "/p", "spid"]


def _attr(tag: Column, name: str) -> Column:
    """Attribute value as written (quoted or not); '' when absent."""
    dq = F.regexp_extract(tag, rf'(?i)\s{name}\s*=\s*"([^"]*)"', 1)
    sq = F.regexp_extract(tag, rf"(?i)\s{name}\s*=\s*'([^']*)'", 1)
    bare = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*([^\s"'>]+)""", 1)
    return F.when(dq != "", dq).when(sq != "", sq).otherwise(bare)


def rule_parts(book_link: Column) -> tuple[Column, Column]:
    """(required href substrings, required class) of a link rule."""
    substrings = F.regexp_extract_all(book_link, F.lit(r"""\[href\*=['"]([^'"]*)['"]\]"""), 1)
    css_class = F.regexp_extract(book_link, r"^a\.([A-Za-z0-9_-]+)$", 1)
    return substrings, css_class


def page_anchors(listing_pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per page of a known site: its site, blocked flag, non-empty anchors and rule matches.

    ``anchors`` holds every ``<a>`` with a non-empty href as ``(href, cls)`` in document
    order; ``matched`` holds the hrefs of those matching the site rule, in order.
    """
    rules = seeds.select("site", "domain", F.col("seed_url").alias("url"), "book_link")
    pages = listing_pages.join(rules, "url")
    body = F.regexp_replace(F.col("html"), _HIDDEN_MARKUP, " ")
    tags = F.regexp_extract_all(body, F.lit(_ANCHOR), 0)
    anchors = F.filter(F.transform(tags, lambda t: F.struct(_attr(t, "href").alias("href"),
                                                               _attr(t, "class").alias("cls"))),
                       lambda a: a["href"] != "")
    substrings, css_class = rule_parts(F.col("book_link"))

    def matches(a: Column) -> Column:
        by_href = (F.size(substrings) > 0) & F.forall(substrings, lambda s: a["href"].contains(s))
        by_class = (css_class != "") & F.array_contains(F.split(F.trim(a["cls"]), r"\s+"), css_class)
        return by_href | by_class

    return pages.select(
        "page_id", "url", "site", "domain",
        is_challenge_title(page_title(F.col("html"))).alias("blocked"),
        F.coalesce(anchors, F.array()).alias("anchors"), "book_link",
    ).withColumn("matched", F.transform(F.filter("anchors", matches), lambda a: a["href"])).drop("book_link")


def _open_pages(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    anchors = page_anchors(listing_pages, site_seeds(site_configs))
    return anchors.select(rows_where(~F.col("blocked"), *[F.col(c).alias(c) for c in anchors.columns if c != "blocked"]))


def listing_links(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    """Every matching anchor href with its 1-based position among the page's matches."""
    pages = _open_pages(listing_pages, site_configs)
    return pages.select("page_id", F.posexplode("matched").alias("pos", "href")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("pos"), "href")


def link_diagnostics(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    """For pages where the rule matched nothing, the first five product-looking hrefs."""
    pages = _open_pages(listing_pages, site_configs)
    hinted = F.filter(F.transform("anchors", lambda a: a["href"]),
                      lambda h: h.contains(PRODUCT_HINTS[0]) | h.contains(PRODUCT_HINTS[1]) | h.contains(PRODUCT_HINTS[2]))
    return pages.select(rows_where(F.size("matched") == 0, F.col("page_id").alias("page_id"),
                                   F.col("url").alias("url"), F.slice(hinted, 1, 5).alias("sample_hrefs")))


def _normalized(pages: DataFrame) -> Column:
    return F.array_distinct(F.transform("matched", lambda h: normalize_url(h, F.col("domain"))))


def dedupe_links(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    """Per crawled page: its distinct normalized product URLs in first-seen order, and their count."""
    pages = _open_pages(listing_pages, site_configs)
    urls = _normalized(pages)
    return pages.select("page_id", "url", "site", urls.alias("links"), F.size(urls).cast("bigint").alias("link_count"))


def seed_link_counts(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    pages = _open_pages(listing_pages, site_configs)
    return pages.select("page_id", "url", "site", F.size(_normalized(pages)).cast("bigint").alias("links"))


def normalize_urls(listing_pages: DataFrame, site_configs: DataFrame) -> DataFrame:
    """Each distinct (site domain, matched href) with its normalized URL."""
    pages = _open_pages(listing_pages, site_configs)
    pairs = pages.select("domain", F.explode("matched").alias("href")).distinct()
    return pairs.select("domain", "href", normalize_url(F.col("href"), F.col("domain")).alias("url"))


def _queued(df: DataFrame, now: datetime.datetime | None) -> DataFrame:
    return (df.withColumn("status", F.lit("UNVISITED")).withColumn("discovered_at", now_literal(now))
            .withColumn("last_visited_at", F.lit(None).cast("timestamp"))
            .withColumn("retry_count", F.lit(0).cast("bigint")))


def discover_links(listing_pages: DataFrame, site_configs: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """One UNVISITED frontier event per distinct (page, normalized URL); known URLs are queued again."""
    pages = _open_pages(listing_pages, site_configs)
    links = pages.select("page_id", F.explode(_normalized(pages)).alias("url"), "domain")
    return _queued(links, now)


def discover_new_links(listing_pages: DataFrame, site_configs: DataFrame, frontier: DataFrame,
                       now: datetime.datetime | None = None) -> DataFrame:
    """One UNVISITED event per discovered URL that no frontier event has ever named.

    The frontier is reduced to its distinct URLs (a partial aggregate, so a URL with
    many events costs one row per task) before the anti join.
    """
    found = discover_links(listing_pages, site_configs, now).groupBy("url").agg(F.min("domain").alias("domain"))
    known = frontier.select("url").distinct()
    return _queued(found.join(known, "url", "left_anti"), now)


# ---- jobs ---------------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "listing_pages"), read_table(spark, root, "site_configs")


def site_seeds_job(spark: SparkSession, root: str) -> DataFrame:
    return site_seeds(read_table(spark, root, "site_configs"))


def listing_links_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_links(*_inputs(spark, root))


def link_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    return link_diagnostics(*_inputs(spark, root))


def seed_link_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return seed_link_counts(*_inputs(spark, root))


def normalize_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_urls(*_inputs(spark, root))


def discover_links_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_links(*_inputs(spark, root))


def discover_new_links_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_new_links(*_inputs(spark, root), read_table(spark, root, "crawl_frontier"))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------

SITE_SEEDS_CTE = """site_seeds AS (
  SELECT DISTINCT site, domain, seed_url, book_link, next_page_button FROM (
    SELECT site, json_extract_string(config, '$.domain') AS domain,
           unnest(CAST(json_extract(config, '$.seed_urls') AS VARCHAR[])) AS seed_url,
           json_extract_string(config, '$.selectors.book_link') AS book_link,
           json_extract_string(config, '$.selectors.next_page_button') AS next_page_button
    FROM site_configs)
  WHERE seed_url IS NOT NULL)"""

PAGE_ANCHORS_CTE = SITE_SEEDS_CTE + r""",
open_pages AS (
  SELECT p.page_id, p.url, s.site, s.domain,
         regexp_extract_all(s.book_link, '\[href\*=[''"]([^''"]*)[''"]\]', 1) AS subs,
         regexp_extract(s.book_link, '^a\.([A-Za-z0-9_-]+)$', 1) AS cls,
         regexp_extract_all(regexp_replace(p.html,
            '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->', ' ', 'g'),
            '(?i)<a\b[^>]*>') AS tags
  FROM listing_pages p JOIN site_seeds s ON p.url = s.seed_url
  WHERE NOT coalesce(regexp_matches(p.html, '(?is)<title\b[^>]*>.*?</title\s*>')
            AND (contains(regexp_extract(p.html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1), 'Just a moment')
              OR contains(regexp_extract(p.html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1), 'Access Denied')
              OR contains(regexp_extract(p.html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1), 'Cloudflare')), false)),
anchors AS (
  SELECT page_id, url, site, domain, subs, cls, i, href, acls FROM (
    SELECT page_id, url, site, domain, subs, cls, generate_subscripts(tags, 1) AS i, unnest(tags) AS tag FROM open_pages),
  LATERAL (SELECT
    CASE WHEN regexp_extract(tag, '(?i)\shref\s*=\s*"([^"]*)"', 1) <> ''
         THEN regexp_extract(tag, '(?i)\shref\s*=\s*"([^"]*)"', 1)
         ELSE regexp_extract(tag, '(?i)\shref\s*=\s*''([^'']*)''', 1) END AS href,
    CASE WHEN regexp_extract(tag, '(?i)\sclass\s*=\s*"([^"]*)"', 1) <> ''
         THEN regexp_extract(tag, '(?i)\sclass\s*=\s*"([^"]*)"', 1)
         ELSE regexp_extract(tag, '(?i)\sclass\s*=\s*''([^'']*)''', 1) END AS acls)
  WHERE href <> ''),
listing_links AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, href, url, site, domain
  FROM anchors
  WHERE (len(subs) > 0 AND len(list_filter(subs, lambda s: NOT contains(href, s))) = 0)
     OR (cls <> '' AND list_contains(string_split_regex(trim(acls), '\s+'), cls)))"""

NORMALIZE_SQL_EXPR = """split_part(CASE WHEN starts_with(href, '//') THEN 'https:' || href
            WHEN starts_with(href, '/') THEN 'https://' || domain || href ELSE href END, '?', 1)"""

SITE_SEEDS_SQL = "WITH " + SITE_SEEDS_CTE + "\nSELECT * FROM site_seeds"
LISTING_LINKS_SQL = "WITH " + PAGE_ANCHORS_CTE + "\nSELECT page_id, pos, href FROM listing_links"
LINK_DIAGNOSTICS_SQL = "WITH " + PAGE_ANCHORS_CTE + """
SELECT o.page_id, o.url,
       coalesce((SELECT list(href ORDER BY i) FROM (
                   SELECT href, i FROM anchors a WHERE a.page_id = o.page_id
                     AND (contains(href, '.html') OR contains(href, '/p') OR contains(href, 'spid'))
                   ORDER BY i LIMIT 5)), []) AS sample_hrefs
FROM open_pages o WHERE NOT EXISTS (SELECT 1 FROM listing_links l WHERE l.page_id = o.page_id)"""
SEED_LINK_COUNTS_SQL = "WITH " + PAGE_ANCHORS_CTE + f"""
SELECT o.page_id, o.url, o.site,
       (SELECT count(DISTINCT {NORMALIZE_SQL_EXPR}) FROM listing_links l WHERE l.page_id = o.page_id) AS links
FROM open_pages o"""
NORMALIZE_URLS_SQL = "WITH " + PAGE_ANCHORS_CTE + f"""
SELECT DISTINCT domain, href, {NORMALIZE_SQL_EXPR} AS url FROM listing_links"""
DISCOVER_LINKS_SQL = "WITH " + PAGE_ANCHORS_CTE + f"""
SELECT DISTINCT page_id, {NORMALIZE_SQL_EXPR} AS url, domain, 'UNVISITED' AS status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS discovered_at, CAST(NULL AS TIMESTAMPTZ) AS last_visited_at,
       CAST(0 AS BIGINT) AS retry_count
FROM listing_links"""
DISCOVER_NEW_LINKS_SQL = "WITH " + PAGE_ANCHORS_CTE + f""",
found AS (SELECT {NORMALIZE_SQL_EXPR} AS url, min(domain) AS domain FROM listing_links GROUP BY 1)
SELECT url, domain, 'UNVISITED' AS status, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS discovered_at,
       CAST(NULL AS TIMESTAMPTZ) AS last_visited_at, CAST(0 AS BIGINT) AS retry_count
FROM found WHERE url NOT IN (SELECT url FROM crawl_frontier)"""
