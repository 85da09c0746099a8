"""Crawl frontier: the current state of every URL from its append-only status log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions.parse import url_host
from shelfscan.operators.common import DEFAULT_NOW, global_rank, latest_by, ranked_top, value_before
from shelfscan.sources.tables import read_table

FRONTIER_COLUMNS = ["url", "domain", "status", "discovered_at", "last_visited_at", "retry_count", "seq"]


def frontier_state(frontier: DataFrame) -> DataFrame:
    """Latest event per URL by discovered_at, then seq. Status is filtered only after this pick."""
    return latest_by(frontier.select(*FRONTIER_COLUMNS), ["url"], ["discovered_at", "seq"])


def pending_urls(state: DataFrame, limit: int | None = None) -> DataFrame:
    """URLs whose latest event is UNVISITED, ranked oldest first (then by URL).

    The whole set is ranked with a distributed global rank; an extraction batch is a
    prefix by rank, and ``limit`` returns only that prefix (a per-task top-k).
    """
    pending = state.where(F.col("status") == "UNVISITED").select("url", "domain", "retry_count", "discovered_at")
    order = [F.asc("discovered_at"), F.asc("url")]
    if limit is not None:
        return ranked_top(pending, order, limit).withColumn("rank", F.col("rank").cast("bigint"))
    return global_rank(pending, order)


def stranded_urls(state: DataFrame, cutoff: datetime.datetime | None = None) -> DataFrame:
    """URLs left IN_PROGRESS since before ``cutoff`` (default: one hour before the run time)."""
    cutoff = cutoff or (DEFAULT_NOW - datetime.timedelta(hours=1))
    return (state.where((F.col("status") == "IN_PROGRESS") & (F.col("discovered_at") < F.lit(cutoff)))
            .select("url", "domain", "retry_count", "discovered_at"))


def crawl_status_counts(state: DataFrame) -> DataFrame:
    """URLs, greatest and total retries per host (taken from the URL) and current status."""
    return (state.groupBy(url_host("url").alias("domain"), "status")
            .agg(F.count(F.lit(1)).alias("urls"), F.max("retry_count").alias("max_retry"),
                 F.sum("retry_count").cast("bigint").alias("total_retry")))


def crawl_latency(frontier: DataFrame) -> DataFrame:
    """Per host, how long URLs waited from being queued to being visited or failed, in seconds.

    Each VISITED or FAILED event is measured from the URL's latest UNVISITED event before
    it. The exact median and 95th percentile come from running counts of equal waits: a
    window sees the waits of one host within one minute, and one row per minute gives its offset.
    """
    events = frontier.select("url", "status", "discovered_at", "seq").distinct()
    queued = F.when(F.col("status") == "UNVISITED", F.col("discovered_at"))
    outcomes = value_before(events, "url", "discovered_at", ["seq"], queued, "queued_at").where(
        F.col("status").isin("VISITED", "FAILED") & F.col("queued_at").isNotNull())
    wait = F.unix_micros("discovered_at") - F.unix_micros("queued_at")
    waits = (outcomes.groupBy(F.when(F.col("url").contains("://"), url_host("url")).alias("domain"), wait.alias("wait"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("status") == "FAILED").alias("failed"))
             .withColumn("minute", F.floor(F.col("wait") / 60_000_000)))
    minutes = waits.groupBy(F.col("domain").alias("host"), F.col("minute").alias("at")).agg(F.sum("n").alias("count"))
    minutes = minutes.select(
        "host", "at", F.sum("count").over(Window.partitionBy("host")).alias("total"),
        (F.sum("count").over(Window.partitionBy("host").orderBy("at")) - F.col("count")).alias("offset"))
    running = F.sum("n").over(Window.partitionBy("domain", "minute").orderBy("wait"))
    placed = (waits.withColumn("running", running)
              .join(minutes, F.col("domain").eqNullSafe(F.col("host")) & (F.col("minute") == F.col("at")))
              .withColumn("running", F.col("running") + F.col("offset")))

    def smallest(enough):
        return F.min(F.when(enough, F.col("wait"))) / 1e6

    return placed.groupBy("domain").agg(
        F.sum("n").alias("outcomes"), F.sum("failed").alias("failed"),
        ((smallest(F.col("running") * 2 >= F.col("total")) + smallest(F.col("running") * 2 > F.col("total"))) / 2)
        .alias("median_seconds"),
        smallest(F.col("running") * 100 >= F.col("total") * 95).alias("p95_seconds"),
        (F.max("wait") / 1e6).alias("max_seconds"))


def _state(spark, root):
    return frontier_state(read_table(spark, root, "crawl_frontier"))


def frontier_state_job(spark: SparkSession, root: str) -> DataFrame:
    return _state(spark, root)


def pending_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_urls(_state(spark, root))


def stranded_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return stranded_urls(_state(spark, root))


def crawl_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl_status_counts(_state(spark, root))


def crawl_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Waiting times per shop, to size extraction runs and spot slow shops."""
    return crawl_latency(read_table(spark, root, "crawl_frontier"))


FRONTIER_STATE_CTE = """frontier_state AS (
  SELECT url, domain, status, discovered_at, last_visited_at, retry_count, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY discovered_at DESC, seq DESC) AS rn FROM crawl_frontier)
  WHERE rn = 1)"""

FRONTIER_STATE_SQL = "WITH " + FRONTIER_STATE_CTE + "\nSELECT * FROM frontier_state"
PENDING_URLS_SQL = "WITH " + FRONTIER_STATE_CTE + """
SELECT url, domain, retry_count, discovered_at, row_number() OVER (ORDER BY discovered_at, url) AS rank
FROM frontier_state WHERE status = 'UNVISITED'"""
STRANDED_URLS_SQL = "WITH " + FRONTIER_STATE_CTE + """
SELECT url, domain, retry_count, discovered_at FROM frontier_state
WHERE status = 'IN_PROGRESS' AND discovered_at < TIMESTAMPTZ '2025-12-31 23:00:00+00'"""
CRAWL_STATUS_COUNTS_SQL = "WITH " + FRONTIER_STATE_CTE + """
SELECT regexp_extract(url, '://([^/]*)', 1) AS domain, status, count(*) AS urls, max(retry_count) AS max_retry,
       CAST(sum(retry_count) AS BIGINT) AS total_retry
FROM frontier_state GROUP BY 1, 2"""
CRAWL_LATENCY_SQL = """
WITH events AS (SELECT DISTINCT url, status, discovered_at, seq FROM crawl_frontier),
timed AS (
  SELECT *, max(CASE WHEN status = 'UNVISITED' THEN discovered_at END) OVER (
           PARTITION BY url ORDER BY discovered_at, seq ROWS UNBOUNDED PRECEDING) AS queued_at FROM events),
waits AS (
  SELECT CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^/]*)', 1) END AS domain, status,
         (epoch_us(discovered_at) - epoch_us(queued_at)) / 1e6 AS seconds
  FROM timed WHERE status IN ('VISITED', 'FAILED') AND queued_at IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seconds) AS place,
         count(*) OVER (PARTITION BY domain) AS total FROM waits)
SELECT domain, count(*) AS outcomes, count(*) FILTER (WHERE status = 'FAILED') AS failed, median(seconds) AS median_seconds,
       min(seconds) FILTER (WHERE place * 100 >= total * 95) AS p95_seconds, max(seconds) AS max_seconds
FROM placed GROUP BY domain"""
