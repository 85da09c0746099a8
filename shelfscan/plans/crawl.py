"""Link discovery runs: queue harvested product links in the crawl frontier."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import links
from shelfscan.plans.common import run_store
from shelfscan.sources.tables import TableStore


def _append_events(store: TableStore, events: DataFrame, run: str) -> DataFrame:
    """Append UNVISITED events with unique seqs and return what was written."""
    base = store.next_seq("crawl_frontier")
    numbered = events.withColumn("seq", F.lit(base) + F.monotonically_increasing_id())
    store.write_batch("discovered_links", numbered, run)
    written = store.spark.read.parquet(f"{store.output_root}/appends/discovered_links/batch={run}")
    store.append("crawl_frontier", written, run)
    return written.drop("seq")


def discover_links(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Queue every harvested link (known URLs again) and record pages whose rule found nothing."""
    run = run or uuid.uuid4().hex[:12]
    listing, sites = store.read("listing_pages"), store.read("site_configs")
    store.write_batch("link_diagnostics", links.link_diagnostics(listing, sites), run)
    return _append_events(store, links.discover_links(listing, sites, now), run)


def discover_new_links(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Queue only URLs the frontier has never seen, once each."""
    run = run or uuid.uuid4().hex[:12]
    found = links.discover_new_links(store.read("listing_pages"), store.read("site_configs"),
                                     store.read("crawl_frontier"), now)
    return _append_events(store, found, run)


def discover_links_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_links(run_store(spark, root, "discover_links"))


def discover_new_links_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_new_links(run_store(spark, root, "discover_new_links"))
