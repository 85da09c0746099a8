"""The daily run: every stage works on one store, with all that earlier stages appended."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas
from shelfscan.operators.common import time_after
from shelfscan.plans.catalog_refresh import refresh_catalog
from shelfscan.plans.classification import categorize_books
from shelfscan.plans.common import run_store
from shelfscan.plans.crawl import discover_links
from shelfscan.plans.extraction import extract_pending
from shelfscan.plans.reports import analyze_market
from shelfscan.sources.tables import TableStore


def daily_update(store: TableStore, now: datetime.datetime | None = None) -> DataFrame:
    """Discover links, extract every pending URL, classify new books, rebuild the catalog and add a buying report.

    Returns the published master catalog. ``now`` stamps all that the run writes; it must be later than every
    stored time, which is also its default, so the run's events and observations are the latest of their URLs and titles.
    """
    now = now or max(time_after(store.read(name)) for name in schemas.TABLES)
    run = f"daily-{now:%Y%m%dT%H%M%S%f}"
    discover_links(store, now, run)
    extract_pending(store, now)
    categorize_books(store, now)
    catalog = refresh_catalog(store)
    analyze_market(store, now, run=run, published=True)
    return catalog


def daily_update_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_update(run_store(spark, root, "daily_update"))
