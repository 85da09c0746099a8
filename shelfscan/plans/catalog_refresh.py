"""Rebuild the whole derived catalog and its analytic views as atomically published tables.

The cleaned book list is written first and read back, so every later table derives
from that one materialized copy instead of re-running the latest-row aggregate; the
master catalog is treated the same way before the analytic views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import catalog as cat
from shelfscan.operators import gaps
from shelfscan.plans.common import run_store
from shelfscan.sources.tables import TableStore


def refresh_catalog(store: TableStore) -> DataFrame:
    """Publish clean_books, the dimensions, bridge, facts, master catalog, subject classes and
    the analytic views; return the published master catalog."""
    spark = store.spark
    store.publish("clean_books", cat.clean_books(store.read("book_observations")))
    books = store.read_published("clean_books")
    for name, build in (("author_dim", cat.author_dim), ("publisher_dim", cat.publisher_dim),
                        ("keyword_dim", cat.keyword_dim), ("keyword_bridge", cat.keyword_bridge),
                        ("book_facts", cat.book_facts)):
        store.publish(name, build(books))
    store.publish("subject_classes", cat.subject_classes(spark).coalesce(1))
    store.publish("master_catalog", cat.master_catalog(books, store.read("book_categories")))
    catalog = store.read_published("master_catalog")
    holdings = store.read("owned_books")
    store.publish("category_gaps", gaps.category_gaps(catalog, holdings))
    store.publish("book_gaps", gaps.book_gaps(catalog, holdings))
    store.publish("top_books", gaps.top_books(catalog))
    store.publish("procurement_alerts", gaps.procurement_alerts(catalog))
    for name in ("clean_books", "author_dim", "publisher_dim", "keyword_dim", "keyword_bridge", "book_facts",
                 "subject_classes", "master_catalog", "category_gaps", "book_gaps", "top_books",
                 "procurement_alerts"):
        store.read_published(name).createOrReplaceTempView(name)
    return catalog


def refresh_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_catalog(run_store(spark, root, "refresh_catalog"))


def _published(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """Write one derived table, register the written copy for ad hoc SQL and return it."""
    store = run_store(spark, root, name)
    store.publish(name, table)
    written = store.read_published(name)
    written.createOrReplaceTempView(name)
    return written


def publish_clean_books_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "clean_books", cat.clean_books_job(spark, root))


def publish_author_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "author_dim", cat.author_dim_job(spark, root))


def publish_publisher_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "publisher_dim", cat.publisher_dim_job(spark, root))


def publish_keyword_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "keyword_dim", cat.keyword_dim_job(spark, root))


def publish_keyword_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "keyword_bridge", cat.keyword_bridge_job(spark, root))


def publish_book_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "book_facts", cat.book_facts_job(spark, root))


def publish_master_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "master_catalog", cat.master_catalog_job(spark, root))


def publish_category_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "category_gaps", gaps.category_gaps_job(spark, root))


def publish_book_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "book_gaps", gaps.book_gaps_job(spark, root))


def publish_top_books_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "top_books", gaps.top_books_job(spark, root))


def publish_procurement_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root, "procurement_alerts", gaps.procurement_alerts_job(spark, root))
