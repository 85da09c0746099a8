"""Expose derived tables to ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import catalog as cat
from shelfscan.operators import gaps
from shelfscan.sources.tables import read_table


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def catalog_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The twelve derived tables of the catalog model, as lazily evaluated DataFrames."""
    books = cat.load_clean_books(spark, root)
    catalog = cat.load_master_catalog(spark, root)
    holdings = read_table(spark, root, "owned_books")
    return {
        "clean_books": books,
        "author_dim": cat.author_dim(books),
        "publisher_dim": cat.publisher_dim(books),
        "keyword_dim": cat.keyword_dim(books),
        "keyword_bridge": cat.keyword_bridge(books),
        "book_facts": cat.book_facts(books),
        "subject_classes": cat.subject_classes(spark),
        "master_catalog": catalog,
        "category_gaps": gaps.category_gaps(catalog, holdings),
        "book_gaps": gaps.book_gaps(catalog, holdings),
        "top_books": gaps.top_books(catalog),
        "procurement_alerts": gaps.procurement_alerts(catalog),
    }
