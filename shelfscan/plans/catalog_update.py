"""Keep the stored master catalog current by recomputing only books with new observations or classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.keys import surrogate_key
from shelfscan.operators import catalog as cat
from shelfscan.operators.common import latest_by
from shelfscan.sources.parts import PartedTables


def catalog_tables(spark: SparkSession, folder: str, parts: int = 64) -> PartedTables:
    """The stored catalog under ``folder``: "catalog", the "latest" observation per title, "classes" and the last "changes"."""
    return PartedTables(spark, folder, "book_id", parts)


def _latest(observations: DataFrame) -> DataFrame:
    return cat.latest_observations(observations).withColumn("book_id", surrogate_key("title"))


def store_catalog(tables: PartedTables, observations: DataFrame, categories: DataFrame) -> None:
    """Build the stored catalog from all rows so far."""
    latest, books = tables.stage("latest", _latest(observations))
    classes, class_rows = tables.stage("classes", categories)
    catalog, rows = tables.stage("catalog", cat.master_catalog(cat.clean_books(books, latest_by), class_rows))
    changes, _ = tables.stage("changes", rows.select(F.lit("insert").alias("change"), "*").limit(0))
    tables.commit({"latest": latest, "classes": classes, "catalog": catalog, "changes": changes})


def update_catalog(tables: PartedTables, observations: DataFrame, categories: DataFrame) -> DataFrame:
    """Apply new rows to the stored catalog and return its changes, which stay stored for later jobs.

    A change is a catalog row to ``delete`` or to ``insert``; rows are compared whole and as often as they occur. New rows may
    be late: an observation older than the stored one of its title changes nothing. Only parts that hold a touched
    book are read and written. If a run stops midway, the old catalog stays and the run can be repeated.
    """
    _, new = tables.stage("new", _latest(observations))
    touched = new.select("book_id").unionByName(categories.select("book_id")).distinct()
    parts = [row[0] for row in touched.select(tables.part_of("book_id")).distinct().collect()]  # one row a part at most
    latest, books = tables.stage("latest", cat.latest_observations(tables.read("latest", parts).unionByName(new)))
    classes, class_rows = tables.stage("classes", tables.read("classes", parts).unionByName(categories))
    old = tables.read("catalog", parts)
    now = cat.master_catalog(cat.clean_books(books.join(touched, "book_id", "left_semi"), latest_by), class_rows.join(touched, "book_id", "left_semi"))
    catalog, rows = tables.stage("catalog", old.join(touched, "book_id", "left_anti").unionByName(now))
    before, after = (side.join(touched, "book_id", "left_semi").select(*cat.MASTER_COLUMNS) for side in (old, rows))
    changes, found = tables.stage("changes", before.exceptAll(after).select(F.lit("delete").alias("change"), "*").unionByName(
        after.exceptAll(before).select(F.lit("insert").alias("change"), "*")))
    # The changes of earlier updates are gone from every part, whether this one touches it or not.
    tables.commit({"latest": latest, "classes": classes, "catalog": catalog}, parts, {"changes": changes})
    return found
