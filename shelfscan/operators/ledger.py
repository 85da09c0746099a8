"""The buying desk's ledger: reconcile a desired ownership state with current ownership."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import catalog as cat
from shelfscan.operators.common import now_literal
from shelfscan.operators.gaps import owned_titles
from shelfscan.sources.tables import read_table


def reconcile_desk(desk: DataFrame, owned: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """Ledger rows that bring ownership to the desk's state.

    ``desk`` has one row per title with ``visible`` and ``checked`` flags. BUY = checked
    and not owned; RETURN = visible, owned and not checked. Titles that are not visible
    and not checked are left alone. One aggregate by title and one join to the owned
    titles; applying the rows and running again yields nothing.
    """
    flags = desk.groupBy("title").agg(F.max("visible").alias("visible"), F.max("checked").alias("checked"))
    joined = flags.join(owned.select("title").distinct().withColumn("_owned", F.lit(True)), "title", "left")
    is_owned = F.col("_owned").isNotNull()
    action = (F.when(F.col("checked") & ~is_owned, F.lit("BUY"))
              .when(F.col("visible") & is_owned & ~F.col("checked"), F.lit("RETURN")))
    rows = joined.select("title", action.alias("action")).where(F.col("action").isNotNull())
    return rows.withColumn("action_at", now_literal(now))


def reconcile_ownership(visible: DataFrame, checked: DataFrame, owned: DataFrame,
                        now: datetime.datetime | None = None) -> DataFrame:
    """BUY = checked − owned; RETURN = (visible ∩ owned) − checked; each row stamped with one time."""
    desk = (visible.select("title", F.lit(True).alias("visible"), F.lit(False).alias("checked"))
            .unionByName(checked.select("title", F.lit(False).alias("visible"), F.lit(True).alias("checked"))))
    return reconcile_desk(desk, owned, now)


def stamp_actions(actions: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """Give desk actions (``title, action``) one shared ``action_at``, ready to append."""
    return actions.select("title", "action", now_literal(now).alias("action_at"))


def action_counts(actions: DataFrame) -> DataFrame:
    return actions.groupBy("action").agg(F.countDistinct("title").alias("titles"))


def desk_state(catalog: DataFrame) -> DataFrame:
    """Stand-in desk state: every catalog title is visible, and bestsellers are ticked."""
    return catalog.select("title", F.lit(True).alias("visible"), F.coalesce("is_bestseller", F.lit(False)).alias("checked"))


def record_ledger_actions_job(spark: SparkSession, root: str, now: datetime.datetime | None = None) -> DataFrame:
    desk = desk_state(cat.load_master_catalog(spark, root))
    return reconcile_desk(desk, owned_titles(read_table(spark, root, "purchase_ledger")), now)


def ledger_delta_job(spark: SparkSession, root: str) -> DataFrame:
    return action_counts(record_ledger_actions_job(spark, root))


RECORD_LEDGER_ACTIONS_SQL = "WITH " + cat.MASTER_CATALOG_CTE + """,
owned AS (
  SELECT title FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY action_at DESC, seq DESC) AS rn FROM purchase_ledger)
  WHERE rn = 1 AND action = 'BUY'),
visible AS (SELECT DISTINCT title FROM master_catalog),
checked AS (SELECT DISTINCT title FROM master_catalog WHERE is_bestseller),
actions AS (
  SELECT title, 'BUY' AS action FROM checked WHERE title NOT IN (SELECT title FROM owned)
  UNION ALL
  SELECT title, 'RETURN' FROM visible WHERE title IN (SELECT title FROM owned) AND title NOT IN (SELECT title FROM checked))
SELECT title, action, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS action_at FROM actions"""

LEDGER_DELTA_SQL = RECORD_LEDGER_ACTIONS_SQL.replace(
    "SELECT title, action, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS action_at FROM actions",
    "SELECT action, count(DISTINCT title) AS titles FROM actions GROUP BY action")
