"""Plan checks: no Cartesian products or Python UDFs in catalog and analytics jobs; latest-row
picks are partial aggregates (no window), so a hot key is reduced before the shuffle."""

import pytest
from pyspark.sql import functions as F

from shelfscan.operators import catalog, explore, frontier, gaps, ledger
from shelfscan.operators.catalog import latest_observations

JOBS = [catalog.master_catalog_job, catalog.book_facts_job, catalog.surrogate_keys_job, gaps.category_gaps_job,
        gaps.book_gaps_job, gaps.top_books_job, gaps.procurement_alerts_job, gaps.unowned_deals_job,
        gaps.gap_briefs_job, explore.catalog_kpis_job, explore.category_share_job, explore.facet_values_job,
        explore.price_history_job, explore.price_drops_job, frontier.frontier_state_job,
        frontier.crawl_status_counts_job, ledger.record_ledger_actions_job, gaps.owned_titles_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [catalog.latest_observations_job, frontier.frontier_state_job, gaps.owned_titles_job],
                         ids=lambda j: j.__name__)
def test_latest_row_is_a_partial_aggregate(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [catalog.latest_observations_job, catalog.clean_books_job, catalog.book_facts_job],
                         ids=lambda j: j.__name__)
def test_overviews_are_not_sorted_where_they_are_scanned(spark, data_root, job):
    lines = _plan(job(spark, f"{data_root}/sf0.001")).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "overview#" in line]
    assert scans
    for i in scans:
        dealt = max(j for j in range(i) if "Exchange" in lines[j])
        assert not any("Sort" in line for line in lines[dealt:i])


def test_hot_title_with_a_third_of_the_rows(spark):
    n = 300_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("Hot title")).otherwise(F.concat(F.lit("t"), (F.col("id") % 5000).cast("string")))
        .alias("title"),
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("publisher"),
        F.lit(None).cast("string").alias("publish_date"), F.lit(None).cast("string").alias("cover_type"),
        F.lit(None).cast("bigint").alias("page_count"), F.lit(None).cast("bigint").alias("standard_price_vnd"),
        (F.col("id") % 997).alias("current_price_vnd"), F.lit("x").alias("overview"),
        F.array(F.lit("k")).alias("keywords"),
        F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") * 7919) % 1_000_003).alias("extracted_at"),
        F.lit(4.0).alias("rating_score"), F.lit(1).cast("bigint").alias("review_count"),
        F.lit(False).alias("is_bestseller"), F.col("id").alias("seq"))
    latest = latest_observations(rows.repartition(16))
    hot = latest.where(F.col("title") == "Hot title").first()
    expected = (rows.where(F.col("title") == "Hot title")
                .orderBy(F.desc("extracted_at"), F.desc("current_price_vnd"), F.desc("seq")).first())
    assert hot["seq"] == expected["seq"]
    assert latest.count() == rows.select("title").distinct().count()
