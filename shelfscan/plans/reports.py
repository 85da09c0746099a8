"""Buying reports, validated answers and ledger entries, appended to their logs."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.inference import infer_json
from shelfscan.operators import catalog as cat
from shelfscan.operators import gaps
from shelfscan.operators.common import DEFAULT_NOW, latest_by, now_literal, ranked_top
from shelfscan.operators.extract import validate_books
from shelfscan.operators.insights import build_insights
from shelfscan.operators.ledger import action_counts, desk_state, reconcile_desk
from shelfscan.plans.common import run_store
from shelfscan.sources.tables import TableStore

INSIGHT_COLUMNS = ["trending_categories", "business_recommendation", "analyzed_at", "insight_id"]


def _written(store: TableStore, name: str, df: DataFrame, run: str) -> DataFrame:
    store.write_batch(name, df, run)
    return store.spark.read.parquet(f"{store.output_root}/appends/{name}/batch={run}")


def append_insights(store: TableStore, run: str | None = None) -> DataFrame:
    """Validate stored report answers and append one insight per valid answer not yet appended.

    Insight ids are stable per answer, so a rerun appends nothing twice.
    """
    run = run or uuid.uuid4().hex[:12]
    fresh = build_insights(store.read("ai_responses")).join(
        store.read("market_insights").select("insight_id"), "insight_id", "left_anti")
    rows = _written(store, "built_insights", fresh, run)
    store.append("market_insights", rows.select(*INSIGHT_COLUMNS), run)
    return rows


def record_ledger_actions(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Append BUY and RETURN rows reconciling the desk state with ownership; also write counts."""
    run = run or uuid.uuid4().hex[:12]
    desk = desk_state(cat.master_catalog(cat.clean_books(store.read("book_observations"), latest_by),
                                         store.read("book_categories")))
    owned = gaps.owned_titles(store.read("purchase_ledger"))
    base = store.next_seq("purchase_ledger")
    rows = reconcile_desk(desk, owned, now).withColumn(
        "seq", F.lit(base) + F.monotonically_increasing_id())
    written = _written(store, "ledger_actions", rows, run)
    store.append("purchase_ledger", written, run)
    store.write_batch("ledger_action_counts", action_counts(written), run)
    return written.drop("seq")


def validate_book_answers(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Check every core answer; write all results and quarantine the rejected ones."""
    run = run or uuid.uuid4().hex[:12]
    rows = _written(store, "validated_answers", validate_books(store.read("ai_responses"), now), run)
    store.write_batch("answer_quarantine", rows.where(F.col("reject_reason").isNotNull())
                      .select("response_id", "page_id", "reject_reason"), run)
    return rows


def recommend_acquisitions(top_gaps: DataFrame, open_gaps: DataFrame, books: DataFrame, k: int = 3) -> DataFrame:
    """Three titles to buy, one or two micro-trends and a reason, as one report-answer row.

    Candidates are open book gaps in the top gap categories, ranked by bestseller flag,
    review count, the category's gap, then title. Trends are the two commonest
    (category, keyword) pairs among the candidates. No candidate gives no row.
    """
    gap_of = top_gaps.select("category", F.col("collection_gap_volume").alias("gap"))
    candidates = open_gaps.join(F.broadcast(gap_of), "category")  # at most ten categories
    chosen = ranked_top(candidates, [F.desc("is_bestseller"), F.desc("review_count"), F.desc("gap"),
                                     F.asc("title")], k)
    # Candidates are at most the 50 open gaps: a proven small side to broadcast.
    tagged = books.select("title", "keywords").join(F.broadcast(candidates.select("title", "category")), "title")
    pairs = (tagged.select("category", F.explode("keywords").alias("keyword")).where(F.col("keyword").isNotNull())
             .groupBy("category", "keyword").count())
    trends = ranked_top(pairs, [F.desc("count"), F.asc("category"), F.asc("keyword")], 2)
    # Chosen titles (at most k) and trends (at most two) gathered by one small aggregate.
    items = chosen.select(F.lit(0).alias("part"), "rank", F.col("title").alias("text"), "category").unionByName(
        trends.select(F.lit(1).alias("part"), "rank", F.concat_ws(": ", "category", "keyword").alias("text"),
                      F.lit(None).cast("string").alias("category")))

    def ordered(part: int):
        return F.transform(F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct("rank", "text")))),
                           lambda s: s["text"])

    report = items.agg(
        ordered(0).alias("targets"), F.array_join(ordered(1), "; ").alias("micro_trends"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("part") == 0, F.col("category")))), ", ").alias("categories"),
        F.count_if(F.col("part") == 0).alias("n")).where(F.col("n") > 0)
    reason = F.format_string(
        "Bestselling and much-reviewed titles the library lacks, in the categories with the largest gaps (%s).",
        F.col("categories"))
    return report.select(F.coalesce(F.col("micro_trends"), F.lit("")).alias("micro_trends"),
                         F.col("targets").alias("top_acquisition_targets"), reason.alias("strategic_reasoning"))


def _report_inputs(store: TableStore, published: bool = False):
    if published:
        books, catalog = store.read_published("clean_books"), store.read_published("master_catalog")
    else:
        books = cat.clean_books(store.read("book_observations"))
        catalog = cat.master_catalog(cat.clean_books(store.read("book_observations"), latest_by), store.read("book_categories"))
    holdings, ledger = store.read("owned_books"), store.read("purchase_ledger")
    top = gaps.top_category_gaps(gaps.category_gaps(catalog, holdings))
    open_gaps = gaps.open_book_gaps(gaps.book_gaps(catalog, holdings), ledger)
    return books, top, open_gaps


def analyze_market(store: TableStore, now: datetime.datetime | None = None,
                   model_fn: Callable[[str], str] | None = None, run: str | None = None,
                   published: bool = False) -> DataFrame:
    """Daily buying report: gap briefs to a model, its answer validated and appended as an insight.

    Without ``model_fn`` the offline recommender answers. With no candidate book there
    is no brief and no report. ``now`` stamps the report and is the current time by default. With ``published``, books and
    catalog are those that the store has published, not built anew.
    """
    now = now or datetime.datetime.now(datetime.timezone.utc)
    run = run or uuid.uuid4().hex[:12]
    books, top, open_gaps = _report_inputs(store, published)
    if model_fn is None:
        answers = recommend_acquisitions(top, open_gaps, books).select(
            F.to_json(F.struct("micro_trends", "top_acquisition_targets", "strategic_reasoning")).alias("response"))
    else:
        briefs = gaps.gap_briefs(top, open_gaps)
        prompt = briefs.agg(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("kind") == "micro", "rank", "line"))),
            lambda s: s["line"]), "\n").alias("prompt"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
        answers = infer_json(prompt, F.col("prompt"), model_fn, [])
    responses = answers.select(F.lit(0).cast("bigint").alias("response_id"), F.lit("report").alias("task"),
                               F.lit(None).cast("string").alias("subject"), F.lit(None).cast("bigint").alias("page_id"),
                               now_literal(now).alias("received_at"), F.col("response").alias("body"))
    fresh = build_insights(responses).select(*INSIGHT_COLUMNS).join(
        store.read("market_insights").select("insight_id"), "insight_id", "left_anti")
    rows = _written(store, "market_reports", fresh, run)
    store.append("market_insights", rows, run)
    return rows


def build_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return append_insights(run_store(spark, root, "build_insights"))


def record_ledger_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return record_ledger_actions(run_store(spark, root, "record_ledger_actions"))


def validate_books_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_book_answers(run_store(spark, root, "validate_books"))


def recommend_acquisitions_job(spark: SparkSession, root: str) -> DataFrame:
    return _recommend(run_store(spark, root, "recommend_acquisitions"))


def _recommend(store: TableStore) -> DataFrame:
    books, top, open_gaps = _report_inputs(store)
    return recommend_acquisitions(top, open_gaps, books)


def analyze_market_job(spark: SparkSession, root: str) -> DataFrame:
    return analyze_market(run_store(spark, root, "analyze_market"), DEFAULT_NOW)

