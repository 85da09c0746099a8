"""Writing jobs: atomic refresh, classification runs, draining, ledger and discovery laws."""

import datetime

from pyspark.sql import functions as F

from shelfscan.operators import catalog as cat
from shelfscan.operators import gaps, links
from shelfscan.operators.extract import categorized_books_job
from shelfscan.operators.frontier import frontier_state
from shelfscan.plans import catalog_refresh, classification, crawl, daily, extraction, reports
from shelfscan.plans.common import run_store
from shelfscan.sources.tables import read_table

from tests.conftest import normalize_rows


def _rows(df, *cols):
    return normalize_rows(df.select(*cols).collect() if cols else df.collect())


def test_refresh_publishes_every_table_and_is_repeatable(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "refresh-test")
    first = catalog_refresh.refresh_catalog(store)
    assert _rows(first) == _rows(cat.load_master_catalog(spark, root))
    books = cat.load_clean_books(spark, root)
    assert _rows(store.read_published("author_dim")) == _rows(cat.author_dim(books))
    assert _rows(store.read_published("book_gaps")) == _rows(gaps.book_gaps(first, read_table(spark, root, "owned_books")))
    versions = {name: store.current_version(name) for name in ("clean_books", "procurement_alerts")}
    catalog_refresh.refresh_catalog(store)
    for name, old in versions.items():
        assert store.current_version(name) != old
        assert _rows(store.read_published(name)) == _rows(spark.read.parquet(old))
    assert spark.sql("SELECT count(*) FROM top_books").first()[0] == store.read_published("top_books").count()


def test_categorize_until_done_equals_one_pass(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "categorize-test")
    looped = classification.categorize_until_done(store, run_size=7)
    cols = ["book_id", "udc_code", "udc_name", "known_code"]
    assert _rows(looped, *cols) == _rows(categorized_books_job(spark, root), *cols)
    assert looped.select("categorized_at").distinct().count() > 1
    again = classification.categorize_books(store, run="again")
    assert again.count() == 0


def test_drain_processes_each_pending_url_once(spark, data_root):
    root = f"{data_root}/sf0.01"
    now = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    store = run_store(spark, root, "drain-test")
    start = frontier_state(read_table(spark, root, "crawl_frontier"))
    pending = {r["url"] for r in start.where("status = 'UNVISITED'").collect()}
    result = extraction.drain_frontier(store, now=now, batch_size=20)
    rows = {r["url"]: r for r in result.collect()}
    assert {u for u, r in rows.items() if r["processed"]} == pending
    assert all(rows[u]["status"] in ("VISITED", "FAILED") for u in pending)
    events = store.read("crawl_frontier").where(F.col("discovered_at") == F.lit(now))
    assert events.count() == 2 * len(pending)
    assert events.select("seq").distinct().count() == events.count()


def test_ledger_actions_are_idempotent(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "ledger-test")
    first = reports.record_ledger_actions(store, run="one")
    assert first.count() > 0
    assert reports.record_ledger_actions(store, run="two").count() == 0


def test_new_links_are_new_once(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "links-test")
    first = crawl.discover_new_links(store, run="one")
    known = read_table(spark, root, "crawl_frontier").select("url")
    assert first.join(known, "url", "left_semi").count() == 0
    assert crawl.discover_new_links(store, run="two").count() == 0
    counts = links.seed_link_counts_job(spark, root).agg(F.sum("links")).first()[0]
    assert counts == links.discover_links_job(spark, root).count()


def test_learned_classes_beat_the_majority_class(spark, data_root):
    root = f"{data_root}/sf0.01"
    books, categories = cat.load_clean_books(spark, root), read_table(spark, root, "book_categories")
    predicted = classification.learn_subject_classes(books, categories)
    assert predicted.where(~F.col("udc_code").isin(cat.KNOWN_CODES)).count() == 0
    accuracy, majority = classification.held_out_accuracy(predicted, books, categories)
    assert accuracy > majority, (accuracy, majority)


def test_market_report_is_appended(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "report-test")
    before = store.read("market_insights").count()
    report = reports.analyze_market(store, run="r1")
    assert report.count() == 1
    row = report.first()
    assert row["business_recommendation"].startswith("BUY: ") and ". REASON: " in row["business_recommendation"]
    assert store.read("market_insights").count() == before + 1


def test_lexicon_classifier_beats_the_majority_class(spark, data_root):
    root = f"{data_root}/sf0.01"
    books, categories = cat.load_clean_books(spark, root), read_table(spark, root, "book_categories")
    labelled = classification.labelled_books(books, categories).withColumn(
        "held_out", F.substring("book_id", -1, 1).isin("0", "1"))
    lexicon = classification.subject_lexicon(labelled.where(~F.col("held_out")))
    held = labelled.where("held_out")
    predicted = classification.classify_subjects(held, lexicon).withColumn("held_out", F.lit(True))
    accuracy, majority = classification.held_out_accuracy(predicted, books, categories)
    assert accuracy > majority, (accuracy, majority)


def test_classify_subjects_ties_go_to_the_lowest_code(spark):
    books = spark.createDataFrame([("b1", "Sea war", None, None), ("b2", "nothing known", None, None)],
                                  "book_id string, title string, overview string, keywords array<string>")
    lexicon = spark.createDataFrame([("sea", "9", 1.0), ("war", "3", 1.0)], "token string, udc_code string, weight double")
    got = [tuple(r) for r in classification.classify_subjects(books, lexicon).collect()]
    assert got == [("b1", "3", "Social Sciences")]


def test_extraction_rerun_after_a_stop_adds_no_rows(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "rerun-test")
    base_rows = store.read("book_observations").count()
    base_events = store.read("crawl_frontier").count()
    # A first attempt that stopped after writing its observations, before any frontier event.
    frontier_base, obs_base = extraction._bases(store)
    partial = extraction.extract_pending(run_store(spark, root, "scratch"))
    store.append("book_observations", partial.withColumn("seq", F.lit(obs_base)),
                 f"extract-{frontier_base}")
    accepted = extraction.extract_pending(store)
    assert store.read("book_observations").count() == base_rows + accepted.count()
    pending = frontier_state(read_table(spark, root, "crawl_frontier")).where("status = 'UNVISITED'").count()
    assert store.read("crawl_frontier").count() == base_events + 2 * pending


def test_insight_appends_are_idempotent(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "insights-test")
    first = reports.append_insights(store, run="one")
    assert first.count() > 0
    assert reports.append_insights(store, run="two").count() == 0
    again = classification.categorize_books(store)
    assert classification.categorize_books(store).count() == 0 and again.count() >= 0


def test_recommendation_matches_brute_force(spark, data_root):
    from collections import Counter

    root = f"{data_root}/sf0.01"
    store = run_store(spark, root, "recommend-test")
    books, top, open_gaps = reports._report_inputs(store)
    got = reports.recommend_acquisitions(top, open_gaps, books).first()
    gap_of = {r["category"]: r["collection_gap_volume"] for r in top.collect()}
    candidates = [r for r in open_gaps.collect() if r["category"] in gap_of]
    candidates.sort(key=lambda r: (not r["is_bestseller"], -r["review_count"], -gap_of[r["category"]], r["title"]))
    assert got["top_acquisition_targets"] == [r["title"] for r in candidates[:3]]
    keywords = {r["title"]: r["keywords"] or [] for r in
                books.where(F.col("title").isin([r["title"] for r in candidates])).collect()}
    pairs = Counter((r["category"], k) for r in candidates for k in keywords.get(r["title"], []) if k is not None)
    best = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:2]
    assert got["micro_trends"] == "; ".join(f"{c}: {k}" for (c, k), _ in best)


def test_daily_update_works_on_what_it_appended(spark, data_root):
    root = f"{data_root}/sf0.001"
    store = run_store(spark, root, "daily-test")
    now = datetime.datetime(2031, 1, 1, tzinfo=datetime.timezone.utc)
    reports_before = store.read("market_insights").count()
    catalog = daily.daily_update(store, now)
    state = frontier_state(store.read("crawl_frontier"))
    assert state.where("status in ('UNVISITED', 'IN_PROGRESS')").join(
        store.read("crawl_frontier").where(F.col("discovered_at") == F.lit(now)), "url", "left_semi").count() == 0
    assert state.where("status = 'UNVISITED'").count() == 0
    observations = store.read("book_observations")
    accepted = observations.where(F.col("extracted_at") == F.lit(now)).select("title").distinct()
    assert accepted.count() > 0
    stale = store.read_published("clean_books").join(accepted, "title").where(F.col("extracted_at") != F.lit(now))
    assert stale.count() == 0
    assert _rows(catalog) == _rows(cat.master_catalog(cat.clean_books(observations), store.read("book_categories")))
    assert store.read("market_insights").count() == reports_before + 1


def test_unfinished_batches_are_invisible(spark, data_root):
    store = run_store(spark, f"{data_root}/sf0.001", "marker-test")
    before = store.read("purchase_ledger").count()
    rows = store.read("purchase_ledger").limit(3)
    # A job that stopped before its commit leaves files without the marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{store.output_root}/appends/purchase_ledger/batch=stopped")
    assert store.read("purchase_ledger").count() == before
    store.append("purchase_ledger", rows, "stopped")
    assert store.read("purchase_ledger").count() == before + 3


def test_recorded_outcomes_leave_no_pending_url(spark, data_root):
    store = run_store(spark, f"{data_root}/sf0.01", "outcomes-test")
    assert extraction.record_outcomes(store).count() > 0
    assert frontier_state(store.read("crawl_frontier")).where("status = 'UNVISITED'").count() == 0
