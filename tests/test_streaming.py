"""Streams equal their batch jobs for any split of the input, and resume after a stop."""

import tempfile

from pyspark.sql import functions as F

from shelfscan.operators.catalog import latest_observations
from shelfscan.operators.extract import OBSERVATION_FIELDS, chosen_bodies, judge_snapshots
from shelfscan.operators.frontier import frontier_state
from shelfscan.operators.gaps import owned_titles
from shelfscan.sources.tables import TableStore, read_table
from shelfscan.streaming import extract_stream, latest_state

from tests.conftest import normalize_rows


def _split_copy(spark, src_root, name, parts, dest=None, ids=None):
    """Write a table as ``parts`` files in shuffled order, into a fresh folder."""
    dest = dest or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_table(spark, src_root, name)
    if ids is not None:
        df = df.where(ids)
    df.orderBy(F.rand(7)).repartition(parts).write.mode("append").parquet(f"{dest}/{name}.parquet")
    return dest


def _same(a, b):
    assert normalize_rows(a.collect()) == normalize_rows(b.collect())


def test_latest_books_stream_equals_batch(spark, data_root):
    src = f"{data_root}/sf0.01"
    root = _split_copy(spark, src, "book_observations", 6)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = latest_state.stream_latest_books(spark, root, out, max_files_per_trigger=1)
    _same(got, latest_observations(read_table(spark, src, "book_observations")))


def test_frontier_stream_resumes_after_stop(spark, data_root):
    src = f"{data_root}/sf0.01"
    root = _split_copy(spark, src, "crawl_frontier", 3, ids=F.col("seq") % 2 == 0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    latest_state.stream_frontier_state(spark, root, out, max_files_per_trigger=1)
    _split_copy(spark, src, "crawl_frontier", 2, dest=root, ids=F.col("seq") % 2 == 1)
    got = latest_state.stream_frontier_state(spark, root, out, max_files_per_trigger=1)
    _same(got, frontier_state(read_table(spark, src, "crawl_frontier")))


def test_ownership_stream_equals_batch(spark, data_root):
    src = f"{data_root}/odd"
    root = _split_copy(spark, src, "purchase_ledger", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = latest_state.stream_ownership(spark, root, out, max_files_per_trigger=1)
    _same(got, owned_titles(read_table(spark, src, "purchase_ledger")))


def test_stream_extract_matches_batch_and_survives_restart(spark, data_root):
    src = f"{data_root}/sf0.01"
    root = _split_copy(spark, src, "product_pages", 2, ids=F.col("page_id") % 3 != 0)
    for name in ("ai_responses", "crawl_frontier", "book_observations"):
        read_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root, out)
    extract_stream.stream_extract(store, f"{out}/checkpoint", max_files_per_trigger=1)
    _split_copy(spark, src, "product_pages", 2, dest=root, ids=F.col("page_id") % 3 == 0)
    got = extract_stream.stream_extract(store, f"{out}/checkpoint", max_files_per_trigger=1)
    pages = read_table(spark, src, "product_pages")
    snaps = pages.join(chosen_bodies(read_table(spark, src, "ai_responses")), "page_id", "left")
    expected = judge_snapshots(snaps, F.col("fetched_at")).where("reject_reason IS NULL").select(
        "page_id", "url", *OBSERVATION_FIELDS)
    _same(got, expected)
    assert got.count() == got.select("page_id").distinct().count()
    appended = store.read("book_observations").count() - read_table(spark, src, "book_observations").count()
    assert appended == expected.count()


def test_stream_extract_matches_sql(spark, data_root, oracle):
    from shelfscan.operators.extract import STREAM_EXTRACT_SQL

    root = f"{data_root}/sf0.01"
    oracle(extract_stream.stream_extract_job(spark, root), root, STREAM_EXTRACT_SQL)

