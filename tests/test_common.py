"""Shared plan helpers: distributed global rank, latest row per key, atomic publishing."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscan.operators.common import global_rank, latest_by, latest_rows, rows_where
from shelfscan.sources.tables import TableStore


def test_global_rank_equals_a_single_window(spark):
    df = spark.range(20000).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.concat(F.lit("u"), F.col("id").cast("string")).alias("u"))
    ranked = global_rank(df.repartition(13), [F.asc("k"), F.asc("u")])
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy("k", "u")).cast("bigint"))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, expected.collect()))


def test_global_rank_of_nothing(spark):
    empty = spark.createDataFrame([], "k long")
    assert global_rank(empty, [F.asc("k")]).count() == 0


def test_latest_by_ignores_order_and_partitioning(spark):
    rows = [("a", 1, None, 1), ("a", 1, 5, 2), ("a", None, 9, 3), ("b", 2, 1, 4), ("b", 2, 1, 4)]
    df = spark.createDataFrame(rows, "k string, t long, p long, seq long")
    picks = {r["k"]: r["seq"] for r in latest_by(df.repartition(3), ["k"], ["t", "p", "seq"]).collect()}
    again = {r["k"]: r["seq"] for r in latest_by(df.orderBy(F.desc("seq")).coalesce(1), ["k"], ["t", "p", "seq"]).collect()}
    assert picks == again == {"a": 2, "b": 4}


def test_latest_rows_are_those_of_latest_by(spark):
    rows = [("a", 1, None, 1, "x"), ("a", 1, 5, 2, None), ("a", None, 9, 3, "y"), ("b", 2, 1, 4, "z"), ("b", 2, 1, 4, "z"),
            (None, 1, 1, 5, "v"), (None, None, None, 6, "w"), ("c", None, None, 7, "u")]
    df = spark.createDataFrame(rows, "k string, t long, p long, seq long, text string").select("text", "k", "seq", "t", "p")
    picked = latest_rows(df.repartition(3), ["k"], ["t", "p", "seq"])
    assert picked.columns == df.columns
    assert set(picked.collect()) == set(latest_by(df, ["k"], ["t", "p", "seq"]).collect())
    assert picked.count() == 4


def test_rows_where_keeps_matching_rows(spark):
    df = spark.range(10)
    got = [r["id"] for r in df.select(rows_where(F.col("id") % 3 == 0, F.col("id").alias("id"))).collect()]
    assert sorted(got) == [0, 3, 6, 9]


def test_published_version_is_visible_only_when_complete(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, out, out)
    first = store.publish("t", spark.range(3))
    # A version folder without Spark's commit marker, as left by a writer that stopped.
    os.makedirs(f"{out}/tables/t/v=999999999999999-partial")
    assert store.current_version("t") == first
    assert store.read_published("t").count() == 3
    second = store.publish("t", spark.range(5))
    assert store.current_version("t") == second and store.read_published("t").count() == 5


def test_page_files_and_json_appends(spark, tmp_path):
    from shelfscan.operators.pages import blocked_pages
    from shelfscan.sources.tables import read_page_files

    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    # Made-up page snapshots saved as files.
    (pages_dir / "a.html").write_text("<html><head><title>Sách hay</title></head><body>x</body></html>", "utf-8")
    (pages_dir / "b.html").write_text("<html><head><title>Just a moment...</title></head></html>", "utf-8")
    (pages_dir / "notes.txt").write_text("not a page")
    pages = read_page_files(spark, str(pages_dir))
    flags = {r["url"].rsplit("/", 1)[-1]: r["blocked"] for r in blocked_pages(pages).collect()}
    assert flags == {"a.html": False, "b.html": True}

    rows = tmp_path / "ledger.json"
    rows.write_text('{"title": "A", "action": "BUY", "action_at": "2025-01-02T00:00:00Z", "seq": 9}\n'
                    '{"title": "B", "action": "RETURN", "action_at": "2025-01-03T00:00:00Z", "seq": 10}\n')
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, out, out)
    store.append_json("purchase_ledger", str(rows), "desk-1")
    store.append_json("purchase_ledger", str(rows), "desk-1")
    got = sorted((r["title"], r["action"], r["seq"]) for r in store.read("purchase_ledger").collect())
    assert got == [("A", "BUY", 9), ("B", "RETURN", 10)]
