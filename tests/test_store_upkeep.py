"""Merged batches, snapshots and the incremental catalog hold exactly what a full read or rebuild gives."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from shelfscan.operators import catalog as cat
from shelfscan.operators.common import latest_by
from shelfscan.plans import catalog_update, maintenance
from shelfscan.session import new_output_dir
from shelfscan.sources.tables import TableStore, read_table
from tests.conftest import normalize_rows


def split_store(spark, root, name, batches):
    """A store whose log ``name`` has its rows twice: in the raw table, and in batches."""
    store = TableStore(spark, root, new_output_dir(spark, "split"))
    rows = read_table(spark, root, name)
    for k in range(batches):
        store.append(name, rows.where(F.pmod(F.xxhash64("seq", "discovered_at"), F.lit(batches)) == k), f"b{k:02d}")
    return store


def test_merged_batches_keep_all_rows(spark, data_root):
    store = split_store(spark, f"{data_root}/odd", "crawl_frontier", 9)
    before = normalize_rows(store.read("crawl_frontier").collect())
    report = maintenance.compact_store(store, ["crawl_frontier", "purchase_ledger"]).collect()
    assert [tuple(r) for r in report][0] == ("crawl_frontier", len(before), 9, 1)
    assert (report[1].batches_before, report[1].batches_after) == (0, 0)
    assert normalize_rows(store.read("crawl_frontier").collect()) == before
    live = store.batches("crawl_frontier")
    assert maintenance.compact_store(store, ["crawl_frontier"]).first().batches_before == 1 and store.batches("crawl_frontier") == live
    store.append("crawl_frontier", store.read("crawl_frontier").limit(3), "later")
    assert store.read("crawl_frontier").count() == len(before) + 3
    maintenance.compact_store(store, ["crawl_frontier"], merged_bytes=1)  # all are large now
    assert len(store.batches("crawl_frontier")) == 2


def test_stopped_merge_changes_nothing(spark, data_root, monkeypatch):
    from shelfscan.sources import tables

    store = split_store(spark, f"{data_root}/odd", "crawl_frontier", 3)
    live, count = store.batches("crawl_frontier"), store.read("crawl_frontier").count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_json", stop)
        with pytest.raises(RuntimeError):
            store.merge_batches("crawl_frontier")
    assert store.batches("crawl_frontier") == live and store.read("crawl_frontier").count() == count
    store.merge_batches("crawl_frontier")
    assert len(store.batches("crawl_frontier")) == 1 and store.read("crawl_frontier").count() == count


def test_snapshot_follows_the_log(spark, data_root):
    store = TableStore(spark, f"{data_root}/odd", new_output_dir(spark, "snapshot"))
    full = lambda: normalize_rows(latest_by(store.read("crawl_frontier"), ["url"], ["discovered_at", "seq"]).collect())
    assert normalize_rows(maintenance.frontier_snapshot(store).collect()) == full()
    url, seq = store.read("crawl_frontier").agg(F.max("url"), F.max("seq")).first()
    event = lambda status, at, n: (url, None, status, datetime.datetime(at, 5, 1), None, 0, seq + n)
    schema = store.read("crawl_frontier").schema
    for run, rows in {"late": [event("FAILED", 1999, 1)], "new": [event("VISITED", 2030, 2)]}.items():
        store.append("crawl_frontier", spark.createDataFrame(rows, schema), run)
        snapshot = maintenance.frontier_snapshot(store)
        assert normalize_rows(snapshot.collect()) == full()
    assert snapshot.where(F.col("url") == url).first().status == "VISITED"
    store.merge_batches("crawl_frontier")
    assert normalize_rows(maintenance.frontier_snapshot(store).collect()) == full()
    files = maintenance.frontier_snapshot(store).inputFiles()
    assert files and all("/snapshots/" in f for f in files)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_updated_catalog_equals_a_full_rebuild(spark, data_root, scale):
    observations, categories = (read_table(spark, f"{data_root}/{scale}", name) for name in ("book_observations", "book_categories"))
    since = observations.agg(F.max("extracted_at") - F.expr("interval 40 days")).first()[0]
    old = lambda rows, time: rows.where(F.col(time).isNull() | (F.col(time) <= since))
    new = lambda rows, time: rows.where(F.col(time) > since)
    rebuilt = lambda a, b: normalize_rows(cat.master_catalog(cat.clean_books(a), b).collect())
    tables = catalog_update.catalog_tables(spark, new_output_dir(spark, "catalog"), 8)
    catalog_update.store_catalog(tables, old(observations, "extracted_at"), old(categories, "categorized_at"))
    before = normalize_rows(tables.read("catalog").collect())
    assert before == rebuilt(old(observations, "extracted_at"), old(categories, "categorized_at"))
    changes = catalog_update.update_catalog(tables, new(observations, "extracted_at"), new(categories, "categorized_at"))
    after = normalize_rows(tables.read("catalog").collect())
    assert after == rebuilt(observations, categories)
    gone, come = ([r[1:] for r in normalize_rows(changes.where(F.col("change") == kind).collect())] for kind in ("delete", "insert"))
    assert sorted(before + come, key=repr) == sorted(after + gone, key=repr) and not set(gone) & set(come)
    assert catalog_update.update_catalog(tables, observations.limit(0), categories.limit(0)).count() == 0
    assert normalize_rows(tables.read("catalog").collect()) == after


def test_update_rewrites_touched_parts_only(spark, data_root):
    observations, categories = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("book_observations", "book_categories"))
    tables = catalog_update.catalog_tables(spark, new_output_dir(spark, "catalog"), 16)
    catalog_update.store_catalog(tables, observations, categories)
    files = lambda: {os.path.dirname(f) for f in tables.read("catalog").inputFiles()}
    before = files()
    title = observations.where("title is not null").first().title
    changed = observations.where(F.col("title") == title).withColumn("extracted_at", F.lit("2031-01-01").cast("timestamp")).withColumn(
        "current_price_vnd", F.lit(7).cast("long"))
    changes = catalog_update.update_catalog(tables, changed, categories.limit(0))
    assert {r.title for r in changes.collect()} == {title}
    assert len(files() - before) == len(before - files()) == 1
