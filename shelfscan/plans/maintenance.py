"""Upkeep of a store: merging small batches, and a snapshot of the latest rows of a log."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscan.operators.common import latest_by
from shelfscan.sources.tables import MERGED_BYTES, TableStore, latest_json, write_json

LOGS = ("book_observations", "crawl_frontier", "book_categories", "purchase_ledger", "market_insights")


def compact_store(store: TableStore, names: Sequence[str] = LOGS, merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """Merge each log's small batches and report its rows and the batches that a reader opens, before and after.

    The rows stay the same, repeated and late ones included.
    """
    found = []
    for name in names:
        before = len(store.batches(name))
        store.merge_batches(name, merged_bytes)
        found.append((name, store.read(name).count(), before, len(store.batches(name))))
    return store.spark.createDataFrame(found, "table_name string, row_count long, batches_before long, batches_after long")


def latest_snapshot(store: TableStore, name: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row per key of a log, from the last snapshot and the batches appended since.

    A late row counts as it would in the whole log, because rows are compared by ``order`` and not by arrival; reading a batch
    twice changes nothing, so merged batches may be read again. The new snapshot becomes visible in one step.
    """
    spark, folder = store.spark, f"{store.output_root}/snapshots/{name}"
    last, live = latest_json(spark, folder, ".snapshot"), store.batches(name)
    fresh = [batch for batch in live if last is None or batch not in last["batches"]]
    if last is None:
        rows = store.read(name)
    else:
        held = spark.read.schema(store.read(name).schema).parquet(f"{folder}/{last['rows']}")
        if not fresh:
            return held
        rows = held.unionByName(store.read_folders(name, fresh))
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    latest_by(rows, keys, order).write.parquet(f"{folder}/{version}")
    write_json(spark, f"{folder}/{version}.snapshot", {"rows": version, "batches": live})
    return spark.read.schema(rows.schema).parquet(f"{folder}/{version}")


def frontier_snapshot(store: TableStore) -> DataFrame:
    """The latest event of every URL, in the frontier's own columns."""
    return latest_snapshot(store, "crawl_frontier", ["url"], ["discovered_at", "seq"])
