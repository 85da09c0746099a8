"""Keep the latest row per key current while events arrive, in any order.

The stream runs the same ``max_by`` aggregate as the batch job, as a stateful
aggregation in update mode: state holds one row per key for ever (an old BUY stays
valid) and needs no watermark. It lives in RocksDB on the executors' disks, not in their heap, and
only its changes go to the checkpoint. Each micro-batch writes the keys it changed to its own
folder (a replayed batch overwrites its folder), and readers merge new changes into a
table of latest rows, which equals the batch result for any split of the input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.common import latest_by
from shelfscan.operators.frontier import FRONTIER_COLUMNS
from shelfscan.session import new_output_dir
from shelfscan.sources.tables import TableStore, list_dirs, path_exists
from shelfscan.streaming.sources import stream_table

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BOOK_ORDER = ["extracted_at", "current_price_vnd", "seq"]


def run_latest_state(events: DataFrame, keys: Sequence[str], order: Sequence[str], state_dir: str,
                     checkpoint: str, after_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Drain the stream into ``state_dir/changes`` and stop; resumes from ``checkpoint``.

    ``after_batch`` receives the batch's changed rows (read back from their folder)
    and the batch id.
    """
    latest = latest_by(events, keys, order)

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_dir}/changes/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        if after_batch is not None:
            after_batch(batch.sparkSession.read.parquet(path), batch_id)

    conf = events.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        # A query takes over the session's settings when it starts.
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        query = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()


def read_latest_state(spark: SparkSession, state_dir: str, keys: Sequence[str], order: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """The current latest row per key.

    Changes written since the last call are merged with the table that it left into a new one,
    named for the last batch in it, so old changes are never read again.
    """
    def finished(folder: str) -> list[str]:
        return [d for d in list_dirs(spark, f"{state_dir}/{folder}") if path_exists(spark, f"{state_dir}/{folder}/{d}/_SUCCESS")]

    merged = [f"{state_dir}/latest/{d}" for d in finished("latest")[-1:]]
    past = merged[0].rsplit("/", 1)[1].split("-")[0] if merged else ""
    fresh = [d for d in finished("changes") if d > past]
    if not merged and not fresh:
        raise FileNotFoundError(f"{state_dir}/changes")
    if fresh:
        rows = [spark.read.parquet(path).select(*columns) for path in merged]
        rows.append(spark.read.parquet(*[f"{state_dir}/changes/{d}" for d in fresh]).select(*columns))
        merged = [f"{state_dir}/latest/{fresh[-1]}-{uuid.uuid4().hex[:8]}"]
        latest_by(reduce(DataFrame.unionByName, rows), keys, order).write.parquet(merged[0])
    return spark.read.parquet(merged[0])


def stream_latest_books(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    src = stream_table(spark, root, "book_observations", max_files_per_trigger)
    run_latest_state(src.where(F.col("title").isNotNull()), ["title"], BOOK_ORDER, f"{out_dir}/state",
                     f"{out_dir}/checkpoint")
    return read_latest_state(spark, f"{out_dir}/state", ["title"], BOOK_ORDER, src.columns)


def stream_frontier_state(spark: SparkSession, root: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    src = stream_table(spark, root, "crawl_frontier", max_files_per_trigger).select(*FRONTIER_COLUMNS)
    run_latest_state(src, ["url"], ["discovered_at", "seq"], f"{out_dir}/state", f"{out_dir}/checkpoint")
    return read_latest_state(spark, f"{out_dir}/state", ["url"], ["discovered_at", "seq"], FRONTIER_COLUMNS)


def stream_ownership(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest ledger action per title; after each batch the owned set is published as a new version.

    A batch holds the new latest action of every title it touched, so the next owned set
    is the previous one without those titles plus the touched titles whose latest action
    is BUY: the work per batch grows with the owned set, not with the ledger's history.
    """
    columns = ["title", "action", "action_at", "seq"]
    order = ["action_at", "seq"]
    src = stream_table(spark, root, "purchase_ledger", max_files_per_trigger).select(*columns)
    published = TableStore(spark, root, out_dir)

    def publish(changed: DataFrame, batch_id: int) -> None:
        now_owned = changed.where(F.col("action") == "BUY").select("title", "action_at")
        previous = published.current_version("owned_titles")
        if previous is not None:
            kept = spark.read.parquet(previous).join(changed.select("title"), "title", "left_anti")
            now_owned = kept.unionByName(now_owned)
        published.publish("owned_titles", now_owned)

    run_latest_state(src, ["title"], order, f"{out_dir}/state", f"{out_dir}/checkpoint", publish)
    if published.current_version("owned_titles") is None:
        published.publish("owned_titles", spark.createDataFrame([], "title string, action_at timestamp"))
    return published.read_published("owned_titles")


def stream_latest_books_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_latest_books(spark, root, new_output_dir(spark, "stream_latest_books"))


def stream_frontier_state_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_frontier_state(spark, root, new_output_dir(spark, "stream_frontier_state"))


def stream_ownership_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_ownership(spark, root, new_output_dir(spark, "stream_ownership"))
