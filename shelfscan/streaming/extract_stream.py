"""Streaming extraction: page snapshots arrive as files and are judged as they come.

Each micro-batch cuts the stored answers and the frontier to its own pages and URLs
before it picks their latest rows, so its work follows the batch. It applies the extraction rules with ``extracted_at`` = the snapshot's ``fetched_at`` (so the
result does not depend on batch timing), and writes accepted rows, observations and
frontier events into folders named by batch id, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.extract import OBSERVATION_FIELDS, chosen_bodies, judge_snapshots
from shelfscan.operators.frontier import frontier_state
from shelfscan.session import new_output_dir
from shelfscan.sources.tables import TableStore, path_exists
from shelfscan.streaming.sources import stream_table

RESULT_COLUMNS = ["page_id", "url", *OBSERVATION_FIELDS]


def _seq_bases(store: TableStore) -> tuple[int, int]:
    """Seq offsets fixed at the first start and kept with the output, so a restart reuses them."""
    path = f"{store.output_root}/seq_bases"
    if not path_exists(store.spark, f"{path}/_SUCCESS"):
        bases = [(store.next_seq("book_observations"), store.next_seq("crawl_frontier"))]
        store.spark.createDataFrame(bases, "obs long, frontier long").coalesce(1).write.mode("overwrite").parquet(path)
    row = store.spark.read.parquet(path).first()
    return int(row["obs"]), int(row["frontier"])


def stream_extract(store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge every arriving snapshot; append accepted observations and VISITED/FAILED events."""
    spark = store.spark
    obs_base, frontier_base = _seq_bases(store)
    answers, frontier = store.read("ai_responses"), store.read("crawl_frontier")
    pages = stream_table(spark, store.input_root, "product_pages", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("page_id", "url", "fetched_at", "html").persist()
        # The range of page ids reaches the scan, which skips the files and row groups outside it.
        low, high = batch.agg(F.min("page_id"), F.max("page_id")).first()
        own = answers.where(F.col("page_id").between(low, high)).join(batch.select("page_id"), "page_id", "left_semi")
        # Checkpointed, as a replayed batch replaces events that this state may be read from.
        state = (frontier_state(frontier.join(batch.select("url"), "url", "left_semi"))
                 .select("url", "domain", "retry_count").checkpoint(eager=True))
        judged = judge_snapshots(batch.join(chosen_bodies(own), "page_id", "left"), F.col("fetched_at")).persist()
        name = f"{batch_id:012d}"
        accepted = judged.where(F.col("reject_reason").isNull())
        store.write_batch("stream_extract", accepted.select(*RESULT_COLUMNS), name)
        store.append("book_observations", accepted.withColumn("seq", F.lit(obs_base) + F.col("page_id")), f"stream-{name}")
        failed = F.col("reject_reason").isNotNull()
        events = judged.join(state, "url", "left").select(
            "url", "domain", F.when(failed, F.lit("FAILED")).otherwise(F.lit("VISITED")).alias("status"),
            F.col("fetched_at").alias("discovered_at"), F.col("fetched_at").alias("last_visited_at"),
            (F.coalesce("retry_count", F.lit(0)) + F.when(failed, 1).otherwise(0)).cast("bigint").alias("retry_count"),
            (F.lit(frontier_base) + F.col("page_id")).alias("seq"))
        store.append("crawl_frontier", events, f"stream-{name}")
        judged.unpersist()
        batch.unpersist()

    query = (pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    written = store.read_batches("stream_extract")
    if written is None:
        return spark.createDataFrame([], judge_snapshots(
            spark.createDataFrame([], "page_id long, url string, fetched_at timestamp, html string, core_body string, "
                                      "metrics_body string"), F.col("fetched_at")).select(*RESULT_COLUMNS).schema)
    return written.select(*RESULT_COLUMNS)


def stream_extract_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_output_dir(spark, "stream_extract")
    return stream_extract(TableStore(spark, root, out), f"{out}/checkpoint")
