"""Extraction runs over the crawl frontier: process pending URLs and log their outcomes.

One run marks every pending URL IN_PROGRESS, appends the accepted observations,
then logs VISITED or FAILED. Outcomes are computed once per run and checkpointed,
so the observation and frontier writes always agree; each write is a batch folder
that a rerun overwrites rather than duplicates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.common import DEFAULT_NOW, as_utc, global_rank, time_after
from shelfscan.operators.extract import accepted_books, frontier_events, pending_outcomes, rejected_urls
from shelfscan.operators.frontier import frontier_state
from shelfscan.plans.common import run_store
from shelfscan.plans.maintenance import frontier_snapshot
from shelfscan.sources.tables import TableStore


def _write_round(store: TableStore, outcomes: DataFrame, run: str, now: datetime.datetime | None,
                 bases: tuple[int, int], quarantine: bool = True) -> None:
    """Write one round: the accepted observations, then both frontier events of every URL.

    ``outcomes`` carries ``_n``, a number unique per URL, from which every written row
    gets a unique ``seq`` (the outcome event one above its IN_PROGRESS event, so it is
    the later one in any latest-event pick). The events go last and together: if the
    run stops before them, its URLs are still pending and a rerun with the same batch
    id overwrites the observations instead of adding them twice.
    """
    frontier_base, obs_base = bases
    books = outcomes.where(F.col("reject_reason").isNull()).withColumn("seq", F.lit(obs_base) + F.col("_n"))
    store.append("book_observations", books, run)
    if quarantine:
        store.write_batch("rejected_extractions", rejected_urls(outcomes), run)
    events = frontier_events(outcomes, now, keep=["_n"])
    store.append("crawl_frontier", events.withColumn("seq", F.lit(frontier_base) + F.col("_n") * 2 + F.col("step")), run)


def _bases(store: TableStore) -> tuple[int, int]:
    return store.next_seq("crawl_frontier"), store.next_seq("book_observations")


def extract_pending(store: TableStore, now: datetime.datetime | None = None, run: str | None = None) -> DataFrame:
    """Process every pending URL once; return the accepted observations with their URL.

    The default batch id comes from the frontier's next seq, which only changes once
    this run's events are written, so rerunning after a stop reuses it.
    """
    bases = _bases(store)
    run = run or f"extract-{bases[0]}"
    frontier = frontier_snapshot(store)
    outcomes = pending_outcomes(frontier, store.read("product_pages"),
                                store.read("ai_responses"), now)
    # Of two snapshots that name one title, the one with the greater page_id counts as written later.
    numbered = global_rank(outcomes, [F.asc("page_id"), F.asc("url")], "_n")
    # Events get a time after every stored one, or a URL queued later than ``now`` would stay pending.
    _write_round(store, numbered, run, max(as_utc(now or DEFAULT_NOW), time_after(frontier)), bases)
    return accepted_books(numbered.drop("_n"))


def drain_frontier(store: TableStore, now: datetime.datetime | None = None, batch_size: int = 50) -> DataFrame:
    """Process every pending URL, oldest first, and return every URL's final state.

    Outcomes never re-queue a URL, so the rounds of ``batch_size`` URLs are known at the
    start: each URL's round follows from its rank and is stored with the queue, and all
    rounds are written together in rank order. ``now`` defaults to a time after every
    stored event, so the run's events are always the latest of their URLs. The batch id
    comes from the frontier's next seq, so a rerun after a stop rewrites its batch.
    """
    frontier = store.read("crawl_frontier")
    now = now or time_after(frontier)
    outcomes = pending_outcomes(frontier, store.read("product_pages"), store.read("ai_responses"), now)
    bases = _bases(store)
    run = f"drain-{bases[0]}"
    ranked = global_rank(outcomes, [F.asc("discovered_at"), F.asc("url")])
    ranked = ranked.withColumn("round", F.floor((F.col("rank") - 1) / batch_size))
    store.write_batch("drain_queue", ranked.sortWithinPartitions("rank"), run)
    ranked = store.spark.read.parquet(f"{store.output_root}/appends/drain_queue/batch={run}")
    _write_round(store, ranked.withColumnRenamed("rank", "_n"), run, now, bases)
    final = frontier_state(store.read("crawl_frontier"))
    done = ranked.select("url", F.lit(True).alias("processed"))
    return (final.select("url", "status", "retry_count").join(done, "url", "left")
            .withColumn("processed", F.coalesce("processed", F.lit(False))))


def record_outcomes(store: TableStore, now: datetime.datetime | None = None) -> DataFrame:
    """Append both frontier events of every pending URL and return them; no URL stays pending.

    ``now`` defaults to a time after every stored event, as in :func:`drain_frontier`.
    """
    frontier = store.read("crawl_frontier")
    now = now or time_after(frontier)
    base = store.next_seq("crawl_frontier")
    outcomes = pending_outcomes(frontier, store.read("product_pages"), store.read("ai_responses"), now)
    ranked = global_rank(outcomes.select("url", "domain", "retry_count", "reject_reason"), [F.asc("url")], "_n")
    events = frontier_events(ranked, now, keep=["_n"]).withColumn("seq", F.lit(base) + F.col("_n") * 2 + F.col("step"))
    store.append("crawl_frontier", events, f"outcomes-{base}")
    return events.drop("_n", "step", "seq")


def record_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return record_outcomes(run_store(spark, root, "frontier_outcomes"))


def extract_books_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_pending(run_store(spark, root, "extract_books"))


def drain_frontier_job(spark: SparkSession, root: str) -> DataFrame:
    return drain_frontier(run_store(spark, root, "drain_frontier"))
