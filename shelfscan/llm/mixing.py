"""Mixing of sources to target weights by balanced sampling (the cube method).

A source that should supply x times its words keeps every document floor(x) times and one copy
more with the probability of the remainder. Those probabilities move through the null
space of two constraints, the source's total of words and its number of documents,
until almost all are 0 or 1. A few documents of every size are held back; they meet in further
blocks, and the last of a source land together, the largest first, so that each corrects those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, stored

#: Documents that one task balances at a time.
BLOCK_ROWS = 5000
#: Documents of each power of two in size that a block holds back for the landing.
HELD_BACK = 8
_EDGE = 1e-9


def _direction(sizes: list[float]) -> tuple[float, ...]:
    """A move of the probabilities of two or three documents that changes neither total."""
    if len(sizes) == 2:
        return (1.0, -1.0)
    a, b, c = sizes
    return (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)


def balance_block(chances: np.ndarray, sizes: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Move ``chances`` to 0 or 1 with their sum and their size-weighted sum kept.

    At most two stay between 0 and 1 besides HELD_BACK of each magnitude of size; with ``last`` these are settled so that the
    total of sizes changes by no more than the smallest can make good.
    """
    chances, rng, live = chances.copy(), np.random.default_rng(seed), []
    magnitude = np.frexp(sizes)[1]
    order = np.argsort(magnitude, kind="stable")
    place = np.arange(len(sizes)) - np.searchsorted(magnitude[order], magnitude[order])
    held = set(order[place < HELD_BACK].tolist())
    want = float(chances @ sizes)
    for row in range(len(chances)):
        if row in held:
            continue
        live.append(row)
        while len(live) == 3 or len(live) == 2 and sizes[live[0]] == sizes[live[1]]:
            move = _direction([float(sizes[i]) for i in live])
            here = [float(chances[i]) for i in live]
            up = min(((1 - p) if v > 0 else p) / abs(v) for p, v in zip(here, move) if v)
            down = min((p if v > 0 else (1 - p)) / abs(v) for p, v in zip(here, move) if v)
            step = up if rng.random() * (up + down) < down else -down
            for i, p, v in zip(live, here, move):
                p += step * v
                chances[i] = 0.0 if p < _EDGE else 1.0 if p > 1 - _EDGE else p
            live = [i for i in live if 0 < chances[i] < 1]
    if last:
        for row in sorted(held.union(live), key=lambda i: -sizes[i]):
            # Smaller documents still count with their chances, so what is missing is this one's to settle.
            chances[row] = 0.0
            chances[row] = float(want - float(chances @ sizes) > sizes[row] / 2)
    return chances


def _balance(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents are decided first, so that those left undecided are small.
        rows = rows.sort_values(["size", "order"], ascending=[False, True], kind="stable").reset_index(drop=True)
        seed = int(rows["order"].iloc[0]) & 0x7FFFFFFF
        rows["chance"] = balance_block(rows["chance"].to_numpy(), rows["size"].to_numpy(float), seed, last)
        return rows
    return run


def source_targets(sizes: Sequence[int], weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> list[float]:
    """Each source's share of all sizes by repeating ``weights``, at most ``most`` times its own size.

    What a source cannot take is shared among the others by weight until none is above.
    """
    weight = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets, free, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = total / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * share > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weight[i] * share
        total -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How often each row of ``docs`` enters a mix in which sources hold their target share of words.

    ``docs`` needs doc_id, text and source. Sources weigh ``weights``, repeated, in code-point order
    with a null source last. Returns the columns ``carry``, size (words; 0 for a null text), source_size, target and
    copies. Reruns agree: every choice follows from hashes of doc_id and size. Texts without words take
    part with size 0. The table of sources, one row each, passes through the driver.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    rows = stored(docs.select(*carry, "source", words.alias("size"), F.xxhash64("doc_id", F.lit(7)).alias("order")), "sized")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r["size"] for r in sources], weights, most)
    table = [(r.source, i, r["size"], t, r["rows"], min(t / r["size"], most) if r["size"] else 1.0)
             for i, (r, t) in enumerate(zip(sources, targets))]
    shares = docs.sparkSession.createDataFrame(table, "source string, number int, source_size long, target double, rows long, times double")
    rows = rows.join(F.broadcast(shares), rows["source"].eqNullSafe(shares["source"])).drop("source")
    whole = F.floor(F.col("times") + _EDGE)
    rows = rows.withColumn("whole", whole).withColumn("chance", F.greatest(F.col("times") - whole, F.lit(0.0)))
    decided, left = rows.where(f"chance <= {_EDGE}").withColumn("chance", F.lit(0.0)), rows.where(f"chance > {_EDGE}")
    most_rows = max((r["rows"] for r in sources), default=0)
    while True:
        blocks = -(-most_rows // BLOCK_ROWS)
        count = F.ceil(F.col("rows") * blocks / F.lit(max(most_rows, 1)))
        left = left.withColumn("block", F.pmod(F.shiftright("order", 7), count))
        moved = stored(left.groupBy("number", "block").applyInPandas(_balance(blocks <= 1), left.schema), "balanced").drop("block")
        if blocks <= 1:
            decided = decided.unionByName(moved)
            break
        decided = decided.unionByName(moved.where("chance in (0, 1)"))
        left = moved.where("chance not in (0, 1)")
        most_rows = (2 + 32 * HELD_BACK) * blocks
        left = left.withColumn("rows", F.least(F.col("rows"), F.lit(most_rows)))
    return decided.select(*carry, "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, and the same columns."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    plan = mix_sources(rows, carry=("_row",)).where("copies > 0").select("_row", "copies")
    return (rows.join(plan, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all stored documents, in words taken."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
