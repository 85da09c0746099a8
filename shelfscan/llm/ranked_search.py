"""Ranked lexical search for many queries at once, with their common parts computed once.

Queries that share terms share the sum of those terms' scores in a document. A plan mines such shared sets: terms of the
same queries make one node, and the two nodes that most queries still hold together are joined into a further one, as long
as two queries share them. A document's accumulators are filled node by node along this graph, and each
query adds up the few nodes that are left to it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import list_array, read, slices, stored, text_bytes
from shelfscan.llm.words import word_hashes

#: Letters and digits of ASCII and all other characters make terms.
TERMS = np.ones(256, np.uint8)
TERMS[[c for c in range(0x80) if not chr(c).isalnum()]] = 0
#: Queries planned together, and bytes of their texts. More queries take a further pass over the documents.
PLAN_QUERIES, PLAN_BYTES = 1000, 4 << 20
#: Documents whose accumulators a task fills at a time.
BLOCK_ROWS = 256


class SharingPlan:
    """Accumulators for the terms of some queries: leaves of terms, joins of two nodes, and the nodes of each query."""

    def __init__(self, queries: dict[int, np.ndarray]):
        self.ids = sorted(queries)
        users = defaultdict(list)
        for place, query in enumerate(self.ids):
            for term in queries[query].tolist():
                users[term].append(place)
        shared = defaultdict(list)
        for term, places in users.items():
            shared[tuple(places)].append(term)
        sets = sorted(shared.items())
        #: Terms in the order of their leaves, and the first place of each leaf.
        self.terms = np.array([term for _, terms in sets for term in terms], np.uint64)
        self.leaves = np.cumsum([0, *(len(terms) for _, terms in sets)])[:-1]
        self.nodes = [set() for _ in self.ids]
        for leaf, (places, _) in enumerate(sets):
            for place in places:
                self.nodes[place].add(leaf)
        self.joins: list[tuple[int, int]] = []
        self._join_shared()
        self.order = np.argsort(self.terms)
        self.sorted_terms = self.terms[self.order]

    def _join_shared(self) -> None:
        while True:
            together = Counter(pair for held in self.nodes for pair in combinations(sorted(held), 2))
            used, joined = set(), {}
            for (a, b), times in sorted(together.items(), key=lambda x: (-x[1], x[0])):
                if times < 2:
                    break
                if a not in used and b not in used:
                    used |= {a, b}
                    joined[a, b] = len(self.leaves) + len(self.joins)
                    self.joins.append((a, b))
            if not joined:
                return
            partner = {a: (b, node) for (a, b), node in joined.items()}
            for held in self.nodes:
                for a in [a for a in held if a in partner]:
                    b, node = partner[a]
                    if b in held:
                        held -= {a, b}
                        held.add(node)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Scores of every query (rows) from those of the terms (rows), for some documents (columns)."""
        nodes = np.empty((len(self.leaves) + len(self.joins), terms.shape[1]), np.int64)
        nodes[:len(self.leaves)] = np.add.reduceat(terms, self.leaves, axis=0)
        for node, (a, b) in enumerate(self.joins, len(self.leaves)):
            np.add(nodes[a], nodes[b], out=nodes[node])
        return np.stack([nodes[sorted(held)].sum(axis=0) for held in self.nodes])


def _postings(plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, order = plan.value.sorted_terms, plan.value.order
        for batch in slices(batches, "text"):
            places, times, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)], []
            for text in text_bytes(batch.column("text")):
                terms = word_hashes(text, TERMS)
                row = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                place, count = np.unique(order[row[known[row] == terms]], return_counts=True)
                places.append(place.astype(np.int32)), times.append(count)
                sizes.append(len(terms))
            lengths = np.array([len(x) for x in places[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), list_array(np.concatenate(places), lengths), list_array(np.concatenate(times), lengths)],
                names=["doc_id", "size", "places", "times"])
    return run


def _best(rows: np.ndarray, near: int) -> np.ndarray:
    """Of rows (query, -score, doc_id), the ``near`` first of each query."""
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
    return rows[np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows)))) < near]


def _search(plan, weights: np.ndarray, documents: int, total: int, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sharing, best = plan.value, np.empty((0, 3), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                size = block.column("size").to_numpy()
                lengths = block.column("places").value_lengths().to_numpy()
                column = np.repeat(np.arange(len(size)), lengths)
                place, times = (block.column(name).flatten().to_numpy() for name in ("places", "times"))
                norm = 10 + 90 * size * documents // total
                terms = np.zeros((len(weights), len(size)), np.int64)
                terms[place, column] = weights[place] * (1_000_000_000 * times // (1000 * times + 8 * norm[column]))
                scores = sharing.scores(terms)
                # Only what reaches the last place that a query has so far can enter its list.
                least = np.ones(len(scores), np.int64)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(scores)) == near)
                least[full] = -best[np.searchsorted(best[:, 0], full, "right") - 1, 1]
                query, row = np.nonzero(scores >= least[:, None])
                best = _best(np.concatenate([best, np.stack([query, -scores[query, row], block.column("doc_id").to_numpy()[row]], axis=1)]), near)
        ids = np.array(sharing.ids, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(-best[:, 1])], names=["item_id", "doc_id", "score"])
    return run


def _plans(items: DataFrame) -> Iterator[SharingPlan]:
    """Plans for all ``items``, made of a bounded number at a time."""
    held: dict[int, np.ndarray] = {}
    size = 0
    for row in items.toLocalIterator():
        terms = np.unique(word_hashes((row.text or "").encode(), TERMS))
        if held and row.item_id not in held and (len(held) >= PLAN_QUERIES or size > PLAN_BYTES):
            yield SharingPlan(held)
            held, size = {}, 0
        held[row.item_id] = np.union1d(held.get(row.item_id, terms), terms)
        size += 8 * len(terms)
    held = {item: terms for item, terms in held.items() if len(terms)}
    if held:
        yield SharingPlan(held)


def rank_documents(docs: DataFrame, items: DataFrame, near: int = 10) -> DataFrame:
    """The ``near`` documents that score highest for each of ``items``: item_id, rank, doc_id and score.

    ``docs`` needs doc_id and text, ``items`` item_id and text. A document's score adds up its terms' weights, which
    fall with the number of documents that hold the term, times their saturated counts, in whole numbers. Null and empty
    texts have no terms and are never found; rows without an id take no part. Every row of ``docs`` is a document of its own,
    rows that repeat an item_id are one item, and equal scores go by doc_id.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for plan in _plans(items):
        shared = spark.sparkContext.broadcast(plan)
        postings = stored(docs.mapInArrow(_postings(shared), "doc_id long, size long, places array<int>, times array<long>"), "postings")
        documents, total = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not documents:
            break
        holders = postings.select(F.explode("places").alias("place")).groupBy("place").count().collect()
        weights = np.zeros(len(plan.terms), np.int64)
        for place, count in holders:
            weights[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        found = found.unionByName(postings.where("size > 0").mapInArrow(
            _search(shared, weights, documents, total, near), "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= near).select("item_id", "rank", "doc_id", "score")


def rank_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
