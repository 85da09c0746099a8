"""Search for passages of benchmark items in documents.

A SimHash fingerprints the word pairs of each window of a document, and of each such window of
an item. Fingerprints within a radius agree on one of radius + 1 blocks of bits, which index the
items. What the index finds is verified by the weighted similarity of whole passages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, text_bytes, unused, with_columns
from shelfscan.llm.words import mix, shingle_hashes, word_hashes

RADIUS = 3
_BLOCK_BITS = 64 // (RADIUS + 1)
#: Items broadcast in one pass over the documents.
ITEM_ROWS = 20_000
#: Pairs in a window and words between windows, by the least words of an item. Enough windows
#: fit into an item that a passage of three quarters of its shingles holds one unchanged.
WINDOWS = {13: (9, 3), 5: (3, 1)}
MATCHES = "array<struct<item_id:long,similarity:double>>"


def fingerprints(words: np.ndarray, pairs: int, stride: int) -> np.ndarray:
    """SimHash of the windows of ``pairs`` word pairs that start at every ``stride``-th word."""
    held = mix(words[:-1] * np.uint64(3) + words[1:])
    steps = len(held) // stride
    if steps * stride < pairs:
        return np.empty(0, np.uint64)
    bits = np.unpackbits(held[:steps * stride].view(np.uint8)).reshape(steps, stride, 64)
    sums = bits[:, 0].copy()
    for k in range(1, stride):
        sums += bits[:, k]
    count = steps - pairs // stride + 1
    total = sums[:count].copy()
    for k in range(1, pairs // stride):
        total += sums[k:count + k]
    return np.packbits(total > pairs // 2, axis=1).view(np.uint64).ravel()


def lowered(text: bytes) -> np.ndarray:
    """Word hashes of a text whose letters are all lower case, also those beyond A-Z."""
    return word_hashes(text.decode().lower().encode())


class ItemIndex:
    """Fingerprints of items' windows, found by any of their blocks of bits."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(item_id, lowered(text)) for item_id, text in items]
        self.classes = []
        prints: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            shape = next((shape for least, shape in WINDOWS.items() if len(words) >= least), None)
            if shape:
                for start in range(shape[1]):
                    found = fingerprints(words[start:], *shape)
                    prints[shape] += [(int(x), number, start + k * shape[1]) for k, x in enumerate(found)]
        for shape, rows in prints.items():
            codes = np.array([r[0] for r in rows], np.uint64)
            blocks = []
            for k in range(RADIUS + 1):
                part = (codes >> np.uint64(k * _BLOCK_BITS)) & np.uint64((1 << _BLOCK_BITS) - 1)
                order = np.argsort(part, kind="stable")
                blocks.append((order, np.searchsorted(part[order], np.arange((1 << _BLOCK_BITS) + 1))))
            self.classes.append((shape, codes, np.array([r[1:] for r in rows], np.int64), blocks))

    def candidates(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, start) of passages with a fingerprint within the radius of an item's."""
        found = set()
        for (pairs, stride), codes, places, blocks in self.classes:
            own = fingerprints(words, pairs, stride)
            for k, (order, ends) in enumerate(blocks):
                part = ((own >> np.uint64(k * _BLOCK_BITS)) & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)
                first, counts = ends[part], ends[part + 1] - ends[part]
                window = np.repeat(np.arange(len(own)), counts)
                entry = order[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
                near = np.bitwise_count(own[window] ^ codes[entry]) <= RADIUS
                found.update(zip(places[entry[near], 0].tolist(), (window[near] * stride - places[entry[near], 1]).tolist()))
        return found

    def matches(self, text: bytes, width: int, similarity: float) -> list[dict]:
        """Items with a passage in ``text``, each with its best similarity."""
        words, best = lowered(text), {}
        for number, start in self.candidates(words):
            item_id, item = self.items[number]
            wanted = Counter(shingle_hashes(item, width).tolist())
            for begin in range(max(start - 1, 0), max(start, 0) + 2):
                for length in range(len(item) - 1, len(item) + 2):
                    passage = Counter(shingle_hashes(words[begin:begin + length], width).tolist())
                    score = (wanted & passage).total() / (wanted | passage).total()
                    if score >= similarity and score > best.get(item_id, 0):
                        best[item_id] = score
        return [{"item_id": item_id, "similarity": best[item_id]} for item_id in sorted(best)]


def _search(items, width: int, similarity: float, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
        for batch in slices(batches, "text"):
            found = [index.matches(text, width, similarity) for text in text_bytes(batch.column("text"))]
            yield with_columns(batch, **{name: pa.array(found, kind)})
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.75) -> DataFrame:
    """``docs`` with a last column leaks, an array of (item_id, similarity) for the items that each text holds.

    If ``docs`` has a column of that name, the new one gets an underscore.

    ``benchmark`` has item_id and text. A document holds an item if a passage of the item's length, one word more
    or less, reaches ``similarity``: shingles of ``width`` words in both over those in either, each weighted by how often it
    occurs. Items of under five words, or without item_id, are never found; null and empty texts
    hold none. Items are broadcast in groups of ITEM_ROWS, one pass over ``docs`` each.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    groups = max(1, -(-items.count() // ITEM_ROWS))
    leaks = unused("leaks", docs.columns)
    new = unused("new", [*docs.columns, leaks])
    result = docs.withColumn(leaks, F.expr(f"cast(array() as {MATCHES})"))
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).distinct().collect()
        block = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text.encode()) for r in rows])
        wider = result.withColumn(new, F.expr(f"cast(null as {MATCHES})"))
        result = (result.mapInArrow(_search(block, width, similarity, new), wider.schema)
                  .withColumn(leaks, F.concat(leaks, new)).drop(new))
    return result


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark item that a stored document holds."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, root, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
