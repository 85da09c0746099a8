"""Removal of lines that several documents share.

Lines are exploded to hashes, the documents that hold each hash are counted, and each
text is put together again, by position, from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, text_bytes

BLANKS = b" \t\n\v\f\r"


def _line_key(line: bytes, least: int) -> int | None:
    """A signed 128-bit hash of the normalised line, or None for a line of under ``least`` characters."""
    line = line.strip(BLANKS).lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode()) < least:
        return None
    return xxhash.xxh3_128_intdigest(line) - (1 << 127)


def _halves(key: int) -> tuple[int, int]:
    return key >> 64, (key & ((1 << 64) - 1)) - (1 << 63)


def _explode(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, high, low = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                for key in {_line_key(line, least) for line in text.split(b"\n")} - {None}:
                    a, b = _halves(key)
                    ids.append(doc_id), high.append(a), low.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                                             names=["doc_id", "key_a", "key_b"])
    return run


def _reassemble(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, dropped, kept_texts = [], [], []
            for text, drops in zip(text_bytes(batch.column("text")), batch.column("drops").to_pylist()):
                lines = text.split(b"\n")
                gone = {(x["key_a"], x["key_b"]) for x in drops or ()}
                kept = lines
                if gone:
                    keys = [_line_key(line, least) for line in lines]
                    kept = [line for line, key in zip(lines, keys) if key is None or _halves(key) not in gone]
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
                kept_texts.append(b"\n".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept_texts, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_text"])
    return run


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop each line that ``min_documents`` or more documents hold, but for the smallest doc_id.

    Lines are split at ``\\n`` and compared without white space at their ends and with A-Z
    lower-cased; shorter ones than ``min_chars`` characters always stay. Returns a row per row of
    ``docs``: doc_id, n_lines, n_dropped and kept_text. A null or empty text is one empty
    line. Rows that repeat a doc_id are one document. A row without doc_id keeps all its
    lines and counts for no others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    held = docs.where("doc_id is not null").mapInArrow(_explode(min_chars), "doc_id long, key_a long, key_b long")
    key = ["key_a", "key_b"]
    # Two documents are told by their least and greatest id, which partial aggregates keep small for a line held by many.
    holders = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    if min_documents <= 2:
        shared = held.groupBy(*key).agg(*holders).where("first < last")
    else:
        shared = (held.distinct().groupBy(*key).agg(*holders, F.count("*").alias("documents"))
                  .where(F.col("documents") >= min_documents))
    drops = (held.join(shared, key).where("doc_id > first").groupBy("doc_id")
             .agg(F.collect_set(F.struct(*key)).alias("drops")))
    return docs.join(drops, "doc_id", "left").mapInArrow(
        _reassemble(min_chars), "doc_id long, n_lines long, n_dropped long, kept_text string")


def dedup_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the kept text of every stored document."""
    kept = dedup_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
