"""Quality filter by importance resampling.

Two generative models of hashed words and word pairs, one of trusted text and one of all raw text, give each
document the log ratio of its probabilities. Gumbel noise turns the ratios into a weighted sample without
replacement: the documents with the highest noisy ratios stay, and those near the cut do so by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, stored, text_bytes, unused, with_columns
from shelfscan.llm.words import WORD, mix, word_hashes

#: Each feature counts in one bucket of each table and has the ratio nearest 1 of them, so a
#: rare feature that shares a bucket with a telling one isn't taken for it.
TABLES, BUCKET_BITS = 3, 20
_PARTS = 64
#: About how many labelled rows teach the model of trusted text at most.
LABELLED_ROWS = 200_000
#: Log ratios nearer 0 than this are mostly chance, of which a long text would sum up a lot.
NOISE = 2.0
#: Log ratio from which a document counts whole in the size of the sample: one weak feature is no evidence.
AGAINST = -2.5
#: How often a document labelled as bad counts in the raw model, besides its own place there. Labels cover
#: few documents, and without this their words would drown in the rest.
BAD_WEIGHT = 60
#: Exponent of the importance weights: a telling feature more or less changes a document's chance this much more.
SHARPNESS = 3.0

#: Letters and digits make words, runs of other signs make words of their own.
CLASSES = WORD * 2
CLASSES[[c for c in range(0x80) if not chr(c).isalnum() and WORD[c]]] = 1
#: Marks between words are part of any prose.
CLASSES[[ord(c) for c in ".,;:'\"()-"]] = 0


def features(text: bytes) -> np.ndarray:
    """Buckets of the distinct words and word pairs of a text, a row for each table.

    A document that repeats a word a thousand times says no more of it than one that has it once.
    """
    words = word_hashes(text, CLASSES)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    # A word five times in a row is one feature, whatever the word.
    same = words[:-1] == words[1:]
    runs = np.flatnonzero(same[:-3] & same[1:-2] & same[2:-1] & same[3:]) if len(same) > 3 else ()
    pairs[runs] = 0
    found = np.unique(np.concatenate([words, pairs]))
    mask = np.uint64((1 << BUCKET_BITS) - 1)
    return np.stack([((found >> np.uint64(k * BUCKET_BITS)) & mask) + np.uint64(k << BUCKET_BITS) for k in range(TABLES)]).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((3, TABLES << BUCKET_BITS), np.int32)  # trusted, bad and all documents
    for batch in slices(batches, "text"):
        for text, trusted in zip(text_bytes(batch.column("text")), batch.column("trusted").to_pylist()):
            found = features(text)
            counts[2][found] += 1
            if trusted is not None:
                counts[0 if trusted else 1][found] += 1
    cut = counts.shape[1] // _PARTS
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_PARTS), pa.int32()), pa.array([zstandard.compress(counts[:, k * cut:(k + 1) * cut].tobytes(), 1) for k in range(_PARTS)], pa.binary())], names=["part", "counts"])


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zstandard.decompress(x), np.int32).astype(np.int64) for x in rows["counts"])
    sums = total.reshape(3, -1).sum(axis=1).tolist()
    return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()], "sums": [sums]})


def _ratios(good_sum: int, bad_sum: int, all_sum: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = good_sum / max(all_sum + BAD_WEIGHT * bad_sum, 1)
        for batch in batches:
            found = []
            for counts in batch.column("counts").to_pylist():
                good, bad, held = np.frombuffer(counts, np.int64).reshape(3, -1).astype(float)
                ratio = np.log((good + 1) / ((held + BAD_WEIGHT * bad) * share + 1))
                # Clean text that the labels miss, such as copies of one document, lacks trusted holders only by chance.
                found.append(np.where((np.abs(ratio) < NOISE) | (bad == 0), 0, ratio).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(found, pa.binary())], names=["part", "ratios"])
    return run


def learn_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw text for each bucket.

    All of ``docs`` is raw text. ``labels`` has doc_id, quality and toxic; a range of a hash of doc_id cuts it to about LABELLED_ROWS.
    Documents of quality 1 that aren't toxic are trusted, and the others count BAD_WEIGHT times more in the raw model. Both
    sides are smoothed by one document, so that a feature of few documents is weak evidence. Features that no bad document
    holds have ratio 0, and so have all without labels of both kinds.
    """
    labels = labels.where("doc_id is not null")
    kept = min(1.0, LABELLED_ROWS / max(labels.count(), 1))
    known = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(kept * (1 << 30))).groupBy("doc_id")
             .agg(F.coalesce(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)), F.lit(False)).alias("trusted")))
    marked = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
    parts = stored(marked.select("text", "trusted").mapInArrow(_count, "part int, counts binary")
                   .groupBy("part").applyInPandas(_add, "part int, counts binary, sums array<long>"), "feature-counts")
    sums = parts.agg(*[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(3)]).first()
    rows = parts.select("part", "counts").mapInArrow(_ratios(*sums), "part int, ratios binary").collect()
    if not rows:
        return np.zeros(TABLES << BUCKET_BITS, np.float32)
    return np.concatenate([np.frombuffer(r.ratios, np.float32) for r in sorted(rows)])


def _nearest_to_even(ratios: np.ndarray) -> np.ndarray:
    return np.where((ratios < 0).all(axis=0), ratios.max(axis=0), np.where((ratios > 0).all(axis=0), ratios.min(axis=0), 0))


def _score(ratios, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in slices(batches, "text"):
            scores = [float(_nearest_to_even(table[features(text)]).sum()) for text in text_bytes(batch.column("text"))]
            yield with_columns(batch, **{name: pa.array(scores, pa.float64())})
    return run


def score_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with a last column log_ratio, the log importance weight of each text (0 if null or empty).

    If ``docs`` has a column of that name, the new one gets an underscore.
    """
    name = unused("log_ratio", docs.columns)
    table = docs.sparkSession.sparkContext.broadcast(ratios)
    return docs.mapInArrow(_score(table, name), docs.withColumn(name, F.lit(0.0)).schema)


def _noisy(log_ratio: Column) -> Column:
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return log_ratio * SHARPNESS - F.log(-F.log(draw))


def _weight(scored: DataFrame) -> str:
    """The column that :func:`score_quality` added last."""
    return [column for column in scored.columns if column.rstrip("_") == "log_ratio"][-1]


def sample_size(scored: DataFrame) -> int:
    """The sum of the importance weights, each at most 1: documents with evidence against them count for a part."""
    weights = F.sum(F.exp(F.least((F.col(_weight(scored)) - AGAINST) * SHARPNESS, F.lit(0.0))))
    return round(scored.agg(F.coalesce(weights, F.lit(0.0))).first()[0])


def resample(scored: DataFrame, take: int) -> DataFrame:
    """The ``take`` rows of ``scored`` with the highest noisy log ratio (more if the last tie).

    The last key is found by counting rows in ever finer ranges of the key, so nothing is
    sorted and only 1,024 counts at a time reach the driver.
    """
    keyed = scored.withColumn("_key", _noisy(F.col(_weight(scored))))
    low, high = keyed.agg(F.min("_key"), F.max("_key")).first()
    if take <= 0 or low is None:
        return scored.where(F.lit(False))
    left = take
    while high > low and high - low > 1e-9 * max(1.0, abs(low)):
        step = (high - low) / 1024
        place = F.least(F.floor((F.col("_key") - low) / step), F.lit(1023))
        counts = {r[0]: r[1] for r in keyed.where(F.col("_key").between(low, high)).groupBy(place).count().collect()}
        for place in sorted(counts, reverse=True):
            if counts[place] >= left:
                break
            left -= counts[place]
        else:
            break
        if counts[place] == left:
            low += place * step
            break
        low, high = low + place * step, min(high, low + (place + 1) * step)
    return keyed.where(F.col("_key") >= low).drop("_key")


def select_quality(docs: DataFrame, labels: DataFrame, name: str = "scored") -> DataFrame:
    """The documents that importance resampling keeps, with their columns and log_ratio.

    ``labels`` teaches as in :func:`learn_ratios`. The sample is as large as :func:`sample_size` says. Null, empty and unseen
    texts have ratio 0 and stay. A document is judged by its text; its label only teaches.
    """
    ratios = learn_ratios(docs, labels)
    scored = stored(score_quality(docs, ratios), name)
    return resample(scored, sample_size(scored))


def select_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that pass the quality filter, with their log importance weight."""
    docs = read(spark, root, "documents")
    ratios = learn_ratios(docs, read(spark, root, "labels"))
    scored = stored(score_quality(docs.select("doc_id", "text"), ratios).drop("text"), "scored")
    return resample(scored, sample_size(scored))
