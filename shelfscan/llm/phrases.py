"""Collocations by relational phrase mining (SETM).

A relation holds every occurrence of the phrases of one length in each text, sorted by place. Merging it
with itself at adjacent places gives the phrases that are longer by a word, which are counted in groups. The
next relation keeps only occurrences of frequent ones, so each step works on less than the one
before. Relations stay where they are; only counts, summed in the tasks first, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import drop, hash_filter, in_filter, list_array, read, slices, stored, text_bytes
from shelfscan.llm.words import mix, pieces, word_runs

UNKNOWN = "und"
#: Size of the filter of frequent phrases that every worker receives. If it fills up, relations keep
#: more occurrences than needed, and the results are the same.
FILTER_BITS = 1 << 27
#: Bytes of text, and occurrences, whose counts a worker sums before it sends them on.
GATHER_BYTES, GATHER = 4 << 20, 1 << 20

#: Pieces end at marks and line breaks, words also at blanks.
_MARKS = np.zeros(256, np.uint8)
_MARKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_WORDS = 1 - _MARKS
_WORDS[[0x20, 0x09]] = 0

_RELATION = "steps array<byte>, phrases array<long>"


def _occurrences(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of ``batch`` in lower case, and each word's start, end, row, place and id.

    Places of neighbours in a piece differ by 1, others by more. The id depends on the word and its language.
    """
    texts = text_bytes(batch.column("text"))
    data = b"\n".join(texts).lower()
    found, offset, before = [], 0, 0
    for part in pieces(data):
        starts, ends, ids = word_runs(part, _WORDS)
        marks = np.append(0, np.cumsum(_MARKS[np.frombuffer(part, np.uint8)], dtype=np.int64))
        found.append((starts + offset, ends + offset, ids, before + np.arange(len(starts)) + marks[starts]))
        offset, before = offset + len(part), before + len(starts) + int(marks[-1])
    starts, ends, ids, places = map(np.concatenate, zip(*found))
    rows = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")
    langs = batch.column("lang").to_pylist()
    salts = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
    return data, starts, ends, rows, places, mix(ids ^ np.array([salts[lang] for lang in langs], np.uint64)[rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", GATHER_BYTES):
        data, starts, ends, rows, _, ids = _occurrences(batch)
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(rows[first])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(counts)],
            names=["lang", "word", "id", "count"])


def _packed(rows: np.ndarray, places: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A relation's rows: a list for each text of its phrases, and of their distances to the one before (2 if not adjacent)."""
    steps = np.minimum(np.diff(places, prepend=-2), 2).astype(np.int8)
    edges = np.flatnonzero(np.diff(rows, prepend=-1))
    steps[edges] = 2
    lengths = np.diff(np.append(edges, len(rows)))
    return pa.RecordBatch.from_arrays([list_array(steps, lengths), list_array(ids.view(np.int64), lengths)], names=["steps", "phrases"])


def _word_relation(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", GATHER_BYTES):
            *_, rows, places, ids = _occurrences(batch)
            held = in_filter(frequent.value, ids)
            yield _packed(rows[held], places[held], ids[held])
    return run


def _runs(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _merged(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases of a relation have a neighbour one place on, and the ids of both."""
    ids = batch.column("phrases").flatten().to_numpy().view(np.uint64)
    at = np.flatnonzero(batch.column("steps").flatten().to_numpy()[1:] == 1)
    return at, ids[at], ids[at + 1]


def _longer(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """The id of the phrase that starts with ``heads`` and ends with ``tails``, which share all but one word each."""
    return mix(heads * np.uint64(3) + tails)


def _count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list) -> pa.RecordBatch:
        heads, tails = map(np.concatenate, zip(*held))
        ids, first, counts = np.unique(_longer(heads, tails), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (ids, heads[first], tails[first], counts)], names=["id", "head", "tail", "count"])

    held, size = [], 0
    for batch in _runs(batches):
        _, heads, tails = _merged(batch)
        held.append((heads, tails))
        size += len(heads)
        if size > GATHER:
            yield counted(held)
            held, size = [], 0
    if size:
        yield counted(held)


def _longer_relation(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches):
            lengths = batch.column("phrases").value_lengths().to_numpy()
            at, heads, tails = _merged(batch)
            ids = _longer(heads, tails)
            held = in_filter(frequent.value, ids)
            places = np.cumsum(batch.column("steps").flatten().to_numpy(), dtype=np.int64)
            yield _packed(np.repeat(np.arange(len(lengths)), lengths)[at[held]], places[at[held]], ids[held])
    return run


def _relation(rows: DataFrame, grow, phrases: DataFrame, made: list[str]) -> DataFrame:
    """The occurrences that ``grow`` finds in ``rows`` of the frequent ``phrases``."""
    frequent = rows.sparkSession.sparkContext.broadcast(hash_filter(phrases.select("id"), FILTER_BITS))
    return stored(rows.mapInArrow(grow(frequent), _RELATION), "occurrences", made)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[list[DataFrame], DataFrame]:
    """Phrases of 1, 2, ... ``longest`` words found ``least`` times or more in a language, and each language's number of words.

    A table of phrases has id, lang, words, count, head and tail (the ids of the phrase without its last and first word),
    and starts and ends: the counts of its first 1, 2, ... and last 1, 2, ... words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    # The counts of a task are summed already, so they are dealt out before the next sum.
    words = docs.mapInArrow(_count_words, "lang string, word string, id long, count long").repartition("id")
    words = stored(words.groupBy("id", "lang", "word").agg(F.sum("count").alias("count")), "words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    alone = F.array("count")
    levels = [stored(words.where(F.col("count") >= least).select(
        "id", "lang", F.array("word").alias("words"), "count", alone.alias("starts"), alone.alias("ends")), "phrases")]
    relation = _relation(docs, _word_relation, levels[0], made := [])
    for length in range(2, longest + 1):
        found = relation.mapInArrow(_count_longer, "id long, head long, tail long, count long").repartition("id")
        found = found.groupBy("id", "head", "tail").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
        head = levels[-1].select(F.col("id").alias("head"), "lang", "words", "starts")
        tail = levels[-1].select(F.col("id").alias("tail"), F.element_at("words", -1).alias("last"), "ends")
        levels.append(stored(stored(found, "phrase-counts").join(head, "head").join(tail, "tail").select(
            "id", "lang", F.array_append("words", F.col("last")).alias("words"), "count", "head", "tail",
            F.array_append("starts", F.col("count")).alias("starts"), F.array_append("ends", F.col("count")).alias("ends")), "phrases"))
        last, made = made, []
        if length < longest:
            relation = _relation(relation, _longer_relation, levels[-1], made)
        drop(docs.sparkSession, last)
    return levels, totals


def _weakest_cut(length: int):
    """The lowest score of the ways to cut a phrase in two; of equal ones, that with the shortest first part."""
    cuts = []
    for k in range(1, length):
        parts = F.col("starts")[k - 1], F.col("ends")[length - k - 1]
        # Decimals, as the product may pass 64 bits.
        score = F.expr(f"2000000BD * cast(count as decimal(20)) div cast(starts[{k - 1}] + ends[{length - k - 1}] as decimal(20))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), parts[0].alias("l"), parts[1].alias("r")))
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, cover: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words keep together best.

    ``docs`` needs text and lang (null: "und"); a null text is empty and every row counts. A phrase lies within a piece between
    punctuation marks or line breaks and occurs ``least`` times or more. Its score is two million times its count over the summed
    counts of its two parts, at the weakest cut. A phrase inside a longer one that has ``cover`` percent of its count is left out.
    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (words of the language) and score.
    """
    levels, totals = frequent_phrases(docs, least, longest)
    chosen = []
    for length, phrases in enumerate(levels[1:], 2):
        if length < longest:
            # A longer phrase still is no more frequent than the one between, so neighbours in length suffice.
            longer = levels[length].select(F.explode(F.array("head", "tail")).alias("id"), F.col("count").alias("longer"))
            covered = longer.groupBy("id").agg(F.max("longer").alias("longer")).where("longer is not null")
            phrases = phrases.join(covered, "id", "left").where(F.coalesce(F.col("longer") * 100 < F.col("count") * cover, F.lit(True)))
        chosen.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), _weakest_cut(length).alias("cut")))
    rows = chosen[0]
    for more in chosen[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the stored documents."""
    return mine_phrases(read(spark, root, "documents"))
