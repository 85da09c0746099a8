"""Scoring of texts by a language model kept in a log-frequency Bloom filter.

The counts of word pairs are rounded to powers of two and kept as repeated entries of a Bloom
filter: a pair of level q is entered with 1 to q, and probing for one level after the other
until one is missing gives q back. The probability of a word after another is the rounded count of the pair
over the sum of the rounded counts of all pairs with the same first word, so that it adds up to 1 over all words
but for rare false hits of the filter, mixed with the exact frequency of the word alone. Spark makes the model in parts, by first word, and
looks words and pairs up where their part is, so that no task holds more than one part, however large the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, stored, text_bytes
from shelfscan.llm.language_id import held_out
from shelfscan.llm.words import mix, word_hashes

END = np.uint64(0x5EED)
#: Documents per part of the model, on average, and bytes of the texts whose words are looked up together, on average.
PART_ROWS, SEGMENT_BYTES = 4000, 8 << 20
#: Texts, in bytes, that a worker counts before it sends the counts on.
GATHER_BYTES = 24 << 20
ENTRY_BITS, PROBES, LEVELS = 10, 6, 40
#: Weight of the single-word probability, in pairs seen.
PRIOR = 8.0


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words of a text and its end."""
    return np.append(word_hashes(text), END)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _pair_keys(words: np.ndarray, part_bits: int) -> np.ndarray:
    """Pairs of neighbours, hashed, in the part of their first word."""
    shift = np.uint64(64 - part_bits)
    return (words[:-1] >> shift << shift) | (_pairs(words) >> np.uint64(part_bits))


def _rounded(levels: np.ndarray) -> np.ndarray:
    """The counts that levels stand for."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1.0), levels)


def _gather(part_bits: int):
    shift = np.uint64(64 - part_bits)

    def packed(texts: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(texts), return_counts=True)
        # Within their part, a pair and its first word are known by 32 bits of their hashes.
        pairs, first, pair_counts = np.unique(np.concatenate([_pair_keys(t, part_bits) for t in texts]) >> (shift - np.uint64(32)),
                                              return_index=True, return_counts=True)
        leads = (np.concatenate([t[:-1] for t in texts])[first] >> (shift - np.uint64(32))).astype(np.uint32)
        edges = np.arange((1 << part_bits) + 1, dtype=object)
        cuts = np.searchsorted(words, np.array([min(int(e) << int(shift), 2**64 - 1) for e in edges], np.uint64))
        pair_cuts = np.searchsorted(pairs, np.array([int(e) << 32 for e in edges], np.uint64))
        cuts[-1], pair_cuts[-1] = len(words), len(pairs)
        rows = []
        for part, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], pair_cuts, pair_cuts[1:])):
            own, seen = pairs[c:d].astype(np.uint32), pair_counts[c:d]
            order = np.argsort(seen > 1, kind="stable")  # those seen once come first and need no count
            rows.append((part, words[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), own[order].tobytes(),
                         leads[c:d][order].tobytes(), seen[seen > 1].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(zip(*rows))],
                                          names=["part", "words", "counts", "pairs", "leads", "pair_counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in slices(batches, "text"):
            for text in text_bytes(batch.column("text")):
                texts.append(tokens(text))
                held += len(text) + 64
            if held > GATHER_BYTES:
                yield packed(texts)
                texts, held = [], 0
        if texts:
            yield packed(texts)
    return run


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _probe(pairs: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bit positions of a pair's entry for ``level`` in its part's filter of ``size`` bits."""
    code = mix(pairs.astype(np.uint64) + np.uint64(level << 32))
    step = (code >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (code + np.uint64(k) * step) % np.asarray(size, np.uint64)


def _codes(words: np.ndarray, part_bits: int) -> np.ndarray:
    """The 32 bits by which a word is known within its part."""
    return (words >> np.uint64(32 - part_bits)).astype(np.uint32)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    words, counts = _summed(joined("words", np.uint64), joined("counts", np.uint32).astype(np.int64))
    seen = []
    for pairs, more in zip(rows["pairs"], rows["pair_counts"]):
        more = np.frombuffer(more, np.uint32)
        seen += [np.ones(len(pairs) // 4 - len(more), np.int64), more.astype(np.int64)]
    codes, leads = joined("pairs", np.uint32), joined("leads", np.uint32)
    pairs, seen = _summed(codes, np.concatenate(seen))
    levels = np.frexp(seen.astype(float))[1]
    leads = leads[np.unique(codes, return_index=True)[1]]
    # The parts of words are their top bits, so the next 32 bits keep the order of the words.
    code = _codes(words, int(rows["bits"].iloc[0]))
    follows = np.bincount(np.searchsorted(code, leads), _rounded(levels), len(words)) if len(words) else np.zeros(0)
    size = max(64, -(-int(levels.sum()) * ENTRY_BITS // 8) * 8)
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _probe(pairs[levels >= level], level, size):
            bits[place.astype(np.int64)] = 1
    return pd.DataFrame({"part": rows["part"].iloc[:1], "words": [words.tobytes()], "counts": [counts.tobytes()], "follows": [follows.astype(np.float32).tobytes()],
                         "filter": [np.packbits(bits).tobytes()], "tokens": [int(counts.sum())], "distinct": [len(words)]})


def learn_model(docs: DataFrame) -> DataFrame:
    """The model of the texts of ``docs``, one row per part: word hashes, their counts and a filter of pairs."""
    part_bits = max(4, (docs.count() // PART_ROWS).bit_length())
    found = docs.select("text").mapInArrow(_gather(part_bits), "part int, words binary, counts binary, pairs binary, leads binary, pair_counts binary")
    parts = found.withColumn("bits", F.lit(part_bits)).groupBy("part").applyInPandas(
        _merge, "part int, words binary, counts binary, follows binary, filter binary, tokens long, distinct long")
    return stored(parts, "language-model")


class Part:
    """One part of a model, in arrays that are ready for look-ups."""

    def __init__(self, row: dict):
        self.words, self.counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)
        self.follows, self.bits = np.frombuffer(row["follows"], np.float32), np.frombuffer(row["filter"], np.uint8)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact counts of words, and sums of the rounded counts of their pairs; 0 for those unseen."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.float32)
        row = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[row] == words
        return np.where(known, self.counts[row], 0), np.where(known, self.follows[row], np.float32(0))

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The levels of pairs, given by their 32 bits within the part; 0 for those unseen."""
        levels, live = np.zeros(len(pairs), np.uint8), np.arange(len(pairs))
        for level in range(1, LEVELS):
            there = np.ones(len(live), bool)
            for at in _probe(pairs[live], level, 8 * len(self.bits)):
                there &= (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
            live = live[there]
            if not len(live):
                break
            levels[live] = level
        return levels


class _Texts:
    """Words of some texts, and what is to be looked up for them: distinct words and pairs, ordered by part."""

    def __init__(self, column: pa.ChunkedArray, part_bits: int):
        texts = [tokens(text) for text in text_bytes(column)]
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all = np.concatenate(texts)
        self.words, self.word_at = np.unique(self.all, return_inverse=True)
        # A text's first word follows nothing.
        self.follower = np.ones(len(self.all), bool)
        self.follower[self.starts] = False
        keys = _pair_keys(self.all, part_bits)[self.follower[1:]] >> np.uint64(32 - part_bits)
        self.pairs, self.pair_at = np.unique(keys, return_inverse=True)


def _ask(part_bits: int):
    """What a segment of texts needs from each part of the model."""
    def run(rows: pa.Table) -> pa.Table:
        texts, parts = _Texts(rows.column("text"), part_bits), np.arange(1, 1 << part_bits, dtype=np.uint64)
        words = np.split(texts.words, np.searchsorted(texts.words, parts << np.uint64(64 - part_bits)))
        pairs = np.split(texts.pairs.astype(np.uint32), np.searchsorted(texts.pairs, parts << np.uint64(32)))
        asked = [k for k in range(1 << part_bits) if len(words[k]) or len(pairs[k])]
        return pa.table({"segment": pa.array([rows.column("segment")[0].as_py()] * len(asked), pa.int64()), "part": pa.array(asked, pa.int32()),
                         "words": pa.array([words[k].tobytes() for k in asked], pa.binary()),
                         "pairs": pa.array([pairs[k].tobytes() for k in asked], pa.binary())})
    return run


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Counts and levels of all that is asked from one part."""
    part = Part(model.to_pylist()[0] if model.num_rows else {"words": b"", "counts": b"", "follows": b"", "filter": b"\0"})
    found = [(*part.look_up(np.frombuffer(words.as_py(), np.uint64)), part.levels(np.frombuffer(pairs.as_py(), np.uint32)))
             for words, pairs in zip(asked.column("words"), asked.column("pairs"))]
    columns = [pa.array([x.tobytes() for x in column], pa.binary()) for column in zip(*found)] or [pa.array([], pa.binary())] * 3
    return pa.table([asked.column("segment"), asked.column("part"), *columns], names=["segment", "part", "counts", "follows", "levels"])


def _score(part_bits: int, total: int, distinct: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in SCORES.items()})
        texts, answers = _Texts(rows.column("text"), part_bits), answers.sort_by("part")
        joined = lambda name, kind: np.frombuffer(b"".join(answers.column(name).to_pylist()), kind)
        counts = joined("counts", np.int64)[texts.word_at]
        single = (counts + 0.1) / (total + 0.1 * (distinct + 1))
        before = joined("follows", np.float32)[texts.word_at].astype(float)[:-1][texts.follower[1:]]
        seen = _rounded(joined("levels", np.uint8).astype(np.int64))[texts.pair_at]
        seen = np.where(counts[texts.follower] > 0, np.minimum(seen, before), 0)
        chance = single.copy()
        chance[texts.follower] = (seen + PRIOR * single[texts.follower]) / (before + PRIOR)
        sums = [np.add.reduceat(x, texts.starts) for x in (np.log10(chance), (counts > 0).astype(np.int64), np.log10(single))]
        return pa.table([rows.column("doc_id"), sums[0], texts.lengths, sums[1], sums[2]], names=list(SCORES))
    return run


SCORES = {"doc_id": pa.int64(), "score": pa.float64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64()}


def score_texts(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, score, n_tokens, n_known, base_score, train_tokens) for every row of ``docs``.

    ``score`` is the log10 probability of the text under the smoothed pair model, ``base_score`` that under
    exact counts of single words with 0.1 added to each. A null or empty text is its end alone. Texts are dealt into
    segments of about SEGMENT_BYTES. Each asks every part of the model once for its distinct words and pairs, and only the answers are stored.
    """
    sizes = model.agg(F.sum("tokens"), F.sum("distinct"), F.max("part")).first()
    total, distinct, part_bits = sizes[0] or 0, sizes[1] or 0, max(4, (sizes[2] or 0).bit_length())
    held = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "segment", F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-held // SEGMENT_BYTES) or 1)))
    asked = texts.groupBy("segment").applyInArrow(_ask(part_bits), "segment long, part int, words binary, pairs binary")
    parts = model.select("part", "words", "counts", "follows", "filter")
    answers = stored(asked.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(
        _answer, "segment long, part int, counts binary, follows binary, levels binary"), "looked-up")
    scores = texts.groupBy("segment").cogroup(answers.groupBy("segment")).applyInArrow(
        _score(part_bits, total, distinct), "doc_id long, score double, n_tokens long, n_known long, base_score double")
    return scores.withColumn("train_tokens", F.lit(total).cast("long"))


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all stored documents by a model of nine tenths of them."""
    docs = read(spark, root, "documents")
    apart = held_out(F.col("doc_id"), 10, 0)
    return score_texts(docs, learn_model(docs.where(~apart))).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
