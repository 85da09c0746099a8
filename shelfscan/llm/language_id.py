"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text is compressed once with each, and
the language whose dictionary gives the smallest result is chosen, unless the margin to
the next is too narrow to tell.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, text_bytes

UNKNOWN = "und"
#: Bound on what is learned: documents read for each language, and bytes kept of them.
SAMPLE_DOCUMENTS = 200
DICTIONARY_BYTES = 160_000
#: Places, spread evenly over a sampled text, from which its share of the bytes is taken.
PLACES = 8
LEVEL = 3
#: Longer texts are compressed in parts, each with the dictionary, so that a text's own
#: repeats don't outweigh it.
PART_BYTES = 1 << 14
_MARKS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and marks."""
    return _MARKS.sub(" ", text.lower()).strip().encode()


def learn_dictionaries(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of each language in ``docs`` (doc_id, text, lang), at most ``size`` bytes.

    The sample of a language is the first ``documents`` rows by a hash of doc_id. Each gives an equal share of the bytes, from
    PLACES places spread over its whole text, and only that reaches the driver. Rows without text or lang teach nothing.
    """
    order = F.struct(F.xxhash64("doc_id"), "doc_id")
    first = Window.partitionBy("lang").orderBy(order)
    # The limit on the rank is applied in each task before any row moves.
    chosen = (docs.where("text is not null and lang is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= documents))
    texts = docs.where("lang is not null").join(F.broadcast(chosen), ["doc_id", "lang"])
    share = -(-size // documents)
    # Marks and digits will go, so each place gives more than is kept.
    length = -(-2 * share // PLACES)
    places = [F.substring("text", (F.length("text") * k / PLACES).cast("int") + 1, F.least(F.lit(length), F.ceil(F.length("text") / PLACES)).cast("int")) for k in range(PLACES)]
    rows = texts.select("lang", "place", F.array(*places).alias("texts")).collect()
    samples: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place, r.texts)):
        text = b" ".join(letters(part)[:share // PLACES] for part in row.texts)
        samples[row.lang] = samples.get(row.lang, b"") + b" " + text
    return {lang: text[-size:] for lang, text in samples.items()}


def _classify(samples: dict[str, bytes], margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang, sample in sorted(samples.items()):
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            coders.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False)))
        for batch in slices(batches, "text"):
            best, scores, narrow = [], [], []
            for text in text_bytes(batch.column("text")):
                text = text.decode()
                lettered = any(map(str.isalpha, text))
                text = letters(text)
                if not coders or not lettered:
                    best.append(UNKNOWN), scores.append(0.0), narrow.append(True)
                    continue
                parts = [text[k:k + PART_BYTES] for k in range(0, len(text), PART_BYTES)]
                sizes = sorted((sum(len(coder.compress(part)) for part in parts), lang) for lang, coder in coders)
                lead = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                best.append(sizes[0][1]), scores.append(min(1.0, lead / (lead + margin)) if lead else 0.0), narrow.append(lead < margin)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(narrow, pa.bool_())],
                                             names=["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_language(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` by its text alone.

    ``score`` grows from 0 to 1 with the share of bytes that the best language saves over the next and is 0.5 at ``margin``;
    below that the prediction is marked rejected. A null text and one without a letter give "und", as does
    an empty ``samples``.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _classify(samples, margin), "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of all stored documents, learned from three quarters of them."""
    docs = read(spark, root, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    found = identify_language(docs, learn_dictionaries(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "rejected")
