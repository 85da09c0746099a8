"""Token counts of whole texts under a public tokenizer.

Texts are cut at white space, which that tokenizer never joins over, so a text's count is the sum of
its pieces' counts. Only pieces that a worker has not met are encoded, in batches of
about equal bytes, and only lengths leave the worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, slices, text_bytes

#: Piece lengths that a worker remembers before it starts anew.
REMEMBERED = 400_000
BATCH_BYTES = 1 << 20


def _batches(pieces: list[bytes]) -> Iterator[list[bytes]]:
    batch, held = [], 0
    for piece in pieces:
        if batch and held + len(piece) > BATCH_BYTES:
            yield batch
            batch, held = [], 0
        batch.append(piece)
        held += len(piece)
    if batch:
        yield batch


def _count(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}
        for batch in slices(batches, "text", 4 << 20):
            texts = text_bytes(batch.column("text"))
            split = [text.split() for text in texts]
            new = [piece for piece in set().union(*split) if piece not in known]
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set().union(*split))
            for some in _batches(new):
                encoded = tokenizer.encode_batch([piece.decode() for piece in some], add_special_tokens=False)
                known.update(zip(some, map(len, encoded)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array((sum(map(known.__getitem__, pieces)) for pieces in split), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, which needs doc_id and text.

    ``tokenizer_file`` is a .json file of the tokenizers library whose splitting drops white
    space. No special tokens are added; their strings inside a text count as the file says. A null
    or empty text has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count(model), "doc_id long, n_bytes long, n_tokens long")


def count_tokens_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all stored documents, and whether each exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
