"""Batch model inference over a table, one prompt per row, on Arrow batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.functions.batches import slices
from shelfscan.sources.tables import TableStore


def _ask(model_fn: Callable[[str], str], names: list[str]):
    """Replace the prompts, the last column, by answers, a few texts at a time, as prompts can be long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_prompt", 2 << 20):
            answers = []
            for text in batch.column("_prompt").to_pylist():
                try:
                    answers.append(model_fn(text) or "{}")
                except Exception:
                    answers.append("{}")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(answers, pa.string())], names=names)
    return run


def infer_json(df: DataFrame, prompt: Column, model_fn: Callable[[str], str], keys: Sequence[str],
               partitions: int | None = None) -> DataFrame:
    """Call ``model_fn`` on every row's prompt and return ``keys`` with the answer text.

    A call that raises or answers nothing gives ``{}`` and the job goes on. ``partitions`` bounds the
    number of concurrent calls. Materialize the result before reusing it, or the
    model is called again.
    """
    src = df.select(*keys, prompt.alias("_prompt"))
    if partitions:
        src = src.repartition(partitions)
    schema = T.StructType([f for f in src.schema.fields if f.name != "_prompt"]
                          + [T.StructField("response", T.StringType())])
    return src.mapInArrow(_ask(model_fn, schema.names), schema)


def infer_once(store: TableStore, df: DataFrame, prompt: Column, model_fn: Callable[[str], str], keys: Sequence[str],
               name: str = "model_answers", partitions: int | None = None) -> DataFrame:
    """Like :func:`infer_json`, but each distinct prompt goes to the model once, also over later runs.

    Answers are kept in the store's log ``name`` by the prompt's SHA-256. Failures are kept too, as ``{}``; use another ``name`` for another
    model. A null prompt is never asked and gives ``{}``. If a run stops while it asks, its answers are asked for again.
    """
    rows = df.select(*keys, prompt.alias("_prompt"), F.sha2(prompt, 256).alias("_hash"))
    asked = rows.where("_prompt is not null").groupBy(F.col("_hash").alias("prompt_hash")).agg(F.first("_prompt").alias("_prompt"))
    known = store.read_batches(name)
    new = asked if known is None else asked.join(known, "prompt_hash", "left_anti")
    # One write makes the answers; whatever reads them later makes no call.
    store.write_batch(name, infer_json(new, F.col("_prompt"), model_fn, ["prompt_hash"], partitions), uuid.uuid4().hex)
    answers = store.read_batches(name).groupBy("prompt_hash").agg(F.min("response").alias("response"))
    return (rows.join(answers, F.col("_hash") == F.col("prompt_hash"), "left")
            .select(*keys, F.coalesce("response", F.lit("{}")).alias("response")))


def heading_model(prompt: str | None) -> str:
    """A stand-in model for offline runs: the first Markdown heading as the title.

    Raises on a prompt without a heading, which the inference job turns into ``{}``.
    """
    for line in (prompt or "").splitlines():
        if line.startswith("# "):
            return json.dumps({"title": line[2:].strip()}, ensure_ascii=False)
    raise ValueError("no heading")
