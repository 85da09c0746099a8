"""Shared helpers: tables kept in the cluster's shared folder, and row-wise Arrow maps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.batches import slices
from shelfscan.session import work_root


#: How stored tables are written: shuffles go when they are done, and tasks hand over few texts at a time, as texts can be long.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}
#: The tables to remove at the end of the innermost :func:`scratch` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back; its folder is added to ``made``.

    This cuts the lineage with files that every executor can reach, so a lost executor
    costs only its own tasks, and later steps see exactly these rows. The shuffles behind the table
    are no longer needed then, and Spark removes them. Without ``made``, the table stays, or goes at the end of
    a :func:`scratch` block around the call.
    """
    made = _passing.get() if made is None else made
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    before = {key: spark.conf.get(key) for key in _WRITING}
    try:
        for key, value in _WRITING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that :func:`stored` wrote in this run, once what was made of them is stored."""
    jvm = spark.sparkContext._jvm
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes inside this block at its end, but those with a list of their own.

    Results that still read such tables must be stored before, with a list.
    """
    token = _passing.set(made := [])
    try:
        yield
    finally:
        _passing.reset(token)
        drop(spark, made)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; a null is an empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores added as long as ``columns`` has it."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with further columns after its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into lists of ``lengths``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))


def hash_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``bits`` (a power of two) with one set for each value of the single long column of ``hashes``.

    At most an eighth of ``bits`` in bytes reaches the caller, however many rows there are.
    """
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1))
    words = hashes.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    found = np.zeros(bits // 64, np.int64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def in_filter(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (64-bit) may be in a filter made by :func:`hash_filter`."""
    bit = hashes.view(np.int64) & (64 * len(found) - 1)
    return (found[bit >> 6] >> (bit & 63)) & 1 > 0


MapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
