"""Assignment of records to weighted shards by rendezvous hashing.

Each record scores every shard by a hash of its key and the shard's number, and goes to the
best. A shard that joins or leaves moves only the records that it wins or had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import read, stored, unused

SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard from 0 for ``key``; shards receive keys in proportion to ``weights``.

    A null key is a key like any other. Equal scores go to the later shard.
    """
    scores = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with a last column shard, or shard_ if there is one of that name; no shuffle."""
    return docs.withColumn(unused("shard", docs.columns), shard_of(F.col(key), weights))


def place_records(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """The shard and slot of each document, and its shard if one more of weight 1 joined.

    ``docs`` needs doc_id and text. Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law, shard, slot and
    grown_shard. Slots number a shard's rows from 0 without gaps, in the order of the
    input's partitions. Null texts have no bytes; repeated rows get slots of their own.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(key, weights).alias("shard"), shard_of(key, [*weights, 1.0]).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "placed")
    # Only a count for each partition and shard is summed in order, so no task sees a whole shard.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    counts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return rows.withColumn("place", place).join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")


def place_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen equal shards of all stored documents."""
    return place_records(read(spark, root, "documents"))
