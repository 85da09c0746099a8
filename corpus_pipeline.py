"""A training corpus from raw documents, in stages that each keep, drop, repeat or place rows.

``run(spark, root)`` applies the stages of ``STAGES`` in order to the table documents under
``root``. Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet to the
shared work folder and read again as the next stage's ``docs``. All but the last return the columns they got.
Other tables that a stage made on its way are removed then, as some hold all texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read, scratch, stored
from shelfscan.llm.decontamination import find_leaks
from shelfscan.llm.mixing import apply_mix
from shelfscan.llm.ngram_join import near_duplicates
from shelfscan.llm.quality import select_quality
from shelfscan.llm.sharding import assign_shards


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that importance resampling rejects, such as toxic and garbled ones."""
    return select_quality(docs, read(spark, root, "labels")).select(*docs.columns)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of its repeated rows.

    The ids to drop and those of several rows are stored first: Spark then knows how few they are and leaves the texts where they are.
    """
    spare = stored(near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct(), "spare")
    several = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "several")
    kept = docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
    repeated = kept["doc_id"].eqNullSafe(several["doc_id"])
    return kept.join(several, repeated, "left_anti").unionByName(kept.join(several, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def benchmark_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_leaks(docs, read(spark, root, "benchmark"))
    return found.where(F.size(found.columns[-1]) == 0).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source supplies its target share of words."""
    return apply_mix(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every row in one of sixteen shards by its doc_id."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", quality_filter),
    ("n-gram Jaccard join", near_duplicate_filter),
    ("benchmark decontamination", benchmark_filter),
    ("mixing sources", source_mix),
    ("sharding", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns their rows with a shard each."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        with scratch(spark):
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"), [])
    return docs
