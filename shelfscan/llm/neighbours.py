"""Approximate nearest neighbours by counting collisions of single projections.

Each block of vectors is projected on random lines, and each line keeps its sorted
values. A query's window on a line is centred on its own projection and widens with the search
radius (virtual rehashing). Vectors inside enough windows are verified by their true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import read

BLOCK_ROWS = 20_000
QUERY_ROWS = 1_000
LINES = 64
#: Half the window's width for radius 1, and the share of windows that a candidate is in. A vector
#: within the radius is in a window with a chance of 0.87, so in over 0.75 of 64 with 0.998.
WIDTH, SHARE = 1.5, 0.75
GROWTH = 1.4


def _nearest(near: int):
    def run(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(queries):
            ids, points = data["vec_id"].to_numpy(), np.stack(data["embedding"]).astype(float)
            asked = np.stack(queries["embedding"]).astype(float)
            lines = np.random.default_rng(5).standard_normal((points.shape[1], LINES))
            values = points @ lines
            order = np.argsort(values, axis=0, kind="stable")
            values = np.take_along_axis(values, order, axis=0)
            # The first radius holds about as many vectors as are sought, by distances to a few of the block.
            sample = points[:: max(1, len(points) // 256)]
            for query, point in zip(queries["vec_id"].to_numpy(), asked):
                centre = point @ lines
                spread = np.sort(np.sqrt(((sample - point) ** 2).sum(axis=1)))
                radius = max(float(spread[min(1, len(spread) - 1)]) / 2, 1e-6)
                while True:
                    starts = [np.searchsorted(values[:, k], centre[k] - WIDTH * radius, "left") for k in range(LINES)]
                    ends = [np.searchsorted(values[:, k], centre[k] + WIDTH * radius, "right") for k in range(LINES)]
                    hits = np.bincount(np.concatenate([order[a:b, k] for k, (a, b) in enumerate(zip(starts, ends))]), minlength=len(ids))
                    rows = np.flatnonzero((hits >= SHARE * LINES) & (ids != query))
                    away = np.sqrt(((points[rows] - point) ** 2).sum(axis=1))
                    if (away <= radius).sum() >= near or all(b - a == len(ids) for a, b in zip(starts, ends)):
                        break
                    radius *= GROWTH
                best = np.lexsort((ids[rows], away))[:near]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": away[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, near: int = 10) -> DataFrame:
    """The ``near`` nearest rows of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both need vec_id (long) and embedding. Returns query_id, rank, vec_id and score, nearest first and ties to the
    smaller vec_id. Rows that are null, all zero or hold null or non-finite numbers take no part; repeated
    rows count once; vectors of another length are never compared. Every block of vectors meets every block of queries once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long"), value.alias("embedding"), F.size("embedding").alias("length")).where(usable & F.col("vec_id").isNotNull()).distinct()

    vectors, queries = clean(vectors), clean(queries)
    blocks, asked = max(1, -(-vectors.count() // BLOCK_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    vectors = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked - 1)))))
    queries = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(asked)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    key = ["length", "block", "part"]
    found = vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(_nearest(near), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= near).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every hundredth stored vector among all of them."""
    vectors = read(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
