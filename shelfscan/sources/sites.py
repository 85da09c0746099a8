"""The crawler's site file: one row per site with a JSON config."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.schemas import SITE_CONFIG_JSON


def read_site_file(spark: SparkSession, path: str) -> DataFrame:
    """The crawler's site file (one JSON object mapping site name to config) as ``site, config`` rows."""
    text = spark.read.text(path, wholetext=True)
    sites = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), SITE_CONFIG_JSON))).alias("site", "c"))
    return sites.select("site", F.to_json("c").alias("config"))


def site_seeds(site_configs: DataFrame) -> DataFrame:
    """One row per site and distinct seed URL with the site's domain and link rules."""
    cfg = F.from_json("config", SITE_CONFIG_JSON)
    parsed = site_configs.select("site", cfg.alias("c"))
    seeds = parsed.select(
        "site", F.col("c.domain").alias("domain"), F.explode("c.seed_urls").alias("seed_url"),
        F.col("c.selectors.book_link").alias("book_link"),
        F.col("c.selectors.next_page_button").alias("next_page_button"))
    return seeds.where(F.col("seed_url").isNotNull()).distinct()
