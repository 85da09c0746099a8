"""Helpers shared by the writing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfscan.session import new_output_dir
from shelfscan.sources.tables import TableStore


def run_store(spark: SparkSession, root: str, job: str) -> TableStore:
    """A store over the raw tables in ``root`` that writes into a fresh folder of the work root."""
    return TableStore(spark, root, new_output_dir(spark, job))
