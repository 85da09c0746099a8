"""File stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas
from shelfscan.sources.tables import _hadoop_fs


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder of parts, or the single ``{name}.parquet`` file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
