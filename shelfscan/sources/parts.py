"""Tables cut into parts by a hash of their key, of which an update rewrites only those it touches."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.sources.tables import latest_json, list_dirs, write_json


class PartedTables:
    """Some tables that change together: readers see all of an update or nothing of it.

    Each part is a folder that never changes. One small file lists the folders of every table, and
    an update writes new folders for the parts it touches and then a new list.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, parts: int = 64):
        self.spark, self.folder, self.key, self.parts = spark, folder.rstrip("/"), key, parts

    def part_of(self, key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _listed(self) -> dict:
        return latest_json(self.spark, self.folder, ".tables") or {}

    def exists(self) -> bool:
        return bool(self._listed())

    def _open(self, table: dict, parts: list[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        folders = [path for part, path in table["parts"].items() if parts is None or int(part) in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{path}" for path in folders])

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """The rows of a table, or those of some of its parts."""
        return self._open(self._listed()[name], parts)

    def stage(self, name: str, rows: DataFrame) -> tuple[dict, DataFrame]:
        """Write rows for a table that no reader sees before :meth:`commit`; returns their folders and the rows read back."""
        data = f"{name}-{uuid.uuid4().hex[:12]}"
        rows.withColumn("part", self.part_of(self.key)).write.partitionBy("part").parquet(f"{self.folder}/{data}")
        found = {d.split("=")[1]: f"{data}/{d}" for d in list_dirs(self.spark, f"{self.folder}/{data}") if d.startswith("part=")}
        table = {"schema": rows.schema.jsonValue(), "parts": found}
        return table, self._open(table)

    def commit(self, staged: dict[str, dict], parts: list[int] | None = None, whole: dict[str, dict] | None = None) -> None:
        """Put staged folders in place of ``parts`` (all by default) of their tables and of the tables ``whole``, in one step."""
        listed = self._listed() | (whole or {})
        for name, table in staged.items():
            kept = {} if parts is None else {p: path for p, path in listed[name]["parts"].items() if int(p) not in parts}
            listed[name] = table | {"parts": kept | table["parts"]}
        write_json(self.spark, f"{self.folder}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}.tables", listed)
