"""Typed table scans, append-only logs and atomically replaced derived tables.

Raw tables live as ``{root}/{name}.parquet`` (a file or a folder of parts). A
:class:`TableStore` adds a writable folder: appended batches go to
``appends/{name}/batch=…`` (a replayed batch overwrites its own folder, so it never
adds rows twice) and derived tables are published as new version folders that
readers pick only once Spark's commit marker is present. Small batches are merged into
large ones; a list of the merged folders, written in one step, switches readers over.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import schemas

# Tables that may legitimately be absent: they read as empty.
OPTIONAL_TABLES = {"market_insights", "purchase_ledger"}

#: Batches of at least this size stay as they are when small ones are merged.
MERGED_BYTES = 256 << 20

def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small file that other readers see whole or not at all."""
    fs, jpath = _hadoop_fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.draft")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(value).encode()))
    out.close()
    if not fs.rename(draft, jpath):
        raise OSError(f"cannot write {path}")


def read_json(spark: SparkSession, path: str) -> object:
    """The value of a file that :func:`write_json` wrote."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def latest_json(spark: SparkSession, folder: str, suffix: str) -> object | None:
    """The value of the file in ``folder`` that ends in ``suffix`` and comes last by name, if there is one."""
    fs, jpath = _hadoop_fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()] if fs.exists(jpath) else []
    names = sorted(name for name in names if name.endswith(suffix))
    return read_json(spark, f"{folder}/{names[-1]}") if names else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one stored table; an absent optional table reads as empty."""
    schema = schemas.TABLES[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in OPTIONAL_TABLES and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class TableStore:
    """Raw input tables plus a writable folder of appended batches and published tables."""

    def __init__(self, spark: SparkSession, input_root: str, output_root: str):
        self.spark = spark
        self.input_root = input_root.rstrip("/")
        self.output_root = output_root.rstrip("/")

    # ---- append-only logs -------------------------------------------------------
    def _append_dir(self, name: str) -> str:
        return f"{self.output_root}/appends/{name}"

    def _merged(self, name: str) -> dict:
        return latest_json(self.spark, self._append_dir(name), ".merged") or {"folders": [], "replaced": []}

    def batches(self, name: str) -> list[str]:
        """Folders of a log that a reader opens: merged ones, and batches since whose commit marker exists."""
        merged = self._merged(name)
        replaced = set(merged["replaced"])
        return merged["folders"] + [
            d for d in list_dirs(self.spark, self._append_dir(name))
            if d.startswith("batch=") and d not in replaced and path_exists(self.spark, f"{self._append_dir(name)}/{d}/_SUCCESS")]

    def merge_batches(self, name: str, merged_bytes: int = MERGED_BYTES) -> None:
        """Rewrite the batches of a log that are smaller than ``merged_bytes`` as one folder.

        Readers switch when the list of folders is in place, and until then see the old batches; a run that stops midway leaves
        only a folder that nobody reads. Large batches are not rewritten again, and a single small one is left alone, so a
        second run changes nothing. A merged batch is final: appending under its id again has no effect.
        """
        folder, live = self._append_dir(name), self.batches(name)
        fs, _ = _hadoop_fs(self.spark, self.output_root)
        size = lambda d: fs.getContentSummary(_hadoop_fs(self.spark, f"{folder}/{d}")[1]).getLength()
        small = [d for d in live if size(d) < merged_bytes]
        if len(small) < 2:
            return
        target = f"merged={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        files = max(1, -(-sum(map(size, small)) // MERGED_BYTES))
        self.read_folders(name, small).coalesce(files).write.parquet(f"{folder}/{target}")
        write_json(self.spark, f"{folder}/{target.split('=')[1]}.merged", {
            "folders": [d for d in live if d not in small] + [target],
            "replaced": sorted({*self._merged(name)["replaced"], *(d for d in live if d.startswith("batch="))})})

    def read(self, name: str) -> DataFrame:
        """The raw table with every finished batch."""
        base = read_table(self.spark, self.input_root, name)
        batches = self.batches(name)
        return base.unionByName(self.read_folders(name, batches)) if batches else base

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """The rows of some folders of a log that :meth:`batches` names."""
        reader = self.spark.read.schema(schemas.TABLES[name]) if name in schemas.TABLES else self.spark.read
        return reader.parquet(*[f"{self._append_dir(name)}/{folder}" for folder in folders])

    def append(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` as batch ``batch_id``; writing the same batch again replaces it."""
        schema = schemas.TABLES[name]
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self._append_dir(name)}/batch={batch_id}")

    def append_json(self, name: str, path: str, batch_id: str) -> None:
        """Append newline-delimited JSON rows, read with the table's schema, as batch ``batch_id``."""
        self.append(name, self.spark.read.schema(schemas.TABLES[name]).json(path), batch_id)

    def write_batch(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Write a batch of a side table (such as a quarantine) whose schema is the frame's own."""
        df.write.mode("overwrite").parquet(f"{self._append_dir(name)}/batch={batch_id}")

    def read_batches(self, name: str) -> DataFrame | None:
        """Every finished batch of a side table, or None when there is none."""
        batches = self.batches(name)
        return self.read_folders(name, batches) if batches else None

    def next_seq(self, name: str) -> int:
        """One more than the greatest ``seq`` of a log table (0 when empty)."""
        top = self.read(name).agg(F.max("seq")).first()[0]
        return 0 if top is None else int(top) + 1

    # ---- atomically replaced tables ---------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.output_root}/tables/{name}"

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of table ``name`` and return its folder.

        A version becomes visible only when its ``_SUCCESS`` marker exists, so
        readers never see a partly written table or a mix of two versions.
        """
        version = f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def current_version(self, name: str) -> str | None:
        for version in reversed(list_dirs(self.spark, self._table_dir(name))):
            path = f"{self._table_dir(name)}/{version}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read_published(self, name: str) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has not been published")
        return self.spark.read.parquet(path)


def read_page_files(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """Product-page snapshots saved as files: ``page_id`` (a hash of the path), ``url``
    (the file path), ``fetched_at`` (modification time) and the UTF-8 ``html``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(F.xxhash64("path").alias("page_id"), F.col("path").alias("url"),
                        F.col("modificationTime").alias("fetched_at"),
                        F.decode("content", "UTF-8").alias("html"))
