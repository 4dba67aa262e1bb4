"""A folder of versioned Parquet tables with atomic publication.

Every write of a table goes to a new snapshot folder ``<root>/<name>/v<n>``.
Spark writes ``_SUCCESS`` only when the job commits, so the current snapshot
of a table is simply the highest version that has it. A failed or
interrupted write therefore never replaces good data, reading a table while
it is being rewritten is safe, and nothing is ever deleted.

Small per-snapshot facts (the last applied batch of a dimension, its largest
surrogate key, the load that wrote it) are a JSON file per snapshot under
``<root>/<name>/_meta``, written under a temporary name and renamed into
place, and read without starting a Spark job.
"""

from __future__ import annotations

import datetime
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FS, so HDFS and object stores work) --
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        statuses = self._fs().globStatus(self._path(f"{self.root}/{name}/v*/_SUCCESS"))
        found = []
        for st in statuses or []:
            m = re.search(r"/v(\d+)/_SUCCESS$", st.getPath().toString())
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def _next_version(self, name: str) -> int:
        """One above every version number in use, by a data folder or by
        bookkeeping left from an interrupted publish."""
        fs = self._fs()
        used = []
        for pattern, rx in ((f"{self.root}/{name}/v*", r"/v(\d+)$"),
                            (f"{self.root}/{name}/_meta/v*.json", r"/v(\d+)\.json$")):
            for st in fs.globStatus(self._path(pattern)) or []:
                m = re.search(rx, st.getPath().toString())
                if m:
                    used.append(int(m.group(1)))
        return max(used, default=0) + 1

    # -- tables --
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no published snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The current snapshot, or an empty table of ``schema`` if none exists."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.read(name)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                meta: dict | None = None) -> str:
        """Write ``df`` as the next snapshot of ``name`` and return its path."""
        version = self._next_version(name)
        path = f"{self.root}/{name}/v{version:06d}"
        if meta is not None:
            self._write_meta(name, version, meta)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish_counted(self, name: str, df: DataFrame, meta: dict,
                        partition_by: list[str] | None = None) -> int:
        """Publish ``df`` and then record ``meta`` plus its row count.

        The count is read from the written snapshot (Parquet footers), so the
        data is computed once. A snapshot whose bookkeeping is missing, as
        after a crash between the two writes, reads as having none.
        """
        version = self._next_version(name)
        path = f"{self.root}/{name}/v{version:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._write_meta(name, version, {**meta, "rows": rows})
        return rows

    def _write_meta(self, name: str, version: int, meta: dict) -> None:
        write_notes(self.spark, f"{self.root}/{name}/_meta/v{version:06d}.json", meta)

    def meta(self, name: str) -> dict | None:
        """Bookkeeping of the current snapshot, or None if it has none."""
        versions = self._versions(name)
        if not versions:
            return None
        return read_notes(self.spark, f"{self.root}/{name}/_meta/v{versions[-1]:06d}.json")

    def tables(self) -> list[str]:
        statuses = self._fs().globStatus(self._path(f"{self.root}/*/v*/_SUCCESS"))
        names = set()
        for st in statuses or []:
            m = re.search(r"/([^/]+)/v\d+/_SUCCESS$", st.getPath().toString())
            if m:
                names.add(m.group(1))
        return sorted(names)

    def register_views(self) -> list[str]:
        """Expose every current table as a temporary view named after it."""
        names = self.tables()
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names


def write_notes(spark: SparkSession, path: str, notes: dict) -> None:
    """Write a small JSON file under a temporary name and rename it into place."""
    def encode(v):
        if isinstance(v, dict):
            return {k: encode(x) for k, x in v.items()}
        return {"__ts__": v.isoformat()} if isinstance(v, datetime.datetime) else v

    folder, _, name = path.rpartition("/")
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    final, tmp = new_path(path), new_path(f"{folder}/.{name}-{uuid.uuid4().hex}.tmp")
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(final):
        raise FileExistsError(path)
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(encode(notes)).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def read_notes(spark: SparkSession, path: str) -> dict | None:
    """The notes of ``write_notes``, or None if there are none."""
    def decode(v: dict):
        return datetime.datetime.fromisoformat(v["__ts__"]) if "__ts__" in v else v

    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"), object_hook=decode)
    finally:
        stream.close()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, sorted."""
    p = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(s.getPath().toString() for s in found or [])


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its name; it is an error if the file system refuses."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    if not new_path(source).getFileSystem(spark._jsc.hadoopConfiguration()).rename(new_path(source), new_path(target)):
        raise OSError(f"could not rename {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_batch_once(df: DataFrame, base: str, batch_id: int | str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write one micro-batch's output exactly once, never deleting anything.

    Output goes to ``<base>/batch=<id>/attempt=<uuid>``. If an attempt of this
    batch already committed (it has ``_SUCCESS``), nothing is written, so a
    batch replayed after a failure adds no rows. An attempt that crashed
    before committing left only Spark's ``_temporary`` folder, which readers
    ignore. Returns whether this call wrote the batch.
    """
    spark = df.sparkSession
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/batch={batch_id}/attempt=*/_SUCCESS")
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.globStatus(p):
        return False
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{base.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """All committed micro-batch outputs under ``base``, without bookkeeping columns.

    Files of an attempt that lacks its ``_SUCCESS`` marker are left out.
    """
    base = base.rstrip("/")
    done = committed_attempts(spark, base)
    if not done:
        return spark.read.parquet(base).where(F.lit(False)).drop("attempt")
    return spark.read.option("basePath", base).parquet(*done).drop("attempt")


def committed_attempts(spark: SparkSession, base: str) -> list[str]:
    """Folders of the attempts that ``write_batch_once`` has completed."""
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/batch=*/attempt=*/_SUCCESS")
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(p) or [])


def create_tables(warehouse: Warehouse, layouts: dict[str, str]) -> list[str]:
    """Publish an empty, typed first snapshot for each table that has none.

    ``layouts`` maps table names to DDL column lists. Existing tables are
    left alone. Returns the names created.
    """
    created = []
    for name, ddl in layouts.items():
        if not warehouse.exists(name):
            warehouse.publish(name, warehouse.spark.createDataFrame([], ddl))
            created.append(name)
    return created
