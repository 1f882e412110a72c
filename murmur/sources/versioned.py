"""Atomic table replacement with versioned folders.

A writer puts each new version of a table in its own folder ``v=<n>`` under
a root; Spark's job commit writes ``_SUCCESS`` last, so readers take the
newest version that has it and never see a half-written one.  Older
versions stay in place until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_note(spark: SparkSession, root: str, text: str) -> str:
    """Write a small text as the folder's newest note, visible only once it is whole, and return its path."""
    fs, draft = _fs(spark, f"{root.rstrip('/')}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    path = f"{root.rstrip('/')}/{time.time_ns():020d}.json"
    fs.rename(draft, _fs(spark, path)[1])
    return path


def read_note(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """The newest note under ``root`` with its path, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    paths = [f.getPath() for f in fs.listStatus(p) if f.getPath().getName().endswith(".json")]
    if not paths:
        return None
    newest = max(paths, key=lambda x: x.getName())
    stream = fs.open(newest)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text, newest.toString()


def current_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest committed version under ``root``, or None.

    A version counts once ``<version>/<marker>`` exists; the marker is the
    last thing its writer produces.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(status.getPath().suffix("/" + marker)):
                n = int(name[2:])
                if best is None or n > best[0]:
                    best = (n, status.getPath().toString())
    return best[1] if best else None


def new_version_path(spark: SparkSession, root: str) -> str:
    """A fresh, not yet existing version folder under ``root``."""
    current = current_version(spark, root)
    n = time.time_ns()
    if current is not None:
        n = max(n, int(current.rsplit("v=", 1)[1]) + 1)
    return f"{root.rstrip('/')}/v={n:020d}"


def write_version(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``root`` and return its folder."""
    path = new_version_path(spark, root)
    df.write.format(fmt).save(path)
    return path


def read_current(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """The newest committed version, or an empty frame with ``schema``."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)
