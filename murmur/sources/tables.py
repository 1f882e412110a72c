"""Scans of the engine's input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema.

    Parquet scans keep column pruning and filter pushdown, so callers can
    select and filter freely and only the needed columns are read.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_posts(spark: SparkSession, path: str, streaming: bool = False,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the post feed, as a batch or as a stream of landed files.

    The feed lands as Parquet (or JSON lines) files; a stream picks up new
    files as they arrive.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    from murmur.schemas import POSTS
    if streaming:
        reader = spark.readStream.schema(POSTS).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.schema(POSTS).format(fmt).load(path)
