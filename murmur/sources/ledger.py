"""The handled-id ledger as lines of text: reading it, and compacting it to one clean id per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from murmur.operators.feed import clean_ledger
from murmur.sources.versioned import path_exists, read_current, write_version

LEDGER_LINES = T.StructType([T.StructField("line", T.StringType())])


def read_seen_ids(spark: SparkSession, path: str) -> DataFrame:
    """Ledger text files as clean ids; a missing ledger is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([T.StructField("id_str", T.StringType())]))
    return clean_ledger(spark.read.text(path).withColumnRenamed("value", "line"))


def compact_ledger(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write the ledger as one clean id per row, as a new atomic version."""
    return write_version(spark, clean_ledger(lines), root)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, T.StructType([T.StructField("id_str", T.StringType())]))
