"""Catalog: register the result folder as an external table and list it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import RESULTS_DDL
from murmur.sources.versioned import path_exists


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_results_table(spark: SparkSession, db: str, name: str, path: str,
                           db_location: str | None = None, partition_col: str | None = None,
                           partition_type: str = "BIGINT") -> str:
    """Create the database if missing, make it current, and declare an
    external Parquet table over ``path`` with the nine result columns.

    Running it again changes nothing.  Returns the qualified table name.
    """
    loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}{loc}")
    spark.catalog.setCurrentDatabase(db)
    full = f"{_q(db)}.{_q(name)}"
    cols = RESULTS_DDL + (f", {partition_col} {partition_type}" if partition_col else "")
    parts = f" PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING PARQUET{parts} LOCATION '{path}'")
    if partition_col and path_exists(spark, path):
        spark.catalog.recoverPartitions(f"{db}.{name}")
    return f"{db}.{name}"


def read_results(spark: SparkSession, table: str) -> DataFrame:
    """Scan the table after a refresh, so newly appended files are seen."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def repoint_table(spark: SparkSession, table: str, path: str) -> None:
    """Point an external table at a new folder (an atomic metadata change)."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def list_catalog(spark: SparkSession, db: str | None = None) -> DataFrame:
    """Databases, or the tables in one database."""
    if db is None:
        return spark.sql("SHOW DATABASES")
    return spark.sql(f"SHOW TABLES IN {_q(db)}")
