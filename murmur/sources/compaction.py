"""Merging the small files of a partitioned table while it is read.

Each partition's rows are written to a new folder, and then the table's entry for the partition
is pointed there at once.  A reader lists either the old files or the new ones, never both; the old ones stay for
readers that already listed them, until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.sources.versioned import new_version_path

# A partition may keep one file for each of so many bytes.
FILE_BYTES = 128 << 20


def file_counts(table: DataFrame, partition_col: str) -> DataFrame:
    """(partition_col, rows, files, bytes) of each partition."""
    files = table.groupBy(partition_col, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("n"))
    return files.groupBy(partition_col).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact_table(spark: SparkSession, table: str, partition_col: str, root: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the files of each partition that has more than it needs; return those partitions' values.

    ``root`` is where merged files go.  Partitions that are compact already aren't touched.
    """
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    # One row for each partition in the catalog.
    loose = file_counts(rows, partition_col).withColumn("needed", needed).filter("files > needed").collect()
    if not loose:
        return []
    path = new_version_path(spark, root)
    picked = rows.filter(F.col(partition_col).isin([r[partition_col] for r in loose]))
    large = {r[partition_col]: r.needed for r in loose if r.needed > 1}
    part = F.lit(0)
    if large:
        share = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col(partition_col)]
        part = F.pmod(F.monotonically_increasing_id(), F.coalesce(share, F.lit(1)))
    picked.withColumn("_part", part).repartition(partition_col, "_part").drop("_part").write.partitionBy(partition_col).parquet(path)
    written = {r[partition_col]: r.rows for r in file_counts(
        spark.read.schema(rows.schema).parquet(path), partition_col).collect()}
    if written != {r[partition_col]: r.rows for r in loose}:
        raise RuntimeError(f"the merged files in {path} don't hold the rows of {table}; the table is unchanged")
    values = [str(r[partition_col]) for r in loose]
    for value in values:
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_col} = '{value}') SET LOCATION '{path}/{partition_col}={value}'")
    spark.catalog.refreshTable(table)
    return values
