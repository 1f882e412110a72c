"""The stored result table: Parquet appends, batch rewrites, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.schemas import RESULT_COLUMNS, RESULTS

# CSV times keep microseconds and an explicit offset.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_results(results: DataFrame, path: str, batch_id=None, batch_col: str = "batch_id") -> None:
    """Append result rows; with a batch id, store it as a partition.

    ``batch_id`` may be a literal (one micro-batch) or None when the frame
    already has a ``batch_id`` column.  With dynamic partition overwrite a
    rewrite of a batch replaces only that batch's partition, so replays
    never add copies and other batches are never touched.
    """
    df = results.select(*RESULT_COLUMNS, *([batch_col] if batch_col in results.columns else []))
    if batch_id is not None:
        df = df.withColumn(batch_col, F.lit(batch_id))
    if batch_col in df.columns:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(batch_col).parquet(path))
    else:
        df.write.mode("append").parquet(path)


def export_csv(results: DataFrame, path: str) -> None:
    """Append results as CSV part files, each with a header line.

    Blanks around values are kept (the CSV writer trims them by default);
    a null is an empty unquoted field and an empty string a quoted empty
    field, so the two stay distinct when read back.
    """
    (results.select(*RESULT_COLUMNS).write.mode("append")
     .option("header", True).option("timestampFormat", CSV_TIME_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_results(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV back with the nine declared types."""
    return (spark.read.schema(RESULTS).option("header", True).option("multiLine", True)
            .option("timestampFormat", CSV_TIME_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None)
            .csv(path))
