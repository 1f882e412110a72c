"""Hourly mention counts, each written once when its hour can gain no more posts.

An hour is closed when it ends at or before the watermark of the deduplicated feed: later
posts from it are late and dropped.  After each micro-batch the hours closed since the batch
before are counted and stored in that batch's own partition, so a batch that is
repeated after a failure replaces its hours instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeutil import utc_date
from murmur.operators.feed import filter_mentions
from murmur.sources.versioned import path_exists
from murmur.streaming.horizon import MARKS, STORED, HorizonConfig
from murmur.streaming.windows import hourly_mentions

COLUMNS = "window_start timestamp, window_end timestamp, mentions bigint, authors bigint"


def hours_path(cfg: HorizonConfig) -> str:
    return f"{cfg.out_root}/mention_hours"


def write_closed_hours(spark: SparkSession, cfg: HorizonConfig, batch_id: int, ended: bool = False) -> None:
    """Store the hours that batch ``batch_id`` closed; with ``ended``, all that are still open."""
    if not path_exists(spark, cfg.marks_path):
        return
    horizon = F.expr(f"INTERVAL {int(cfg.horizon_hours)} HOURS")
    marks = spark.read.schema(MARKS).parquet(cfg.marks_path).filter(F.col("batch_id") <= batch_id)
    closed = marks.agg((F.max(F.when(F.col("batch_id") < batch_id, F.col("max_created_at"))) - horizon).alias("before"),
                       (F.max("max_created_at") - horizon).alias("now"))
    before, now = closed.select("before").scalar(), closed.select("now").scalar()
    hour = F.expr("INTERVAL 1 HOUR")
    # Days before the last closed hour are never read again.
    rows = spark.read.schema(STORED).parquet(cfg.output_path).filter(
        F.coalesce((F.col("day") >= utc_date(before - hour)) & (F.col("created_at") >= before - hour), before.isNull()))
    hours = hourly_mentions(filter_mentions(rows)).filter(before.isNull() | (F.col("window_end") > before))
    if not ended:
        hours = hours.filter(F.col("window_end") <= now)
    (hours.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(hours_path(cfg)))


def close_all_hours(spark: SparkSession, cfg: HorizonConfig) -> None:
    """Store the hours still open once a feed has ended; calling it again changes nothing."""
    if path_exists(spark, cfg.marks_path):
        last = spark.read.schema(MARKS).parquet(cfg.marks_path).agg(F.max("batch_id")).first()[0]
        write_closed_hours(spark, cfg, last + 1, ended=True)


def read_hours(spark: SparkSession, cfg: HorizonConfig) -> DataFrame:
    if not path_exists(spark, hours_path(cfg)):
        return spark.createDataFrame([], COLUMNS)
    return spark.read.schema(COLUMNS).parquet(hours_path(cfg)).drop("batch_id")
