"""Deduplication of the feed with a lateness horizon.

Semantics, with poll rounds in ascending order: the watermark before round
r is the greatest ``created_at`` among rows of earlier rounds minus the
horizon; a row is late when its ``created_at`` is below its round's
watermark.  Each id is emitted once, as its first sighting, unless that
first sighting is late, in which case the id is dropped for good.

Two executions are provided:

* ``dedup_with_watermark`` is Spark's own streaming operator
  (``withWatermark`` + ``dropDuplicates``); it has these semantics when each
  micro-batch holds one poll round, and its state is bounded by the horizon.
* ``start_horizon_dedup`` is a ``foreachBatch`` job that computes the same
  per-round semantics however many rounds a micro-batch holds (a backlog,
  a restart, a capped intake).  It carries the watermark and the emitted ids
  between batches as tables, and only looks up emitted ids still inside the
  horizon, so the lookup stays bounded as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.timeutil import utc_date
from murmur.operators.feed import first_sighting
from murmur.sources.tables import read_posts
from murmur.sources.topic import stream_path
from murmur.sources.versioned import path_exists

DEFAULT_HORIZON_HOURS = 48
OUTPUT_COLUMNS = ["id_str", "created_at", "poll_seq", "user_id", "text"]

# Stored layout of the job's output and of the per-batch maximum times.
STORED = T.StructType([
    T.StructField("id_str", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("poll_seq", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()), T.StructField("batch_id", T.LongType()),
    T.StructField("day", T.DateType()),
])
MARKS = T.StructType([T.StructField("max_created_at", T.TimestampType()),
                      T.StructField("batch_id", T.LongType())])


def dedup_with_watermark(stream: DataFrame, horizon: str = "48 hours") -> DataFrame:
    """Native streaming deduplication; one poll round per micro-batch."""
    return (stream.withWatermark("created_at", horizon)
            .dropDuplicates(["id_str", "created_at"]))


def dedup_posts(posts: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each id once.  A batch keeps the first sighting; a stream keeps the
    first id it sees, in checkpointed state that never expires unless a
    ``horizon`` bounds it (late posts beyond the horizon are then dropped)."""
    if not posts.isStreaming:
        return first_sighting(posts)
    if horizon is None:
        return posts.dropDuplicates(["id_str"])
    return dedup_with_watermark(posts, horizon)


def round_watermarks(posts: DataFrame, horizon_hours: int = DEFAULT_HORIZON_HOURS,
                     prior_max=None) -> DataFrame:
    """(poll_seq, watermark) per round: running max of earlier rounds minus the horizon.

    The round table has one row per poll round, which grows with time, not
    with data volume, so its single ordered window is cheap.
    """
    rounds = posts.groupBy("poll_seq").agg(F.max("created_at").alias("_m"))
    earlier = F.max("_m").over(Window.orderBy("poll_seq").rowsBetween(Window.unboundedPreceding, -1))
    if prior_max is not None:
        earlier = F.greatest(earlier, prior_max)
    return rounds.select("poll_seq", (earlier - F.expr(f"INTERVAL {int(horizon_hours)} HOURS")).alias("watermark"))


def first_sightings_within_horizon(posts: DataFrame, horizon_hours: int = DEFAULT_HORIZON_HOURS,
                                   prior_max=None) -> DataFrame:
    """Batch computation of the semantics above over a set of rounds."""
    marks = F.broadcast(round_watermarks(posts, horizon_hours, prior_max))
    first = first_sighting(posts)
    tagged = first.join(marks, "poll_seq", "left")
    on_time = tagged.filter(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark")))
    return on_time.select("id_str", "created_at", "poll_seq", F.col("user.id_str").alias("user_id"), "text",
                          "lang", "is_retweet")


@dataclass
class HorizonConfig:
    posts_path: str
    out_root: str
    checkpoint: str
    horizon_hours: int = DEFAULT_HORIZON_HOURS
    max_files_per_trigger: int | None = None

    @property
    def output_path(self) -> str:
        return f"{self.out_root}/first_sightings"

    @property
    def marks_path(self) -> str:
        return f"{self.out_root}/batch_max"


def horizon_batch(batch: DataFrame, batch_id: int, cfg: HorizonConfig) -> None:
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    prior_max = None
    if path_exists(spark, cfg.marks_path):
        prior = spark.read.schema(MARKS).parquet(cfg.marks_path).filter(F.col("batch_id") < batch_id)
        prior_max = prior.select(F.max("max_created_at")).scalar()
    rows = first_sightings_within_horizon(batch, cfg.horizon_hours, prior_max)
    if path_exists(spark, cfg.output_path):
        # Only ids whose creation time is still above the lowest watermark of
        # this batch can reappear without being late; older ones need no lookup.
        floor = round_watermarks(batch, cfg.horizon_hours, prior_max).select(F.min("watermark")).scalar()
        emitted = (spark.read.schema(STORED).parquet(cfg.output_path)
                   .filter((F.col("batch_id") < batch_id)
                           & (F.coalesce(F.col("created_at") >= floor, F.lit(True))))
                   .filter(F.coalesce(F.col("day") >= utc_date(floor), F.lit(True)))
                   .select("id_str"))
        rows = rows.join(emitted, "id_str", "left_anti")
    (rows.withColumn("day", utc_date(F.col("created_at"))).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "day").parquet(cfg.output_path))
    (batch.agg(F.max("created_at").alias("max_created_at")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(cfg.marks_path))


def start_horizon_dedup(spark: SparkSession, cfg: HorizonConfig, available_now: bool = True,
                        after_batch: Callable[[SparkSession, HorizonConfig, int], None] | None = None) -> StreamingQuery:
    """Start the job.  ``after_batch`` runs once a batch is stored and before it is marked as done,
    so after a failure it runs again with the same batch id."""
    stream = read_posts(spark, stream_path(cfg.posts_path), streaming=True,
                        max_files_per_trigger=cfg.max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        horizon_batch(batch, batch_id, cfg)
        if after_batch is not None:
            after_batch(batch.sparkSession, cfg, batch_id)

    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", cfg.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_first_sightings(spark: SparkSession, cfg: HorizonConfig, public: bool = True) -> DataFrame:
    """Stored first sightings; ``public=False`` adds lang and is_retweet."""
    cols = OUTPUT_COLUMNS if public else OUTPUT_COLUMNS + ["lang", "is_retweet"]
    if not path_exists(spark, cfg.output_path):
        return spark.createDataFrame([], "id_str string, created_at timestamp, poll_seq bigint, "
                                         "user_id string, text string, lang string, is_retweet boolean"
                                     ).select(*cols)
    return spark.read.schema(STORED).parquet(cfg.output_path).select(*cols)
