"""Windowed counts that run on batch and streaming frames alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_mentions(rows: DataFrame, ts: str = "created_at", user: str = "user_id") -> DataFrame:
    """Mentions and distinct authors per UTC hour (batch)."""
    w = F.window(F.col(ts), "1 hour")
    return rows.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct(user).alias("authors")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "mentions", "authors")


def hourly_mentions_stream(rows: DataFrame, horizon: str | None = "48 hours", ts: str = "created_at",
                           user: str = "user_id") -> DataFrame:
    """Streaming hourly counts; each window is emitted once after it closes
    (append mode).  Distinct authors come from the window's author set,
    which is bounded by one hour of activity.  Pass ``horizon=None`` when
    the input already carries a watermark (for example after
    ``dedup_with_watermark``)."""
    w = F.window(F.col(ts), "1 hour")
    if horizon is not None:
        rows = rows.withWatermark(ts, horizon)
    return (rows.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("mentions"), F.size(F.collect_set(user)).cast("long").alias("authors"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mentions", "authors"))


def sliding_sentiment(rows: DataFrame, ts: str = "CreatedAT", size: str = "24 hours",
                      slide: str = "1 hour") -> DataFrame:
    """Posts per sentiment in windows of ``size`` starting every ``slide``.

    Each row lands in size/slide windows; Spark expands them in one pass.
    On a stream, add a watermark on ``ts`` first.
    """
    w = F.window(F.col(ts), size, slide)
    return rows.groupBy(w.alias("w"), "Sentiment").agg(F.count(F.lit(1)).alias("posts")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Sentiment", "posts")
