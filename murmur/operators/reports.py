"""Dashboard aggregates over the stored result table (one row per post)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import fold_location
from murmur.functions.timeutil import utc_date


def sentiment_breakdown(latest: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Posts, distinct authors and share of posts per sentiment (within ``by``)."""
    keys = list(by) + ["Sentiment"]
    agg = latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"),
                                   F.countDistinct("UserID").alias("authors"))
    # The share's denominator is a window over the aggregated rows, which are
    # few (one per group), not over the posts.
    total = F.sum("posts").over(Window.partitionBy(*by)) if by else F.sum("posts").over(Window.partitionBy())
    return agg.withColumn("share", F.col("posts") / total)


def sentiment_by_location(latest: DataFrame) -> DataFrame:
    folded = latest.withColumn("location", fold_location(F.col("Location")))
    return sentiment_breakdown(folded, by=["location"]).select(
        "location", "Sentiment", "posts", "authors", "share")


def sentiment_trend(latest: DataFrame) -> DataFrame:
    """Posts per UTC day and sentiment."""
    return (latest.groupBy(utc_date(F.col("CreatedAT")).alias("day"), "Sentiment")
            .agg(F.count(F.lit(1)).alias("posts")))


def reply_rate(latest: DataFrame) -> DataFrame:
    agg = latest.groupBy("Sentiment").agg(
        F.count_if(F.col("Replied") == "Yes").alias("replied"),
        F.count_if(F.col("Replied") == "No").alias("not_replied"))
    return agg.withColumn("success_share",
                          F.try_divide(F.col("replied"), F.col("replied") + F.col("not_replied")))


def top_authors(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the highest peak follower count.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one task,
    so only k rows per partition leave the executors.
    """
    per_author = (latest.groupBy("UserID")
                  .agg(F.max("Followers").alias("max_followers"), F.count(F.lit(1)).alias("posts"))
                  .filter(F.col("max_followers").isNotNull()))
    top = per_author.orderBy(F.col("max_followers").desc(), F.col("UserID").asc()).limit(k)
    w = Window.orderBy(F.col("max_followers").desc(), F.col("UserID").asc())
    return top.select(F.row_number().over(w).alias("rank"), "UserID", "max_followers", "posts")


def sentiment_rollup(latest: DataFrame) -> DataFrame:
    """Counts per (day, sentiment), per day, and overall, with a level column."""
    d = latest.select(utc_date(F.col("CreatedAT")).alias("day"), "Sentiment", "UserID")
    agg = d.rollup("day", "Sentiment").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("UserID").alias("authors"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "day", "Sentiment", "posts", "authors")
