"""How people take part: reply threads and returning authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.timeutil import utc_date
from murmur.operators import feed, scoring
from murmur.operators.graph import components
from murmur.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, "posts")
    return posts.select("id_str", "text", "created_at", "lang", "is_retweet", "poll_seq", F.col("user.id_str").alias("author"))


def conversation_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, authors and sentiment of each thread of at least two posts.

    A thread is all ids connected by reply links, named for the smallest; ids without a post connect others.
    """
    links = read_table(spark, folder, "reply_links").select(F.col("id_str").alias("src"), F.col("in_reply_to").alias("dst"))
    threads = components(links).select(F.col("node").alias("id_str"), F.col("component").alias("conversation_id"))
    posts = feed.first_sighting(_posts(spark, folder)).select("id_str", "text", "author").join(threads, "id_str")
    scored = scoring.add_sentiment(posts, "id_str", "text", read_table(spark, folder, "lexicon"))
    counted = scored.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author").alias("authors"),
        *[F.count_if(F.col("sentiment") == s).alias(s) for s in ("positive", "negative", "neutral")])
    return counted.filter("posts > 1").withColumn(
        "sentiment", F.when(F.col("positive") > F.col("negative"), "positive")
        .when(F.col("negative") > F.col("positive"), "negative").otherwise("neutral"))


def author_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by the week of their first matching post, and how many post again in each later week."""
    posts = feed.first_sighting(feed.filter_mentions(_posts(spark, folder))).filter("author IS NOT NULL")
    weeks = posts.select("author", F.trunc(utc_date(F.col("created_at")), "week").alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("author")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = joined.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("authors"))
    # Everyone posts in the first week, so its count is the cohort's size.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("authors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("authors") / F.col("cohort_size"))
