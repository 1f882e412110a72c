"""Text statistics over distinct posts: hashtags, mentions, links, words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import hashtags, link_domains, mentions, squash_spaces, tokens
from murmur.functions.timeutil import utc_date
from murmur.operators.scoring import lexicon_side


def top_items(items: DataFrame, item: str, k: int) -> DataFrame:
    """Global top-k of (item, posts) by posts desc then item asc, ranked 1..k."""
    top = items.orderBy(F.col("posts").desc(), F.col(item).asc()).limit(k)
    w = Window.orderBy(F.col("posts").desc(), F.col(item).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, "posts")


def item_posts(first: DataFrame, items_col, name: str) -> DataFrame:
    """Distinct posts per item, each post counted once per distinct item."""
    return (first.select(F.explode(items_col).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias("posts")))


def trending_hashtags(first: DataFrame, k: int = 10) -> DataFrame:
    tags = first.select(utc_date(F.col("created_at")).alias("day"),
                        F.explode(hashtags(F.col("text"))).alias("tag"))
    per = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("day", "rank", "tag", "posts"))


def top_mentions(first: DataFrame, k: int = 20) -> DataFrame:
    return top_items(item_posts(first, mentions(F.col("text")), "name"), "name", k)


def top_domains(first: DataFrame, k: int = 20) -> DataFrame:
    return top_items(item_posts(first, link_domains(F.col("text")), "domain"), "domain", k)


def cooccurrence(first: DataFrame) -> DataFrame:
    """Posts holding each unordered pair of distinct hashtags.

    Each post's sorted tag list is exploded with positions; every tag is
    paired with the tags after it in the same list (bounded by the post's
    length), and pairs are counted with a combinable aggregate.
    """
    tags = first.select(F.array_sort(hashtags(F.col("text"))).alias("t")).filter(F.size("t") >= 2)
    pos = tags.select("t", F.posexplode("t").alias("i", "tag_a"))
    pairs = pos.select("tag_a", F.explode(F.slice(F.col("t"), F.col("i") + 2, F.size("t"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def copy_paste(first: DataFrame, min_authors: int = 3) -> DataFrame:
    s = first.select(squash_spaces(F.col("text")).alias("norm_text"), "id_str",
                     F.col("user.id_str").alias("user_id"), "created_at")
    agg = s.groupBy("norm_text").agg(
        F.countDistinct("id_str").alias("posts"), F.countDistinct("user_id").alias("authors"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    return agg.filter(F.col("authors") >= min_authors)


def unmatched_words(first: DataFrame, lexicon: DataFrame, k: int = 50) -> DataFrame:
    # Count first (a combinable aggregate, so frequent words collapse
    # map-side), then drop lexicon words from the distinct tokens.
    words = first.select(F.explode(F.array_distinct(tokens(F.col("text")))).alias("token"))
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("posts"))
    lex = lexicon_side(lexicon).select(F.col("_tok").alias("token"))
    return top_items(counts.join(lex, "token", "left_anti"), "token", k)


def language_daily(first: DataFrame) -> DataFrame:
    rt = F.coalesce(F.col("is_retweet"), F.lit(False))
    return first.groupBy(utc_date(F.col("created_at")).alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(rt).alias("retweets"),
        F.count_if(~rt).alias("originals"))


def volume_anomaly(mention_ids: DataFrame, window_days: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Daily mention counts with a z-score against the previous week.

    The day series is small (one row per calendar day), so its gap-filling
    and the trailing window run over at most a few thousand rows.
    """
    daily = mention_ids.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("mentions"), F.lit(0)).cast("long").alias("mentions"))
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    n = F.count("mentions").over(w)
    mean = F.when(n == window_days, F.avg("mentions").over(w))
    std = F.when(n == window_days, F.stddev_pop("mentions").over(w))
    out = filled.select("day", "mentions", mean.alias("mean_prev7"), std.alias("std_prev7"))
    z = F.when(F.col("std_prev7").isNotNull() & (F.col("std_prev7") != 0),
               (F.col("mentions") - F.col("mean_prev7")) / F.col("std_prev7"))
    return out.withColumn("z", z).withColumn("is_spike", F.coalesce(F.col("z") > z_limit, F.lit(False)))
