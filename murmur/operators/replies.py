"""Replies: outbox, delivery through a sender, receipts and reply status.

Replies are side effects, so they are never sent from inside a lazy
transformation.  The outbox (one reply per post without a successful
receipt) is written first; a sender delivers it and its receipts are
written once and read back.  The post id is the sender's idempotency key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.sentiment import reply_text
from murmur.functions.timeutil import seconds_between, utc_date
from murmur.schemas import RECEIPTS


def delivered_ids(receipts: DataFrame) -> DataFrame:
    """Distinct post ids with at least one successful reply."""
    return receipts.filter(F.col("ok")).select("tweetID").distinct()


def compose_outbox(posts: DataFrame, receipts: DataFrame,
                   templates: dict[str, str] | None = None) -> DataFrame:
    """One reply per post (tweetID, username, sentiment) not yet delivered."""
    pending = posts.join(delivered_ids(receipts), "tweetID", "left_anti")
    return pending.select("tweetID", "username", "sentiment",
                          reply_text(F.col("sentiment"), F.col("username"), templates).alias("reply"))


Sender = Callable[[pd.DataFrame], pd.DataFrame]


def dispatch_replies(outbox: DataFrame, sender: Sender, batch_id: int) -> DataFrame:
    """Deliver the outbox through ``sender`` on the executors.

    ``sender`` gets a pandas frame (tweetID, reply) per Arrow batch and
    returns (tweetID, ok, error_code).  The result is lazy; write it once and
    read it back, because each action would send again.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = sender(pdf[["tweetID", "reply"]])
            yield pd.DataFrame({
                "tweetID": out["tweetID"].astype(object),
                "ok": out["ok"].astype(bool),
                "error_code": out["error_code"].astype("Int32"),
                "sent_at": pd.Timestamp.now(tz="UTC"),
                "batch_id": batch_id,
            })
    return outbox.select("tweetID", "reply").mapInPandas(send, RECEIPTS)


def reply_status(posts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per post: Replied 'Yes' on any successful receipt, else 'No'; attempts."""
    per_id = (receipts.distinct().groupBy("tweetID")
              .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("ok").cast("int")).alias("_ok")))
    joined = posts.join(per_id, "tweetID", "left")
    return joined.select(
        "*",
        F.when(F.col("_ok") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("Replied"),
    ).drop("_ok").withColumn("attempts", F.coalesce(F.col("attempts"), F.lit(0)).cast("long"))


def backlog(posts: DataFrame, receipts: DataFrame, now: Column) -> DataFrame:
    """Posts (tweetID, tweetDate) without a successful receipt per age bucket, tried or not."""
    hours = seconds_between(now, F.col("tweetDate")) / 3600
    bucket = (F.when(hours < 1, "<1h").when(hours < 24, "1h-1d").when(hours < 7 * 24, "1d-7d")
              .when(hours < 30 * 24, "7d-30d").otherwise(">=30d"))
    waiting = reply_status(posts, receipts).filter(F.col("Replied") == "No")
    return waiting.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("attempts") > 0).alias("failed"),
        F.count_if(F.col("attempts") == 0).alias("never_tried"))


def latest_receipt(receipts: DataFrame) -> DataFrame:
    """Latest attempt per post, whether any succeeded, and distinct attempts."""
    distinct = receipts.distinct()
    w = Window.partitionBy("tweetID").orderBy(
        F.col("sent_at").desc(), F.col("ok").desc(), F.col("error_code").asc_nulls_first())
    latest = (distinct.withColumn("_rn", F.row_number().over(w))
              .withColumn("ever_ok", F.max(F.col("ok").cast("int")).over(Window.partitionBy("tweetID")) == 1)
              .withColumn("attempts", F.count(F.lit(1)).over(Window.partitionBy("tweetID")))
              .filter(F.col("_rn") == 1))
    return latest.select("tweetID", F.col("sent_at").alias("last_sent_at"), "ok", "error_code",
                         "ever_ok", F.col("attempts").cast("long"))


def failure_codes_daily(receipts: DataFrame) -> DataFrame:
    """Failed attempts and distinct posts per UTC day and error code."""
    failed = receipts.distinct().filter(~F.col("ok"))
    return (failed.groupBy(utc_date(F.col("sent_at")).alias("day"), "error_code")
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("tweetID").alias("posts")))


def first_success(receipts: DataFrame) -> DataFrame:
    """Earliest successful send time per post."""
    return receipts.filter(F.col("ok")).groupBy("tweetID").agg(F.min("sent_at").alias("first_ok_at"))


def replies_within(posts: DataFrame, receipts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Successful receipts within ``seconds`` after the post, one row per pair.

    An equi-join on tweetID with the time bound as a join condition, so the
    planner keeps a hash or sort-merge join on the id.
    """
    ok = receipts.filter(F.col("ok")).select("tweetID", "sent_at").distinct()
    p = posts.select("tweetID", "tweetDate")
    cond = ((p["tweetID"] == ok["tweetID"]) & (ok["sent_at"] >= p["tweetDate"])
            & (ok["sent_at"] <= p["tweetDate"] + F.expr(f"INTERVAL {int(seconds)} SECONDS")))
    return p.join(ok, cond, "inner").select(
        p["tweetID"], p["tweetDate"], ok["sent_at"],
        seconds_between(ok["sent_at"], p["tweetDate"]).alias("delay_seconds"))


def reply_effect(results: DataFrame, days: int = 7) -> DataFrame:
    """How many authors post again within ``days``, and in what mood, by a post's own sentiment and reply status.

    ``results`` has one row per post.  Posts younger than ``days`` at the latest one aren't counted, as their time isn't
    over.  The next post is the earliest later one, at equal times that with the smallest id.  An author's posts are
    ordered by hour and then within each, so a very active author's are spread over many tasks.
    """
    posts = results.filter(F.col("UserID").isNotNull()).withColumn("hour", F.floor(F.unix_micros("CreatedAT") / 3_600_000_000))
    window = F.make_dt_interval(F.lit(days))
    moments = posts.groupBy("UserID", "hour", "CreatedAT").agg(F.min(F.struct("TweetID", "Sentiment"))["Sentiment"].alias("mood"))
    moment = F.struct("CreatedAT", "mood")
    within = moments.withColumn("later", F.lead(moment).over(Window.partitionBy("UserID", "hour").orderBy("CreatedAT")))
    hours = moments.groupBy("UserID", "hour").agg(F.min(moment).alias("opening"))
    following = hours.select("UserID", "hour", F.lead("opening").over(Window.partitionBy("UserID").orderBy("hour")).alias("next_hour"))
    after = within.join(following, ["UserID", "hour"]).select("UserID", "CreatedAT", F.coalesce("later", "next_hour").alias("next"))
    counted = posts.filter(F.col("CreatedAT") <= posts.agg(F.max("CreatedAT") - window).scalar()).join(after, ["UserID", "CreatedAT"])
    returned = F.coalesce(F.col("next.CreatedAT") <= F.col("CreatedAT") + window, F.lit(False))
    found = counted.groupBy("Sentiment", "Replied").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(returned).alias("returned"),
        *[F.count_if(returned & (F.col("next.mood") == mood)).alias(f"next_{mood}") for mood in ("positive", "negative", "neutral")])
    return found.select("Sentiment", "Replied", "posts", "returned", (F.col("returned") / F.col("posts")).alias("returned_share"),
                        "next_positive", "next_negative", "next_neutral")
