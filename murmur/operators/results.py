"""The stored result table: one row per post, upserts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.schemas import RESULT_COLUMNS

# Tie-break order among rows of one post that share its Replied value.
_TIE_ORDER = ["CreatedAT", "Followers", "UserID", "Username", "Location", "TweetText", "Sentiment"]


# Record fields the responder needs for a result row.
REPLY_FIELDS = ["tweetText", "tweetID", "username", "userID", "location", "tweetDate", "followers"]


def select_reply_fields(records: DataFrame) -> DataFrame:
    """The seven record fields that a reply and its result row need."""
    return records.select(*REPLY_FIELDS)


def to_result_rows(df: DataFrame) -> DataFrame:
    """Rename record fields to the nine result columns, in the DDL's order."""
    return df.select(
        F.col("userID").alias("UserID"), F.col("username").alias("Username"),
        F.col("location").alias("Location"), F.col("followers").cast("long").alias("Followers"),
        F.col("tweetID").alias("TweetID"), F.col("tweetText").alias("TweetText"),
        F.col("tweetDate").alias("CreatedAT"), F.col("sentiment").alias("Sentiment"),
        F.col("Replied").alias("Replied"))


def latest_per_tweet(results: DataFrame) -> DataFrame:
    """One row per TweetID, preferring a delivered reply ('Yes').

    A single window ranks a post's rows by Replied (Yes first) and then the
    stable tie-break order, so one shuffle by TweetID does the whole job.
    """
    order = [F.when(F.col("Replied") == "Yes", 0).otherwise(1)] + \
            [F.col(c).asc_nulls_last() for c in _TIE_ORDER]
    w = Window.partitionBy("TweetID").orderBy(*order)
    return (results.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).select(*RESULT_COLUMNS))


def merge_receipts(latest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Replied becomes 'Yes' for posts with a successful receipt; else kept."""
    ok = receipts.filter(F.col("ok")).select(F.col("tweetID").alias("_ok_id")).distinct()
    joined = latest.join(ok, latest["TweetID"] == ok["_ok_id"], "left")
    replied = F.when(F.col("_ok_id").isNotNull(), F.lit("Yes")).otherwise(F.col("Replied"))
    return joined.select(*[replied.alias("Replied") if c == "Replied" else F.col(c)
                           for c in RESULT_COLUMNS])


def duplicate_audit(results: DataFrame) -> DataFrame:
    """Posts stored more than once, with how their copies differ."""
    row = F.struct(*RESULT_COLUMNS)
    per_id = (results.groupBy("TweetID")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct(row).alias("distinct_rows"),
                   F.countDistinct("Replied").alias("replied_values"),
                   F.min("CreatedAT").alias("first_created")))
    return per_id.filter(F.col("copies") > 1)
