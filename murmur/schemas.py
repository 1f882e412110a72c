"""Declared schemas for every table the engine reads or writes.

Schemas are never inferred: inference sorts dictionary keys, widens integers
and fails on all-null columns, so every boundary gets one declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

POSTS = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("user", AUTHOR),
])

# The flattened record published to the topic, in the producer's field order.
RECORD = T.StructType([
    T.StructField("userID", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("friends", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("user_popularity", T.StringType()),
    T.StructField("tweetID", T.StringType()),
    T.StructField("tweetText", T.StringType()),
    T.StructField("tweetDate", T.TimestampType()),
])

RECORD_KEYS = [f.name for f in RECORD.fields]

# Keys a message must carry to be usable by the responder.
REQUIRED_KEYS = ["tweetID", "tweetText", "username", "userID", "location",
                 "tweetDate", "followers"]

MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])

SEEN_IDS = T.StructType([T.StructField("line", T.StringType())])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

RECEIPTS = T.StructType([
    T.StructField("tweetID", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# The stored result table.  Followers is BIGINT in files and DDL alike.
RESULTS = T.StructType([
    T.StructField("UserID", T.StringType()),
    T.StructField("Username", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Followers", T.LongType()),
    T.StructField("TweetID", T.StringType()),
    T.StructField("TweetText", T.StringType()),
    T.StructField("CreatedAT", T.TimestampType()),
    T.StructField("Sentiment", T.StringType()),
    T.StructField("Replied", T.StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]

RESULTS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}"
                        for f in RESULTS.fields)

STATUS_ARCHIVE = T.StructType([
    T.StructField("cluster", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("tweetID", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("reply", T.StringType()),
])

REPLY_LINKS = T.StructType([T.StructField("id_str", T.StringType()), T.StructField("in_reply_to", T.StringType())])

TABLES = {
    "reply_links": REPLY_LINKS,
    "posts": POSTS,
    "messages": MESSAGES,
    "seen_ids": SEEN_IDS,
    "lexicon": LEXICON,
    "receipts": RECEIPTS,
    "results": RESULTS,
    "listings": STATUS_ARCHIVE,
    "details": STATUS_ARCHIVE,
    "stacks": STATUS_ARCHIVE,
}
