"""Consumer-side plans: decode the topic, score, reply status, receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeutil import micros_between, utc_date
from murmur.operators import messages as msg
from murmur.operators import replies, results, scoring
from murmur.operators.stats import percentiles
from murmur.schemas import OUTBOX, RECORD_KEYS
from murmur.session import work_dir
from murmur.sources.tables import read_table


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic messages as typed records, copies kept."""
    decoded = msg.decode_messages(read_table(spark, folder, "messages"))
    return decoded.select("partition", "offset", *RECORD_KEYS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store rejected topic messages with the first failing check; read them back."""
    return _stored(msg.quarantine_messages(read_table(spark, folder, "messages")), "quarantine")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a table of their own and read back."""
    path = f"{work_dir(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded records encoded again as topic messages (lossless)."""
    decoded = msg.decode_messages(read_table(spark, folder, "messages"))
    return msg.encode_records(decoded)


def responded_posts(messages: DataFrame, lexicon: DataFrame, receipts: DataFrame) -> DataFrame:
    """One result row per distinct accepted post: scored and reply status set.

    The first delivery per tweetID fixes the partitioning by tweetID; the
    scoring aggregate and the receipt join reuse it.
    """
    first = results.select_reply_fields(msg.first_delivery(msg.decode_messages(messages)))
    scored = scoring.add_sentiment(first, "tweetID", "tweetText", lexicon)
    status = replies.reply_status(scored, receipts)
    return results.to_result_rows(status)


def respond_rows(spark: SparkSession, folder: str) -> DataFrame:
    return responded_posts(read_table(spark, folder, "messages"), read_table(spark, folder, "lexicon"),
                           read_table(spark, folder, "receipts"))


def compose_reply_outbox(spark: SparkSession, folder: str, templates: dict[str, str] | None = None) -> DataFrame:
    """Store replies for decoded posts that have no successful receipt yet; read them back.

    ``templates`` replaces the reply text of the sentiments it names.
    """
    m = read_table(spark, folder, "messages")
    first = msg.first_delivery(msg.decode_messages(m)).select("tweetID", "username", "tweetText")
    scored = scoring.add_sentiment(first, "tweetID", "tweetText", read_table(spark, folder, "lexicon"))
    return _stored(replies.compose_outbox(scored, read_table(spark, folder, "receipts"), templates).select(*OUTBOX.fieldNames()), "outbox")


def outbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Posts still without a delivered reply, by age at the topic's latest message."""
    m = read_table(spark, folder, "messages")
    first = msg.first_delivery(msg.decode_messages(m)).select("tweetID", "tweetDate")
    return replies.backlog(first, read_table(spark, folder, "receipts"), m.agg(F.max("timestamp")).scalar())


def reply_status_from_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Replied Yes/No and distinct attempts for every decoded post."""
    decoded = msg.decode_messages(read_table(spark, folder, "messages")).select("tweetID").distinct()
    status = replies.reply_status(decoded, read_table(spark, folder, "receipts"))
    return status.select("tweetID", "Replied", "attempts")


def receipt_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reply attempt per post."""
    return replies.latest_receipt(read_table(spark, folder, "receipts"))


def reply_failure_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed reply attempts per day and error code."""
    return replies.failure_codes_daily(read_table(spark, folder, "receipts"))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of post-to-first-successful-reply time, per sentiment."""
    rows = respond_rows(spark, folder)
    first_ok = replies.first_success(read_table(spark, folder, "receipts"))
    lat = rows.join(first_ok, rows["TweetID"] == first_ok["tweetID"], "inner").select(
        "Sentiment", micros_between(F.col("first_ok_at"), F.col("CreatedAT")).alias("latency"))
    found = percentiles(lat, "Sentiment", "latency", {"p50": 0.5, "p90": 0.9})
    return found.select("Sentiment", F.col("n").alias("replies"), *[(F.col(c) / 1e6).alias(c) for c in ("p50", "p90")],
                        (F.col("top") / 1e6).alias("max_latency"))


def reply_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether authors post again within a week, and in what mood, after posts with and without a delivered reply."""
    rows = respond_rows(spark, folder).select("UserID", "TweetID", "CreatedAT", "Sentiment", "Replied")
    return replies.reply_effect(_stored(rows, "reply_effect"))


def reply_within_hour_join(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and their successful replies sent within one hour."""
    decoded = msg.decode_messages(read_table(spark, folder, "messages"))
    first = msg.first_delivery(decoded).select("tweetID", "tweetDate")
    return replies.replies_within(first, read_table(spark, folder, "receipts"), 3600)


def topic_publish_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish day: messages, delay percentiles and maximum."""
    decoded = msg.decode_messages(read_table(spark, folder, "messages"))
    d = decoded.select(utc_date(F.col("timestamp")).alias("day"),
                       micros_between(F.col("timestamp"), F.col("tweetDate")).alias("delay"))
    found = percentiles(d, "day", "delay", {"p50": 0.5, "p99": 0.99})
    return found.select("day", F.col("n").alias("messages"), *[(F.col(c) / 1e6).alias(c) for c in ("p50", "p99")],
                        (F.col("top") / 1e6).alias("max_delay"))


def topic_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered at more than one topic position."""
    return msg.redelivery_audit(read_table(spark, folder, "messages"))


def quarantine_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic messages per UTC publish day and reason, with the share
    of that day's messages, to spot producer or broker faults."""
    c = msg.classify_messages(read_table(spark, folder, "messages")).select(
        utc_date(F.col("timestamp")).alias("day"), "reason")
    per_day = c.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    bad = c.filter(F.col("reason").isNotNull()).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("messages"))
    return bad.join(per_day, "day").select("day", "reason", "messages",
                                            (F.col("messages") / F.col("_all")).alias("share"))


# Check SQL (DuckDB): what each plan above returns, stated independently.
RECEIPT_LATEST_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipts)
SELECT tweetID, sent_at AS last_sent_at, ok, error_code, ever_ok, attempts FROM (
  SELECT *, bool_or(ok) OVER (PARTITION BY tweetID) AS ever_ok, count(*) OVER (PARTITION BY tweetID) AS attempts,
         row_number() OVER (PARTITION BY tweetID ORDER BY sent_at DESC, ok DESC, error_code ASC NULLS FIRST) AS rn
  FROM d) WHERE rn = 1
"""

REPLY_FAILURE_CODES_SQL = """
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS day, error_code, count(*) AS failures, count(DISTINCT tweetID) AS posts
FROM (SELECT DISTINCT * FROM receipts) WHERE NOT ok GROUP BY 1, 2
"""
