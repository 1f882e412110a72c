"""Live alert for posts that nobody answered in time, from the topic and the receipts as they stream in.

Both streams are dealt to groups by post id.  Spark keeps the times and receipts of a group's open posts as checkpointed
state and wakes the group up once the watermark has passed a deadline: a post without a successful reply by then is
reported, and it leaves the state.  Waking a group costs far more than looking at one more post in it, so posts don't have a
state each.  Rows that come later than the horizon allows are dropped by Spark, so no post is
opened or reported twice, also after a stop and restart.

The watermark follows the newest row.  When no more rows will come, a last tick on a third stream, the clock, moves
it past every deadline.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from murmur.operators.messages import decode_messages
from murmur.schemas import RECEIPTS
from murmur.sources.topic import read_topic, stream_path
from murmur.sources.versioned import path_exists

REPORT = "tweetID string, tweetDate timestamp, failed_attempts bigint"

# By post id, as JSON: the first delivery's partition, offset and time, and each receipt with its time.
STATE = "posts string"

# What the state is built from.  It reaches Python as one column, as every column is converted anew for each group,
# which costs far more than a few more rows.
SEEN = ["tweetID", "receipt", "partition", "offset", "micros"]

# What a group reports; the time becomes a timestamp outside of Python.
FOUND = "tweetID string, micros bigint, failed_attempts bigint"


@dataclass
class AlertConfig:
    """Where the alert reads and writes, how long a reply may take, how late rows may come, and how many states hold the open posts."""

    topic_path: str
    receipts_path: str
    report_path: str
    clock_path: str
    checkpoint: str
    answer_minutes: int = 60
    horizon: str = "14 days"
    groups: int = 4096  # a stopped alert goes on with the number it began with
    topic_format: str = "parquet"
    kafka_options: dict[str, str] | None = None


def events(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Accepted messages and receipts as one stream of (tweetID, time, partition, offset, receipt)."""
    posts = decode_messages(messages).select("tweetID", F.col("tweetDate").alias("time"), "partition", "offset", F.lit(None).cast("string").alias("receipt"))
    sent = F.to_json(F.array(F.unix_micros("sent_at").cast("string"), F.col("ok").cast("string"), F.col("error_code").cast("string"),
                             F.col("batch_id").cast("string")), {"ignoreNullFields": "false"})
    answers = receipts.filter("tweetID IS NOT NULL").select("tweetID", F.col("sent_at").alias("time"), F.lit(-1).alias("partition"),
                                                            F.lit(-1).cast("bigint").alias("offset"), sent.alias("receipt"))
    return posts.unionByName(answers)


def unanswered(stream: DataFrame, answer_minutes: int, groups: int) -> DataFrame:
    """One row per post without a successful reply within the time, once its deadline has passed the watermark."""
    allowed = answer_minutes * 60_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        posts = json.loads(state.get[0]) if state.exists else {}
        for batch in () if state.hasTimedOut else batches:
            for tweet, receipt, *numbers in map(itemgetter(*SEEN), batch["seen"]):
                # An unknown number is neither before nor after any other.
                partition, offset, micros = (float("nan") if n is None else n for n in numbers)
                post = posts.setdefault(tweet, [None, None, None, {}])
                if receipt is not None:
                    post[3][receipt] = micros
                elif post[2] is None or (partition, offset) < (post[0], post[1]):
                    post[:3] = partition, offset, micros
        # Receipts that came before their post wait until no such post can come any more.
        ends = {tweet: (max(sent.values()) if posted is None else posted + allowed) // 1000 + 1 for tweet, (_, _, posted, sent) in posts.items()}
        now, found = state.getCurrentWatermarkMs(), []
        for tweet in [t for t, end in ends.items() if end < now]:
            _, _, posted, sent = posts.pop(tweet)
            within = [] if posted is None else [json.loads(r)[1] for r, at in sent.items() if posted <= at <= posted + allowed]
            if posted is not None and "true" not in within:
                found.append((tweet, posted, len(within)))
        if posts:
            state.update((json.dumps(posts),))
            state.setTimeoutTimestamp(max(min(ends[t] for t in posts), now + 1))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=["tweetID", "micros", "failed_attempts"])

    dealt = stream.withColumn("micros", F.unix_micros("time")).select(
        "time", F.pmod(F.xxhash64("tweetID"), F.lit(groups)).alias("group"), F.struct(*SEEN).alias("seen"))
    reported = dealt.groupBy("group").applyInPandasWithState(follow, FOUND, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return reported.select("tweetID", F.timestamp_micros("micros").alias("tweetDate"), "failed_attempts")


def tick(spark: SparkSession, cfg: AlertConfig, time: str) -> None:
    """Move the clock on to a UTC time."""
    spark.createDataFrame([(time,)], "time string").select(F.to_timestamp(F.concat("time", F.lit("Z"))).alias("time")).coalesce(1).write.mode(
        "append").parquet(cfg.clock_path)


def start_alert(spark: SparkSession, cfg: AlertConfig, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the alert; ``available_now`` handles what is there and stops.

    Reports are appended as Parquet under ``report_path``.
    """
    messages = read_topic(spark, cfg.topic_path, streaming=True, fmt=cfg.topic_format, kafka_options=cfg.kafka_options)
    receipts = spark.readStream.schema(RECEIPTS).parquet(stream_path(cfg.receipts_path))
    if not path_exists(spark, cfg.clock_path):
        tick(spark, cfg, "1970-01-01 00:00:00")
    clock = spark.readStream.schema("time timestamp").parquet(cfg.clock_path)
    timed = events(messages, receipts).unionByName(clock, allowMissingColumns=True).withWatermark("time", cfg.horizon)
    # Ticks have done their work here.  The condition names the time too, so that Spark doesn't drop them before the watermark.
    found = unanswered(timed.filter("tweetID IS NOT NULL OR time IS NULL"), cfg.answer_minutes, cfg.groups)
    writer = found.writeStream.format("parquet").outputMode("append").option("path", cfg.report_path).option("checkpointLocation", cfg.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def close_alert(spark: SparkSession, cfg: AlertConfig) -> None:
    """Report what is still open after the last row; later rows would all count as too late."""
    tick(spark, cfg, "9000-01-01 00:00:00")
    start_alert(spark, cfg).awaitTermination()


def read_report(spark: SparkSession, cfg: AlertConfig) -> DataFrame:
    return spark.read.schema(REPORT).parquet(cfg.report_path)
