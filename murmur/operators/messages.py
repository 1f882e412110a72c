"""Topic messages: decode, quarantine, encode, and delivery audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.codec import BAD_TYPE, MISSING_KEY, classify, encode_record
from murmur.schemas import RECORD_KEYS


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` (null when accepted) and the typed ``record``."""
    return classify(messages)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as (partition, offset, timestamp) plus the ten fields."""
    c = classify_messages(messages)
    return (c.filter(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", *[F.col("record")[k].alias(k) for k in RECORD_KEYS]))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first failing check as ``reason``."""
    c = classify_messages(messages)
    return c.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


# Author fields that a reply can do without.
OPTIONAL_FIELDS = ["userID", "location", "followers"]


def is_repairable() -> Column:
    """Whether a classified message was rejected for optional author fields alone."""
    others = F.array_except("faults", F.array(*[F.lit(f) for f in OPTIONAL_FIELDS]))
    return F.coalesce(F.col("reason").isin(MISSING_KEY, BAD_TYPE) & (F.size(others) == 0), F.lit(False))


def repaired_records(classified: DataFrame) -> DataFrame:
    """Records of repairable messages, with null for the fields at fault.

    One row per tweetID that no accepted message carries, from the message with the smallest (partition, offset).
    """
    broken = first_delivery(classified.filter(is_repairable()).select("partition", "offset", "record.*"))
    # The few repairable ids pick the accepted ones that matter, so not all of the topic's ids are gathered.
    accepted = classified.filter(F.col("reason").isNull()).select(F.col("record.tweetID").alias("tweetID"))
    taken = accepted.join(broken.select("tweetID"), "tweetID", "left_semi").distinct()
    return broken.join(taken, "tweetID", "left_anti").select(*RECORD_KEYS)


def encode_records(records: DataFrame) -> DataFrame:
    """One unkeyed message per record: (tweetID, key, value)."""
    record = F.struct(*[F.col(k) for k in RECORD_KEYS])
    return records.select("tweetID", F.lit(None).cast("binary").alias("key"),
                          encode_record(record).alias("value"))


def first_delivery(decoded: DataFrame) -> DataFrame:
    """One row per tweetID: the delivery with the smallest (partition, offset)."""
    w = Window.partitionBy("tweetID").orderBy(F.col("partition").asc(), F.col("offset").asc())
    return (decoded.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def redelivery_audit(messages: DataFrame) -> DataFrame:
    """Records the topic delivered at more than one position."""
    c = classify_messages(messages).filter(F.col("reason").isNull())
    per_id = (c.groupBy(F.col("record.tweetID").alias("tweetID"))
              .agg(F.count_distinct("partition", "offset").alias("deliveries"),
                   F.count_distinct("value").alias("distinct_values"),
                   F.min("offset").alias("first_offset"),
                   F.max("offset").alias("last_offset"),
                   F.min("timestamp").alias("first_ts")))
    return per_id.filter(F.col("deliveries") > 1)
