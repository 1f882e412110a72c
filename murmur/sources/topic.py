"""The message topic: Kafka in deployment, or a file-backed topic.

A file-backed topic keeps Kafka's record layout (key, value, topic,
partition, offset, timestamp) in Parquet, one folder per producer batch, so
the same consumer code reads either.  Rewriting a batch replaces its folder,
which makes producer replays idempotent.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from murmur.schemas import MESSAGES

# Offsets of a file-backed topic: the batch id in the high bits, then the
# row's position within the batch's write.
_BATCH_SHIFT = 1 << 45

# Layout of a file-backed topic: the message columns plus the batch partition.
TOPIC_FILES = T.StructType(MESSAGES.fields + [T.StructField("batch", T.LongType())])


def write_topic(messages: DataFrame, topic: str, path: str | None = None, batch_id: int = 0,
                fmt: str = "parquet", kafka_options: dict[str, str] | None = None) -> None:
    """Publish (key, value) messages.

    ``fmt="kafka"`` writes to a broker (needs the Kafka connector on the
    classpath and ``kafka.bootstrap.servers`` in ``kafka_options``).
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .options(**(kafka_options or {})).option("topic", topic).save())
        return
    rows = messages.select(
        (F.lit(batch_id * _BATCH_SHIFT) + F.monotonically_increasing_id()).alias("offset"),
        F.lit(0).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"))
    # Only this batch's partition is replaced; other batches are untouched.
    (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def stream_path(path: str) -> str:
    """A path a file stream accepts: folders as they are, a single file as a
    glob that matches exactly that file."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_topic_range(spark: SparkSession, path_or_topic: str, offsets: dict[int, tuple[int, int]], fmt: str = "parquet",
                     kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Messages with offsets from the first up to, not including, the second number given for each partition."""
    if fmt == "kafka":
        ends = [json.dumps({path_or_topic: {str(p): between[i] for p, between in offsets.items()}}) for i in (0, 1)]
        options = (kafka_options or {}) | {"startingOffsets": ends[0], "endingOffsets": ends[1]}
        return read_topic(spark, path_or_topic, streaming=False, fmt=fmt, kafka_options=options)
    wanted = F.lit(False)
    for partition, (first, end) in offsets.items():
        wanted |= (F.col("partition") == partition) & (F.col("offset") >= first) & (F.col("offset") < end)
    return read_topic(spark, path_or_topic, streaming=False, fmt=fmt).filter(wanted)


def read_topic(spark: SparkSession, path_or_topic: str, streaming: bool = True, fmt: str = "parquet",
               kafka_options: dict[str, str] | None = None,
               max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic; rows carry key, value, partition, offset, timestamp."""
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        r = reader.format("kafka").options(**(kafka_options or {})).option("subscribe", path_or_topic)
        if max_per_trigger and streaming:
            r = r.option("maxOffsetsPerTrigger", max_per_trigger)
        return r.load().select(*[c.name for c in MESSAGES.fields])
    if streaming:
        r = spark.readStream.schema(MESSAGES).format(fmt)
        if max_per_trigger:
            r = r.option("maxFilesPerTrigger", max_per_trigger)
        return r.load(stream_path(path_or_topic)).select(*MESSAGES.fieldNames())
    return spark.read.schema(MESSAGES).format(fmt).load(path_or_topic).select(*MESSAGES.fieldNames())
