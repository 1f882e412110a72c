"""Responder job: topic -> decoded posts -> sentiment -> replies -> results.

Each micro-batch: skip if empty; set rejected messages aside with a reason;
keep each accepted post once (smallest partition and offset) and drop posts
stored by earlier batches, which an id store tells without reading the results; score sentiment; write the outbox (one reply per
post without a successful receipt) before any send; deliver through the
caller's sender, if any, and store its receipts; mark Replied from all
receipts; and store the result rows in the batch's own partition.  Outputs
are per-batch overwrites, so a replay after a crash replaces rather than
duplicates; receipts are appended, since they record sends that happened,
and a replay only retries posts without a successful one.  The
checkpointed offsets make a restart continue, and a stream with a new
checkpoint over the same outputs adds only posts that aren't stored yet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmur.operators import messages as msg
from murmur.operators import replies, results, scoring
from murmur.schemas import OUTBOX, RECEIPTS, RECORD_KEYS, RESULT_COLUMNS, RESULTS
from murmur.sources.idstore import SEED_BATCH, SEED_LEVEL, IdStore
from murmur.sources.results import append_results
from murmur.sources.topic import read_topic
from murmur.sources.versioned import path_exists


@dataclass
class RespondConfig:
    """Where the responder reads and writes.

    With ``topic_format="kafka"``, ``topic_path`` is the broker topic's name and ``kafka_options`` needs
    ``kafka.bootstrap.servers``.
    """

    topic_path: str
    out_root: str
    checkpoint: str
    topic_format: str = "parquet"
    max_per_trigger: int | None = None
    templates: dict[str, str] = field(default_factory=dict)
    kafka_options: dict[str, str] = field(default_factory=dict)

    @property
    def results_path(self) -> str:
        return f"{self.out_root}/results"

    @property
    def handled_path(self) -> str:
        """The ids of all stored posts."""
        return f"{self.out_root}/handled"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_root}/quarantine"

    @property
    def outbox_path(self) -> str:
        return f"{self.out_root}/outbox"

    @property
    def receipts_path(self) -> str:
        return f"{self.out_root}/receipts"


def _with_batch(schema: T.StructType) -> T.StructType:
    if "batch_id" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def own_receipts(spark: SparkSession, cfg: RespondConfig, batch_id: int, base: int) -> DataFrame:
    """Receipts of this batch's posts from sends before a stop.

    They lie in the batch's own partition or, when the stream began anew after a stop in the
    middle of a batch, in that of the batch numbered last before it.
    """
    if not path_exists(spark, cfg.receipts_path):
        return spark.createDataFrame([], RECEIPTS)
    return spark.read.schema(RECEIPTS).parquet(cfg.receipts_path).filter(F.col("batch_id").isin(base - 1, base, batch_id))


def respond_batch(batch: DataFrame, batch_id: int, lexicon: DataFrame, receipts: DataFrame, handled: IdStore,
                  cfg: RespondConfig, sender: replies.Sender | None = None, base: int = 0) -> None:
    """Process one micro-batch of the topic; ``batch_id`` counts from ``base``, the stream's first number."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    # Of accepted messages only the record is kept, and of rejected ones the value.
    kept = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    classified = msg.classify_messages(batch).select("partition", "offset", kept, "reason", "record").persist()
    try:
        bad = classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
        (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(cfg.quarantine_path))

        good = (classified.filter(F.col("reason").isNull())
                .select("partition", "offset", *[F.col("record")[k].alias(k) for k in RECORD_KEYS]))
        first = results.select_reply_fields(msg.first_delivery(good))
        fresh = handled.unknown(first, "tweetID", batch_id)
        # Scored posts feed both the outbox and the result rows; keep them
        # for the batch so scoring runs once.
        scored = scoring.add_sentiment(fresh, "tweetID", "tweetText", lexicon).persist()

        # Outbox and reply status both look at the posts' earlier receipts, which are picked from all receipts once.
        earlier = receipts.select(*RECEIPTS.fieldNames()).join(scored.select("tweetID"), "tweetID", "left_semi").persist()
        all_receipts = earlier
        if sender is not None:
            all_receipts = earlier.unionByName(own_receipts(spark, cfg, batch_id, base))
        outbox = replies.compose_outbox(scored, all_receipts, cfg.templates or None)
        (outbox.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(cfg.outbox_path))

        if sender is not None:
            box = spark.read.schema(_with_batch(OUTBOX)).parquet(cfg.outbox_path).filter(
                F.col("batch_id") == batch_id)
            sent = replies.dispatch_replies(box, sender, batch_id)
            # Receipts record sends that already happened, so they are only
            # ever appended: a replayed batch must not erase earlier ones.
            sent.write.mode("append").partitionBy("batch_id").parquet(cfg.receipts_path)
            all_receipts = earlier.unionByName(own_receipts(spark, cfg, batch_id, base))

        rows = results.to_result_rows(replies.reply_status(scored, all_receipts))
        append_results(rows.select(*RESULT_COLUMNS), cfg.results_path, batch_id=batch_id)
        handled.add(scored.selectExpr("tweetID AS id_str"), batch_id)
        earlier.unpersist()
        scored.unpersist()
    finally:
        classified.unpersist()


def start_responder(spark: SparkSession, cfg: RespondConfig, lexicon: DataFrame, receipts: DataFrame,
                    sender: replies.Sender | None = None, available_now: bool = True,
                    interval: str = "1 second") -> StreamingQuery:
    """Start the responder stream; ``available_now`` drains and stops.

    Posts that are in the results folder but not in the id store, as an older job leaves them, count as stored too.
    """
    handled = IdStore(spark, cfg.handled_path)
    if not handled.runs() and path_exists(spark, cfg.results_path):
        handled.add(read_stored_results(spark, cfg).selectExpr("TweetID AS id_str").distinct(), SEED_BATCH, SEED_LEVEL)
    base = handled.first_number(cfg.checkpoint)
    stream = read_topic(spark, cfg.topic_path, streaming=True, fmt=cfg.topic_format, kafka_options=cfg.kafka_options,
                        max_per_trigger=cfg.max_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, i: respond_batch(df, base + i, lexicon, receipts, handled, cfg, sender, base))
              .option("checkpointLocation", cfg.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_stored_results(spark: SparkSession, cfg: RespondConfig) -> DataFrame:
    if not path_exists(spark, cfg.results_path):
        return spark.createDataFrame([], RESULTS)
    return spark.read.schema(_with_batch(RESULTS)).parquet(cfg.results_path).select(*RESULT_COLUMNS)
