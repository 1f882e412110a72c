"""Recovery and maintenance jobs: bring back what failed batches lost, and keep the result table in shape.

Each job may run again at any time and then changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import messages as msg
from murmur.operators import replies, results, scoring
from murmur.schemas import OUTBOX, RECORD_KEYS, RESULT_COLUMNS, RESULTS
from murmur.session import checkpoint_root, work_dir
from murmur.sources import catalog
from murmur.sources.compaction import compact_table, file_counts
from murmur.sources.idstore import IdStore
from murmur.sources.results import append_results
from murmur.sources.tables import read_table
from murmur.sources.topic import read_topic, write_topic
from murmur.sources.versioned import path_exists, write_version


def redrive(messages: DataFrame, topic: str, topic_path: str | None = None, quarantine_path: str | None = None, batch_id: int = 0,
            fmt: str = "parquet", kafka_options: dict[str, str] | None = None) -> None:
    """Publish rejected messages again whose only faults are optional author fields, which become null.

    The others are stored under ``quarantine_path``, if given, with their reasons.
    """
    classified = msg.classify_messages(messages).persist()
    try:
        write_topic(msg.encode_records(msg.repaired_records(classified)), topic, topic_path, batch_id, fmt, kafka_options)
        if quarantine_path:
            left = classified.filter(F.col("reason").isNotNull() & ~msg.is_repairable())
            left.select("partition", "offset", "value", "reason").write.parquet(quarantine_path)
    finally:
        classified.unpersist()


def redrive_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of repaired messages, read back from the topic they were published to."""
    root = work_dir(spark, "redrive")
    redrive(read_table(spark, folder, "messages"), "mentions", f"{root}/topic", f"{root}/quarantine")
    return msg.decode_messages(read_topic(spark, f"{root}/topic", streaming=False)).select(*RECORD_KEYS)


def backfill(messages: DataFrame, results_path: str, lexicon: DataFrame, receipts: DataFrame, outbox_path: str,
             handled: IdStore | None = None) -> DataFrame:
    """Store the topic's posts that the result table lacks, as the responder would have; return the rows added.

    ``messages`` may be the whole topic or a range of it (``read_topic_range``).  Replies to posts without a successful
    receipt go to the outbox.  ``handled`` is the responder's id store: with it, later copies of the messages
    aren't stored again.  The responder must not run meanwhile.
    """
    spark = messages.sparkSession
    first = results.select_reply_fields(msg.first_delivery(msg.decode_messages(messages)))
    if path_exists(spark, results_path):
        stored = spark.read.schema(RESULTS).parquet(results_path).select(F.col("TweetID").alias("tweetID"))
        first = first.join(stored, "tweetID", "left_anti")
    checkpoint_root(spark)
    # Kept before the table grows: afterwards the same search would find nothing.
    scored = scoring.add_sentiment(first, "tweetID", "tweetText", lexicon).checkpoint()
    replies.compose_outbox(scored, receipts).select(*OUTBOX.fieldNames()).write.mode("append").parquet(outbox_path)
    rows = results.to_result_rows(replies.reply_status(scored, receipts))
    append_results(rows, results_path)
    if handled:
        handled.add_between(scored.selectExpr("tweetID AS id_str"))
    return rows


def backfill_missing_results(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a copy of the stored results lacks, after adding them to it."""
    root = work_dir(spark, "backfill")
    append_results(read_table(spark, folder, "results"), f"{root}/results")
    return backfill(read_table(spark, folder, "messages"), f"{root}/results", read_table(spark, folder, "lexicon"),
                    read_table(spark, folder, "receipts"), f"{root}/outbox")


def rescore(spark: SparkSession, table: str, lexicon: DataFrame, root: str) -> DataFrame:
    """Label a result table anew and switch it to the relabelled rows at once; return (TweetID, old_sentiment, new_sentiment).

    Each distinct text is scored once.
    """
    stored = catalog.read_results(spark, table)
    texts = scoring.add_sentiment(stored.select(F.col("TweetText").alias("_text")).distinct(), "_text", "_text", lexicon, "new_sentiment")
    both = stored.join(texts, stored["TweetText"].eqNullSafe(texts["_text"]))
    path = write_version(spark, both.select(*RESULT_COLUMNS, "new_sentiment"), f"{root}/labelled")
    labelled = spark.read.parquet(path)
    new = [F.col("new_sentiment").alias(c) if c == "Sentiment" else F.col(c) for c in RESULT_COLUMNS]
    catalog.repoint_table(spark, table, write_version(spark, labelled.select(*new), f"{root}/results"))
    return labelled.select("TweetID", F.col("Sentiment").alias("old_sentiment"), "new_sentiment")


def rescore_stored_results(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new sentiment of every row of a stored result table, which then holds the new ones."""
    root = work_dir(spark, "rescore")
    first = write_version(spark, read_table(spark, folder, "results"), f"{root}/results")
    table = catalog.register_results_table(spark, "rescored_" + root.rsplit("-", 1)[1], "mention_results", first, db_location=f"{root}/catalog")
    return rescore(spark, table, read_table(spark, folder, "lexicon"), root)


def compacted_days(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Merge each day's files of a table partitioned by ``day``; (day, row_count, files_before, files_after)."""
    checkpoint_root(spark)
    before = file_counts(spark.table(table), "day").select("day", F.col("files").alias("files_before")).checkpoint()
    compact_table(spark, table, "day", root)
    after = file_counts(spark.table(table), "day").select("day", F.col("rows").alias("row_count"), F.col("files").alias("files_after"))
    return after.join(before, "day").select("day", "row_count", "files_before", "files_after")
