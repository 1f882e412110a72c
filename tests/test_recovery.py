"""Recovery and maintenance jobs against plain readings of the same tables, and run a second time."""

from __future__ import annotations

import collections
import json
import tempfile
from unittest import mock

from pyspark.sql import functions as F

from murmur.operators import messages as msg
from murmur.operators import scoring
from murmur.plans import consumer, recovery
from murmur.schemas import MESSAGES, RECORD_KEYS, RESULT_COLUMNS
from murmur.sources import catalog, compaction, topic
from murmur.sources.idstore import IdStore
from murmur.sources.results import append_results
from murmur.sources.tables import read_table
from murmur.sources.topic import read_topic, read_topic_range
from tests.conftest import sf_folder, spark_rows

GOOD = {"userID": "u", "username": "n", "location": "Rome", "followers": 3, "tweetID": "1", "tweetText": "t", "tweetDate": "2021-04-19T10:00:00+00:00"}


def made_up_messages(spark, records):
    """Messages of made-up records, a reader's text where it isn't a dict."""
    rows = [(i, 0, (r if isinstance(r, str) else json.dumps(json.dumps(r))).encode()) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "offset long, partition int, value binary")
    return df.select("offset", "partition", F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(None).cast("binary").alias("key"), "value",
                     F.lit("mentions").alias("topic"))


def without(record, *keys):
    return {k: v for k, v in record.items() if k not in keys}


def test_only_optional_fields_are_repaired(spark):
    records = [
        without(GOOD, "userID", "location") | {"tweetID": "a"}, GOOD | {"tweetID": "b", "followers": "12.5k"},
        GOOD | {"tweetID": "b", "followers": 12.5, "username": "later"}, without(GOOD, "followers") | {"tweetID": "c"}, GOOD | {"tweetID": "c"},
        without(GOOD, "username", "followers") | {"tweetID": "d"}, GOOD | {"tweetID": "e", "followers": "x", "tweetDate": "soon"},
        GOOD | {"tweetID": None, "followers": "x"}, json.dumps(GOOD | {"tweetID": "f", "followers": "x"}) + "] x"]
    messages = made_up_messages(spark, records)
    root = tempfile.mkdtemp(prefix="murmur-redrive-")
    recovery.redrive(messages, "mentions", root + "/topic", root + "/quarantine")
    landed = read_topic(spark, root + "/topic", streaming=False)
    got = {r.tweetID: (r.userID, r.location, r.followers, r.username) for r in msg.decode_messages(landed).collect()}
    assert got == {"a": (None, None, 3, "n"), "b": ("u", "Rome", None, "n")}
    assert landed.filter("key IS NOT NULL").count() == 0
    left = {r.offset: r.reason for r in spark.read.parquet(root + "/quarantine").collect()}
    assert left == {5: "missing_key", 6: "bad_type", 7: "null_field", 8: "bad_json"}
    recovery.redrive(messages.unionByName(landed), "mentions", root + "/again")
    assert read_topic(spark, root + "/again", streaming=False).count() == 0


def test_redriven_messages_equal_a_plain_reading(spark):
    folder = sf_folder("odd")
    accepted = {r.tweetID for r in consumer.decode_topic_messages(spark, folder).collect()}
    want = {}
    for r in sorted(consumer.quarantine_bad_messages(spark, folder).collect(), key=lambda r: (r.partition, r.offset)):
        try:
            record = json.loads(r.value)
            record = json.loads(record) if isinstance(record, str) else record
            needed = [record[k] for k in ("tweetID", "tweetText", "username", "tweetDate")]
        except (ValueError, KeyError, TypeError):
            continue
        if None not in needed and needed[0] not in accepted:
            followers = record.get("followers")
            want.setdefault(needed[0], (record.get("userID"), record.get("location"), followers if type(followers) is int else None, needed[1]))
    got = recovery.redrive_quarantined_messages(spark, folder)
    assert got.columns == RECORD_KEYS
    assert want and {r.tweetID: (r.userID, r.location, r.followers, r.tweetText) for r in got.collect()} == want


def test_backfill_adds_each_missing_post_once(spark):
    folder = sf_folder("odd")
    messages, results, lexicon, receipts = (read_table(spark, folder, n) for n in ("messages", "results", "lexicon", "receipts"))
    root = tempfile.mkdtemp(prefix="murmur-backfill-")
    append_results(results, root + "/results")
    handled = IdStore(spark, root + "/handled")
    rows = recovery.backfill(messages, root + "/results", lexicon, receipts, root + "/outbox", handled)
    stored = {r.TweetID for r in results.collect()}
    want = [r for r in spark_rows(consumer.respond_rows(spark, folder)) if r[4] not in stored]
    assert want and spark_rows(rows) == want
    assert spark_rows(spark.read.parquet(root + "/results").select(*RESULT_COLUMNS)) == sorted(
        spark_rows(results) + want, key=lambda row: tuple((x is None, str(type(x)), str(x)) for x in row))
    waiting = sorted(r[4] for r in want if r[8] == "No")
    assert sorted(r.tweetID for r in spark.read.parquet(root + "/outbox").collect()) == waiting
    assert {r.id_str for r in handled.read().collect()} == {r[4] for r in want}
    again = recovery.backfill(messages, root + "/results", lexicon, receipts, root + "/outbox", handled)
    assert again.count() == 0 and spark.read.parquet(root + "/results").count() == results.count() + len(want)


def test_topic_range_reads_between_offsets(spark):
    folder = sf_folder("odd")
    all_rows = read_table(spark, folder, "messages").select("partition", "offset").collect()
    low, high = sorted(r.offset for r in all_rows if r.partition == 0)[5:30:24]
    got = read_topic_range(spark, folder + "/messages.parquet", {0: (low, high)})
    assert got.columns == MESSAGES.fieldNames()
    assert sorted(r.offset for r in got.collect()) == sorted(r.offset for r in all_rows if r.partition == 0 and low <= r.offset < high)
    with mock.patch.object(topic, "read_topic") as read:  # no broker is at hand
        read_topic_range(spark, "mentions", {0: (5, 9), 1: (0, -1)}, fmt="kafka")
    options = read.call_args.kwargs["kafka_options"]
    assert json.loads(options["startingOffsets"]) == {"mentions": {"0": 5, "1": 0}}
    assert json.loads(options["endingOffsets"]) == {"mentions": {"0": 9, "1": -1}}


def test_rescored_table_holds_new_labels(spark):
    folder = sf_folder("odd")
    results, lexicon = read_table(spark, folder, "results"), read_table(spark, folder, "lexicon")
    root = tempfile.mkdtemp(prefix="murmur-rescore-")
    append_results(results, root + "/first")
    table = catalog.register_results_table(spark, "rescore_test", "mention_results", root + "/first", db_location=root + "/catalog")
    labels = {r.TweetID: r.sentiment for r in scoring.add_sentiment(
        results.select("TweetID", "TweetText").distinct(), "TweetID", "TweetText", lexicon).collect()}
    got = recovery.rescore(spark, table, lexicon, root)
    assert spark_rows(got) == spark_rows(spark.createDataFrame([(r.TweetID, r.Sentiment, labels[r.TweetID]) for r in results.collect()], got.schema))
    stored = catalog.read_results(spark, table)
    assert spark_rows(stored.drop("Sentiment")) == spark_rows(results.drop("Sentiment"))
    assert all(r.old_sentiment == r.new_sentiment for r in recovery.rescore(spark, table, lexicon, root).collect())


def test_compaction_merges_days_once_and_keeps_readers_whole(spark):
    results = read_table(spark, sf_folder("sf0.001"), "results").withColumn("day", F.to_date("CreatedAT"))
    root = tempfile.mkdtemp(prefix="murmur-compact-")
    compact_day = results.agg(F.max("day")).first()[0]
    results.filter(F.col("day") < compact_day).repartition(5).write.partitionBy("day").parquet(root + "/table")
    results.filter(F.col("day") == compact_day).coalesce(1).write.mode("append").partitionBy("day").parquet(root + "/table")
    table = catalog.register_results_table(spark, "compact_test", "mention_results", root + "/table", root + "/catalog", "day", "DATE")
    earlier_reader = spark.table(table)
    rows = spark_rows(earlier_reader)
    counts = {r.day: r for r in recovery.compacted_days(spark, table, root + "/merged").collect()}
    assert {d: r.row_count for d, r in counts.items()} == collections.Counter(r.day for r in results.collect())
    assert {r.files_after for r in counts.values()} == {1} and max(r.files_before for r in counts.values()) > 1
    assert spark_rows(spark.table(table)) == spark_rows(earlier_reader) == rows
    untouched = {r[0] for r in spark.table(table).filter(F.col("day") == compact_day).select("_metadata.file_path").collect()}
    assert all("/table/" in path for path in untouched)
    assert compaction.compact_table(spark, table, "day", root + "/merged") == []


def test_compaction_leaves_large_days_several_files(spark):
    root = tempfile.mkdtemp(prefix="murmur-compact-")
    results = read_table(spark, sf_folder("odd"), "results").withColumn("day", F.lit("2021-05-01").cast("date"))
    results.repartition(40).write.partitionBy("day").parquet(root + "/table")
    table = catalog.register_results_table(spark, "compact_large_test", "mention_results", root + "/table", root + "/catalog", "day", "DATE")
    size = compaction.file_counts(spark.table(table), "day").first().bytes
    assert compaction.compact_table(spark, table, "day", root + "/merged", size // 3) == ["2021-05-01"]
    after = compaction.file_counts(spark.table(table), "day").first()
    assert after.rows == results.count() and after.files <= 4
