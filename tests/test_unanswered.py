"""The live alert for unanswered posts against a plain reading of topic and receipts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from murmur.operators.messages import decode_messages
from murmur.plans import consumer, streams
from murmur.sources.tables import read_table
from murmur.streaming.unanswered import AlertConfig, close_alert, read_report, start_alert, unanswered
from tests.conftest import sf_folder, spark_rows


def plain(messages, receipts):
    posts = {}
    for r in sorted(decode_messages(messages).collect(), key=lambda r: (r.partition, r.offset)):
        posts.setdefault(r.tweetID, r.tweetDate)
    tried = {tuple(r) for r in receipts.collect()}
    for post, date in posts.items():
        within = [ok for tweet, ok, _, sent, _ in tried if tweet == post and date <= sent <= date + dt.timedelta(hours=1)]
        if True not in within:
            yield post, date, len(within)


def test_report_equals_a_plain_reading(spark):
    folder = sf_folder("odd")
    got = streams.unanswered_posts_stream(spark, folder)
    want = list(plain(read_table(spark, folder, "messages"), read_table(spark, folder, "receipts")))
    assert want and spark_rows(got) == spark_rows(spark.createDataFrame(want, got.schema))
    answered = {r.tweetID for r in consumer.reply_within_hour_join(spark, folder).collect()}
    assert not answered & {r[0] for r in want}


def test_posts_are_reported_once_while_the_streams_run(spark):
    folder = sf_folder("odd")
    messages, receipts = read_table(spark, folder, "messages"), read_table(spark, folder, "receipts")
    want = spark_rows(spark.createDataFrame(list(plain(messages, receipts)), "a string, b timestamp, c long"))
    root = tempfile.mkdtemp(prefix="murmur-alert-")
    cfg = AlertConfig(root + "/topic", root + "/receipts", root + "/report", root + "/clock", root + "/cp", horizon="60 days")
    middle = F.lit(dt.datetime(2021, 5, 20, tzinfo=dt.timezone.utc))
    reported = []
    # Receipts land before the posts that they answer, and the stream stops and restarts after each half.
    for half in (F.col("timestamp") < middle, F.col("timestamp") >= middle):
        messages.filter(half).coalesce(2).write.mode("append").parquet(cfg.topic_path)
        if not reported:
            receipts.write.parquet(cfg.receipts_path)
        start_alert(spark, cfg).awaitTermination()
        reported.append(read_report(spark, cfg).count())
    close_alert(spark, cfg)
    assert 0 < reported[-1] < len(want)
    assert spark_rows(read_report(spark, cfg)) == want


def test_unknown_times_and_repeated_rows_change_no_report(spark):
    folder = sf_folder("odd")
    messages, receipts = read_table(spark, folder, "messages"), read_table(spark, folder, "receipts")
    want = list(plain(messages, receipts))
    root = tempfile.mkdtemp(prefix="murmur-alert-")
    cfg = AlertConfig(root + "/topic", root + "/receipts", root + "/report", root + "/clock", root + "/cp", groups=16)
    messages.union(messages).write.parquet(cfg.topic_path)
    # Made up for the test: receipts without a time for posts of the topic, and one without a post.
    timeless = decode_messages(messages).select("tweetID", F.lit(True), F.lit(None), F.lit(None), F.lit(7)).limit(5)
    nobody = receipts.limit(1).withColumn("tweetID", F.lit(None).cast("string"))
    receipts.union(receipts).union(timeless).union(nobody).write.parquet(cfg.receipts_path)
    start_alert(spark, cfg).awaitTermination()
    close_alert(spark, cfg)
    assert want and spark_rows(read_report(spark, cfg)) == spark_rows(spark.createDataFrame(want, "a string, b timestamp, c long"))


def test_groups_get_few_columns(spark):
    # Each column is converted anew for each group, whatever its rows.
    rows = spark.createDataFrame([], "tweetID string, time timestamp, partition int, offset long, receipt string")
    node = unanswered(rows.withWatermark("time", "1 day"), 60, 4)._jdf.queryExecution().analyzed()
    while node.nodeName() != "FlatMapGroupsInPandasWithState":
        node = node.children().head()
    assert node.children().head().output().size() == 3


def test_open_posts_share_a_bounded_number_of_states(spark):
    folder = sf_folder("odd")
    root = tempfile.mkdtemp(prefix="murmur-alert-")
    cfg = AlertConfig(folder + "/messages.parquet", folder + "/receipts.parquet", root + "/report", root + "/clock", root + "/cp", horizon="9000 days", groups=4)
    query = start_alert(spark, cfg)
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= 4
    close_alert(spark, cfg)
    want = list(plain(read_table(spark, folder, "messages"), read_table(spark, folder, "receipts")))
    assert len(want) > 4 and spark_rows(read_report(spark, cfg)) == spark_rows(spark.createDataFrame(want, "a string, b timestamp, c long"))
