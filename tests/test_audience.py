"""Threads, cohorts, backlog and readiness against plain Python; broker settings against stand-ins."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile
from unittest import mock

import pytest

from murmur.operators import feed
from murmur.operators import messages as msg
from murmur.operators import scoring
from murmur.plans import audience, consumer
from murmur.sources.idstore import IdStore
from murmur.sources.tables import read_table
from murmur.sources.topic import write_topic
from murmur.streaming import producer, responder
from tests.conftest import sf_folder, spark_rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_threads(spark, size):
    folder = sf_folder(size)
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in read_table(spark, folder, "reply_links").collect():
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    posts = feed.first_sighting(read_table(spark, folder, "posts"))
    moods = {r.id_str: r.sentiment for r in scoring.score_texts(posts, "id_str", "text", read_table(spark, folder, "lexicon")).collect()}
    threads = collections.defaultdict(list)
    for r in posts.select("id_str", "user.id_str").collect():
        if r[0] in root:
            threads[find(r[0])].append((r[1], moods[r[0]]))
    want = []
    for name, rows in threads.items():
        n = collections.Counter(m for _, m in rows)
        up, down = n["positive"], n["negative"]
        if len(rows) > 1:
            want.append((name, len(rows), len({a for a, _ in rows} - {None}), up, down, n["neutral"],
                         "positive" if up > down else "negative" if down > up else "neutral"))
    assert spark_rows(audience.conversation_sentiment(spark, folder)) == sorted(want)


def test_cohorts(spark):
    folder = sf_folder("sf0.01")
    weeks = collections.defaultdict(set)
    for author, at in feed.first_sighting(feed.filter_mentions(read_table(spark, folder, "posts"))).selectExpr(
            "user.id_str", "date_format(created_at, 'yyyy-MM-dd')").collect():
        day = dt.date.fromisoformat(at)
        if author is not None:
            weeks[author].add(day - dt.timedelta(days=day.weekday()))
    counts = collections.Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    want = {(c, k, n, counts[c, 0]) for (c, k), n in counts.items()}
    assert want and {tuple(r)[:4] for r in audience.author_retention_cohorts(spark, folder).collect()} == want


def test_backlog(spark):
    folder = sf_folder("sf0.01")
    messages = read_table(spark, folder, "messages")
    now = max(r[0] for r in messages.select("timestamp").collect())
    tried = collections.defaultdict(set)
    for r in read_table(spark, folder, "receipts").collect():
        tried[r.tweetID].add(r.ok)
    want = collections.Counter()
    for r in msg.first_delivery(msg.decode_messages(messages)).collect():
        if True not in tried.get(r.tweetID, ()):
            hours = (now - r.tweetDate).total_seconds() / 3600
            names = [n for n, top in (("<1h", 1), ("1h-1d", 24), ("1d-7d", 168), ("7d-30d", 720)) if hours < top]
            want[(names or [">=30d"])[0], r.tweetID in tried] += 1
    got = {r.age_bucket: (r.posts, r.failed, r.never_tried) for r in consumer.outbox_backlog(spark, folder).collect()}
    assert got == {b: (want[b, True] + want[b, False], want[b, True], want[b, False]) for b, _ in want}


def test_outbox_takes_templates(spark):
    rows = consumer.compose_reply_outbox(spark, sf_folder("odd"), {"neutral": "Hello "}).collect()
    assert all(r.reply == "Hello " + r.username for r in rows if r.sentiment == "neutral")


def test_broker_settings_reach_reader_and_writer(spark):
    options = {"kafka.bootstrap.servers": "broker:9092"}  # made up; nothing connects to it
    messages = mock.MagicMock()
    write_topic(messages, "mentions", fmt="kafka", kafka_options=options)
    kafka = messages.select.return_value.write.format
    kafka.assert_called_once_with("kafka")
    kafka.return_value.options.assert_called_once_with(**options)

    work = tempfile.mkdtemp(prefix="murmur-broker-")
    cfg = producer.IngestConfig("", "", work + "/ledger", work + "/cp", topic_format="kafka", kafka_options=options)
    posts = read_table(spark, sf_folder("sf0.01"), "posts")
    with mock.patch.object(producer, "write_topic") as written:
        producer.ingest_batch(posts, 0, IdStore(spark, cfg.ledger_root), cfg)
    assert written.call_args.args[-2:] == ("kafka", options)
    ids = {r[0] for r in feed.new_mention_records(posts).select("tweetID").collect()}
    assert ids and {r.id_str for r in IdStore(spark, cfg.ledger_root).read().collect()} == ids

    with mock.patch.object(responder, "read_topic") as read:
        responder.start_responder(spark, responder.RespondConfig("mentions", work, work + "/cp2", "kafka", kafka_options=options), None, None)
    assert read.call_args.kwargs["fmt"] == "kafka" and read.call_args.kwargs["kafka_options"] == options
