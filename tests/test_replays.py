"""Restarts, replays and upserts: jobs run twice or in parts give the same
stored result as one run."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from murmur.operators import authors, feed
from murmur.plans import consumer, jobs
from murmur.sources.ledger import read_seen_ids
from murmur.sources.tables import read_table
from murmur.streaming.producer import IngestConfig, start_ingest
from murmur.streaming.responder import RespondConfig, read_stored_results, start_responder
from tests.conftest import sf_folder, spark_rows


def _chunks(spark, folder, parts):
    posts = read_table(spark, folder, "posts")
    root = tempfile.mkdtemp(prefix="murmur-feed-")
    bounds = [0, 150, 300, 10_000][: parts + 1] if parts == 3 else [0, 250, 10_000]
    paths = []
    for i in range(len(bounds) - 1):
        p = os.path.join(root, f"chunk={i}")
        posts.filter((F.col("poll_seq") >= bounds[i]) & (F.col("poll_seq") < bounds[i + 1])).coalesce(1) \
            .write.parquet(p)
        paths.append(p)
    return root, paths


def test_producer_resumes_without_repeats(spark):
    folder = sf_folder("sf0.01")
    root, paths = _chunks(spark, folder, 2)
    feed_dir = tempfile.mkdtemp(prefix="murmur-landing-")
    work = tempfile.mkdtemp(prefix="murmur-ingest-")
    cfg = IngestConfig(posts_path=feed_dir, topic_path=work + "/topic", ledger_root=work + "/ledger",
                       checkpoint=work + "/cp")
    seed = feed.clean_ledger(read_table(spark, folder, "seen_ids"))
    os.symlink(paths[0], os.path.join(feed_dir, "chunk=0"))
    start_ingest(spark, cfg, seed).awaitTermination()
    os.symlink(paths[1], os.path.join(feed_dir, "chunk=1"))
    start_ingest(spark, cfg, seed).awaitTermination()
    start_ingest(spark, cfg, seed).awaitTermination()
    got = jobs.published_records(spark, cfg.topic_path)
    ids = [r.tweetID for r in got.select("tweetID").collect()]
    assert len(ids) == len(set(ids))
    assert spark_rows(got) == spark_rows(jobs.ingest_mentions(spark, folder))


def test_responder_with_sender_and_replay(spark):
    folder = sf_folder("odd")
    work = tempfile.mkdtemp(prefix="murmur-respond-")
    sent = tempfile.mkdtemp(prefix="murmur-sent-")

    def sender(pdf: pd.DataFrame) -> pd.DataFrame:
        # Test sender: no network; fails for ids divisible by 17 and records
        # every call so repeats can be counted.
        pdf[["tweetID"]].to_csv(os.path.join(sent, f"{os.getpid()}-{id(pdf)}-{len(os.listdir(sent))}.csv"),
                                index=False)
        fail = pdf["tweetID"].map(lambda t: int(t) % 17 == 0)
        return pd.DataFrame({"tweetID": pdf["tweetID"], "ok": ~fail,
                             "error_code": fail.map(lambda f: 187 if f else None)})

    lex, rec = read_table(spark, folder, "lexicon"), read_table(spark, folder, "receipts")
    cfg = RespondConfig(topic_path=folder + "/messages.parquet", out_root=work, checkpoint=work + "/cp")
    start_responder(spark, cfg, lex, rec, sender=sender).awaitTermination()
    first = spark_rows(read_stored_results(spark, cfg))

    def sends():
        frames = [pd.read_csv(os.path.join(sent, f), dtype=str) for f in os.listdir(sent)]
        return pd.concat(frames)["tweetID"].tolist() if frames else []
    once = sends()
    assert len(once) == len(set(once))
    stored = {r.TweetID: r.Replied for r in read_stored_results(spark, cfg).collect()}
    prior_ok = {r.tweetID for r in rec.filter("ok").collect()}
    for t in once:
        assert stored[t] == ("No" if int(t) % 17 == 0 and t not in prior_ok else "Yes")

    # Replay the same offsets with a fresh checkpoint: delivered replies are
    # not sent again, only failures are retried, and no post is stored twice.
    cfg2 = RespondConfig(topic_path=cfg.topic_path, out_root=work, checkpoint=work + "/cp2")
    start_responder(spark, cfg2, lex, rec, sender=sender).awaitTermination()
    twice = sends()
    again = list(twice)
    delivered = {t for t in once if int(t) % 17 != 0}
    counts = pd.Series(again).value_counts()
    assert all(counts[t] == 1 for t in delivered)
    assert spark_rows(read_stored_results(spark, cfg2)) == first
    assert read_stored_results(spark, cfg2).select("TweetID").distinct().count() == len(first)
    assert len(first) == consumer.respond_rows(spark, folder).count()


def test_new_checkpoint_over_stored_results_adds_only_new_posts(spark):
    folder = sf_folder("odd")
    messages = read_table(spark, folder, "messages")
    lexicon, receipts = read_table(spark, folder, "lexicon"), read_table(spark, folder, "receipts")
    topic, work = (tempfile.mkdtemp(prefix="murmur-replay-") for _ in range(2))
    messages.filter("offset % 3 < 2").repartition(3).write.parquet(topic + "/a")
    # Three batches at first, then everything again in one, with messages that are new.
    cfg = RespondConfig(topic_path=topic + "/*", out_root=work, checkpoint=work + "/cp", max_per_trigger=1)
    start_responder(spark, cfg, lexicon, receipts).awaitTermination()
    before = spark_rows(read_stored_results(spark, cfg))
    messages.filter("offset % 3 = 2").write.parquet(topic + "/b")
    again = RespondConfig(topic_path=topic + "/*", out_root=work, checkpoint=work + "/cp2")
    start_responder(spark, again, lexicon, receipts).awaitTermination()
    stored = spark_rows(read_stored_results(spark, again))
    assert set(before) < set(stored)
    assert sorted(r[4] for r in stored) == sorted(r.TweetID for r in consumer.respond_rows(spark, folder).collect())


def test_ledger_text_files_seed_the_producer(spark):
    posts = read_table(spark, sf_folder("odd"), "posts")
    known = [r[0] for r in feed.new_mention_records(posts).select("tweetID").limit(20).collect()]
    work = tempfile.mkdtemp(prefix="murmur-seed-")
    with open(work + "/seen.txt", "w") as out:
        out.writelines(f"{i} \t\r\n" for i in [*known, ""])
    cfg = IngestConfig(posts_path=sf_folder("odd") + "/posts.parquet", topic_path=work + "/topic", ledger_root=work + "/ledger", checkpoint=work + "/cp")
    assert read_seen_ids(spark, work + "/none.txt").count() == 0
    start_ingest(spark, cfg, read_seen_ids(spark, work + "/seen.txt")).awaitTermination()
    published = {r.tweetID for r in jobs.published_records(spark, cfg.topic_path).collect()}
    assert published == {r[0] for r in feed.new_mention_records(posts).select("tweetID").collect()} - set(known)


def test_profiles_upserted_in_halves(spark):
    folder = sf_folder("odd")
    posts = read_table(spark, folder, "posts")
    one = tempfile.mkdtemp(prefix="murmur-prof-")
    two = tempfile.mkdtemp(prefix="murmur-prof-")
    jobs.upsert_profiles(spark, posts, one)
    jobs.upsert_profiles(spark, posts.filter("poll_seq < 300"), two)
    jobs.upsert_profiles(spark, posts.filter("poll_seq >= 300"), two)
    assert spark_rows(jobs.read_profiles(spark, one)) == spark_rows(jobs.read_profiles(spark, two))
    assert spark_rows(jobs.read_profiles(spark, one)) == spark_rows(
        authors.latest_profiles(posts).select(*authors.PUBLIC_PROFILE_COLUMNS))


def test_merge_twice_changes_nothing(spark):
    from murmur.operators import results
    folder = sf_folder("odd")
    latest = results.latest_per_tweet(read_table(spark, folder, "results"))
    rec = read_table(spark, folder, "receipts")
    once = results.merge_receipts(latest, rec)
    assert spark_rows(results.merge_receipts(once, rec)) == spark_rows(once)
