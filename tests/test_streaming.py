"""Streaming jobs against the exact batch semantics, with restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from murmur.plans import jobs, streams
from murmur.schemas import POSTS
from murmur.sources.tables import read_table
from murmur.streaming.horizon import (HorizonConfig, dedup_with_watermark, first_sightings_within_horizon,
                                      read_first_sightings, start_horizon_dedup)
from murmur.streaming.hours import close_all_hours, read_hours, write_closed_hours
from murmur.streaming.windows import hourly_mentions, hourly_mentions_stream
from tests.conftest import sf_folder, spark_rows

ROUNDS = 36


@pytest.fixture(scope="module")
def staged(spark):
    """The first poll rounds of the feed, one file per round, in round order."""
    real = read_table(spark, sf_folder("sf0.01"), "posts").filter(F.col("poll_seq") <= ROUNDS)
    # Invented sightings: a post created five days before its round (late,
    # dropped for good even when seen again), and one created a day before
    # (on time, emitted once although seen again later).
    base = real.filter(F.col("poll_seq") == 30).limit(1)
    invented = []
    for new_id, days_back, seq in [("9000000000000000001", 5, 30), ("9000000000000000001", 5, 32),
                                   ("9000000000000000002", 1, 30), ("9000000000000000002", 1, 33)]:
        invented.append(base.select(
            F.lit(new_id).alias("id_str"), "text",
            (F.col("created_at") - F.expr(f"INTERVAL {days_back} DAYS")).alias("created_at"),
            "lang", "is_retweet", F.lit(seq).cast("long").alias("poll_seq"), "user"))
    posts = real
    for extra in invented:
        posts = posts.unionByName(extra)
    posts = posts.cache()
    root = tempfile.mkdtemp(prefix="murmur-rounds-")
    rounds = sorted(r.poll_seq for r in posts.select("poll_seq").distinct().collect())
    for i, r in enumerate(rounds):
        path = os.path.join(root, f"round={r:05d}")
        posts.filter(F.col("poll_seq") == r).coalesce(1).write.parquet(path)
        for dirpath, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(dirpath, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return root, posts, rounds


def _stage_subset(staged, upto):
    root, _, rounds = staged
    sub = tempfile.mkdtemp(prefix="murmur-subset-")
    for r in rounds:
        if r <= upto:
            os.symlink(os.path.join(root, f"round={r:05d}"), os.path.join(sub, f"round={r:05d}"))
    return sub


def test_native_watermark_dedup_equals_batch(spark, staged):
    root, posts, _ = staged
    out = tempfile.mkdtemp(prefix="murmur-native-")
    stream = (spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(root))
    q = (dedup_with_watermark(stream).select("id_str", "created_at", "poll_seq",
                                             F.col("user.id_str").alias("user_id"), "text")
         .writeStream.format("parquet").option("path", out + "/data")
         .option("checkpointLocation", out + "/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    want = first_sightings_within_horizon(posts).select("id_str", "created_at", "poll_seq", "user_id", "text")
    got = spark.read.parquet(out + "/data")
    assert spark_rows(got) == spark_rows(want)
    assert want.count() < posts.select("id_str").distinct().count(), "the horizon should drop some late posts"


@pytest.mark.parametrize("per_trigger", [1, 5, None])
def test_horizon_job_with_restart_equals_batch(spark, staged, per_trigger):
    _, posts, rounds = staged
    half = rounds[len(rounds) // 2]
    work = tempfile.mkdtemp(prefix="murmur-horizon-")
    sub = _stage_subset(staged, half)
    cfg = HorizonConfig(posts_path=sub, out_root=work + "/out", checkpoint=work + "/cp",
                        max_files_per_trigger=per_trigger)
    start_horizon_dedup(spark, cfg).awaitTermination()
    for r in rounds:
        if r > half:
            os.symlink(os.path.join(staged[0], f"round={r:05d}"), os.path.join(sub, f"round={r:05d}"))
    start_horizon_dedup(spark, cfg).awaitTermination()
    start_horizon_dedup(spark, cfg).awaitTermination()
    want = first_sightings_within_horizon(posts).select("id_str", "created_at", "poll_seq", "user_id", "text")
    assert spark_rows(read_first_sightings(spark, cfg)) == spark_rows(want)


def test_hourly_stream_equals_batch(spark, staged):
    root, posts, _ = staged
    out = tempfile.mkdtemp(prefix="murmur-hourly-")
    stream = (spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(root))
    rows = dedup_with_watermark(stream).select("created_at", F.col("user.id_str").alias("user_id"))
    q = (hourly_mentions_stream(rows, horizon=None).writeStream.format("parquet").option("path", out + "/data")
         .option("checkpointLocation", out + "/cp").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    want = hourly_mentions(first_sightings_within_horizon(posts))
    got = spark.read.parquet(out + "/data")
    # Windows still open when the stream stops are not emitted yet; every
    # emitted window is final and equals the batch count.
    got_rows = {r.window_start: tuple(r) for r in got.collect()}
    want_rows = {r.window_start: tuple(r) for r in want.collect()}
    assert got_rows and all(want_rows[k] == v for k, v in got_rows.items())
    assert len(got_rows) == len({k: v for k, v in got_rows.items()})


def test_stream_dedup_survives_restart(spark, staged):
    from murmur.streaming.horizon import dedup_posts
    _, posts, rounds = staged
    half = rounds[len(rounds) // 2]
    work = tempfile.mkdtemp(prefix="murmur-dedup-")
    sub = _stage_subset(staged, half)

    def run():
        stream = spark.readStream.schema(POSTS).option("recursiveFileLookup", True).parquet(sub)
        (dedup_posts(stream).select("id_str").writeStream.format("parquet").option("path", work + "/out")
         .option("checkpointLocation", work + "/cp").trigger(availableNow=True).start().awaitTermination())
    run()
    for r in rounds:
        if r > half:
            os.symlink(os.path.join(staged[0], f"round={r:05d}"), os.path.join(sub, f"round={r:05d}"))
    run()
    ids = [r.id_str for r in spark.read.parquet(work + "/out").collect()]
    assert len(ids) == len(set(ids)) == posts.select("id_str").distinct().count()


@pytest.mark.parametrize("per_trigger", [1, None])
def test_hours_are_stored_once_when_they_close(spark, per_trigger):
    posts = read_table(spark, sf_folder("sf0.001"), "posts")
    rounds = sorted(r.poll_seq for r in posts.select("poll_seq").distinct().collect())
    work = tempfile.mkdtemp(prefix="murmur-hours-")
    cfg = HorizonConfig(posts_path=work + "/feed", out_root=work + "/out", checkpoint=work + "/cp",
                        max_files_per_trigger=per_trigger)
    cuts = [rounds[len(rounds) * i // 6] for i in range(6)] + [rounds[-1] + 1]
    stored = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        posts.filter(f"poll_seq >= {low} and poll_seq < {high}").coalesce(1).write.mode("append").parquet(cfg.posts_path)
        start_horizon_dedup(spark, cfg, after_batch=write_closed_hours).awaitTermination()
        stored.append({tuple(r) for r in read_hours(spark, cfg).collect()})
    close_all_hours(spark, cfg)
    close_all_hours(spark, cfg)
    got = sorted(tuple(r) for r in read_hours(spark, cfg).collect())
    assert got == expected_hours([r.asDict(recursive=True) for r in posts.collect()])
    assert stored[-2] and all(early <= late for early, late in zip(stored, [*stored[1:], set(got)], strict=True))


def expected_hours(posts):
    """Mentions and authors by hour, from a plain reading of the rounds."""
    first, marks, newest = {}, {}, None
    for p in sorted(posts, key=lambda p: p["poll_seq"]):
        # Set by a round's first row, so it holds earlier rounds only.
        marks.setdefault(p["poll_seq"], newest and newest - dt.timedelta(hours=48))
        newest = max(newest or p["created_at"], p["created_at"])
        first.setdefault(p["id_str"], p)
    hours = collections.defaultdict(list)
    for p in first.values():
        mark = marks[p["poll_seq"]]
        if ((mark is None or p["created_at"] >= mark) and p["lang"] == "en" and not p["is_retweet"]
                and p["created_at"] >= dt.datetime(2021, 4, 10)
                and re.search(r"(?<![a-z0-9_])#superleague(?![a-z0-9_])", p["text"].lower())):
            hours[p["created_at"].replace(minute=0, second=0, microsecond=0)].append(p["user"]["id_str"])
    return sorted((h, h + dt.timedelta(hours=1), len(u), len(set(u))) for h, u in hours.items())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_hourly_mentions_of_the_feed(spark, sf):
    posts = [r.asDict(recursive=True) for r in read_table(spark, sf_folder(sf), "posts").collect()]
    got = sorted(tuple(r) for r in streams.mention_counts_hourly_stream(spark, sf_folder(sf)).collect())
    assert got and got == expected_hours(posts)


def test_sliding_sentiment_counts(spark):
    folder = sf_folder("sf0.001")
    want = collections.Counter()
    for r in jobs.respond_to_mentions(spark, folder).collect():
        hour = r.CreatedAT.replace(minute=0, second=0, microsecond=0)
        for back in range(24):
            start = hour - dt.timedelta(hours=back)
            want[start, start + dt.timedelta(hours=24), r.Sentiment] += 1
    got = streams.sentiment_sliding_window(spark, folder).collect()
    assert want and {tuple(r)[:3]: r.posts for r in got} == want
    assert len(got) == len(want)
