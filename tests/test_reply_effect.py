"""Whether replies bring authors back, against a plain search for each post's next one."""

from __future__ import annotations

import collections
import datetime as dt
import random

from murmur.operators import replies
from murmur.plans import consumer
from tests.conftest import sf_folder

WEEK = dt.timedelta(days=7)
COLUMNS = "UserID string, TweetID string, CreatedAT timestamp, Sentiment string, Replied string"


def plain(rows):
    by_author = collections.defaultdict(list)
    for author, post, at, mood, _ in rows:
        if author is not None:
            by_author[author].append((at, post, mood))
    last = max((at for posts in by_author.values() for at, _, _ in posts), default=None)
    found = collections.defaultdict(collections.Counter)
    for author, _, at, mood, replied in rows:
        if author is None or last - at < WEEK:
            continue
        later = min((p for p in by_author[author] if p[0] > at), default=None)
        found[mood, replied]["posts"] += 1
        if later and later[0] - at <= WEEK:
            found[mood, replied].update(["returned", later[2]])
    return {k: (c["posts"], c["returned"], c["returned"] / c["posts"], c["positive"], c["negative"], c["neutral"]) for k, c in found.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r.Sentiment, r.Replied): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_next_posts_match_a_plain_search(spark):
    # Made-up posts: one author writes half of them, many at the same instant, some exactly a week apart.
    rng = random.Random(5)
    start = dt.datetime(2021, 3, 1)
    rows = [(rng.choice(["busy"] * 5 + ["a", "b", "c", "", None]), str(i), start + rng.choice([WEEK / 14, dt.timedelta(minutes=20)]) * rng.randrange(60),
             rng.choice(["positive", "negative", "neutral"]), rng.choice(["Yes", "No"])) for i in range(600)]
    rows += [("weekly", "w1", start, "neutral", "Yes"), ("weekly", "w2", start + WEEK, "positive", "No"),
             ("late", "l1", start, "neutral", "Yes"), ("late", "l2", start + WEEK + dt.timedelta(microseconds=1), "positive", "No")]
    assert as_dict(replies.reply_effect(spark.createDataFrame(rows, COLUMNS))) == plain(rows)
    assert replies.reply_effect(spark.createDataFrame([], COLUMNS)).count() == 0


def test_stored_posts(spark):
    folder = sf_folder("sf0.001")
    rows = [tuple(r) for r in consumer.respond_rows(spark, folder).select("UserID", "TweetID", "CreatedAT", "Sentiment", "Replied").collect()]
    found = as_dict(consumer.reply_effect(spark, folder))
    assert found and found == plain(rows)
