"""Feed analytics against brute-force Python over the collected rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import re

import pytest

from murmur.plans import feed_analytics as fa
from murmur.plans import jobs
from murmur.sources.tables import read_table
from tests.conftest import sf_folder, spark_rows

WORD = r"A-Za-z0-9_"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    folder = sf_folder(request.param)
    posts = [r.asDict(recursive=True) for r in read_table(spark, folder, "posts").collect()]
    first = {}
    for p in sorted(posts, key=lambda r: r["poll_seq"]):
        first.setdefault(p["id_str"], p)
    lex = {r.word: r.weight for r in read_table(spark, folder, "lexicon").collect()}
    return folder, posts, list(first.values()), lex


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.date()


def tags_of(text):
    return {m.lower() for m in re.findall(rf"(?<![{WORD}])#[{WORD}]+", text or "")}


def test_trending_hashtags(spark, data):
    folder, _, first, _ = data
    per = collections.Counter()
    for p in first:
        for t in tags_of(p["text"]):
            per[(utc_day(p["created_at"]), t)] += 1
    by_day = collections.defaultdict(list)
    for (d, t), n in per.items():
        by_day[d].append((-n, t))
    want = set()
    for d, items in by_day.items():
        for rank, (neg, t) in enumerate(sorted(items)[:10], 1):
            want.add((d, rank, t, -neg))
    got = {tuple(r) for r in fa.trending_hashtags_daily(spark, folder).collect()}
    assert got == want


def test_top_mentions_and_domains(spark, data):
    folder, _, first, _ = data
    men = collections.Counter()
    dom = collections.Counter()
    for p in first:
        text = p["text"] or ""
        for m in {x.lower() for x in re.findall(rf"(?<![{WORD}])@([{WORD}]+)", text)}:
            men[m] += 1
        doms = set()
        for link in re.findall(r"(?i)https?://\S+", text):
            d = re.split(r"[/?#:]", link.split("//", 1)[1], maxsplit=1)[0].lower()
            if d:
                doms.add(d)
        for d in doms:
            dom[d] += 1
    want_m = [(i, n, c) for i, (n, c) in enumerate(sorted(men.items(), key=lambda x: (-x[1], x[0]))[:20], 1)]
    want_d = [(i, n, c) for i, (n, c) in enumerate(sorted(dom.items(), key=lambda x: (-x[1], x[0]))[:20], 1)]
    assert [tuple(r) for r in fa.top_mentioned_accounts(spark, folder).orderBy("rank").collect()] == want_m
    assert [tuple(r) for r in fa.top_link_domains(spark, folder).orderBy("rank").collect()] == want_d


def test_cooccurrence(spark, data):
    folder, _, first, _ = data
    want = collections.Counter()
    for p in first:
        tags = sorted(tags_of(p["text"]))
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                want[(tags[i], tags[j])] += 1
    got = {(r.tag_a, r.tag_b): r.posts for r in fa.hashtag_cooccurrence(spark, folder).collect()}
    assert got == dict(want)


def test_copy_paste(spark, data):
    folder, _, first, _ = data
    groups = collections.defaultdict(list)
    for p in first:
        groups[" ".join((p["text"] or "").lower().split())].append(p)
    want = {}
    for k, ps in groups.items():
        users = {p["user"]["id_str"] for p in ps}
        if len(users) >= 3:
            times = [p["created_at"] for p in ps]
            want[k] = (len({p["id_str"] for p in ps}), len(users), min(times), max(times))
    got = {r.norm_text: (r.posts, r.authors, r.first_seen, r.last_seen)
           for r in fa.copy_paste_campaigns(spark, folder).collect()}
    assert got == want


def test_sessions(spark, data):
    folder, _, first, _ = data
    by_user = collections.defaultdict(list)
    for p in first:
        by_user[p["user"]["id_str"]].append(p["created_at"])
    gap = dt.timedelta(minutes=30)
    want = set()
    for u, times in by_user.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                want.add((u, start, last + gap, n))
                start, last, n = t, t, 1
        want.add((u, start, last + gap, n))
    assert {tuple(r) for r in fa.author_sessions(spark, folder).collect()} == want


def _order(p):
    return (p["poll_seq"], p["created_at"], int(p["id_str"]))


def test_profile_history_and_growth(spark, data):
    folder, posts, _, _ = data
    by_user = collections.defaultdict(list)
    for p in posts:
        by_user[p["user"]["id_str"]].append(p)
    hist, growth = set(), set()
    for u, ps in by_user.items():
        ps.sort(key=_order)
        versions, prev = [], object()
        for p in ps:
            attrs = (p["user"]["screen_name"], p["user"]["location"], p["user"]["verified"])
            if attrs != prev:
                versions.append((attrs, p["poll_seq"]))
                prev = attrs
        for i, (attrs, seq) in enumerate(versions):
            nxt = versions[i + 1][1] if i + 1 < len(versions) else None
            hist.add((u, *attrs, seq, nxt, nxt is None))
        known = [p for p in ps if p["user"]["followers_count"] is not None]
        if len({(p["id_str"], p["poll_seq"]) for p in known}) >= 2:
            a, b = known[0]["user"]["followers_count"], known[-1]["user"]["followers_count"]
            growth.add((u, a, b, b - a))
    assert {tuple(r) for r in jobs.author_profile_history(spark, folder).collect()} == hist
    assert {tuple(r) for r in fa.follower_growth(spark, folder).collect()} == growth


def test_profile_history_in_parts_equals_whole(spark, data, scratch_dir):
    folder, posts, _, _ = data
    feed = read_table(spark, folder, "posts")
    rounds = sorted({p["poll_seq"] for p in posts})
    root = f"{scratch_dir}/history-{os.path.basename(folder)}"
    cuts = [rounds[0], rounds[len(rounds) // 3], rounds[len(rounds) // 2], rounds[-1] + 1]
    for low, high in zip(cuts, cuts[1:], strict=False):
        jobs.extend_history(spark, feed.filter(f"poll_seq >= {low} and poll_seq < {high}"), root)
    assert spark_rows(jobs.read_history(spark, root)) == spark_rows(jobs.author_profile_history(spark, folder))


def score_words(text, lex):
    toks = re.findall(r"[a-z]+", (text or "").lower())
    s = m = 0
    for i, t in enumerate(toks):
        if t in lex:
            w = lex[t]
            s += -w if i > 0 and toks[i - 1] in ("not", "no", "never") else w
            m += 1
    return s, m


def test_polarity_histogram_and_coverage(spark, data):
    folder, _, first, lex = data
    hist = collections.Counter()
    unmatched = collections.Counter()
    cov = collections.defaultdict(lambda: [0, 0])
    for p in first:
        s, m = score_words(p["text"], lex)
        idx = min(math.floor(s / (10 * m)), 9) if m else 0
        hist[idx] += 1
        unmatched[idx] += m == 0
        cov[p["lang"]][0] += 1
        cov[p["lang"]][1] += m >= 1
    got = {round(r.bucket_low * 10): (r.posts, r.unmatched) for r in fa.polarity_histogram(spark, folder).collect()}
    assert got == {k: (hist[k], unmatched[k]) for k in hist}
    got_cov = {r.lang: (r.posts, r.matched) for r in fa.lexicon_coverage(spark, folder).collect()}
    assert got_cov == {k: tuple(v) for k, v in cov.items()}


def test_volume_anomaly(spark, data):
    folder, posts, _, _ = data
    since = dt.datetime(2021, 4, 10)
    ids = {}
    for p in posts:
        t = p["text"].lower()
        if (p["lang"] == "en" and p["created_at"] >= since and not p["is_retweet"]
                and re.search(r"(?<![a-z0-9_])#superleague(?![a-z0-9_])", t)):
            ids[p["id_str"]] = utc_day(p["created_at"])
    counts = collections.Counter(ids.values())
    days = []
    d = min(counts)
    while d <= max(counts):
        days.append(d)
        d += dt.timedelta(days=1)
    got = {r.day: r for r in fa.mention_volume_anomaly(spark, folder).collect()}
    assert set(got) == set(days)
    for i, d in enumerate(days):
        r = got[d]
        assert r.mentions == counts[d]
        if i < 7:
            assert r.mean_prev7 is None and r.z is None and r.is_spike is False
        else:
            prev = [counts[x] for x in days[i - 7:i]]
            mean = sum(prev) / 7
            std = math.sqrt(sum((x - mean) ** 2 for x in prev) / 7)
            assert math.isclose(r.mean_prev7, mean, abs_tol=1e-9)
            assert math.isclose(r.std_prev7, std, abs_tol=1e-9)
            z = (counts[d] - mean) / std if std else None
            assert (r.z is None) == (z is None)
            assert r.is_spike == (z is not None and z > 3)


def test_sessions_hand_cases(spark):
    from murmur.operators.authors import sessions
    # Invented sightings: a chain of posts 20 minutes apart across midnight,
    # a post exactly 30 minutes after the last (a new session), and two posts
    # at the same instant.
    t0 = dt.datetime(2021, 4, 10, 23, 0)
    times = [t0 + dt.timedelta(minutes=20 * i) for i in range(6)]
    times += [times[-1] + dt.timedelta(minutes=30), times[-1] + dt.timedelta(minutes=30)]
    rows = [(str(i), {"id_str": "u"}, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id_str string, user struct<id_str:string>, created_at timestamp")
    got = sorted(tuple(r) for r in sessions(df, 30).collect())
    gap = dt.timedelta(minutes=30)
    assert got == [("u", times[0], times[5] + gap, 6), ("u", times[6], times[6] + gap, 2)]


def _mention_first(posts):
    since = dt.datetime(2021, 4, 10)
    rows = [p for p in posts if p["lang"] == "en" and p["created_at"] >= since and not p["is_retweet"]
            and re.search(r"(?<![a-z0-9_])#superleague(?![a-z0-9_])", p["text"].lower())]
    first = {}
    for p in sorted(rows, key=lambda r: r["poll_seq"]):
        first.setdefault(p["id_str"], p)
    return list(first.values())


def test_unmatched_words(spark, data):
    folder, posts, _, lex = data
    counts = collections.Counter()
    for p in _mention_first(posts):
        counts.update({t for t in re.findall(r"[a-z]+", p["text"].lower()) if t not in lex})
    want = [(i, t, c) for i, (t, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:50], 1)]
    assert [tuple(r) for r in fa.unmatched_word_topk(spark, folder).orderBy("rank").collect()] == want


def test_hot_authors_and_daily_rank(spark, data):
    folder, _, first, _ = data
    per = collections.Counter(p["user"]["id_str"] for p in first)
    top = sorted(per.items(), key=lambda x: (-x[1], x[0]))[:10]
    total = len(first)
    got = [tuple(r) for r in fa.hot_author_share(spark, folder).orderBy("rank").collect()]
    cum = 0.0
    for (rank, user, posts, share, cshare), (u, c) in zip(got, top):
        cum += c / total
        assert (user, posts) == (u, c) and math.isclose(share, c / total) and math.isclose(cshare, cum)
    assert len(got) == len(top)
    daily = collections.Counter((utc_day(p["created_at"]), p["user"]["id_str"]) for p in first)
    want = set()
    for (d, u), c in daily.items():
        rank = 1 + sum(1 for (d2, _), c2 in daily.items() if d2 == d and c2 > c)
        if rank <= 5:
            want.add((d, u, c, rank))
    assert {tuple(r) for r in fa.author_daily_rank(spark, folder).collect()} == want


def test_language_daily_and_ledger(spark, data):
    folder, posts, first, _ = data
    want = collections.defaultdict(lambda: [0, 0, 0])
    for p in first:
        w = want[(utc_day(p["created_at"]), p["lang"])]
        w[0] += 1
        w[1] += p["is_retweet"] is True
        w[2] += p["is_retweet"] is not True
    got = {(r.day, r.lang): [r.posts, r.retweets, r.originals] for r in fa.posts_by_language_daily(spark, folder).collect()}
    assert got == dict(want)
    lines = [r.line for r in read_table(spark, folder, "seen_ids").collect()]
    ledger = {re.sub(r"[ \t\r\n]+$", "", x) for x in lines} - {""}
    feed_ids = {p["id_str"] for p in posts}
    r = fa.ledger_reconciliation(spark, folder).first()
    inside = len(ledger & feed_ids)
    assert (r.ledger_ids, r.feed_ids, r.in_feed, r.not_in_feed) == (len(ledger), len(feed_ids), inside,
                                                                   len(ledger) - inside)
    assert math.isclose(r.handled_share, inside / len(feed_ids))
