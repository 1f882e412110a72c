"""Consumer plans against a plain-Python reading of the topic and receipts."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest

from murmur.plans import consumer as c
from murmur.sources.tables import read_table
from tests.conftest import sf_folder

REQUIRED = ["tweetID", "tweetText", "username", "userID", "location", "tweetDate", "followers"]
LEX_TEMPLATES = {"positive": "Football is for the people ", "negative": "You got that right! ",
                 "neutral": "You've picked the wrong time to stay on the fence "}


def classify(value):
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text)
        if isinstance(obj, str):
            obj = json.loads(obj)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(k not in obj for k in REQUIRED):
        return "missing_key", None
    if obj["tweetID"] is None or obj["tweetText"] is None or obj["username"] is None:
        return "null_field", None
    f = obj["followers"]
    if f is not None and (not isinstance(f, int) or isinstance(f, bool)):
        return "bad_type", None
    try:
        when = dt.datetime.fromisoformat(obj["tweetDate"])
        if when.tzinfo is None:
            raise ValueError
    except (TypeError, ValueError):
        return "bad_type", None
    obj["tweetDate"] = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None, obj


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    folder = sf_folder(request.param)
    msgs = [r.asDict() for r in read_table(spark, folder, "messages").collect()]
    for m in msgs:
        m["reason"], m["record"] = classify(m["value"])
    receipts = [r.asDict() for r in read_table(spark, folder, "receipts").collect()]
    return folder, msgs, receipts


def first_records(msgs):
    first = {}
    for m in sorted((m for m in msgs if m["reason"] is None), key=lambda m: (m["partition"], m["offset"])):
        first.setdefault(m["record"]["tweetID"], m["record"])
    return first


def test_decode_and_quarantine(spark, data):
    folder, msgs, _ = data
    want_bad = collections.Counter((m["partition"], m["offset"], m["reason"]) for m in msgs if m["reason"])
    got_bad = collections.Counter((r.partition, r.offset, r.reason) for r in c.quarantine_bad_messages(spark, folder).collect())
    assert got_bad == want_bad
    keys = ["userID", "username", "location", "followers", "friends", "statuses_count", "user_popularity",
            "tweetID", "tweetText", "tweetDate"]
    want = collections.Counter((m["partition"], m["offset"], *[m["record"].get(k) for k in keys])
                               for m in msgs if m["reason"] is None)
    got = collections.Counter(tuple(r) for r in c.decode_topic_messages(spark, folder).collect())
    assert got == want


def test_reply_status_and_receipts(spark, data):
    folder, msgs, receipts = data
    ids = set(first_records(msgs))
    distinct = {tuple(sorted(r.items())) for r in receipts}
    drows = [dict(x) for x in distinct]
    attempts = collections.Counter(r["tweetID"] for r in drows)
    ok_ids = {r["tweetID"] for r in receipts if r["ok"]}
    want = {i: ("Yes" if i in ok_ids else "No", attempts.get(i, 0)) for i in ids}
    got = {r.tweetID: (r.Replied, r.attempts) for r in c.reply_status_from_receipts(spark, folder).collect()}
    assert got == want

    latest = {}
    for r in drows:
        key = (r["sent_at"], r["ok"], -(r["error_code"] if r["error_code"] is not None else -10**9))
        if r["tweetID"] not in latest or key > latest[r["tweetID"]][0]:
            latest[r["tweetID"]] = (key, r)
    want_latest = {i: (r["sent_at"], r["ok"], r["error_code"], i in ok_ids, attempts[i]) for i, (_, r) in latest.items()}
    got_latest = {r.tweetID: (r.last_sent_at, r.ok, r.error_code, r.ever_ok, r.attempts)
                  for r in c.receipt_latest_state(spark, folder).collect()}
    assert got_latest == want_latest

    fails = collections.defaultdict(list)
    for r in drows:
        if not r["ok"]:
            fails[(r["sent_at"].date(), r["error_code"])].append(r["tweetID"])
    want_fail = {k: (len(v), len(set(v))) for k, v in fails.items()}
    got_fail = {(r.day, r.error_code): (r.failures, r.posts) for r in c.reply_failure_codes(spark, folder).collect()}
    assert got_fail == want_fail


def percentile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_publish_delay_and_redelivery(spark, data):
    folder, msgs, _ = data
    per_day = collections.defaultdict(list)
    for m in msgs:
        if m["reason"] is None:
            per_day[m["timestamp"].date()].append((m["timestamp"] - m["record"]["tweetDate"]).total_seconds())
    got = {r.day: r for r in c.topic_publish_delay(spark, folder).collect()}
    assert set(got) == set(per_day)
    for d, vals in per_day.items():
        r = got[d]
        assert r.messages == len(vals)
        assert math.isclose(r.p50, percentile(vals, 0.5), abs_tol=1e-6)
        assert math.isclose(r.p99, percentile(vals, 0.99), abs_tol=1e-6)
        assert math.isclose(r.max_delay, max(vals), abs_tol=1e-6)
    pos = collections.defaultdict(set)
    vals = collections.defaultdict(set)
    ts = collections.defaultdict(list)
    for m in msgs:
        if m["reason"] is None:
            t = m["record"]["tweetID"]
            pos[t].add((m["partition"], m["offset"]))
            vals[t].add(bytes(m["value"]))
            ts[t].append(m["timestamp"])
    want = {t: (len(p), len(vals[t]), min(o for _, o in p), max(o for _, o in p), min(ts[t]))
            for t, p in pos.items() if len(p) > 1}
    got_r = {r.tweetID: (r.deliveries, r.distinct_values, r.first_offset, r.last_offset, r.first_ts)
             for r in c.topic_redelivery_audit(spark, folder).collect()}
    assert got_r == want


def test_outbox_latency_and_hour_join(spark, data):
    folder, msgs, receipts = data
    first = first_records(msgs)
    ok = collections.defaultdict(list)
    for r in receipts:
        if r["ok"]:
            ok[r["tweetID"]].append(r["sent_at"])
    box = {r.tweetID: r for r in c.compose_reply_outbox(spark, folder).collect()}
    assert set(box) == {i for i in first if i not in ok}
    for i, r in box.items():
        assert r.username == first[i]["username"]
        assert r.reply == LEX_TEMPLATES[r.sentiment] + first[i]["username"]
    sentiment = {r.TweetID: r.Sentiment for r in c.respond_rows(spark, folder).collect()}
    lat = collections.defaultdict(list)
    for i, rec in first.items():
        if i in ok:
            lat[sentiment[i]].append((min(ok[i]) - rec["tweetDate"]).total_seconds())
    got = {r.Sentiment: r for r in c.reply_latency(spark, folder).collect()}
    assert set(got) == set(lat)
    for s, vals in lat.items():
        assert got[s].replies == len(vals)
        assert math.isclose(got[s].p50, percentile(vals, 0.5), abs_tol=1e-6)
        assert math.isclose(got[s].p90, percentile(vals, 0.9), abs_tol=1e-6)
    want = set()
    for i, rec in first.items():
        for t in set(ok.get(i, [])):
            if rec["tweetDate"] <= t <= rec["tweetDate"] + dt.timedelta(hours=1):
                want.add((i, rec["tweetDate"], t, (t - rec["tweetDate"]).total_seconds()))
    assert {tuple(r) for r in c.reply_within_hour_join(spark, folder).collect()} == want
