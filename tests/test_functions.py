"""Hand-computed cases for the column functions and the message codec."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from murmur.functions.popularity import follower_ratio, popularity_class
from murmur.functions.text import hashtags, link_domains, mentions, mentions_term, tokens
from murmur.operators import messages as msg
from murmur.operators.scoring import score_texts
from murmur.schemas import RECORD, RECORD_KEYS

LEXICON = [("best", 100), ("great", 80), ("good", 60), ("love", 40), ("hate", -40), ("bad", -60),
           ("stupid", -80), ("terrible", -100), ("okay", 0), ("so-so", -5)]


def test_popularity_cases(spark):
    cases = [
        (50, 100, True, 0.0, "Spammer/Normal"),
        (51, 100, False, 1.0, "Conversationalist"),
        (149, 100, True, 1.0, "Conversationalist"),
        (150, 100, True, 2.0, "Verified Celebrity"),
        (250, 100, False, 2.0, "Potential Celebrity"),
        (300, 100, None, 3.0, "Spammer/Normal"),
        (1000000, 0, True, 0.0, "Spammer/Normal"),
        (None, 100, False, 0.0, "Spammer/Normal"),
        (100, None, True, 0.0, "Spammer/Normal"),
        (50, 100, False, 0.0, "Spammer/Normal"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "f bigint, fr bigint, v boolean")
    r = follower_ratio(F.col("f"), F.col("fr"))
    got = df.select(r.alias("r"), popularity_class(r, F.col("v")).alias("c")).collect()
    assert [(x.r, x.c) for x in got] == [(c[3], c[4]) for c in cases]


def test_sentiment_cases(spark):
    texts = [("1", "GREAT match!", 0.8, "positive"), ("2", "not good", -0.6, "negative"),
             ("3", "not bad", 0.6, "positive"), ("4", "good and bad", 0.0, "neutral"),
             ("5", "great but terrible", -0.1, "negative"), ("6", "match today", 0.0, "neutral"),
             ("7", "", 0.0, "neutral"), ("8", None, 0.0, "neutral"),
             ("9", "never-okay, so-so", 0.0, "neutral"), ("10", "No LOVE lost; hate", -0.4, "negative")]
    df = spark.createDataFrame([(t[0], t[1]) for t in texts], "id string, text string")
    lex = spark.createDataFrame(LEXICON, "word string, weight int")
    got = {r.id: (round(r.polarity, 9), r.sentiment) for r in score_texts(df, "id", "text", lex).collect()}
    assert got == {t[0]: (t[2], t[3]) for t in texts}
    matches = {r.id: r.matches for r in score_texts(df, "id", "text", lex).collect()}
    assert matches["9"] == 1 and matches["7"] == 0


def test_every_text_keeps_its_row_whatever_the_lexicon_holds(spark):
    # Made up for the test: a repeated id, one without a value, and texts that hold no word or no known word.
    df = spark.createDataFrame([("1", "good day"), ("1", "good day"), (None, "odd"), ("2", None), ("3", "12"), ("4", "day no good good")], "id string, text string")
    lex = spark.createDataFrame([("good", 60), ("good", 20), ("day", None), (None, 5)], "word string, weight int")
    got = sorted((str(r.id), r.matches, r.score_sum) for r in score_texts(df, "id", "text", lex).collect())
    assert got == [("1", 4, 160), ("2", 0, 0), ("3", 0, 0), ("4", 4, 0), ("None", 0, 0)]


def test_term_boundaries(spark):
    rows = [("#SuperLeague!", True), ("(#superleague)", True), ("#SuperLeagueOut", False),
            ("#SuperLeague_", False), ("x#SuperLeague", False), ("＃SuperLeague", False),
            ("#SUPERLEAGUE", True), ("end #superleague", True), ("#superleague\nnext", True)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    got = df.select(mentions_term(F.col("t"), "#SuperLeague").alias("m"), "want").collect()
    assert all(r.m == r.want for r in got)


def test_hashtags_mentions_domains(spark):
    df = spark.createDataFrame([Row(t="#A #a x#b (#C_1) ＃D #e#f @Bob,@bob a@c "
                                      "https://Ex.COM/p?q HTTP://x.org:80 http:// https://y.io#z")])
    r = df.select(hashtags("t").alias("h"), mentions("t").alias("m"), link_domains("t").alias("d")).first()
    assert sorted(r.h) == ["#a", "#c_1", "#e"]
    assert r.m == ["bob"]
    assert sorted(r.d) == ["ex.com", "x.org", "y.io"]
    assert df.select(tokens(F.lit("Isn't it GREAT-ish? 42x")).alias("k")).first().k == \
        ["isn", "t", "it", "great", "ish", "x"]


def _record(**over):
    base = {"userID": "1", "username": "u", "location": None, "followers": 5, "friends": 3,
            "statuses_count": 9, "user_popularity": "Spammer/Normal", "tweetID": "10",
            "tweetText": "hi", "tweetDate": "2021-04-10T01:02:03+00:00"}
    base.update(over)
    return base


def _twice(obj) -> bytes:
    return json.dumps(json.dumps(obj)).encode("utf-8")


def test_message_classification(spark):
    # Invented topic messages covering each rejection reason.
    no_key = _record()
    del no_key["location"]
    no_friends = _record()
    del no_friends["friends"]
    cases = [
        (0, _twice(_record()), None),
        (1, json.dumps(_record()).encode(), None),
        (2, _twice(no_friends), None),
        (3, _twice(_record(extra=1)), None),
        (4, None, "null_value"),
        (5, b"\xff\xfe" + _twice(_record())[2:], "invalid_utf8"),
        (6, _twice(_record())[:40], "bad_json"),
        (7, b'"just text"', "bad_json"),
        (8, _twice(no_key), "missing_key"),
        (9, _twice(_record(tweetID=None)), "null_field"),
        (10, _twice(_record(followers="12.5k")), "bad_type"),
        (11, _twice(_record(tweetDate="yesterday")), "bad_type"),
        (12, _twice(_record(tweetDate="2021-04-10T01:02:03")), "bad_type"),
        (13, _twice(_record(followers=None)), None),
    ]
    df = spark.createDataFrame([(i, 0, dt.datetime(2021, 4, 10), None, v, "mentions") for i, v, _ in cases],
                               "offset bigint, partition int, timestamp timestamp, key binary, value binary, "
                               "topic string")
    got = {r.offset: r.reason for r in msg.classify_messages(df).collect()}
    assert got == {i: want for i, _, want in cases}
    assert msg.decode_messages(df).count() + msg.quarantine_messages(df).count() == len(cases)


def test_encode_decode_round_trip(spark):
    # Invented records with awkward text and microsecond times.
    rows = [
        ("1", 'quote " and \\ backslash', None, 1, None, 3, "Conversationalist", "100",
         "line\nbreak\ttab ⚽\U0001f600", dt.datetime(2021, 4, 10, 1, 2, 3, 123456)),
        ("2", "", "", None, 0, None, None, "101", "", dt.datetime(2021, 4, 10, 1, 2, 3)),
        ("3", "é中", "Zürich", 9223372036854775807, -1, 0, "x", "102", "{\"a\": [1]}",
         dt.datetime(2021, 7, 1, 23, 59, 59, 1)),
    ]
    records = spark.createDataFrame(rows, RECORD)
    encoded = msg.encode_records(records)
    assert all(r.key is None for r in encoded.collect())
    topic = encoded.select(F.monotonically_increasing_id().alias("offset"), F.lit(0).alias("partition"),
                           F.current_timestamp().alias("timestamp"), "key", "value", F.lit("t").alias("topic"))
    back = msg.decode_messages(topic).select(*RECORD_KEYS)
    assert sorted(back.collect()) == sorted(records.collect())
    first = json.loads(encoded.first().value.decode("utf-8"))
    assert isinstance(first, str) and set(json.loads(first)) == set(RECORD_KEYS)


def test_term_with_a_backslash_is_matched(spark):
    from murmur.functions.text import mentions_term
    df = spark.createDataFrame([("see c:\\temp now",), ("see c:temp now",)], "text string")
    assert [r[0] for r in df.select(mentions_term(F.col("text"), "C:\\temp")).collect()] == [True, False]


def test_decoding_is_strict_about_json_and_wide_about_times(spark):
    # Made-up messages around one valid record.
    record = ('{"userID":"1","username":"u","location":null,"followers":2,"friends":3,"statuses_count":4,'
              '"user_popularity":"low","tweetID":"9","tweetText":"hi","tweetDate":"%s"}')
    good = record % "2021-04-19T10:00:00+00:00"
    cases = {good: None, good + " x": "bad_json", good + good: "bad_json", good.replace('"', "'"): "bad_json",
             record % "2021-04-19T10:00:00+00": None, record % "2021-04-19T10:00+00:00": None,
             record % "2021-04-19T10:00:00.1234567Z": None, record % "2021-04-19T10:00:00": "bad_type"}
    # Brackets behind the object, in one layer and in two.
    cases |= {text: "bad_json" for tail in ("] x", "] [", ",0] x") for text in (good + tail, json.dumps(good + tail), json.dumps(good) + tail)}
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(cases)], "offset int, value binary")
    got = {r.offset: r.reason for r in msg.classify_messages(df).collect()}
    assert got == dict(enumerate(cases.values()))


def test_each_message_is_parsed_at_most_twice(spark):
    df = spark.createDataFrame([(0, 0, b"{}")], "partition int, offset long, value binary").selectExpr(
        "*", "timestamp_seconds(0) AS timestamp")
    plan = msg.decode_messages(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 2
