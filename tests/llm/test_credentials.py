"""Secret scans; every credential here is made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from murmur.llm import credentials
from tests.llm.test_corpus import ODD, odd

PATTERNS = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def plain_spans(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(k), m.end()) for k, (pattern, group, least) in PATTERNS.items()
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return [(kinds[k], start, end) for start, k, end in sorted(found)]


def random_texts(seed, n):
    rng = random.Random(seed)
    parts = ["token", "Api_Key", "PASSWORD", "passwd", " = ", ":", "=", '"', "'", " ", "\n", " ", "é", "漢", "ſecret", "AKIA", "AKIAAKIA",
             "abc", "0a1b2c", "ABCDEFGH12345678", "deadbeef" * 3, "x", "."]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)]


def test_patterns_match_plain_search_and_stay(spark):
    texts = [*random_texts(1, 1500), None, "", "é" * 5 + "deadbeef" * 3 * 1000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in credentials.scan(df).collect():
        assert [tuple(s) for s in r.secrets if s.kind != "tagged"] == plain_spans(texts[r.doc_id])
        assert r.secrets == sorted(r.secrets, key=lambda s: (s.start, credentials.KINDS.index(s.kind)))
        own = [s for s in r.secrets if s.kind == "tagged"]
        assert all(t.end <= s.start or s.end <= t.start for t in own for s in r.secrets if s is not t)


def made_up(rng, secret):
    words = rng.choices(["the", "server", "runs", "on", "port", "8080", "in", "2021,", "see", "https://example.org/a/b", "a.b@example.org", "Berlin."], k=30)
    if secret:
        words[12:12] = secret
    return " ".join(words)


def test_tagging_finds_held_out_secrets_that_patterns_miss(spark):
    rng = random.Random(2)

    def key(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    known = [made_up(rng, rng.choice([["password=" + key("0123456789abcdef", 18)], ["token", "=", f'"{key("0123456789abcdef", 40)}"'], []])) for _ in range(600)]
    field = credentials.learn(spark.createDataFrame([(t,) for t in known], "text string"))
    # Neither the announcing word nor the alphabet of these is known to the patterns.
    secrets = [key("0123456789abcdefghijkmnpqrstuvwxyz", 32) for _ in range(100)]
    rows = [(i, made_up(rng, ["credential", "=", f'"{s}"'])) for i, s in enumerate(secrets)] + [(i, made_up(rng, [])) for i in range(100, 300)]
    found = {r.doc_id: r.secrets for r in credentials.scan(spark.createDataFrame(rows, "doc_id long, text string"), field=field).collect()}
    caught = sum(any(text[s.start:s.end] == secrets[i] for s in found[i]) for i, text in rows[:100])
    assert caught >= 95
    assert sum(bool(found[i]) for i in range(100, 300)) <= 2


def test_viterbi_and_skipped_words_equal_trying_all_tags():
    rng = np.random.default_rng(3)
    for _ in range(200):
        steps, scores = rng.normal(size=(3, 3)), rng.normal(size=(6, 3)) * 3 + [2, 0, 0]
        field = credentials.Field(*[np.zeros((1, 3))] * 4, steps)

        def total(tags):
            path = [0, *tags, 0]
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in itertools.pairwise(path))

        best = max(itertools.product(range(3), repeat=6), key=total)
        assert tuple(credentials.viterbi(scores, steps)) == best
        surely_outside = (scores[:, :1] - scores[:, 1:] > field.margins()).all(axis=1)
        assert not np.array(best)[surely_outside].any()


def test_odd_rows_and_empty_tables(spark):
    got = credentials.scan(odd(spark)).collect()
    assert len(got) == len(ODD) and not any(r.secrets for r in got if r.doc_id in (1, 2, 3))
    assert credentials.scan(odd(spark).limit(0)).count() == 0
    assert credentials.scan(odd(spark)).select(credentials.listed(F.col("secrets"))).count() == len(ODD)
