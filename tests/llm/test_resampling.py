"""The draw of target-like documents against a plain computation over made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import resampling
from tests.llm.test_corpus import ODD, odd

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_plain_computation(spark, longest):
    rng = random.Random(longest)
    vocabulary = ["Alpha", "beta", "Émile", "x1", "don't", "über_all", "漢字", "KELVINK"]
    docs = [(i, " ".join(rng.choices(vocabulary[i % 3:], k=rng.randint(0, 30)))) for i in range(400)] + [(400, None)]
    target = ["beta x1 beta", "x1, x1; BETA!", None]
    s, t = (collections.Counter(f for text in texts for f in features(text, longest)[1]) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for i, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in want if want[i][0] >= 10), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(fit[:len(fit) * 25 // 100], 1):
        want[i][4] = rank
    got = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(x,) for x in target], "text string"),
                              percent=25, min_words=10, longest=longest, buckets=50)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == {i: w[1:] for i, w in want.items()}


@pytest.mark.parametrize("k", [1, 2, 499, 1000])
def test_selection_finds_the_wanted_key_among_ties(spark, k):
    rows = spark.range(1000).select(F.struct((F.col("id") % 7).alias("score"), (F.col("id") % 50).alias("id")).alias("key"))
    want = sorted((i % 7, i % 50) for i in range(1000))[k - 1]
    assert tuple(resampling.kth_key(rows, k, pivots=3)) == want


def test_odd_rows_are_kept_and_drawn_one_by_one(spark):
    got = resampling.resample(odd(spark), odd(spark).select("text"), percent=100, min_words=0).collect()
    assert len(got) == len(ODD) and sorted(r.rank for r in got) == list(range(1, len(ODD) + 1))
    assert [(r.n_features, r.weight) for r in got if r.doc_id in (1, 2, 3)] == [(0, 0)] * 3
    same = {(r.weight, r.score) for r in got if r.doc_id == 5}
    assert len(same) == 1


def test_empty_tables(spark):
    none = odd(spark).limit(0)
    assert resampling.resample(none, odd(spark)).count() == 0
    got = resampling.resample(odd(spark), none, min_words=1, percent=50)
    assert got.count() == len(ODD) and got.filter("rank is not null").count() == 2
    assert np.array_equal(resampling.bucket_counts(none), np.zeros(resampling.BUCKETS))
