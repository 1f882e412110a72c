"""Sketches, graph, sampling, near-duplicates and the model, each checked
against an exact or brute-force computation."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from murmur.operators import authors, graph, neardup, sampling, sketches
from murmur.operators.authors import latest_profiles
from murmur.plans import advanced
from murmur.sources.tables import read_table
from tests.conftest import sf_folder, spark_rows


@pytest.fixture(scope="module")
def first_posts(spark):
    posts = [r.asDict(recursive=True) for r in read_table(spark, sf_folder("sf0.01"), "posts").collect()]
    first = {}
    for p in sorted(posts, key=lambda r: r["poll_seq"]):
        first.setdefault(p["id_str"], p)
    return posts, list(first.values())


def test_distinct_authors_within_bounds(spark, first_posts):
    posts, _ = first_posts
    exact = collections.defaultdict(set)
    for p in posts:
        exact[p["created_at"].date()].add(p["user"]["id_str"])
    got = {r.day: r.authors_est for r in advanced.distinct_authors_daily_approx(spark, sf_folder("sf0.01")).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        n = len(users)
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_distinct_estimate_large_group(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 150_000).cast("string").alias("u"), F.lit(1).alias("g"))
    est = sketches.distinct_per_group(df, ["g"], "u").first().estimate
    assert abs(est - 150_000) <= 0.05 * 150_000


def test_heavy_hitters_bounds(spark, first_posts):
    _, first = first_posts
    counts = collections.Counter()
    for p in first:
        counts.update(re.findall(r"[a-z]+", (p["text"] or "").lower()))
    n = sum(counts.values())
    got = {r.token: r.count_est for r in advanced.heavy_hitter_terms_approx(spark, sf_folder("sf0.01")).collect()}
    for tok, c in counts.items():
        if c >= 0.01 * n:
            assert tok in got
    for tok, est in got.items():
        assert counts[tok] >= 0.009 * n
        assert abs(est - counts[tok]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summary(spark):
    # Invented token stream: a few frequent tokens among many rare ones, and
    # a summary far smaller than the vocabulary, so counters are decremented.
    rows = [("hot",)] * 3000 + [("warm",)] * 1500 + [(f"rare{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "token string").repartition(4)
    n = len(rows)
    got = {r.token: r.count_est for r in sketches.heavy_hitters(df, share=0.05, k=100).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= n / 101 and abs(got["warm"] - 1500) <= n / 101


def test_quantiles_rank_bounds(spark):
    folder = sf_folder("sf0.01")
    prof = [r.followers_count for r in latest_profiles(read_table(spark, folder, "posts")).collect()
            if r.followers_count is not None]
    prof.sort()
    n = len(prof)
    for r in advanced.follower_quantiles_approx(spark, folder).collect():
        target = math.ceil(r.q * n)
        lo = max(1, math.floor(target - 0.001 * n))
        hi = min(n, math.ceil(target + 0.001 * n))
        assert prof[lo - 1] <= r.value <= prof[hi - 1]


def test_sample_per_day(spark):
    folder = sf_folder("sf0.01")
    s1 = advanced.daily_post_sample(spark, folder, k=5, seed=7).collect()
    s2 = advanced.daily_post_sample(spark, folder, k=5, seed=7).collect()
    s3 = advanced.daily_post_sample(spark, folder, k=5, seed=8).collect()
    assert sorted(s1) == sorted(s2) and sorted(s1) != sorted(s3)
    per_day = collections.Counter(r.day for r in s1)
    assert max(per_day.values()) <= 5
    assert len({r.id_str for r in s1}) == len(s1)


def test_sample_is_uniform(spark):
    df = spark.range(0, 1000).select(F.lit(1).alias("g"), F.col("id").cast("string").alias("k"))
    hits = collections.Counter()
    for seed in range(40):
        for r in sampling.sample_per_group(df, ["g"], "k", 100, seed).collect():
            hits[int(r.k) // 100] += 1
    # Each tenth of the population should get about a tenth of 4,000 picks.
    assert all(300 <= hits[b] <= 500 for b in range(10))


def _power_iteration(edges, d=0.85, iters=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    r = [1.0 / n] * n
    for _ in range(iters):
        new = [(1 - d) / n] * n
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        for a, b, w in edges:
            new[idx[b]] += d * r[idx[a]] * w / out[a]
        new = [x + d * dangling / n for x in new]
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    # Invented mention graph with a dangling node and unequal weights.
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "c", 1), ("c", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in want:
        assert math.isclose(got[v], want[v], abs_tol=1e-9)


def test_mention_rank_on_feed(spark):
    folder = sf_folder("sf0.01")
    edges = [tuple(r) for r in advanced._edges(spark, folder).collect()]
    want = _power_iteration(edges, iters=300)
    got = {r.user_id: r.score for r in advanced.mention_influence_rank(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[v], want[v], abs_tol=1e-8) for v in want)


def test_components_match_union_find(spark):
    folder = sf_folder("sf0.01")
    edges = [(r.src, r.dst) for r in advanced._edges(spark, folder).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.user_id: (r.component, r.size) for r in advanced.mention_communities(spark, folder).collect()}
    assert got == want


def test_near_duplicates_group_templates(spark):
    # Invented posts: a templated run with small edits, and unrelated texts.
    base = "Best prices on match tickets for the big derby this weekend grab yours now"
    rows = [(str(100 + i), base + f" code{i}") for i in range(6)]
    rows += [("200", "completely different words about a rainy afternoon in the park"),
             ("201", "another unrelated sentence on transfer news and rumours today"),
             ("202", "")]
    df = spark.createDataFrame(rows, "id_str string, text string")
    from murmur.operators.neardup import group_near_duplicates
    got = {r.id_str: (r.group_id, r.group_size) for r in group_near_duplicates(df).collect()}
    assert got == {str(100 + i): ("100", 6) for i in range(6)}


@pytest.mark.parametrize("part_rows", [8, 1024])
def test_near_duplicates_match_all_pairs(spark, part_rows):
    # Invented posts: templates with a few words changed or left out.
    rng = random.Random(6)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([4, 20, 45]))]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.choice([0, 1, 2, len(words) - 3, len(words) - 2, len(words) - 1])
                words[at:at + 1] = rng.choice([[], [f"w{rng.randrange(300)}"]])
                words = words if len(words) > 3 else list(base)
            rows.append((f"{len(rows):04}", " ".join(words)))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (text.split() for _, text in rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    sizes = collections.Counter(group)
    want = {rows[i][0]: (rows[g][0], sizes[g]) for i, g in enumerate(group) if sizes[g] > 1}
    found = neardup.group_near_duplicates(spark.createDataFrame(rows, "id_str string, text string"), part_rows=part_rows).collect()
    assert {r.id_str: (r.group_id, r.group_size) for r in found} == want


def test_near_duplicates_on_feed_are_similar(spark):
    folder = sf_folder("sf0.01")
    out = advanced.near_duplicate_posts(spark, folder).collect()
    assert out
    texts = {r.id_str: r.text for r in read_table(spark, folder, "posts").select("id_str", "text").collect()}

    def shingles(post):
        words = re.findall(r"[^\W_]+", texts[post].lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    groups = collections.defaultdict(list)
    for r in out:
        groups[r.group_id].append(r)
    for group in groups.values():
        assert len(group) == group[0].group_size >= 2
        for r in group:  # each post is near another of its group
            mine = shingles(r.id_str)
            assert any(len(mine & other) / len(mine | other) >= 0.8
                       for other in (shingles(o.id_str) for o in group if o.id_str != r.id_str))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "src long, dst long")
    got = {r.node: r.component for r in graph.components(edges).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_model_beats_baseline_and_is_stable(spark):
    folder = sf_folder("sf0.01")
    m = advanced.sentiment_model_train(spark, folder).first()
    assert m.accuracy >= m.baseline + 0.10
    a = sorted(advanced.sentiment_model_apply(spark, folder).collect())
    b = sorted(advanced.sentiment_model_apply(spark, folder).collect())
    assert a == b and {r.sentiment for r in a} <= {"positive", "negative", "neutral"}
    assert len(a) > 0


def test_near_copies_with_codes_of_their_own_are_compared_as_one(spark):
    offer = " ".join(f"offer{i}" for i in range(30))
    extra = " ".join(f"extra{i}" for i in range(14))
    rows = [(f"a{i:03d}", f"{offer} code{i}") for i in range(300)]
    # Two posts that are only similar through a third one, and two without such a third.
    rows += [("b0", extra), ("b1", f"{extra} one two"), ("b2", f"{extra} three four")]
    rows += [("c1", f"{extra[::-1]} one two"), ("c2", f"{extra[::-1]} three four")]
    posts = spark.createDataFrame(rows, "id_str string, text string")
    sets = posts.select(F.xxhash64("text").alias("key"), F.array_distinct(neardup.shingles(F.col("text"))).alias("set"))
    assert neardup.alike_classes(sets, 0.8)[0].count() <= 4
    found = {r.id_str: (r.group_id, r.group_size) for r in neardup.group_near_duplicates(posts).collect()}
    assert found == {**{f"a{i:03d}": ("a000", 300) for i in range(300)}, **{f"b{i}": ("b0", 3) for i in range(3)}}


def test_mention_graph_moves_names_instead_of_texts_and_profiles(spark):
    posts = read_table(spark, sf_folder("odd"), "posts")
    assert spark_rows(authors.latest_names(posts)) == spark_rows(latest_profiles(posts).select("user_id", "screen_name"))
    assert graph.mentioning(posts).columns == ["id_str", "poll_seq", "src", "names"]
