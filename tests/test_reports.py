"""Percentiles, outages and refreshed dashboard counts against plain computations."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from murmur.operators import outages, refresh, stats
from murmur.plans import dashboards
from murmur.schemas import RECEIPTS
from murmur.sources.tables import read_table
from tests.conftest import sf_folder, spark_rows


def interpolated(values, share):
    values, at = sorted(values), share * (len(values) - 1)
    low, high = math.floor(at), math.ceil(at)
    return values[low] + (values[high] - values[low]) * (at - low)


@pytest.mark.parametrize("sent_groups", [0, 10_000])
def test_percentiles_of_groups_with_ties_and_wide_ranges(spark, monkeypatch, sent_groups):
    monkeypatch.setattr(stats, "BINS", 7)
    monkeypatch.setattr(stats, "SENT_GROUPS", sent_groups)
    rng = random.Random(1)
    groups = {"ties": [5] * 50 + [9] * 3, "wide": [rng.randrange(-10**12, 10**12) for _ in range(200)], "one": [7],
              None: [1, 2], "two": [-3, 4], "small": [rng.randrange(10) for _ in range(99)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    shares = {"low": 0.0, "p50": 0.5, "p90": 0.9, "high": 1.0}
    got = {r.g: r for r in stats.percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", shares).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert (got[g].n, got[g].top) == (len(values), max(values))
        assert all(math.isclose(got[g][name], interpolated(values, s), rel_tol=1e-12, abs_tol=1e-9) for name, s in shares.items())
    assert stats.percentiles(spark.createDataFrame([], "g string, v long"), "g", "v", shares).count() == 0


def test_outages_at_the_edges_of_receipts(spark):
    def at(day, second=0):
        return dt.datetime(2021, 5, day, 12, 0, second, tzinfo=dt.timezone.utc)

    # Made-up services: one fails twice within a minute's receipts, one goes down after the last receipt.
    down = spark.createDataFrame([("a", at(1, 10), at(1, 20)), ("b", at(1, 20), None), ("c", at(9), None), ("d", at(3), at(4))],
                                 "cluster string, down_from timestamp, down_to timestamp").withColumn("service_name", F.lit("HDFS"))
    sent = [("1", False, 1, at(1, 10), 0), ("1", False, 1, at(1, 10), 0), ("2", True, None, at(1, 19), 0), ("3", False, 2, at(1, 20), 0), ("4", True, None, at(2), 0)]
    got = {r.cluster: (r.attempts, r.failed, r.failed_share) for r in outages.failures_during(down, spark.createDataFrame(sent, RECEIPTS)).collect()}
    assert got == {"a": (2, 1, 0.5), "b": (2, 1, 0.5), "c": (0, 0, None), "d": (0, 0, None)}
    none = outages.failures_during(down, spark.createDataFrame([], RECEIPTS)).collect()
    assert {(r.attempts, r.failed_share) for r in none} == {(0, None)} and len(none) == 4


def test_refreshed_counts_stay_within_their_error(spark):
    folder = sf_folder("sf0.001")
    rows = read_table(spark, folder, "results").collect()
    want = collections.defaultdict(lambda: (set(), set()))
    for r in rows:
        for day in (r.CreatedAT.date(), None):
            want[day, r.Sentiment][0].add(r.TweetID)
            want[day, r.Sentiment][1].add(r.UserID)
    got = {(r.day, r.Sentiment): (r.posts, r.authors) for r in dashboards.refresh_dashboard_counts(spark, folder).collect()}
    assert set(got) == set(want)
    for key, exact in want.items():
        for estimate, ids in zip(got[key], exact, strict=True):
            assert estimate == len(ids) if len(ids) < 100 else abs(estimate / len(ids) - 1) < 0.05


def test_replayed_batch_changes_no_count(spark):
    results = read_table(spark, sf_folder("odd"), "results")
    root = tempfile.mkdtemp(prefix="murmur-counts-") + "/counts"
    assert refresh.report(spark, root).count() == 0
    refresh.add_results(results.filter("Followers % 2 = 0"), root, "a")
    first = spark_rows(refresh.report(spark, root))
    refresh.add_results(results.filter("Followers % 2 = 0"), root, "a")
    refresh.add_results(results.filter("Followers % 2 = 0"), root, "a-again")
    assert first and spark_rows(refresh.report(spark, root)) == first
    refresh.add_results(results.filter("Followers % 2 = 1"), root, "b")
    assert spark_rows(refresh.report(spark, root)) != first
