"""The store of handled ids: lookups equal a plain set, and read only what may hold their ids."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from murmur.sources import idstore
from murmur.sources.idstore import IdStore


@pytest.fixture
def store(spark, monkeypatch):
    monkeypatch.setattr(idstore, "IDS_PER_BUCKET", 100)
    monkeypatch.setattr(idstore, "FANOUT", 3)
    return IdStore(spark, tempfile.mkdtemp(prefix="murmur-ids-"))


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id_str string")


def unknown(store, values, before=None):
    return {r.id_str for r in store.unknown(ids(store.spark, values), "id_str", before).collect()}


def test_batches_equal_a_plain_set(spark, store):
    rng, stored = random.Random(1), set()
    store.add(ids(spark, [str(i) for i in range(0, 5000, 5)]), idstore.SEED_BATCH, idstore.SEED_LEVEL)
    stored |= {str(i) for i in range(0, 5000, 5)}
    for batch in range(11):
        asked = {str(rng.randrange(6000)) for _ in range(60)}
        new = unknown(store, asked, batch)
        assert new == asked - stored
        store.add(ids(spark, new), batch)
        assert unknown(store, asked, batch) == new  # a replayed batch doesn't see its own ids
        stored |= new
    assert {r.id_str for r in store.read().collect()} == stored
    # Runs: the seed, at most three of a level, and no folders left of those merged.
    runs = store.runs()
    assert len(runs) <= 1 + 3 * 3 and sum(r.ids for r in runs) == len(stored)
    folders = [d for d, _, _ in os.walk(f"{store.root}/runs") if os.path.basename(d).startswith("v=")]
    assert sorted(folders) == sorted(r.path for r in runs)
    assert len([f for f in os.listdir(f"{store.root}/notes") if f.endswith(".json") and f[0] != "."]) == 1


def test_replayed_batch_replaces_its_run(spark, store):
    store.add(ids(spark, ["a", "b"]), 0)
    store.add(ids(spark, ["a", "b"]), 0)
    assert sorted(r.id_str for r in store.read().collect()) == ["a", "b"]


def test_lookups_read_few_buckets(spark, store):
    store.add(spark.range(20_000).select(F.col("id").cast("string").alias("id_str")), 0)
    buckets = store.runs()[0].buckets
    assert buckets >= 100
    assert len(store.held_buckets(ids(spark, ["17"]))) == 1
    # Unknown ids fall into nearly all buckets, but the filters pass few of them.
    strangers = [f"x{i}" for i in range(1000)]
    assert len(store.held_buckets(ids(spark, strangers))) < buckets / 4
    assert unknown(store, [*strangers, "17", None]) == {*strangers, None}


def test_filters_are_made_only_for_lookups_that_they_can_narrow(spark, store, monkeypatch):
    monkeypatch.setattr(idstore, "SURE_TO_PASS", 20)
    store.add(ids(spark, [str(i) for i in range(1000)]), 0)
    run = store.runs()[0]
    many = [None, "7", "7", *[f"x{i}" for i in range(50 * run.buckets)]]
    assert len(store.held_buckets(ids(spark, many))) == run.buckets > 1
    assert unknown(store, many) == {*many} - {"7"}
    assert not os.path.exists(f"{run.path}/filters")
    assert unknown(store, ["7", "x7", None]) == {"x7", None}
    assert os.path.exists(f"{run.path}/filters/_SUCCESS")
    # Filters that a stop left unfinished are made again.
    os.remove(f"{run.path}/filters/_SUCCESS")
    assert store.held_buckets(ids(spark, ["7"])) == store.held_buckets(ids(spark, ["7", "7"]))
    assert unknown(store, ["7", "x7"]) == {"x7"}


def test_streams_never_share_batch_numbers(spark, store):
    assert store.first_number("checkpoint-a") == 0
    store.add(ids(spark, ["a"]), 0)
    store.add(ids(spark, ["b"]), 1)
    assert store.first_number("checkpoint-b") == 2
    assert store.first_number("checkpoint-a") == 0
    assert store.first_number("checkpoint-c") == 3


def test_empty_store_and_empty_batches(spark, store):
    assert unknown(store, ["a"]) == {"a"} and store.read().count() == 0
    store.add(ids(spark, []), 0)
    assert store.runs() == [] and unknown(store, []) == set()
