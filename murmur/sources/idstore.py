"""A growing set of handled ids that a batch can ask without reading all of it.

Each batch adds one run of ids.  A run deals its ids to hash buckets of bounded size, each with a Bloom
filter, so a lookup first reads the filters of the buckets that its own ids fall into, and then only
those buckets that may hold one of them.  A bucket that so many of its ids fall into that some would pass the filter
anyway is read right away.  A run's filters are made when a lookup first needs them.  A run of a single bucket is small and read without a filter.  When a level has ``FANOUT`` runs, they are merged to one of the next level:
the number of runs grows with the logarithm of the number of batches, and each id is rewritten as often.

A small note names the runs that count.  It is replaced atomically and last, so a stop never leaves part of a
run visible.  Replaced runs and notes are removed only by the process that wrote them.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.sources.versioned import new_version_path, path_exists, read_note, remove, write_note

IDS_PER_BUCKET = 100_000
FANOUT = 8

# A bucket's filter is cut into blocks of 32,768 bits, about ten bits for each id; an id sets four bits of one block.
BLOCKS = 32
BLOCK_BITS = 32_768

# A full bucket's filter lets at least one in a hundred unknown ids pass, so of this many some practically always do.
SURE_TO_PASS = 1_000

# Ids known before the first batch form a run of their own that small runs are never merged into.
SEED_BATCH, SEED_LEVEL = -1, 99

IDS = T.StructType([T.StructField("id_str", T.StringType())])
FILTERS = T.StructType([T.StructField("path", T.StringType()), T.StructField("part", T.IntegerType()),
                        T.StructField("block", T.IntegerType()), T.StructField("bits", T.BinaryType())])


class Run(NamedTuple):
    """One folder of ids and the batches they came from."""

    path: str
    first: int
    last: int
    level: int
    buckets: int
    ids: int


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _block(key: Column) -> Column:
    return F.shiftright(F.xxhash64(key), 40).bitwiseAND(F.lit(BLOCKS - 1)).cast("int")


def _positions(key: Column) -> Column:
    """The bits that an id sets in its block."""
    return F.array(*[F.shiftright(F.xxhash64(key, F.lit(1)), 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(4)])


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


class IdStore:
    """The ids under one folder.  Batches are numbered; one writer at a time adds to a store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.made: list[str] = []

    def first_number(self, checkpoint: str) -> int:
        """What to add to a stream's batch ids so that no two streams over this store share a number.

        A stream is known by its checkpoint; a new one is numbered after everything stored so far.
        """
        note = self._note()
        bases = note["streams"]
        if checkpoint not in bases:
            bases[checkpoint] = max([note["next"], *(base + 1 for base in bases.values())])
            self._publish(note)
        return bases[checkpoint]

    def _note(self) -> dict:
        found = read_note(self.spark, f"{self.root}/notes")
        return json.loads(found[0]) if found else {"runs": [], "streams": {}, "next": 0}

    def runs(self, before_batch: int | None = None) -> list[Run]:
        """The runs that count, fewer than ``FANOUT`` for each level but the newest batches'."""
        runs = [Run(*r) for r in self._note()["runs"]]
        return [r for r in runs if before_batch is None or r.last < before_batch]

    def read(self, before_batch: int | None = None) -> DataFrame:
        """All ids, or those of earlier batches."""
        paths = [f"{r.path}/ids" for r in self.runs(before_batch)]
        if not paths:
            return self.spark.createDataFrame([], IDS)
        return self.spark.read.schema(IDS).option("recursiveFileLookup", True).parquet(*paths)

    def held_buckets(self, ids: DataFrame, before_batch: int | None = None) -> list[str]:
        """Folders of the buckets that may hold one of the ids in column ``id_str``."""
        runs = self.runs(before_batch)
        small, runs = [f"{r.path}/ids/bucket=0" for r in runs if r.buckets == 1], [r for r in runs if r.buckets > 1]
        if not runs:
            return small
        # Bucket numbers are powers of two, so the finest one gives all others.
        finest = max(r.buckets for r in runs)
        fallen = Counter()
        for bucket, count in ids.groupBy(_bucket(F.col("id_str"), finest)).count().collect():
            fallen.update({(r.path, bucket % r.buckets): count for r in runs})
        sure = small + [f"{path}/ids/bucket={b}" for (path, b), count in sorted(fallen.items()) if count >= SURE_TO_PASS]
        asked = sorted(part for part, count in fallen.items() if count < SURE_TO_PASS)
        if not asked:
            return sure
        for path in {path for path, _ in asked}:
            if not path_exists(self.spark, f"{path}/filters/_SUCCESS"):
                self._write_filters(path)
        filters = self.spark.read.schema(FILTERS).parquet(*[f"{path}/filters/bucket={b}" for path, b in asked])
        places = ids.select(_block(F.col("id_str")).alias("block"), _positions(F.col("id_str")).alias("at"), F.explode(F.array(*[
            F.struct(F.lit(r.path).alias("path"), _bucket(F.col("id_str"), r.buckets).alias("part")) for r in runs])).alias("of"))
        places = places.select("block", "at", "of.path", "of.part")
        all_set = _is_set(F.col("bits"), F.col("at")[0])
        for i in range(1, 4):
            all_set &= _is_set(F.col("bits"), F.col("at")[i])
        held = places.join(filters, ["path", "part", "block"]).filter(all_set).select("path", "part").distinct()
        return sure + [f"{r.path}/ids/bucket={r.part}" for r in held.collect()]

    def unknown(self, rows: DataFrame, key: str, before_batch: int | None = None) -> DataFrame:
        """The rows whose key isn't stored, or wasn't before a batch; null keys are never stored."""
        paths = self.held_buckets(rows.select(F.col(key).alias("id_str")), before_batch)
        if not paths:
            return rows
        stored = self.spark.read.schema(IDS).parquet(*paths).select(F.col("id_str").alias("_stored_id"))
        return rows.join(stored, rows[key] == stored["_stored_id"], "left_anti")

    def add(self, ids: DataFrame, batch: int, level: int = 0, count: int | None = None) -> None:
        """Store a batch's ids (column ``id_str``); adding a batch again replaces its run.

        ``count`` is the number of ids that aren't null, if the caller knows it.
        """
        runs = self.runs()
        others = self._merge([r for r in runs if not r.first == r.last == batch], batch)
        run = self._write(ids.select("id_str").filter("id_str IS NOT NULL"), batch, batch, level, count)
        note = self._note()
        self._publish(note | {"runs": others + run, "next": max(note["next"], batch + 1)})

    def add_between(self, ids: DataFrame) -> None:
        """Store ids that no batch of a stream brought; no stream may write meanwhile."""
        self.add(ids, min([SEED_BATCH, *(r.first for r in self.runs())]) - 1)

    def _merge(self, runs: list[Run], batch: int) -> list[Run]:
        """Merge full levels among the runs of batches before this one, which can't be replayed any more."""
        level = 0
        while any(r.level >= level for r in runs if r.level < SEED_LEVEL):
            full = [r for r in runs if r.level == level and r.last < batch]
            if len(full) >= FANOUT:
                ids = self.spark.read.schema(IDS).option("recursiveFileLookup", True).parquet(*[f"{r.path}/ids" for r in full])
                runs = [r for r in runs if r not in full] + self._write(
                    ids, min(r.first for r in full), max(r.last for r in full), level + 1, sum(r.ids for r in full))
            level += 1
        return runs

    def _write(self, ids: DataFrame, first: int, last: int, level: int, count: int | None = None) -> list[Run]:
        count = ids.count() if count is None else count
        if not count:
            return []
        buckets = 1 << max((count // IDS_PER_BUCKET).bit_length() - 1, 0)
        path = new_version_path(self.spark, f"{self.root}/runs/{first}_{last}")
        dealt = ids.select("id_str", _bucket(F.col("id_str"), buckets).alias("bucket"))
        dealt.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/ids")
        self.made.append(path)
        return [Run(path, first, last, level, buckets, count)]

    def _write_filters(self, path: str) -> None:
        """Make a run's filters; what a stopped attempt has left says the same and does no harm."""
        bits = self.spark.read.schema(T.StructType([*IDS.fields, T.StructField("bucket", T.IntegerType())])).parquet(f"{path}/ids").select(
            "bucket", _block(F.col("id_str")).alias("block"), F.explode(_positions(F.col("id_str"))).alias("at")).groupBy("bucket", "block").agg(
            F.bitmap_construct_agg("at").alias("bits"))
        bits.select(F.lit(path).alias("path"), F.col("bucket").alias("part"), "block", "bits", "bucket").repartition("bucket").write.mode(
            "append").partitionBy("bucket").parquet(f"{path}/filters")

    def _publish(self, content: dict) -> None:
        note = write_note(self.spark, f"{self.root}/notes", json.dumps(content))
        kept = {r[0] for r in content["runs"]}
        for path in [p for p in self.made if p not in kept]:
            remove(self.spark, path)
        self.made = [p for p in self.made if p in kept] + [note]
