"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A text's fingerprint has 64 bits, each set when most of its word shingles'
hashes have that bit set, so similar texts differ in few bits.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

Texts with one fingerprint count as one node.  Two nodes within ``max_bits``
agree on at least three of the 64 bits' blocks (there are ``max_bits`` + 3), so only nodes
sharing a key of three blocks meet.  There, a table of Hamming distances to fixed reference
fingerprints (pivots) discards pairs: by the triangle inequality, no coordinate
of two near fingerprints differs by more than ``max_bits``.  Survivors are
verified bit by bit.  A key held by many nodes is cut into parts that meet two at a time in
separate tasks, and each task returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.graph import components
from murmur.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 32
PART_ROWS = 2048

# Fixed, well-spread reference fingerprints.
PIVOT_CODES = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(PIVOTS)], np.uint64)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; a text without words has fingerprint 0."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    grams = words if shingle == 1 else map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    if len(words) < shingle:
        grams = [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for part in itertools.batched((digest(g, 42) for g in grams), 65_536):
        bits = np.unpackbits(np.array(part, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks of three of max_bits + 3 blocks of bits: codes within max_bits agree on at least one."""
    edges = [round(i * 64 / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    masks = [a | b | c for a, b, c in itertools.combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(codes: np.ndarray, pivots: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs within max_bits would connect.

    ``pivots`` has each code's distances to the reference fingerprints.
    """
    left, found = np.arange(len(codes)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.abs(pivots[left] - pivots[at]).max(axis=1) <= max_bits
            close[close] = np.bitwise_count(codes[left[close]] ^ codes[at]) <= max_bits
            found += [(at, other) for other in left[close]]
            reached += list(left[close])
            left = left[~close]
    return found


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """(src, dst) links among distinct fingerprints in column ``code``."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(max_bits))])
    keyed = codes.select("code", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = keyed.join(shared, "key").withColumn("parts", F.ceil(F.col("n") / part_rows)).withColumn(
        "part", F.pmod(F.xxhash64("code"), F.col("parts")))
    distances = F.array(*[F.bit_count(F.col("code").bitwiseXOR(F.lit(int(p)))).cast("short")
                          for p in PIVOT_CODES.view(np.int64)])
    paired = met.select("key", "code", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")).select(
        F.col("key.mask").alias("mask"), F.col("key.bits").alias("bits"), F.least("part", "other").alias("a"),
        F.greatest("part", "other").alias("b"), "code", distances.alias("pivots"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(rows.code.to_numpy().view(np.uint64), np.stack(rows.pivots.to_numpy()).astype(np.int16), max_bits)
        pairs = rows.code.to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return paired.groupBy("mask", "bits", "a", "b").applyInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links, the document itself included.  A null text has no words, a null
    id is kept but never names a component, repeated rows stay repeated, and
    an empty table gives an empty result.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("code"))
    # Kept in the shared folder: the texts are read once for links and labels.
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()
    codes = prints.groupBy("code").agg(F.min("id").alias("first_id"))
    # The search for components reads the links several times.
    linked = components(near_links(codes.select("code"), max_bits).checkpoint())
    named = codes.join(linked, codes["code"] == linked["node"], "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(lowest, "component").select("code", "component_id")
    return prints.join(labels, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    All columns stay.  A row with a null id is kept only where no other row of its
    group has an id; rows repeated in full stay once.
    """
    found = near_duplicates(docs, id_col, text_col)
    kept = found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.distinct().join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
