"""Drawing documents whose words are distributed like those of a target text collection.

Every run of words (a feature) falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much more of the target than of the documents it holds, and a document's weight is the mean
gain of its features.  Adding Gumbel noise made from the document's id to the weight and taking the highest sums
draws documents without replacement, each with a chance in proportion to the exponential of its weight.

The gains are one small array that every task holds.  The lowest sum that is still drawn is found by
quickselect over Spark jobs: random keys split the rows that are left, exact counts tell between which of them the
wanted one lies, and the next round looks only there.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.llm.text import terms
from murmur.session import checkpoint_root

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"

# Random keys that split what is left in each round of the selection.
PIVOTS = 24


def bucket_numbers(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to ``longest`` consecutive words, repeats included."""
    codes = [np.fromiter(map(zlib.crc32, words), np.int64, len(words))]
    for size in range(2, min(longest, len(words)) + 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        codes.append(np.fromiter(map(zlib.crc32, runs), np.int64))
    return np.concatenate(codes) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                held += np.bincount(bucket_numbers(terms(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    # At most one row for each bucket reaches the driver.
    for bucket, n in texts.select(text_col).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its share of the documents, rounded down."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    """(id, n_words, n_features, weight) of each document."""
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms(text)
                of = gains[bucket_numbers(words, longest, len(gains))]
                rows.append((len(words), len(of), int(of.sum()) // max(len(of), 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 3).T)],
                names=["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def noise(key: Column, seed: str = SEED) -> Column:
    """1000 times a Gumbel-distributed number that depends on the key and seed alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def key_literal(key: Row, kind: T.StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kind.fields, strict=True)])


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> Row:
    """The k-th smallest value (from 1) of the struct column ``key``, by distributed quickselect."""
    kind, left, turn = rows.schema["key"].dataType, rows.select("key"), 0
    while True:
        turn += 1
        # Rows with the lowest hash are a random choice that a repeated task makes again.
        chosen = [r.key for r in left.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()]
        marks = [key_literal(c, kind) for c in chosen]
        counts = left.agg(*[F.struct(F.count_if(F.col("key") < m), F.count_if(F.col("key") == m)) for m in marks]).first()
        below, above = None, None
        for (less, equal), pivot, mark in zip(counts, chosen, marks, strict=True):
            if less < k <= less + equal:
                return pivot
            if less + equal < k and (below is None or less + equal > below[0]):
                below = less + equal, mark
            if less >= k and (above is None or less < above[0]):
                above = less, mark
        if below:
            left, k = left.filter(F.col("key") > below[1]), k - below[0]
        if above:
            left = left.filter(F.col("key") < above[1])


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... in the order of ``key``; no task holds more than its share."""
    place = F.monotonically_increasing_id()  # the partition's number, then the place within it in 33 bits
    ordered = rows.orderBy("key").withColumn("place", place).withColumn("part", F.shiftright("place", 33)).checkpoint()
    # One row for each partition.
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    position = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(F.broadcast(starts), "part").withColumn("rank", position + F.col("before") + 1).drop("place", "part", "before")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             seed: str = SEED) -> DataFrame:
    """(id_col, n_features, weight, score, rank) for each row of ``docs``; the rank is null where it isn't drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, the highest scores first and, among equal
    ones, the smallest ids.  A null text has no words and weight 0, and a null id comes before others.  Repeated rows are
    drawn one by one, and without documents or target nothing fails: the result is empty or every gain a constant.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    score = F.col("weight") + noise(F.col("id"), seed)
    # Stored once: the selection reads these few numbers of each document several times.  Row numbers tell repeated rows apart.
    scored = weigh(docs, gains, id_col, text_col, longest).withColumn("score", score).withColumn(
        "key", F.struct((-F.col("score")).alias("score"), "id", F.monotonically_increasing_id().alias("row"))).checkpoint()
    fit = F.col("n_words") >= min_words
    wanted = scored.filter(fit).count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        last = kth_key(scored.filter(fit), wanted)
        drawn = fit & (F.col("key") <= key_literal(last, scored.schema["key"].dataType))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ranked(scored.filter(drawn)).select(*columns, "rank").unionByName(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
