"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest.  How the rests
fill sequences is a cutting-stock problem over the histogram of their lengths, which has a
bounded number of rows however many documents there are.  A linear program chooses how often
to use each pattern of lengths; column generation adds patterns, each found by a
knapsack over the program's prices.  Spark then ranks the pieces of each length and
deals them to the rounded patterns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.encoding import WordwiseEncoder, id_bytes
from murmur.llm.text import blocks, kept, tokenizer_folder
from murmur.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_ID = 1

# Lengths are rounded up to multiples of this in patterns, which costs about half of it per piece.
UNIT_TOKENS = 8

# The program stops within this share of the fewest possible sequences: a pattern worth v
# sequences at current prices proves that no plan needs under 1 / v of them.
GAP = 0.002

# Pieces of one length are ranked in this many separate groups.
RANK_GROUPS = 256

TOKENIZER_FILE = "byte_bpe_50k.json"


# Words that are encoded in one call, as one text.
JOINED_WORDS = 200

# Words whose ids a Python worker keeps, in about 200 MB.
REMEMBERED_WORDS = 1_200_000


def encoder(tokenizer_path: str) -> WordwiseEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    widths = np.zeros(tokenizer.get_vocab_size(), np.int64)  # a byte-level token has one character for each byte
    for token, i in tokenizer.get_vocab().items():
        widths[i] = len(token)

    def whole(texts: list[str]) -> Iterator[bytes]:
        return (id_bytes(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def joined(texts: list[str]) -> Iterator[bytes]:
        """Encode many words as one text and cut its ids where the words' bytes end."""
        for at in range(0, len(texts), JOINED_WORDS):
            some = texts[at:at + JOINED_WORDS]
            ids = np.frombuffer(next(whole(["".join(some)])), "<u4")
            ends = np.cumsum([len(t.encode()) for t in some])
            cuts = [0, *(4 * np.searchsorted(np.cumsum(widths[ids]), ends, "right")).tolist()]
            coded = ids.tobytes()
            yield from (coded[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    return WordwiseEncoder(whole, joined, REMEMBERED_WORDS)


def pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens): each document's ids and end id, cut every ``size`` ids."""
    kind = docs.schema[id_col].dataType.simpleString()
    end = id_bytes([END_ID])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(encoder, tokenizer_path)  # with the words it remembers
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            rows = []
            for texts in blocks(t or "" for t in batch.column(1).to_pylist()):
                for ids in encode(texts):
                    ids, key = ids + end, next(keys)
                    for at in range(0, len(ids), 4 * size):
                        part = ids[at:at + 4 * size]
                        rows.append((key, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            if rows:
                found = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0], batch.schema.field(0).type)] + [pa.array(c, pa.int64()) for c in found[1:]],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of sizes that fits, and its value (knapsack by dynamic programming)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fits:
            values = prices[:fits] + best[room - sizes[:fits]]
            top = int(values.argmax())
            if values[top] > best[room] + 1e-12:
                best[room], chosen[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern, best[capacity]


def fullest(left: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """One sequence's pieces of each size, taking the longest that are left and fit."""
    pattern, room = np.zeros(len(sizes), int), capacity
    for i in range(len(sizes) - 1, -1, -1):
        pattern[i] = min(np.ceil(left[i]), room // sizes[i])
        room -= pattern[i] * sizes[i]
    return pattern


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) that together use exactly ``demand``; ``sizes`` ascend."""
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))

    def times(vector: np.ndarray) -> np.ndarray:
        return (inverse * vector).sum(axis=1)

    def enter(pattern: np.ndarray, out: int) -> None:
        """Exchange the basis pattern at ``out`` for another."""
        basis[:, out] = pattern
        step = times(pattern)
        inverse[out] /= step[out]
        step[out] = 0
        inverse[:] -= np.outer(step, inverse[out])

    # The first plan fills sequences with the longest pieces that fit.  Each of its patterns
    # uses up one more size and takes that size's place in the basis.
    rest = demand.astype(float)
    for _ in sizes:
        pattern = fullest(rest, sizes, capacity)
        ratios = np.where(pattern > 0, rest / np.maximum(pattern, 1), np.inf)
        spent = int(ratios.argmin())
        rest = np.where(rest > 0, np.maximum(rest - ratios[spent] * pattern, 1e-9), 0)
        rest[spent] = 0
        enter(pattern, spent)
    # Uneven small extras keep equal counts from letting the program exchange patterns in a circle.
    aim = demand + 1e-3 * np.sqrt(np.arange(len(sizes)) + 0.3) % 1e-3
    while True:
        pattern, value = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + GAP:
            break
        step, uses = times(pattern), np.maximum(times(aim), 0)
        enter(pattern, int(np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf).argmin()))
    uses = np.maximum(times(aim), 0)
    left, found = demand.astype(int).copy(), []
    for count, pattern in sorted(zip(np.floor(uses + 1e-6), basis.T.round().astype(int), strict=True), key=lambda x: -x[0]):
        count = int(min([count, *(left[pattern > 0] // pattern[pattern > 0])]))
        if count:
            found.append((count, pattern))
            left -= count * pattern
    while left.any():  # what rounding left over: at most a few pieces for each pattern
        pattern = fullest(left, sizes, capacity)
        found.append((1, pattern))
        left -= pattern
    return found


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Columns: id_col, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id and offset.  A null text is packed as an empty one (its end id alone), null ids and repeated rows are
    packed like others, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = tokenizer_path or os.path.join(tokenizer_folder(None), TOKENIZER_FILE)
    cut = pieces(docs, path, id_col, text_col, size).withColumn(
        "units", F.ceil(F.col("length") / UNIT_TOKENS)).withColumn(
        "part", F.pmod(F.xxhash64("id", "start"), F.lit(RANK_GROUPS))).checkpoint()
    counts = cut.groupBy("units", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each of size / UNIT_TOKENS lengths.
    histogram = sorted(tuple(r) for r in counts.groupBy("units").agg(F.sum("n")).collect())
    slots, sequences = [], 0
    if histogram:
        sizes, demand = (np.array(x) for x in zip(*histogram, strict=True))
        used = np.zeros(len(sizes), int)
        for times, pattern in patterns(sizes, demand, size // UNIT_TOKENS):
            for i in np.flatnonzero(pattern):
                slots.append((int(sizes[i]), int(used[i]), int(used[i] + times * pattern[i]), int(pattern[i]), sequences))
            used += times * pattern
            sequences += times
    dealt = spark.createDataFrame(slots, "units bigint, first bigint, until bigint, each bigint, sequence bigint")

    before = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("units", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("units", "part").orderBy("id", "start", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["units", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    # The slots are bounded by the number of lengths and patterns, so every task can hold them.
    placed = ranked.join(F.broadcast(dealt), "units").filter(
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until"))).withColumn(
        "sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
