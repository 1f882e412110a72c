"""The best documents for each of a stated set of queries, found by the lengths of impact vectors.

A document scores the sum, over a query's terms, of the term's weight times its impact: how strongly it occurs in the
document for the document's size.  Each document becomes a vector of the impacts of terms that any query has.
Vectors are stored from the longest to the shortest, and tasks take them in buckets of similar length:

- No document of a bucket can beat a query's threshold (its lowest score that still counts) if the query's length times
  the bucket's greatest length stays below it (Cauchy-Schwarz); the bucket is passed over for that query.
- Otherwise the query's largest coordinates are multiplied out, and the same inequality bounds what the others can add.
- Documents that could still reach the threshold are scored exactly, in integers.

The longest vectors are searched by themselves first, so that every task starts with thresholds that prune.
Queries are answered in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import collections
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.text import terms
from murmur.session import checkpoint_root, work_dir

TOP = 10

# How much a document's size counts against it (percent), and how soon repeats of a term stop adding (tenths).
SIZE_PERCENT = 75
SATURATION = 8

# Query texts answered in one pass over the documents, in bytes; tasks hold their terms.
BLOCK_BYTES = 1 << 20

BUCKET_ROWS = 2048

# The coordinates multiplied out leave at most this share of a query's squared length.
REST = 0.1

# The part of the documents, those with the longest vectors, that sets the first thresholds.
FIRST_PART = 0.01

# Bounds are raised by this share, which is far more than rounding can take from them.
SLACK = 1 + 1e-9


class Queries:
    """A block of queries: their terms as numbers, and how often each has each term."""

    def __init__(self, texts: list[str | None]):
        counted = [collections.Counter(terms(t.encode() if t else None)) for t in texts]
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(itertools.chain.from_iterable(counted)))}
        self.numbers = [np.array([self.terms[t] for t in c], np.int64) for c in counted]
        self.times = [np.array(list(c.values()), np.int64) for c in counted]

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set each term's weight by how many of all documents hold it."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.roots = np.sqrt(self.weights)
        self.lengths = np.array([np.linalg.norm(self.roots[n] * t) for n, t in zip(self.numbers, self.times, strict=True)])
        # The largest coordinates of each query, and the length of the others together.
        self.focus, self.rest = [], []
        for number, times, length in zip(self.numbers, self.times, self.lengths, strict=True):
            size = self.roots[number] * times
            order = np.argsort(-size)
            left = np.maximum(length ** 2 - np.cumsum(size[order] ** 2), 0)
            some = int(np.searchsorted(-left, -REST * length ** 2)) + 1
            self.focus.append(list(zip(number[order[:some]].tolist(), size[order[:some]].tolist(), strict=True)))
            self.rest.append(math.sqrt(left[some - 1]) if len(left) else 0.0)


def lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat, pa.int32()))


def sizes_of(column: pa.ListArray) -> np.ndarray:
    return column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n_terms, terms, times): each document's terms in all, and those of the vocabulary with their counts."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, found = [], [(np.zeros(0, np.int64),) * 2]
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms(text)
                numbers = np.fromiter(map(vocabulary.get, words, itertools.repeat(-1)), np.int64, len(words))
                totals.append(len(words))
                found.append(np.unique(numbers[numbers >= 0], return_counts=True))
            numbers, times = (np.concatenate(x) for x in zip(*found, strict=True))
            sizes = np.array([len(n) for n, _ in found[1:]], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), lists(numbers, sizes), lists(times, sizes)],
                                             names=["id", "n_terms", "terms", "times"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_terms bigint, terms array<int>, times array<int>")


def impact_vectors(counts: DataFrame, queries: Queries, documents: int, all_terms: int) -> DataFrame:
    """(id, length, terms, impacts) of each document that has a query term."""
    roots, kind = queries.roots, counts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sizes_of(batch.column(2))
            totals = batch.column(1).to_numpy(zero_copy_only=False)
            numbers, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            m = 100 - SIZE_PERCENT + SIZE_PERCENT * totals * documents // all_terms
            impacts = 1_000_000_000 * times // (1000 * times + SATURATION * np.repeat(m, sizes))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            lengths = np.sqrt(np.bincount(rows, (roots[numbers] * impacts) ** 2, len(sizes)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), lists(numbers, sizes), lists(impacts, sizes)],
                                             names=["id", "length", "terms", "impacts"])

    return counts.filter(F.size("terms") > 0).mapInArrow(run, f"id {kind}, length double, terms array<int>, impacts array<int>")


class Bucket:
    """Some impact vectors, readable by document and by term."""

    def __init__(self, batch: pa.RecordBatch, roots: np.ndarray):
        self.ids = batch.column(0)
        self.lengths = batch.column(1).to_numpy(zero_copy_only=False)
        self.sizes = sizes_of(batch.column(2))
        self.ends = np.cumsum(self.sizes)
        self.terms, self.impacts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.values = (roots[self.terms] * self.impacts)[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.terms, minlength=len(roots)))])

    def within_reach(self, focus: list[tuple[int, float]], rest: float, threshold: int) -> np.ndarray:
        """Documents whose scores may reach the threshold, by their values at the query's largest coordinates."""
        score, square = np.zeros(len(self.sizes)), np.zeros(len(self.sizes))
        for term, size in focus:
            at = slice(self.starts[term], self.starts[term + 1])
            values = self.values[at]
            score[self.rows[at]] += size * values
            square[self.rows[at]] += values ** 2
        bound = score + rest * np.sqrt(np.maximum(self.lengths ** 2 - square, 0))
        return np.flatnonzero(bound * SLACK >= threshold)

    def scores(self, near: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``points`` has what one unit of each term's impact is worth."""
        sizes = self.sizes[near]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[near] - sizes - first, sizes)
        return np.add.reduceat(points[self.terms[at]] * self.impacts[at], first)


def best(vectors: DataFrame, queries: Queries, thresholds: np.ndarray, top: int) -> DataFrame:
    """(query, id, score): the best ``top`` documents for each query's number, with scores of at least its threshold."""
    kind = vectors.schema["id"].dataType.simpleString()

    def order(found: tuple) -> tuple:
        return -found[0], found[1] is not None, found[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest, kept = thresholds.copy(), [[] for _ in thresholds]
        points = np.zeros(len(queries.roots), np.int64)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = Bucket(batch.slice(start, BUCKET_ROWS), queries.roots)
                for q in np.flatnonzero(queries.lengths * bucket.lengths.max() * SLACK >= lowest):
                    near = bucket.within_reach(queries.focus[q], queries.rest[q], lowest[q])
                    if not len(near):
                        continue
                    points[queries.numbers[q]] = queries.times[q] * queries.weights[queries.numbers[q]]
                    scores = bucket.scores(near, points)
                    points[queries.numbers[q]] = 0
                    good = scores >= lowest[q]
                    kept[q] += zip(scores[good].tolist(), bucket.ids.take(pa.array(near[good])).to_pylist(), strict=True)
                    kept[q] = sorted(kept[q], key=order)[:top]
                    if len(kept[q]) == top:
                        lowest[q] = max(lowest[q], kept[q][-1][0])
        rows = [(q, i, score) for q, found in enumerate(kept) for score, i in found]
        if rows:
            numbers, ids, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                                             names=["query", "id", "score"])

    found = vectors.mapInArrow(run, f"query int, id {kind}, score bigint")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= top)


def answer(docs: DataFrame, texts: list[str | None], top: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, score, rank) for one block of query texts, numbered in their order."""
    spark, queries = docs.sparkSession, Queries(texts)
    counts = count_terms(docs, queries.terms, id_col, text_col).checkpoint()
    documents, all_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    # At most one row for each term of the block's queries.
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect():
        holding[term] = n
    queries.weigh(documents, holding)
    path = f"{work_dir(spark, 'search')}/vectors"
    # Ids part vectors of one length, such as those of copies, over several tasks.
    impact_vectors(counts, queries, documents, max(all_terms, 1)).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(
        F.desc("length")).write.parquet(path)
    vectors = spark.read.parquet(path)
    thresholds = np.ones(len(texts), np.int64)
    edge = vectors.agg(F.percentile_approx("length", F.lit(1 - FIRST_PART))).first()[0]
    if edge is not None:
        first = best(vectors.filter(F.col("length") >= edge), queries, thresholds, top)
        for q, _, score, _ in first.filter(F.col("rank") == top).collect():
            thresholds[q] = score
    return best(vectors, queries, thresholds, top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(query_id_col, rank, id_col, score): the ``top`` documents for each query, the best first.

    Equal scores are ranked by ascending id, a null id first.  Documents with score 0 are never found, so queries without
    known terms, such as null ones, have no rows.  Queries repeated in full are answered once; repeated documents are found
    one by one.
    """
    checkpoint_root(docs.sparkSession)
    kind = queries.schema[query_id_col].dataType.simpleString()
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, answers = size // block_bytes + 1, []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        named = docs.sparkSession.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], f"query int, query_id {kind}")
        answers.append(answer(docs, [r.text for r in rows], top, id_col, text_col).join(F.broadcast(named), "query"))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
