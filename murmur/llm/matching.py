"""Scoring texts by partial matching over byte contexts.

The model is a trie of byte contexts of up to ``ORDER`` bytes with the counts of what followed
them in the training texts.  A byte is predicted from the longest known context.  When that context
never saw the byte, the model escapes to the next shorter one: each different byte seen there adds
one count to that chance (method C), and the bytes already ruled out take no share
of the chances below.  A text's score is the log-probability of its bytes and its end.

The trie holds every context of the training texts and grows with them, so no task receives it whole.
Contexts that end in the same two bytes form a branch, and a branch holds all that is
needed to score the bytes after them except the counts for shorter contexts, of which there are at most
65,536.  Spark deals branches to tasks, scores each different context and byte once, and
sends blocks of texts the scores they ask for.  A word-count baseline travels the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from murmur.llm.codes import CodeTable
from murmur.llm.text import blocks
from murmur.session import checkpoint_root

ORDER = 5

# Never part of UTF-8; stands before and after each text.
END = 255
_U = np.uint64

# The context's last byte and the byte that follows it, and the context's last two bytes.
PAIR = 0xFFFF
BRANCH = 0xFFFF00

# Contexts and bytes in one task's branches, on average.
BRANCH_ROWS = 200_000


def grams(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """For each byte of the texts and each text's end: the ``order`` bytes before it and itself, in one number."""
    edge = bytes([END]) * order
    chars = b"".join([bytes(7 - order), *(edge + t + edge[:1] for t in texts)])
    # The eight bytes that end at each place are read as one number, of which the last ``order`` + 1 bytes count.
    code = np.ndarray(len(chars) - 7, ">u8", chars, strides=(1,)).astype(_U)
    code &= _U(256 ** (order + 1) - 1)
    keep = np.ones(len(code), bool)
    starts = np.cumsum([len(t) + order + 1 for t in texts[:-1]], dtype=np.int64)
    keep[(starts[:, None] - np.arange(1, order + 1)).ravel()] = False
    return code[keep]


def lower(text: str | None) -> bytes:
    return text.encode().lower() if text else b""


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts and of each text's end, which is named like an empty word, and how many each text has.

    Names have the highest bit set, which the numbers of :func:`grams` never have.
    """
    named = [b"".join(map(xxhash.xxh3_64_digest, [*t.split(), b""])) for t in texts]
    return np.frombuffer(b"".join(named), _U) | _U(1 << 63), np.array([len(n) // 8 for n in named], np.int64)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different codes, ascending.  Sorting them takes far less time and memory than the hash set of ``np.unique``."""
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes


def codes_of(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([grams(texts), tokens(texts)[0]])


def add_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of different codes and their counts from several."""
    codes, at = np.unique(np.concatenate([c for c, _ in counted]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in counted]), len(codes)).astype(np.int64)


def counted_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Codes of column text and how often each occurs where column learn holds, added up over several blocks of texts."""
    counted = []
    for batch in batches:
        for learn, rows in batch.groupby("learn"):
            for block in blocks(rows["text"]):
                codes, times = np.unique(codes_of([lower(t) for t in block]), return_counts=True)
                counted.append((codes, times * learn))
                if sum(len(c) for c, _ in counted) > 3_000_000:
                    counted = [add_up(counted)]
                    if len(counted[0][0]) > 2_000_000:
                        codes, times = counted.pop()
                        yield pd.DataFrame({"code": codes.view(np.int64), "n": times})
    if counted:
        codes, times = add_up(counted)
        yield pd.DataFrame({"code": codes.view(np.int64), "n": times})


def tally(texts: DataFrame) -> DataFrame:
    """(code, n): how often each gram and token occurs in column text where column learn holds.

    Codes that only other texts hold have n = 0.  Each task adds up its own first.
    """
    return texts.mapInPandas(counted_codes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """The contexts of one length: their continuations, and what each context adds up to."""

    codes: np.ndarray  # context and continuation, ascending
    times: np.ndarray
    node_of: np.ndarray  # the context of each continuation
    nodes: np.ndarray  # contexts, ascending
    total: np.ndarray
    different: np.ndarray
    below: np.ndarray  # what the context's continuations add up to one order lower


class ContextTrie:
    """Counts by order, ready to score many bytes at once.

    ``codes`` and ``times`` are the grams of one or more branches; ``pairs`` and ``pair_times`` are those of
    all branches, cut to their last two bytes.
    """

    def __init__(self, codes: np.ndarray, times: np.ndarray, pairs: np.ndarray, pair_times: np.ndarray):
        self.levels: list[Level] = []
        for order in range(ORDER + 1):
            grams_, counts = (pairs, pair_times) if order < 2 else (codes, times)
            own, at = np.unique(grams_ & _U(256 ** (order + 1) - 1), return_inverse=True)
            counts = np.bincount(at, counts, len(own)).astype(float)
            nodes, node_of = np.unique(own >> _U(8), return_inverse=True)
            below = np.zeros(len(nodes))
            if order and len(own):
                shorter = self.levels[-1]
                known = np.searchsorted(shorter.codes, own & _U(256 ** order - 1))
                below = np.bincount(node_of, shorter.times[known], len(nodes))
            self.levels.append(Level(own, counts, node_of, nodes, np.bincount(node_of, counts, len(nodes)),
                                     np.bincount(node_of, minlength=len(nodes)).astype(float), below))

    def scorer(self) -> Scorer:
        return Scorer(self.levels)


class Scorer:
    def __init__(self, levels: list[Level]):
        self.levels = [(lv, CodeTable(lv.codes), CodeTable(lv.nodes)) for lv in levels]
        top = levels[-1]
        self.direct = np.log10(top.times / (top.total + top.different)[top.node_of]) if len(top.codes) else np.zeros(0)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the chance of each byte after its context."""
        found = self.levels[-1][1].find(codes)
        scores = np.where(found >= 0, self.direct[found], 0.0) if len(self.direct) else np.zeros(len(codes))
        at = np.flatnonzero(found < 0)  # bytes still to be predicted
        ruled_times, ruled = np.zeros(len(at)), np.zeros(len(at))
        for order in range(ORDER, -1, -1):
            level, continuations, contexts = self.levels[order]
            code = codes[at] & _U(256 ** (order + 1) - 1)
            node = contexts.find(code >> _U(8))
            known = node >= 0
            if not len(level.nodes):
                continue
            total = np.where(known, level.total[node] - ruled_times, 0)
            different = np.where(known, level.different[node] - ruled, 0)
            step = continuations.find(code)
            hit = (step >= 0) & known
            chance = np.where(hit, level.times[step], different) / np.maximum(total + different, 1e-300)
            use = hit | (different > 0)
            scores[at[use]] += np.log10(chance[use])
            ruled_times = np.where(known, level.below[node], ruled_times)
            ruled = np.where(known, level.different[node], ruled)
            at, ruled_times, ruled = at[~hit], ruled_times[~hit], ruled[~hit]
        scores[at] -= np.log10(np.maximum(256 - ruled, 1))  # never seen: any other byte alike
        return scores


def gram_scores(counts: DataFrame) -> DataFrame:
    """(code, value): log10 of the chance of each gram's last byte after the others; ``counts`` as from :func:`tally`."""
    known = counts.filter("code >= 0")
    shorter = known.filter("n > 0").groupBy(F.col("code").bitwiseAND(F.lit(PAIR)).alias("code")).agg(F.sum("n").alias("n")).toPandas()
    pairs, pair_times = shorter["code"].to_numpy(np.int64).view(_U), shorter["n"].to_numpy(float)
    shares = max(1, math.ceil(known.count() / BRANCH_ROWS))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        codes, times = rows["code"].to_numpy().view(_U), rows["n"].to_numpy(float)
        seen = times > 0
        return pd.DataFrame({"code": rows["code"], "value": ContextTrie(codes[seen], times[seen], pairs, pair_times).scorer()(codes)})

    share = F.pmod(F.xxhash64(F.col("code").bitwiseAND(F.lit(BRANCH))), F.lit(shares))
    return known.groupBy(share).applyInPandas(score, "code long, value double")


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", smoothing: float = 0.5,
                block_bytes: int = 32_000_000) -> DataFrame:
    """``docs`` without its text, with score, n_tokens, n_known, train_tokens and base_score.

    The models learn from rows where ``learn`` holds and score every row.  ``score`` is the log10
    probability of the whole lower-cased text and its end by partial matching.  The baseline's tokens are the lower-cased
    words and one end per text; a token seen c times scores log10((c + s) / (all + s * (different + 1))) with
    smoothing s.  Texts are dealt to blocks of about ``block_bytes``, and a block asks for each different gram and
    token once.  Tokens go by 63-bit hashes.  A null text counts as empty; every row stays.
    """
    checkpoint_root(docs.sparkSession)
    added = ["score", "n_tokens", "n_known", "train_tokens", "base_score"]
    kept = [c for c in docs.columns if c not in {text_col, *added}]
    counts = tally(docs.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))).checkpoint()
    words = counts.filter("code < 0")
    everything, different = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    everything = everything or 0
    base = math.log10(everything + smoothing * (different + 1))
    values = gram_scores(counts).union(words.select("code", F.col("n").cast("double")))

    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    dealt = docs.select(F.pmod(F.xxhash64(*docs.columns), F.lit(max(1, math.ceil(size / block_bytes)))).alias("_block"),
                        F.col(text_col).alias("_text"), *kept)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.zeros(0, _U)
        for block in blocks(rows["_text"]):
            codes = distinct(np.concatenate([codes, codes_of([lower(t) for t in block])]))
        return pd.DataFrame({"block": rows["_block"].iloc[0], "code": codes.view(np.int64)})

    def answer(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        codes, found = told["codes"].iloc[0].view(_U), []
        order = np.argsort(codes)
        table, known = CodeTable(codes[order]), told["known"].iloc[0][order]
        for block in blocks(rows["_text"], 500_000):
            texts = [lower(t) for t in block]
            starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
            scores = np.add.reduceat(known[table.find(grams(texts))], starts)
            names, sizes = tokens(texts)
            seen = known[table.find(names)]
            logs, ends = np.log10(seen + smoothing), np.cumsum(sizes)
            n_known = np.add.reduceat((seen > 0).astype(np.int64), ends - sizes)
            for score, size, end, n in zip(scores.tolist(), sizes.tolist(), ends.tolist(), n_known.tolist(), strict=True):
                found.append((score, size, n, everything, float(logs[end - size:end].sum() - size * base)))
        return pd.concat([rows[kept], pd.DataFrame(found, columns=added, index=rows.index)], axis=1)

    # Both passes take the same columns, so that the texts are dealt to blocks once.
    asked = dealt.groupBy("_block").applyInPandas(ask, "block long, code long")
    told = asked.join(values, "code").groupBy("block").agg(F.collect_list("code").alias("codes"), F.collect_list("value").alias("known"))
    schema = StructType([docs.schema[c] for c in kept] + [
        StructField("score", DoubleType()), StructField("n_tokens", LongType()), StructField("n_known", LongType()),
        StructField("train_tokens", LongType()), StructField("base_score", DoubleType())])
    return dealt.groupBy("_block").cogroup(told.groupBy("block")).applyInPandas(answer, schema)
