"""Long passages that occur more than once, found by recompression.

Recompression rewrites a word sequence in levels.  A level gives each run of two
equal symbols, then each adjacent pair whose first symbol falls in the left half and
whose second in the right half of that level's split of all symbols, one new symbol.
A new symbol's name is a 64-bit hash of its parts, so equal pairs get
the same name in every document and task without a shared dictionary.  Equal passages
are therefore rewritten alike except near their ends.

A window of ``window`` words that occurs twice holds the same symbols in both places,
apart from ``EDGE`` words at each end.  The work runs in three steps:

1. Each window's highest symbol well inside it becomes its anchor.  Spark counts anchors over
   all texts; windows whose anchor occurs once are done.
2. The other windows are named by a 64-bit hash of all their words, and Spark counts those names.
3. Words covered by a window whose name occurs more than once are removed.

Equal texts are one row from the start, so groups of copies cost one text.  Names and text
keys are 64-bit hashes: among n of them about n * n / 2**65 pairs agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import blocks, flat, words

WINDOW_WORDS = 35

# Symbols of up to this many words can join at each level, so a level can change at
# most that many words inward from a passage's end; the first level's runs add two.
LEVEL_WORDS = (1, 2)
EDGE = 2 + sum(LEVEL_WORDS)
LONGEST = 2 * LEVEL_WORDS[-1]

_U = np.uint64


def mix(a: np.ndarray, b: np.ndarray, salt: int = 0) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    x = (a ^ _U(0x9E3779B97F4A7C15 * (2 * salt + 1) & (1 << 64) - 1)) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(29))) + b * _U(0x94D049BB133111EB)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(31))


def word_names(text: str | None) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words(text))), _U)


def _join(names: np.ndarray, lengths: np.ndarray, first: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace the symbols at ``first`` and the ones after them by one new symbol each."""
    names, lengths = names.copy(), lengths.copy()
    names[first] = mix(names[first], names[first + 1], salt)
    lengths[first] += lengths[first + 1]
    stay = np.ones(len(names), bool)
    stay[first + 1] = False
    return names[stay], lengths[stay]


def parse(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(names, lengths in words) of the top-level symbols of one text."""
    lengths = np.ones(len(names), np.int64)
    if len(names) < 2:
        return names, lengths
    same = np.concatenate(([False], names[1:] == names[:-1], [False]))
    # A run of exactly two: equal to the next, unlike the one before and the one after it.
    twins = np.flatnonzero(same[1:-1] & ~same[:-2] & ~same[2:])
    names, lengths = _join(names, lengths, twins, 1)
    for level, longest in enumerate(LEVEL_WORDS):
        side = (names >> _U(level) & _U(1)).astype(bool)  # names are hashes, so each of their bits splits them evenly
        short = lengths <= longest
        first = np.flatnonzero(~side[:-1] & side[1:] & short[:-1] & short[1:])
        names, lengths = _join(names, lengths, first, 2 + level)
    return names, lengths


def sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """The largest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.maximum(values[:-rest], values[rest:]) if rest else values


def ranked_symbols(names: np.ndarray) -> np.ndarray:
    """At each word that starts a top-level symbol, the symbol's length and name in one number; 0 elsewhere."""
    symbols, lengths = parse(names)
    rank = np.zeros(len(names), _U)
    rank[np.cumsum(lengths) - lengths] = (lengths.astype(_U) << _U(60)) | (symbols >> _U(4))
    return rank


def anchors(rank: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: of the symbols well inside it, the longest.

    Only symbols that start after the window's first ``EDGE`` words and end before its
    last ones count, and of equally long ones the greatest name wins, so equal windows have equal anchors.
    """
    inside = window - 2 * EDGE - LONGEST + 1
    return sliding_max(rank[EDGE:], inside)[:len(rank) - window + 1]


def among(values: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which values are among a few others."""
    few = np.sort(few)
    return few[np.minimum(np.searchsorted(few, values), len(few) - 1)] == values if len(few) else np.zeros(len(values), bool)


def window_names(names: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit name for each window's whole word sequence, by doubling."""
    span, out = 1, names
    while 2 * span <= window:
        out = mix(out[:-span], out[span:], 64 + span)
        span *= 2
    rest = window - span
    return mix(out[:-rest], out[rest:], 64 + window) if rest else out


NAMED = pa.schema([("name", pa.int64()), ("times", pa.int64()), ("key", pa.int64())])
FREED = pa.schema([("key", pa.int64()), ("kept_text", pa.string()), ("n_words", pa.int64()),
                   ("n_removed", pa.int64()), ("kept_sha256", pa.string())])


class Block:
    """Some texts as one row of word names, so that each step runs once for all of them.

    Symbols may join across two texts; that changes them no further inward than a passage's end does.
    """

    def __init__(self, texts: list[str | None], keys: np.ndarray, copies: np.ndarray, window: int):
        split = [words(t) for t in texts]
        self.names = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, flat(split))), _U)
        self.keys, self.copies, self.window = keys, copies, window
        sizes = np.array([len(s) for s in split], np.int64)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        # Whether a window that starts at a word ends within the word's text.
        first = np.arange(max(len(self.names) - window + 1, 0))
        self.whole = first + window <= np.cumsum(sizes)[self.text[:len(first)]]

    def anchored(self) -> pa.RecordBatch:
        """The symbols that are the anchor of a window."""
        if not self.whole.any():
            return pa.RecordBatch.from_pylist([], NAMED)
        rank = ranked_symbols(self.names)
        chosen = np.where(self.whole, anchors(rank, self.window), ~_U(0))
        # A symbol is an anchor if the least of the anchors around it is itself; all others there are greater.
        inside = self.window - 2 * EDGE - LONGEST + 1
        least = ~sliding_max(np.pad(~chosen, inside - 1), inside)
        near = rank[EDGE:EDGE + len(least)]
        at = np.flatnonzero((near > 0) & (near == least))
        return self.counted(near[at], self.text[at + EDGE])

    def windows(self, shared: np.ndarray) -> pa.RecordBatch:
        """The windows whose anchor is among symbols that occur more than once."""
        if not self.whole.any():
            return pa.RecordBatch.from_pylist([], NAMED)
        at = np.flatnonzero(among(anchors(ranked_symbols(self.names), self.window), shared) & self.whole)
        return self.counted(window_names(self.names, self.window)[at], self.text[at])

    def counted(self, names: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
        """Names, how often each occurs in a text and its copies, and the text's key."""
        _, first, times = np.unique(mix(names, text.astype(_U)), return_index=True, return_counts=True)
        text = text[first]
        return pa.RecordBatch.from_arrays([pa.array(names[first].view(np.int64)), pa.array(times * self.copies[text]), pa.array(self.keys[text])],
                                          schema=NAMED)


def _blocks_of(batch: pa.RecordBatch, window: int) -> Iterator[tuple[Block, slice]]:
    """The batch's texts in blocks, with each block's place in the batch."""
    keys, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
    end = 0
    for texts in blocks(batch.column(1).to_pylist()):
        part = slice(end, end := end + len(texts))
        yield Block(texts, keys[part], copies[part], window), part


def _anchors_of_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in _blocks_of(batch, window):
                yield block.anchored()
    return run


def _windows_of_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part in _blocks_of(batch, window):
                # What one text shares counts for all: a symbol that occurs more than once does so wherever it is.
                shared = batch.column(3)[part.start:part.stop].flatten().to_numpy(zero_copy_only=False)
                yield block.windows(np.unique(shared).view(_U))
    return run


def free_text(text: str, repeated: np.ndarray, window: int) -> tuple[str, int, int, str]:
    """(kept text, words, removed words, SHA-256 of the kept words) of one text."""
    split = words(text)
    kept = split
    if len(repeated):
        starts = among(window_names(word_names(text), window), repeated)
        change = np.zeros(len(split) + 1, np.int64)
        change[:len(starts)] += starts
        change[window:] -= starts
        kept = [w for w, covered in zip(split, np.cumsum(change[:-1]), strict=True) if not covered]
    joined = b" ".join(kept)
    left = text if len(kept) == len(split) else joined.decode()
    return left, len(split), len(split) - len(kept), hashlib.sha256(joined).hexdigest()


def _freed_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *free_text(text, np.array(repeated or [], np.int64).view(_U), window))
                    for key, text, _, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 5, FREED, strict=True)], schema=FREED)
    return run


def _found_again(named: DataFrame) -> DataFrame:
    """(key, names): of each text's names, those that occur more than once over all texts."""
    again = named.groupBy("name").agg(F.sum("times").alias("n")).filter("n > 1").select("name")
    return named.join(again, "name").groupBy("key").agg(F.collect_list("name").alias("names"))


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from its text, and n_words, n_removed and kept_sha256.

    A word goes when it lies in a window of ``window`` words whose sequence also
    starts anywhere else, in the same text or another; windows are judged on the input.
    The kept words are joined by one space; a text that loses nothing stays as it was.  A null text
    has no words and stays null.  Every row stays, and rows with equal texts get equal results whatever
    their other columns hold; columns of ``docs`` named like the new ones are replaced.
    """
    least = 2 * (EDGE + LONGEST)
    if window < least:
        raise ValueError(f"window must be at least {least} words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("key"), text.alias("text")).groupBy("key").agg(
        F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    named = ", ".join(f"{f.name} bigint" for f in NAMED)
    shared = _found_again(texts.mapInArrow(_anchors_of_texts(window), named))
    repeated = _found_again(texts.join(shared, "key").mapInArrow(_windows_of_texts(window), named))
    freed = texts.join(repeated, "key", "left").mapInArrow(
        _freed_texts(window), "key bigint, kept_text string, n_words bigint, n_removed bigint, kept_sha256 string")
    rest = docs.select(*[F.col(c).isNull().alias("_no_text") if c == text_col else F.col(c) for c in docs.columns
                         if c not in FREED.names], F.xxhash64(text).alias("_key"))
    joined = rest.join(freed, rest["_key"] == freed["key"])
    columns = [F.when(~F.col("_no_text"), F.col("kept_text")).alias(c) if c == text_col else F.col(c)
               for c in docs.columns if c not in FREED.names]
    return joined.select(*columns, "n_words", "n_removed", "kept_sha256")
