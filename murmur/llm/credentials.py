"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  A linear-chain
conditional random field then tags every word as the begin of a secret, inside one or outside.  It sees the word's
shape, the shapes beside it, and how much of the whole text looks like code.  It learns from windows around what the
patterns find, and around the longest words that they leave alone; a bounded number of windows is enough for its few
hundred weights.

The best tags of a text follow from Viterbi decoding.  Most words are outside by so much that no neighbour could
change it; decoding runs only over the words between those, which gives the same tags.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import Remembered, blocks, flat
from murmur.session import checkpoint_root

# Kinds of spans in the order in which they are listed; the last is what the model adds.
KINDS = ["assign", "access", "hex", "tagged"]

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
# Every assignment has one of these; looking for them first is much faster.
ASSIGN_WORDS = [b"passw", b"secret", b"token", b"api"]
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
SHORTEST_VALUE, SHORTEST_ACCESS = 6, 20

# Words that announce a secret; in a word's shape each becomes one mark.
CUES = re.compile(rb"password|passwd|passphrase|pwd|secret|token|api_?key|credential|private|bearer|auth", re.IGNORECASE)
CUE_WORDS = [b"pass", b"pwd", b"secret", b"token", b"api", b"credential", b"private", b"bearer", b"auth"]
CUE = b"\x01"

# A shape has a for letters (all beyond ASCII too), A for capitals and 9 for digits; other characters stay.
SHAPES = bytes(ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("9") if chr(b).isdigit() else b
               for b in range(256))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# What prose is made of; the share of other characters tells how much a text looks like code.
PROSE = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha() or chr(b).isspace() or chr(b) in ".,;!?'-")
AROUND = b"\"'`()[]{}<>,;.:!?"

OUTSIDE, BEGIN, INSIDE = range(3)
LENGTHS, SHARES = 7, 5
OWN = LENGTHS * SHARES + LENGTHS + 3 * SHARES + 3
BESIDE = 4
FILE = 4

# Windows of each sort that the model learns from, and the words on each side in them.
TRAINING_WINDOWS = 1000
SIDE_WORDS = 8


def pattern_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, kind's number, end, start of the secret itself) in bytes, in order."""
    found, lower = [], text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= SHORTEST_ACCESS]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def word_shapes(text: bytes) -> list[bytes]:
    """The shape of each word; words are parted by ASCII white space."""
    lower = text.lower()
    if any(w in lower for w in CUE_WORDS):
        text = CUES.sub(CUE, text)
    return text.translate(SHAPES).split()


def share(part: float) -> int:
    """A bucket for a share; only none at all is in bucket 0."""
    return math.ceil(part * (SHARES - 1))


def shape_row(shape: bytes) -> np.ndarray:
    """The word's own features, and then those that it gives its neighbours."""
    size, digits = len(shape), shape.count(b"9")
    length = min(size.bit_length() - 1, LENGTHS - 1)
    changes = sum(a != b for a, b in itertools.pairwise(shape)) / size
    cue, assigns = CUE in shape, b"=" in shape or b":" in shape
    # Each length with each share of digits, then length, digits, capitals and changes of character by themselves.
    own, first = [length * SHARES + share(digits / size), LENGTHS * SHARES + length], LENGTHS * SHARES + LENGTHS
    own += [first + i * SHARES + share(part) for i, part in enumerate([digits / size, shape.count(b"A") / size, changes])]
    row = np.zeros(OWN + BESIDE, np.float32)
    row[own] = 1
    row[OWN - 3:] = [cue, assigns, b"@" in shape or b"//" in shape, cue, assigns, shape[-1:] in (b"=", b":"), digits > 0]
    return row


def file_feature(text: bytes) -> int:
    """A bucket of the share of a text's characters that prose does without."""
    return bisect.bisect([0.01, 0.05, 0.2], len(text.translate(None, PROSE)) / max(len(text), 1))


@dataclass
class Field:
    """Weights of the random field: for features by tag, and for each two tags in a row."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    steps: np.ndarray

    def margins(self) -> np.ndarray:
        """By how much "outside" must lead each other tag so that no neighbouring tags could change the choice."""
        other = self.steps[:, :, None] + self.steps[None]  # (tag before, tag, tag after)
        return np.array([(other[:, tag] - other[:, OUTSIDE]).max() for tag in (BEGIN, INSIDE)])


def viterbi(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The best tags for a run of words between two words outside."""
    best, came = steps[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        ways = best[:, None] + steps
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    tags = [int((best + steps[:, OUTSIDE]).argmax())]
    for way in reversed(came):
        tags.append(int(way[tags[-1]]))
    return tags[::-1]


def fit(windows: list[tuple[np.ndarray, int, np.ndarray]], turns: int = 150, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """The field that makes the windows' tags likely, by gradient ascent on their mean log-likelihood.

    Each window has its words' feature rows, its text's file feature and its tags.
    """
    size = OWN + 2 * BESIDE + FILE
    longest, n = max((len(w[0]) for w in windows), default=1), len(windows)
    x, held, tags = np.zeros((n, longest, size), np.float32), np.zeros((n, longest), bool), np.zeros((n, longest), int)
    for i, (rows, file, given) in enumerate(windows):
        k = len(rows)
        x[i, :k, :OWN], held[i, :k], tags[i, :k] = rows[:, :OWN], True, given
        x[i, 1:k, OWN:OWN + BESIDE] = rows[:-1, OWN:OWN + BESIDE]
        x[i, :k - 1, OWN + BESIDE:OWN + 2 * BESIDE] = rows[1:, OWN:OWN + BESIDE]
        x[i, :k, OWN + 2 * BESIDE + file] = 1
    flat_x, truth = x.reshape(-1, size), np.eye(3)[tags] * held[..., None]
    both = held[:, 1:] & held[:, :-1]
    seen = np.einsum("nta,ntb->ab", truth[:, :-1] * both[..., None], truth[:, 1:])
    weights, steps = np.zeros((size, 3)), np.zeros((3, 3))
    moments = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(turns if n else 0):
        # Chances of each tag and each two tags, forward and backward over all windows at once; padding scores nothing.
        e = np.exp((flat_x @ weights).reshape(n, longest, 3)) * held[..., None] + ~held[..., None]
        move = np.exp(steps)
        ahead, behind = np.empty_like(e), np.ones_like(e)
        ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] = np.where(both[:, t - 1, None], (ahead[:, t - 1] @ move) * e[:, t], ahead[:, t - 1])
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(both[:, t, None], (behind[:, t + 1] * e[:, t + 1]) @ move.T, behind[:, t + 1])
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance = chance / chance.sum(axis=2, keepdims=True) * held[..., None]
        pairs = ahead[:, :-1, :, None] * move * (e * behind)[:, 1:, None]
        pairs *= both[..., None, None] / pairs.sum(axis=(2, 3), keepdims=True)
        slopes = [flat_x.T @ (truth - chance).reshape(-1, 3) / n - decay * weights, (seen - pairs.sum(axis=(0, 1))) / n - decay * steps]
        for value, slope, moment in zip((weights, steps), slopes, moments, strict=True):
            moment += slope ** 2
            value += rate * slope / np.sqrt(moment + 1e-12)
    return Field(*np.split(weights, [OWN, OWN + BESIDE, OWN + 2 * BESIDE]), steps)


def word_tags(text: bytes, spans: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Each word's tag by the secrets that the patterns found."""
    bounds = np.array([m.span() for m in WORD.finditer(text)]).reshape(-1, 2)
    tags = np.zeros(len(bounds), int)
    for _, _, end, start in spans:
        first, last = np.searchsorted(bounds[:, 1], start, "right"), np.searchsorted(bounds[:, 0], end)
        tags[first:last] = INSIDE
        tags[first] = BEGIN
    return tags


def text_windows(text: bytes) -> Iterator[tuple[bool, str, int, list[int]]]:
    """(with a secret, shapes, file feature, tags) around each secret and around the longest other word."""
    shapes = word_shapes(text)
    if not shapes:
        return
    file = file_feature(text)
    spans = pattern_spans(text)
    tags = word_tags(text, spans) if spans else np.zeros(len(shapes), int)
    others = np.where(tags == OUTSIDE, [len(s) for s in shapes], 0)
    for at in [*np.flatnonzero(tags == BEGIN), others.argmax()]:
        part = slice(max(at - SIDE_WORDS, 0), at + SIDE_WORDS + 1)
        yield bool(tags[part].any()), " ".join(s.decode() for s in shapes[part]), file, tags[part].tolist()


def learn(docs: DataFrame, text_col: str = "text", most: int = TRAINING_WINDOWS) -> Field:
    """A field fitted to at most ``most`` windows with secrets and as many without, drawn from all texts by hash."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[bool, dict[int, tuple]] = {True: {}, False: {}}
        for batch in batches:
            for text in batch.text.dropna():
                for window in text_windows(text.encode()):
                    kept[window[0]][xxhash.xxh64_intdigest(window[1]) >> 1] = window
            for sort, held in kept.items():
                kept[sort] = {k: held[k] for k in heapq.nsmallest(most, held)}
        rows = [(k, *window) for held in kept.values() for k, window in held.items()]
        yield pd.DataFrame(rows, columns=["hash", "secret", "shapes", "file", "tags"])

    checkpoint_root(docs.sparkSession)
    found = docs.select(F.col(text_col).alias("text")).mapInPandas(
        run, "hash bigint, secret boolean, shapes string, file int, tags array<int>").checkpoint()
    order = F.array_join("tags", ""), "file"
    chosen = [r for secret in (True, False) for r in
              found.filter(F.col("secret") == secret).distinct().orderBy("hash", *order).limit(most).collect()]
    return fit([(np.array([shape_row(s) for s in r.shapes.encode().split(b" ")]), r.file, np.array(r.tags)) for r in chosen])


class Tagger:
    """Finds secrets with a field; what it computes for a shape is remembered within a Python worker."""

    def __init__(self, field: Field):
        self.field, self.margins = field, field.margins()
        weights = np.zeros((OWN + BESIDE, 9))
        weights[:OWN, :3], weights[OWN:, 3:6], weights[OWN:, 6:] = field.own, field.before, field.after
        self.rows = Remembered(lambda shapes: np.array([shape_row(s) for s in shapes]) @ weights, 200_000)

    def __call__(self, texts: list[bytes]) -> Iterator[list[tuple[int, int]]]:
        """The (start, end) bytes of the secrets in each text."""
        shapes = [word_shapes(t) for t in texts]
        every = flat(shapes)
        numbers = {s: i for i, s in enumerate(dict.fromkeys(every))}
        table = np.array(self.rows(list(numbers))).reshape(-1, 9)
        words = table[np.fromiter(map(numbers.__getitem__, every), np.int64, len(every))]
        ends = np.cumsum([len(s) for s in shapes])
        for text, first, last in zip(texts, [0, *ends], ends, strict=False):
            part = words[first:last]
            scores = part[:, :3] + self.field.file[file_feature(text)]
            scores[1:] += part[:-1, 3:6]
            scores[:-1] += part[1:, 6:]
            open_words = np.flatnonzero((scores[:, :1] - scores[:, 1:] <= self.margins).any(axis=1))
            yield self.spans(text, scores, open_words) if len(open_words) else []

    def spans(self, text: bytes, scores: np.ndarray, open_words: np.ndarray) -> list[tuple[int, int]]:
        tagged: list[list[int]] = []
        for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
            before = OUTSIDE
            for at, tag in zip(run.tolist(), viterbi(scores[run], self.field.steps), strict=True):
                if tag == BEGIN or tag == INSIDE and before == OUTSIDE:
                    tagged.append([at, at])
                elif tag == INSIDE:
                    tagged[-1][1] = at
                before = tag
        if not tagged:
            return []
        bounds, found = [m.span() for m in WORD.finditer(text)], []
        for first, last in tagged:
            start, end = bounds[first][0], bounds[last][1]
            secret = text[start:end].lstrip(AROUND)
            start, secret = end - len(secret), secret.rstrip(AROUND)
            if secret:
                found.append((start, start + len(secret)))
        return found


def with_tagged(patterns: list[tuple[int, int, int, int]], tagged: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """All spans in order: those of patterns, and tagged ones that touch none of them."""
    spans = [p[:3] for p in patterns]
    reach = np.maximum.accumulate([0, *(end for _, _, end in spans)])
    starts = [start for start, _, _ in spans]
    for start, end in tagged:
        if reach[np.searchsorted(starts, end)] <= start:
            spans.append((start, KINDS.index("tagged"), end))
    return sorted(spans)


def in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in bytes as spans in characters."""
    if not spans or text.isascii():
        return spans
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]).tolist()
    return [(before[start], kind, before[end]) for start, kind, end in spans]


def find(text: Column, field: Field) -> Column:
    """The secrets in each whole text, by start and then kind: an array of (kind, start, end).

    Places count characters from 0, and the end is the first one after the secret.  A null or empty text has none.
    """
    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(field)
        for texts in batches:
            rows = []
            for block in blocks(t or "" for t in texts):
                coded = [t.encode() for t in block]
                for t, tagged in zip(coded, tagger(coded), strict=True):
                    spans = in_characters(t, with_tagged(pattern_spans(t), tagged))
                    rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
            yield pd.Series(rows, dtype=object)
    return of(text)


def listed(spans: Column) -> Column:
    """Spans as one text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", field: Field | None = None) -> DataFrame:
    """(id_col, secrets) for each row of ``docs``, with a field learned from ``docs`` unless one is given.

    Null ids and repeated rows are scanned like others; an empty table gives no rows.
    """
    field = field or learn(docs, text_col)
    return docs.select(F.col(id_col), find(F.col(text_col), field).alias("secrets"))
