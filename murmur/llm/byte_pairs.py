"""Byte-level BPE without running merges: longest matches, checked pair by pair.

A sequence of tokens is what the merges would give exactly if each two neighbours are
what the merges would give for their own bytes.  So a text part is encoded by taking the longest
vocabulary match at each place and stepping back to a shorter one when it can't stand beside the token
before it.  Whether two tokens can is remembered, and a place that proved a dead end is never
tried again, which keeps the work in proportion to the length of the part.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.llm.encoding import PartwiseEncoder, WordwiseEncoder, id_bytes
from murmur.llm.text import blocks, kept, tokenizer_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pairs of tokens that a Python worker remembers, in about 100 MB.
REMEMBERED_PAIRS = 1_000_000


class BytePairs:
    """A byte-level BPE vocabulary from a file of base64 tokens and their ranks, which are their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            # The automaton takes text; Latin-1 gives each byte one character.
            self.matches.add_word(token.decode("latin-1"), (len(token) - 1, self.ids[token]))
        self.matches.make_automaton()
        self.halves: dict[int, tuple[int, int]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}

    def last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made this one."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                ranks = [self.ids.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
                at = ranks.index(min(ranks))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = self.ids[parts[0]], self.ids[parts[1]]
        return self.halves[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges would leave these two tokens side by side."""
        key = left, right
        if key not in self.fitting:
            if len(self.fitting) >= REMEMBERED_PAIRS:
                self.fitting.clear()
            self.fitting[key] = self._fits(left, right)
        return self.fitting[key]

    def _fits(self, left: int, right: int) -> bool:
        # Merges ran in order of rank, and leftmost first among equals.  Take them back,
        # latest first: no merge across the border may have been due before the one taken back.
        due = math.inf
        while True:
            if self.ids.get(self.tokens[left] + self.tokens[right], math.inf) < due:
                return False
            made_left = left if len(self.tokens[left]) > 1 else -1
            made_right = right if len(self.tokens[right]) > 1 else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                due, left = left, self.last_merge(left)[1]
            else:
                due, right = right + 1, self.last_merge(right)[0]

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if part in self.ids:
            return [self.ids[part]]
        # The matches that begin at each byte, shortest first.
        starts: list[list[tuple[int, int]]] = [[] for _ in range(len(part) + 1)]
        for last, (before, token) in self.matches.iter(part.decode("latin-1")):
            starts[last - before].append((last + 1, token))
        found, at, dead, open_ends = [], 0, set(), [starts[0]]
        while at < len(part):
            while open_ends[-1]:
                end, token = open_ends[-1].pop()  # the longest match not tried yet
                if end not in dead and (not found or self.fits(found[-1], token)):
                    found.append(token)
                    open_ends.append(starts[end])
                    at = end
                    break
            else:
                if not found:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead.add(at)
                open_ends.pop()
                at -= len(self.tokens[found.pop()])
        return found

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary(path: str) -> tuple[BytePairs, WordwiseEncoder]:
    pairs = BytePairs(path)
    return pairs, WordwiseEncoder(PartwiseEncoder(lambda parts: [id_bytes(pairs.encode_part(p.encode())) for p in parts]))


def _path(path: str | None) -> str:
    return path or os.path.join(tokenizer_folder(None), RANKS_FILE)


def encode(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit numbers in one binary value.

    Each match of the split pattern is encoded by itself, and there are no special tokens.  A null
    text has no ids, like an empty one.
    """
    path = _path(ranks_path)

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, ids = kept(vocabulary, path)  # with what it remembers
        for texts in batches:
            yield pd.Series([x for block in blocks(t or "" for t in texts) for x in ids(block)], dtype=object)
    return of(text)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that token ids stand for; null for null."""
    path = _path(ranks_path)

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs, _ = kept(vocabulary, path)  # with what it remembers
        for values in batches:
            yield pd.Series([None if v is None else pairs.decode(v) for v in values], dtype=object)
    return of(ids)


def round_trip(text: Column, ranks_path: str | None = None) -> Column:
    """Encode each text and decode its ids: (n_tokens, ids_sha256, decoded_sha256), digests in lowercase hex.

    Both happen in one place, so each core holds the vocabulary once and no ids leave it.
    """
    path = _path(ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs, encoder = kept(vocabulary, path)  # with what it remembers
        for texts in batches:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(pairs.decode(ids)).hexdigest())
                    for block in blocks(t or "" for t in texts) for ids in encoder(block)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return of(text)
