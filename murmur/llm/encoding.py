"""Token ids of whole texts for byte-level BPE vocabularies, computed once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import regex

from murmur.llm.text import Remembered, flat

# The split pattern that belongs to the byte-level vocabularies: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# A space before other white space or the end may share a match with what follows, so only others are cut at.
SHARED_SPACE = re.compile(r" (?:\s|\Z)")
WORD_SPACE = re.compile(r" (?=\S)")


class PartwiseEncoder:
    """Id bytes of texts from those of their split-pattern matches, each computed once.

    ``encode_parts`` gives the id bytes of each of many matches.
    """

    def __init__(self, encode_parts: Callable[[list[str]], Iterable[bytes]], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.parts = Remembered(encode_parts, 300_000)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        found = [self.split(t) for t in texts]
        ids = iter(self.parts(flat(found)))
        return (b"".join(islice(ids, len(f))) for f in found)


class WordwiseEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``encode_texts`` gives the id bytes of each of many texts.  The split pattern always begins a new
    match at a space before anything but white space, so texts are cut there and each space and word
    looked up whole.  ``encode_spaced`` may offer a faster way for texts that all begin with such a
    space.  ``limit`` words are remembered.
    """

    def __init__(self, encode_texts: Callable[[list[str]], Iterable[bytes]],
                 encode_spaced: Callable[[list[str]], Iterable[bytes]] | None = None, limit: int = 600_000):
        self.encode_texts = encode_texts
        self.spaced = Remembered(lambda chunks: (encode_spaced or encode_texts)([" " + c for c in chunks]), limit)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        chunks = [WORD_SPACE.split(t) if SHARED_SPACE.search(t) else t.split(" ") for t in texts]
        heads = self.encode_texts([c[0] for c in chunks])
        tails = iter(self.spaced(flat(c[1:] for c in chunks)))
        for head, c in zip(heads, chunks, strict=True):
            yield head + b"".join(islice(tails, len(c) - 1))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
