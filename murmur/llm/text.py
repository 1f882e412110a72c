"""Words of a text and per-worker memory of what was computed for them."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; bytes.split() cuts at ASCII white space only."""
    return text.encode().split() if text else []


# Turns A-Z into a-z, and every other ASCII character but digits and a-z into a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII in a UTF-8 text, with A-Z lower-cased."""
    return text.translate(TERM_BYTES).split() if text else []


def crc_fold(key: Column, folds: int) -> Column:
    """A stable fold number in [0, folds): CRC-32 of the key written as text (null: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_folder(folder: str | None) -> str:
    """The folder holding the tokenizer files: the argument, or TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class Remembered:
    """Values computed for keys, kept between batches of one Python worker.

    ``compute`` gets the keys not seen yet, all at once, and returns a value
    for each.  When ``limit`` keys are held the memory starts afresh, so it
    stays bounded however many distinct keys a corpus has; results do not
    depend on what is remembered.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 600_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, keys: list) -> list:
        found = list(map(self.known.get, keys))
        open_places = [i for i, value in enumerate(found) if value is None]
        if open_places:
            new = list({keys[i] for i in open_places})
            if len(self.known) + len(new) > self.limit:
                self.known.clear()
            self.known.update(zip(new, self.compute(new), strict=True))
            for i in open_places:
                found[i] = self.known[keys[i]]
        return found


_kept = {}


def kept(make: Callable, *args):
    """``make(*args)``, kept for later tasks of the same Python worker until one asks for something else."""
    if (make, *args) not in _kept:
        forget()
        _kept[make, *args] = make(*args)
    return _kept[make, *args]


def forget() -> None:
    """Free what earlier tasks left behind: Spark uses a Python worker again for other jobs."""
    _kept.clear()


def blocks(texts: Iterable, size: int = 2_000_000) -> Iterable[list]:
    """Texts in their order, in lists of about ``size`` characters each."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def flat(lists: Iterable[Iterable]) -> list:
    return list(itertools.chain.from_iterable(lists))
