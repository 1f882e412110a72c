"""Language identification by unigram word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability is the sum, over all ways to cut it into pieces, of the product of their
probabilities; a forward pass computes it without listing the cuts.  Piece probabilities
come from labelled texts by expectation maximisation.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.codes import CodeTable
from murmur.llm.text import Remembered, blocks, flat, forget, tokenizer_folder, words

UNKNOWN = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Labelled texts that the model of each language learns from.
TEXTS_PER_LANGUAGE = 400
ROUNDS = 4

# A Python worker keeps the scores of so many words, and scores the new words of so many characters at once.
REMEMBERED_WORDS = 300_000
BLOCK_CHARACTERS = 500_000

# New words are cut into pieces in blocks of so many bytes, so that a long text needs little more memory than a short one.
BLOCK_BYTES = 100_000

LETTER = regex.compile(r"\p{L}")


@dataclass
class Vocabulary:
    """Pieces as a tree of their bytes.

    Node 0 is the root.  ``steps``, ascending, has for each other node its parent's number times 256 plus its byte,
    and ``whole`` tells whether a piece ends there.
    """

    steps: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, pieces: set[bytes]) -> Vocabulary:
        pieces = pieces | {bytes([b]) for b in range(256)}  # so that every word can be cut somehow
        nodes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        number = {b"": 0} | {p: i for i, p in enumerate(nodes, 1)}
        return cls(np.array([256 * number[p[:-1]] + p[-1] for p in nodes], np.uint64), np.array([p in pieces for p in nodes]))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls.of({base64.b64decode(line.split()[0]) for line in lines if line.strip()} - {b""})


@dataclass
class Cuts:
    """All pieces found in some words, as steps between places.

    Words are first cut where no piece crosses.  Each part has a place before each of its bytes and one at
    its end; ``first`` and ``last`` are the outer places of the parts, and ``word_parts`` has each word's first part.
    """

    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    word_parts: np.ndarray


def find_cuts(found_words: list[bytes], table: CodeTable, whole: np.ndarray) -> Cuts:
    sizes = np.array([len(w) for w in found_words])
    chars = np.frombuffer(b"".join(found_words), np.uint8).astype(np.uint64)
    word_ends = np.repeat(np.cumsum(sizes), sizes)
    at, node, size, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0, []
    while len(at):
        node = table.find((node << np.uint64(8)) | chars[at + size]) + 1
        size += 1
        ends_here = (node > 0) & whole[node - 1]
        found.append((at[ends_here], at[ends_here] + size, node[ends_here] - 1))
        longer = (node > 0) & (at + size < word_ends[at])
        at, node = at[longer], node[longer].astype(np.uint64)
    begin, end, piece = map(np.concatenate, zip(*found, strict=True))
    crossing = np.cumsum(np.bincount(begin + 1, minlength=len(chars) + 1) - np.bincount(end, minlength=len(chars) + 1))
    starts = np.flatnonzero(crossing[:-1] == 0)
    part = np.cumsum(crossing[:-1] == 0) - 1
    parts = np.arange(len(starts))
    return Cuts(begin + part[begin], end + part[begin], piece, starts + parts, np.append(starts[1:], len(chars)) + parts,
                part[np.cumsum(sizes) - sizes])


def log_sums(begin: np.ndarray, end: np.ndarray, logs: np.ndarray, sources: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """For each place, the log of the summed chances of all ways there from its part's source.

    ``distance`` tells how far each place is from its source; no step leads nearer to it.
    """
    total = np.full((len(distance), logs.shape[1]), -np.inf)
    total[sources] = 0
    order = np.argsort(distance[end] * len(distance) + end)
    begin, end, logs = begin[order], end[order], logs[order]
    new_place = np.flatnonzero(np.diff(end, prepend=-1))
    rounds = np.flatnonzero(np.diff(distance[end[new_place]], prepend=0))
    for low, high in itertools.pairwise([*rounds.tolist(), len(new_place)]):
        some = new_place[low:high]
        steps = slice(some[0], new_place[high] if high < len(new_place) else len(end))
        total[end[some]] = np.logaddexp.reduceat(total[begin[steps]] + logs[steps], some - some[0], axis=0)
    return total


def ahead_and_behind(cuts: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """How far each place is from the start and from the end of its part."""
    sizes = cuts.last - cuts.first + 1
    places = np.arange(sizes.sum())
    return places - np.repeat(cuts.first, sizes), np.repeat(cuts.last, sizes) - places


@dataclass
class LanguageModel:
    """``log_chances`` has a row for each node of the vocabulary but the root, and a column for each language."""

    languages: list[str]
    vocabulary: Vocabulary
    log_chances: np.ndarray

    def word_scorer(self) -> Remembered:
        """Log-probabilities by language for words, remembered."""
        table = CodeTable(self.vocabulary.steps)

        def score(found_words: list[bytes]) -> Iterator[np.ndarray]:
            for some in blocks(found_words, BLOCK_BYTES):
                yield from score_block(some)

        def score_block(found_words: list[bytes]) -> list[np.ndarray]:
            cuts = find_cuts([b" " + w for w in found_words], table, self.vocabulary.whole)
            sums = log_sums(cuts.begin, cuts.end, self.log_chances[cuts.piece], cuts.first, ahead_and_behind(cuts)[0])
            return list(np.add.reduceat(sums[cuts.last], cuts.word_parts, axis=0))
        return Remembered(score, REMEMBERED_WORDS)


def learn_pieces(times: dict[bytes, int], vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Log-probabilities of the pieces in one language from how often each word occurs."""
    cuts = find_cuts([b" " + w for w in times], CodeTable(vocabulary.steps), vocabulary.whole)
    ahead, behind = ahead_and_behind(cuts)
    parts_per_word = np.diff(cuts.word_parts, append=len(cuts.first))
    part_times = np.repeat(np.array(list(times.values()), float), parts_per_word)
    part = np.searchsorted(cuts.first, cuts.begin, "right") - 1
    with np.errstate(divide="ignore"):
        logs = np.log(vocabulary.whole / vocabulary.whole.sum())
        for _ in range(rounds):
            steps = logs[cuts.piece][:, None]
            before = log_sums(cuts.begin, cuts.end, steps, cuts.first, ahead)[:, 0]
            after = log_sums(cuts.end, cuts.begin, steps, cuts.last, behind)[:, 0]
            share = np.exp(before[cuts.begin] + steps[:, 0] + after[cuts.end] - before[cuts.last][part])
            expected = np.bincount(cuts.piece, part_times[part] * share, len(logs)) + 0.01 * vocabulary.whole  # no piece is impossible
            logs = np.log(expected / expected.sum())
    return logs


def train(labelled: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from about ``texts_per_language`` texts of each language, chosen by their hash.

    Rows without text or language teach nothing; without any labelled text there are no languages and
    every prediction is ``und``.
    """
    vocabulary = Vocabulary.load(vocabulary_path or os.path.join(tokenizer_folder(None), VOCABULARY_FILE))
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[0]: min(1.0, texts_per_language / r[1]) for r in usable.groupBy(lang_col).count().collect()}
    picked = F.lit(False)
    for lang, share in shares.items():
        # Hashes are spread evenly over all 64-bit numbers, so even the smallest share picks some texts.
        highest = min(int(share * 2**64) - 2**63, 2**63 - 1)
        picked = picked | ((F.col(lang_col) == lang) & (F.xxhash64(text_col) <= highest))
    counts = (usable.filter(picked).select(lang_col, F.explode(F.split(text_col, r"[\x20\x09-\x0D]+")).alias("word"))
              .filter("word != ''").groupBy(lang_col, "word").count().toPandas())
    by_language = defaultdict(lambda: defaultdict(int))
    for lang, word, times in counts.itertuples(index=False):
        by_language[lang][word.lower().encode()] += times
    languages = sorted(by_language)
    logs = [learn_pieces(by_language[k], vocabulary) for k in languages]
    return LanguageModel(languages, vocabulary, np.stack(logs, axis=1) if languages else np.zeros((len(vocabulary.steps), 0)))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score, the language's share of the probability of the whole text.

    A null text, or one without a letter, gets ``und`` and score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget()
        score_words = model.word_scorer()
        for texts in batches:
            found = [row for block in blocks(texts, BLOCK_CHARACTERS) for row in judge(block, score_words)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    def judge(texts: list[str | None], score_words: Remembered) -> list[tuple[str, float]]:
        texts = [t.lower() if t and model.languages and LETTER.search(t) else "" for t in texts]
        split = [words(t) for t in texts]
        scores = iter(score_words(flat(split)))
        found = []
        for text_words in split:
            if not text_words:
                found.append((UNKNOWN, 0.0))
                continue
            total = np.sum([next(scores) for _ in text_words], axis=0)
            best = int(total.argmax())
            found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found

    return of(text)
