"""Quality rules over texts, run cheapest and most selective first.

Everything is a column expression, so Spark runs it inside its own operators.
Counts every caller needs are columns; the rules on top are alternatives of one
CASE expression, which stops at the first rule that rejects a text.  Their
order comes from a sample: each rule's share of rejected texts over its
measured run time.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import WORD_PATTERN
from murmur.session import checkpoint_root

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` sees the columns of :func:`text_counts` and the text itself as ``_text``."""

    name: str
    rejects: Column


def rules() -> list[Rule]:
    """The default rules.

    Thresholds are common ones for web text: a mean word length of 3 to 10
    characters, at most one symbol in ten words, at most half the lines
    repeated, and at most a fifth of the characters digits or three tenths capitals.
    """
    def share(characters: str, percent: int) -> Column:
        return 100 * F.regexp_count("_text", F.lit(characters)) > percent * F.col("word_chars")

    return [
        Rule("word_length", (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 10 * F.col("n_words"))),
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("_lines")),
        Rule("digits", share("[0-9]", 20)),
        Rule("capitals", share("[A-Z]", 30)),
    ]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word, symbol, repeated-line and repeated-word counts.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    three-word windows found more than once), _lines (lines with a word), and
    the text with nulls made empty as _text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_words = docs.withColumn("_text", text).withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD_PATTERN), 0))
    w, n = F.col("_words"), F.size("_words")
    # Arrays are zipped with themselves, shifted: a lambda that refers back to
    # a computed array would compute it anew for each element.
    two = F.zip_with(w, F.slice(w, 2, n), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, F.slice(w, 3, n), lambda ab, c: F.xxhash64(ab, c))
    counted = (with_words
               .withColumn("_grams", F.when(n >= 3, F.slice(three, 1, n - 2)).otherwise(F.array().cast("array<bigint>")))
               .withColumn("_line_list", F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(WORD_PATTERN))))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    placed = F.sort_array(F.zip_with("_grams", F.sequence(F.lit(1), F.greatest(F.size("_grams"), F.lit(1))),
                                     lambda g, at: F.struct(g.alias("g"), at.alias("at"))))
    counted = counted.withColumn("_placed", F.when(repeats, placed).otherwise(F.array().cast("array<struct<g:bigint,at:int>>")))
    p, m = F.col("_placed"), F.size("_placed")
    before = F.concat(F.array(F.lit(None).cast("struct<g:bigint,at:int>")), p)
    beside = F.zip_with(F.slice(before, 1, m), F.slice(p, 2, F.greatest(m, F.lit(1))),
                        lambda a, b: F.struct(a["g"].alias("before"), b["g"].alias("after")))
    starts = F.filter(F.zip_with(p, beside, lambda x, y: F.when((x["g"] == y["before"]) | (x["g"] == y["after"]), x["at"])),
                      lambda at: at.isNotNull())
    counted = counted.withColumn("_starts", F.sort_array(starts))
    covered = F.aggregate("_starts", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
                          lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")),
                          lambda s: s["n"])
    return counted.select(
        *[docs[c] for c in docs.columns], "_text", n.cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_line_list") - F.size(F.array_distinct("_line_list"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("_line_list").alias("_lines"))


def order_rules(docs: DataFrame, text_col: str, chosen: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected share per second on about ``sample_rows`` rows, best first."""
    checkpoint_root(docs.sparkSession)
    total = docs.count()
    if not total:
        return chosen
    sample = text_counts(docs.select(text_col).sample(min(1.0, sample_rows / total), seed=7), text_col).checkpoint()

    def gain(rule: Rule) -> float:
        took = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            took.append(time.perf_counter() - began)
        return rejected / min(took)

    gains = {rule.name: gain(rule) for rule in chosen}
    return sorted(chosen, key=lambda rule: -gains[rule.name])


def judge(docs: DataFrame, text_col: str = "text", chosen: list[Rule] | None = None, min_words: int = 50,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the counts of :func:`text_counts`, base_failed and kept.

    ``base_failed`` is true for texts of fewer than ``min_words`` words or with over half their
    words in repeated three-word windows.  ``kept`` is false for those and for texts a rule rejects.  A
    null text counts as empty and is not kept; equal rows get equal verdicts.
    """
    docs = docs.drop(*[c for c in docs.columns if c in {"n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                        "n_repeat_words", "base_failed", "kept"}])
    counts = text_counts(docs, text_col)
    ordered = order_rules(docs, text_col, chosen or rules(), sample_rows)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(base, False)
    for rule in ordered:
        kept = kept.when(rule.rejects, False)
    judged = counts.withColumn("_verdict", F.struct(base.alias("base_failed"), kept.otherwise(True).alias("kept")))
    # Passing the verdict through explode keeps Spark from copying all the counts into a filter on it.
    return judged.select("*", F.explode(F.array("_verdict")).alias("_judged")).select(
        *[c for c in counts.columns if c not in {"_text", "_lines"}], "_judged.*")
