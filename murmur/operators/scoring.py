"""Lexicon sentiment scoring over a whole corpus.

Each text is lower-cased and split into runs of a-z.  A token equal to a
lexicon word scores that word's integer weight, negated when the previous
token is a negator.  Polarity is the score sum over 100 times the number of
matches (0 with none); its sign gives the label.  Integer weights keep the
sign independent of summation order.

The plan: tokens are paired with their predecessor inside the row, exploded,
joined to the lexicon, and summed back per
id.  All of a text's tokens come from one input row, so the partial
aggregate collapses them to one row per text before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.sentiment import NEGATORS, sentiment_label
from murmur.functions.text import tokens

def lexicon_side(lexicon: DataFrame) -> DataFrame:
    """The lexicon as (tok, weight); Spark picks the join by its size."""
    return lexicon.select(F.col("word").alias("_tok"), F.col("weight").cast("long").alias("_w"))


def token_scores(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame,
                 keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per id: ``matches`` and ``score_sum`` over all of its text's tokens.

    Columns in ``keep`` (constant per id) are carried through the aggregate
    as grouping keys, so callers get them back without a second scan and a
    join.  Texts with no token or no lexicon word still get a row of zeros.
    """
    keys = [id_col] + [c for c in keep if c != id_col]
    # Tokenise once into a column; each token is then paired with its
    # predecessor by zipping the array with itself shifted by one, so the
    # regex never runs again per token.
    tokenised = df.select(*keys, tokens(F.col(text_col)).alias("_tk"))
    tk = F.col("_tk")
    shifted = F.concat(F.array(F.lit(None).cast("string")), tk)
    pairs = F.zip_with(tk, shifted, lambda t, p: F.struct(t.alias("tok"), p.alias("prev")))
    exploded = tokenised.select(*keys, F.explode_outer(pairs).alias("_p"))
    lex = lexicon_side(lexicon)
    # Of the tokens without a weight only a text's first is kept, which gives the text its row.
    joined = exploded.join(lex, exploded["_p.tok"] == lex["_tok"], "left").filter("_w IS NOT NULL OR _p.prev IS NULL")
    signed = F.when(F.col("_p.prev").isin(*NEGATORS), -F.col("_w")).otherwise(F.col("_w"))
    return (joined.groupBy(*keys)
            .agg(F.count("_w").alias("matches"),
                 F.coalesce(F.sum(signed), F.lit(0)).cast("long").alias("score_sum")))


def with_polarity(scores: DataFrame) -> DataFrame:
    """Add ``polarity`` and ``sentiment`` from ``matches`` and ``score_sum``."""
    polarity = F.when(F.col("matches") > 0,
                      F.col("score_sum") / (F.lit(100.0) * F.col("matches"))).otherwise(F.lit(0.0))
    return (scores.withColumn("polarity", polarity)
            .withColumn("sentiment", sentiment_label(F.col("polarity"))))


def score_texts(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame,
                keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per id: kept columns, matches, score_sum, polarity and sentiment label."""
    return with_polarity(token_scores(df, id_col, text_col, lexicon, keep))


def add_sentiment(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame,
                  name: str = "sentiment") -> DataFrame:
    """Every column of ``df`` (one row per id) plus its sentiment label."""
    cols = df.columns
    scored = score_texts(df, id_col, text_col, lexicon, keep=cols)
    return scored.select(*cols, F.col("sentiment").alias(name))
