"""Sentiment labels and reply templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
LABELS = [NEGATIVE, NEUTRAL, POSITIVE]

# Tokens that flip the sign of the word right after them.
NEGATORS = ["not", "no", "never"]

# Default reply templates per sentiment; the username follows, with no '@'.
DEFAULT_TEMPLATES = {
    POSITIVE: "Football is for the people ",
    NEGATIVE: "You got that right! ",
    NEUTRAL: "You've picked the wrong time to stay on the fence ",
}


def sentiment_label(polarity: Column) -> Column:
    """'positive' above 0, 'negative' below 0, otherwise 'neutral'."""
    return (F.when(polarity > 0, F.lit(POSITIVE))
            .when(polarity < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def reply_text(sentiment: Column, username: Column,
               templates: dict[str, str] | None = None) -> Column:
    """The template for the sentiment followed by the bare username."""
    t = {**DEFAULT_TEMPLATES, **(templates or {})}
    prefix = (F.when(sentiment == POSITIVE, F.lit(t[POSITIVE]))
              .when(sentiment == NEGATIVE, F.lit(t[NEGATIVE]))
              .otherwise(F.lit(t[NEUTRAL])))
    return F.concat(prefix, username)
