"""Text expressions: tokens, hashtags, mentions, link domains, clean-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word for term, hashtag and mention boundaries.
WORD_CHARS = "A-Za-z0-9_"

# Trailing white space stripped from ledger lines: space, tab, CR, LF.
TRAILING_BLANKS = r"[ \t\r\n]+$"


def tokens(text: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def mentions_term(text: Column, term: str) -> Column:
    """True when the lower-cased text holds ``term`` as a whole token.

    The term must not touch a character from [a-z0-9_] on either side; the
    ends of the text count as boundaries.  The term is matched literally.
    """
    pattern = rf"(?<![a-z0-9_])\Q{term.lower()}\E(?![a-z0-9_])"
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False))


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags, each with its '#'.

    A hashtag is an ASCII '#' after a non-word character (or the start),
    followed by a maximal run of [A-Za-z0-9_]; full-width '＃' never starts one.
    """
    found = F.regexp_extract_all(text, F.lit(rf"(?<![{WORD_CHARS}])#[{WORD_CHARS}]+"), 0)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def mentions(text: Column) -> Column:
    """Distinct lower-cased @-mentioned names, without the '@'."""
    found = F.regexp_extract_all(text, F.lit(rf"(?<![{WORD_CHARS}])@([{WORD_CHARS}]+)"), 1)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def link_domains(text: Column) -> Column:
    """Distinct non-empty lower-cased domains of http(s) links.

    A link runs from 'http://' or 'https://' (any case) to the next white
    space; its domain ends at the first '/', '?', '#' or ':'.
    """
    found = F.regexp_extract_all(text, F.lit(r"(?iU)https?://([^\s/?#:]*)\S*"), 1)
    return F.array_distinct(F.filter(F.transform(found, lambda d: F.lower(d)),
                                     lambda d: F.length(d) > 0))


def strip_trailing_blanks(line: Column) -> Column:
    return F.regexp_replace(line, TRAILING_BLANKS, "")


def squash_spaces(text: Column) -> Column:
    """Lower-case, collapse runs of white space to one space, trim the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def fold_location(location: Column) -> Column:
    """Trimmed, lower-cased location; blank or empty becomes null."""
    folded = F.lower(F.regexp_replace(location, r"(?U)^\s+|\s+$", ""))
    return F.when(F.length(folded) > 0, folded)
