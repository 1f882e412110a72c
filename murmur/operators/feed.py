"""Feed operators: search predicates, first sighting, the handled-id ledger.

The producer keeps posts that mention the followed term, in one language,
from a date on, without retweets; keeps each post once as first seen; drops
posts already handled; and flattens the rest into topic records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.popularity import follower_ratio, popularity_class
from murmur.functions.text import mentions_term, strip_trailing_blanks

# The followed search, as the producer was configured.
DEFAULT_TERM = "#SuperLeague"
DEFAULT_LANG = "en"
DEFAULT_SINCE = dt.datetime(2021, 4, 10, tzinfo=dt.timezone.utc)


def _instant(since: dt.datetime | str) -> Column:
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since.replace("Z", "+00:00"))
    if since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    micros = int(since.timestamp()) * 1_000_000 + since.microsecond
    return F.timestamp_micros(F.lit(micros))


def filter_term(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Posts whose lower-cased text holds the term as a whole token."""
    return posts.filter(mentions_term(F.col("text"), term))


def drop_retweets(posts: DataFrame) -> DataFrame:
    """Remove retweets; an unknown flag counts as an original."""
    return posts.filter(~F.coalesce(F.col("is_retweet"), F.lit(False)))


def filter_language(posts: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Posts tagged with exactly this language (null never matches)."""
    return posts.filter(F.col("lang") == F.lit(lang))


def filter_since(posts: DataFrame, since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Posts created at or after the instant."""
    return posts.filter(F.col("created_at") >= _instant(since))


def filter_mentions(posts: DataFrame, term: str = DEFAULT_TERM, lang: str = DEFAULT_LANG,
                    since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """All four search predicates.

    The cheap comparisons come first so Parquet can skip row groups on
    ``lang`` and ``created_at``; the term regex runs on what survives.
    """
    return filter_term(drop_retweets(filter_since(filter_language(posts, lang), since)), term)


def first_sighting(posts: DataFrame, key: str = "id_str", order: str = "poll_seq") -> DataFrame:
    """One row per id: the sighting with the smallest poll round.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so repeated sightings are thinned map-side.  The output is
    hash-partitioned by the id, which later joins and aggregations on the id
    reuse without another shuffle.  Idempotent, and running it on two halves
    and then on their union gives the same rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (posts.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def clean_ledger(seen_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ledger ids: lines without trailing blanks, empty ones dropped, once each."""
    ids = strip_trailing_blanks(F.col(line_col))
    return (seen_lines.select(ids.alias("id_str"))
            .filter(F.length("id_str") > 0)
            .distinct())


def exclude_seen(posts: DataFrame, ledger_ids: DataFrame, key: str = "id_str") -> DataFrame:
    """Posts whose id is not in the ledger (exact string equality).

    A left anti join: the ledger grows with the feed, so no broadcast is
    forced; adaptive execution broadcasts it at run time when it is small.
    """
    ids = ledger_ids.select(F.col("id_str").alias("_seen_id"))
    return posts.join(ids, posts[key] == ids["_seen_id"], "left_anti")


def author_popularity(posts: DataFrame) -> DataFrame:
    """Per posts row: author id, counts, flag, rounded ratio and class."""
    ratio = follower_ratio(F.col("user.followers_count"), F.col("user.friends_count"))
    return posts.select(
        "id_str",
        F.col("user.id_str").alias("user_id"),
        F.col("user.followers_count").alias("followers"),
        F.col("user.friends_count").alias("friends"),
        F.col("user.verified").alias("verified"),
        ratio.alias("ratio"),
        popularity_class(ratio, F.col("user.verified")).alias("popularity"),
    )


def flatten_posts(posts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ten record fields: author, popularity class and the post itself.

    Columns named in ``extra`` (for example ``poll_seq``) are kept after them.
    """
    ratio = follower_ratio(F.col("user.followers_count"), F.col("user.friends_count"))
    return posts.select(
        F.col("user.id_str").alias("userID"),
        F.col("user.screen_name").alias("username"),
        F.col("user.location").alias("location"),
        F.col("user.followers_count").alias("followers"),
        F.col("user.friends_count").alias("friends"),
        F.col("user.statuses_count").alias("statuses_count"),
        popularity_class(ratio, F.col("user.verified")).alias("user_popularity"),
        F.col("id_str").alias("tweetID"),
        F.col("text").alias("tweetText"),
        F.col("created_at").alias("tweetDate"),
        *extra,
    )


def new_mention_records(posts: DataFrame, ledger_ids: DataFrame | None = None,
                        term: str = DEFAULT_TERM, lang: str = DEFAULT_LANG,
                        since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Filtered, first-sighted, not yet handled posts as flattened records.

    Posts are flattened before the first-sighting window, so a caller that
    uses only some record fields makes the scan read only those author
    fields.  Posts shuffle once, by id; the ledger anti join reuses that
    partitioning, so only the ledger moves again.
    """
    flat = flatten_posts(filter_mentions(posts, term, lang, since), extra=("poll_seq",))
    first = first_sighting(flat, key="tweetID")
    if ledger_ids is not None:
        first = exclude_seen(first, ledger_ids, key="tweetID")
    return first.drop("poll_seq")
