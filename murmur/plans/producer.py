"""Producer-side plans: search predicates, first sightings, the ledger,
author classes, sentiment of new posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.popularity import VERIFIED_CELEBRITY
from murmur.operators import feed, scoring
from murmur.plans.sql_fragments import (
    FIRST_SIGHTING, LEDGER, NEW_RECORDS, SEARCH, popularity, ratio, scores)
from murmur.sources.tables import read_table


def filter_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that match the followed search, unchanged, copies kept."""
    return feed.filter_mentions(read_table(spark, folder, "posts"))


def dedup_first_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """Each post once, as first seen."""
    return feed.first_sighting(read_table(spark, folder, "posts"))


def exclude_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose id the handled-id ledger does not hold."""
    ledger = feed.clean_ledger(read_table(spark, folder, "seen_ids"))
    return feed.exclude_seen(read_table(spark, folder, "posts"), ledger)


def author_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Each posts row's author with ratio and popularity class."""
    return feed.author_popularity(read_table(spark, folder, "posts"))


def score_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score and label of each distinct post's first-seen text."""
    posts = feed.first_sighting(read_table(spark, folder, "posts").select("id_str", "poll_seq", "text"))
    scored = scoring.score_texts(posts, "id_str", "text", read_table(spark, folder, "lexicon"))
    return scored.select("id_str", "matches", "polarity", "sentiment")


def new_records_with_sentiment(spark: SparkSession, folder: str,
                               columns: list[str] | None = None) -> DataFrame:
    """The producer's new records, each with the sentiment of its text.

    ``columns`` limits the record fields carried along (the id and text are
    always kept), so the scan reads only what the caller uses.
    """
    posts = read_table(spark, folder, "posts")
    ledger = feed.clean_ledger(read_table(spark, folder, "seen_ids"))
    records = feed.new_mention_records(posts, ledger)
    if columns is not None:
        records = records.select("tweetID", "tweetText", *[c for c in columns if c not in ("tweetID", "tweetText")])
    return scoring.add_sentiment(records, "tweetID", "tweetText", read_table(spark, folder, "lexicon"))


def hashtag_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How people feel about the hashtag: new matching posts per sentiment."""
    rows = new_records_with_sentiment(spark, folder, ["userID", "user_popularity"])
    return (rows.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct("userID").alias("authors"),
                 F.count_if(F.col("user_popularity") == VERIFIED_CELEBRITY).alias("verified_celebrities")))


def sentiment_by_popularity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of new posts and distinct authors per popularity class and sentiment."""
    rows = new_records_with_sentiment(spark, folder, ["userID", "user_popularity"])
    return (rows.groupBy("user_popularity", "sentiment")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("userID").alias("authors")))


# Check SQL (DuckDB): what each plan above returns, stated independently.

FILTER_MENTIONS_SQL = SEARCH

DEDUP_FIRST_SIGHTING_SQL = FIRST_SIGHTING

EXCLUDE_SEEN_IDS_SQL = f"""
SELECT * FROM posts WHERE id_str NOT IN ({LEDGER})
"""

AUTHOR_POPULARITY_SQL = f"""
SELECT id_str, user.id_str AS user_id, user.followers_count AS followers,
       user.friends_count AS friends, user.verified AS verified,
       {ratio('user.followers_count', 'user.friends_count')} AS ratio,
       {popularity('user.followers_count', 'user.friends_count', 'user.verified')} AS popularity
FROM posts
"""

SCORE_POST_SENTIMENT_SQL = f"""
WITH first AS ({FIRST_SIGHTING}), sc AS ({scores('first', 'id_str', 'text')})
SELECT id AS id_str, matches, polarity, sentiment FROM sc
"""

_RECORDS_WITH_SENTIMENT = f"""
WITH r AS ({NEW_RECORDS}), sc AS ({scores('r', 'tweetID', 'tweetText')})
SELECT r.*, sc.sentiment FROM r JOIN sc ON sc.id = r.tweetID
"""

HASHTAG_SENTIMENT_COUNTS_SQL = f"""
SELECT sentiment, count(*) AS posts, count(DISTINCT userID) AS authors,
       count(*) FILTER (WHERE user_popularity = 'Verified Celebrity') AS verified_celebrities
FROM ({_RECORDS_WITH_SENTIMENT}) GROUP BY sentiment
"""

SENTIMENT_BY_POPULARITY_CLASS_SQL = f"""
SELECT user_popularity, sentiment, count(*) AS posts, count(DISTINCT userID) AS authors
FROM ({_RECORDS_WITH_SENTIMENT}) GROUP BY user_popularity, sentiment
"""

NEW_RECORDS_SQL = NEW_RECORDS

CLEAN_SEEN_LEDGER_SQL = LEDGER
