"""Dashboard plans over the stored result table.

Every dashboard first reduces the stored table to one row per post
(replayed copies removed, a delivered reply preferred), then aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeutil import utc_date
from murmur.operators import refresh, reports, results
from murmur.session import work_dir
from murmur.sources.tables import read_table


def results_latest_per_tweet(spark: SparkSession, folder: str) -> DataFrame:
    return results.latest_per_tweet(read_table(spark, folder, "results"))


def sentiment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_breakdown(results_latest_per_tweet(spark, folder))


def sentiment_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_location(results_latest_per_tweet(spark, folder))


def sentiment_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_trend(results_latest_per_tweet(spark, folder))


def reply_rate_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reply_rate(results_latest_per_tweet(spark, folder))


def top_authors_by_followers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_authors(results_latest_per_tweet(spark, folder), k)


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_rollup(results_latest_per_tweet(spark, folder))


def refresh_dashboard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment report after each UTC day's results were added to its stored counts, one day after another."""
    stored, root = read_table(spark, folder, "results"), f"{work_dir(spark, 'dashboard')}/counts"
    days = [r.day for r in stored.select(utc_date(F.col("CreatedAT")).alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        # Bounds on the time itself let the scan skip other days.
        start = F.timestamp_seconds(F.unix_date(F.lit(day)) * 86_400)
        refresh.add_results(stored.filter((F.col("CreatedAT") >= start) & (F.col("CreatedAT") < start + F.expr("INTERVAL 24 HOURS"))), root, str(day))
    return refresh.report(spark, root)


def replay_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return results.duplicate_audit(read_table(spark, folder, "results"))


# Check SQL (DuckDB): what each plan returns, stated independently.
LATEST_PER_TWEET_SQL = """
SELECT UserID, Username, Location, Followers, TweetID, TweetText, CreatedAT, Sentiment, Replied
FROM results
QUALIFY row_number() OVER (
    PARTITION BY TweetID
    ORDER BY CASE WHEN Replied = 'Yes' THEN 0 ELSE 1 END, CreatedAT NULLS LAST, Followers NULLS LAST,
             UserID NULLS LAST, Username NULLS LAST, Location NULLS LAST, TweetText NULLS LAST,
             Sentiment NULLS LAST) = 1
"""

RESULTS_LATEST_PER_TWEET_SQL = LATEST_PER_TWEET_SQL

SENTIMENT_BREAKDOWN_SQL = f"""
SELECT Sentiment, count(*) AS posts, count(DISTINCT UserID) AS authors,
       count(*) / sum(count(*)) OVER () AS share
FROM ({LATEST_PER_TWEET_SQL}) GROUP BY Sentiment
"""

SENTIMENT_BY_LOCATION_SQL = f"""
WITH l AS (SELECT *, nullif(lower(trim(regexp_replace(Location, '^\\s+|\\s+$', '', 'g'))), '') AS loc
           FROM ({LATEST_PER_TWEET_SQL}))
SELECT loc AS location, Sentiment, count(*) AS posts, count(DISTINCT UserID) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY loc) AS share
FROM l GROUP BY loc, Sentiment
"""

SENTIMENT_TREND_DAILY_SQL = f"""
SELECT (CreatedAT AT TIME ZONE 'UTC')::DATE AS day, Sentiment, count(*) AS posts
FROM ({LATEST_PER_TWEET_SQL}) GROUP BY 1, 2
"""

REPLY_RATE_BY_SENTIMENT_SQL = f"""
SELECT Sentiment, count(*) FILTER (WHERE Replied = 'Yes') AS replied,
       count(*) FILTER (WHERE Replied = 'No') AS not_replied,
       (count(*) FILTER (WHERE Replied = 'Yes'))::DOUBLE
         / nullif(count(*) FILTER (WHERE Replied IN ('Yes', 'No')), 0) AS success_share
FROM ({LATEST_PER_TWEET_SQL}) GROUP BY Sentiment
"""

TOP_AUTHORS_BY_FOLLOWERS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY max(Followers) DESC, UserID ASC)::INT AS rank,
         UserID, max(Followers) AS max_followers, count(*) AS posts
  FROM ({LATEST_PER_TWEET_SQL}) GROUP BY UserID HAVING max(Followers) IS NOT NULL)
WHERE rank <= 10
"""

SENTIMENT_ROLLUP_SQL = f"""
SELECT (2 - GROUPING(day) - GROUPING(Sentiment))::INT AS level, day, Sentiment,
       count(*) AS posts, count(DISTINCT UserID) AS authors
FROM (SELECT (CreatedAT AT TIME ZONE 'UTC')::DATE AS day, Sentiment, UserID
      FROM ({LATEST_PER_TWEET_SQL}))
GROUP BY ROLLUP (day, Sentiment)
"""

REPLAY_DUPLICATE_AUDIT_SQL = """
SELECT TweetID, count(*) AS copies,
       count(DISTINCT (UserID, Username, Location, Followers, TweetID, TweetText, CreatedAT,
                       Sentiment, Replied)) AS distinct_rows,
       count(DISTINCT Replied) AS replied_values, min(CreatedAT) AS first_created
FROM results GROUP BY TweetID HAVING count(*) > 1
"""
