"""Feed analytics over distinct posts (each post once, as first seen)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import authors, feed, scoring, textstats
from murmur.plans.sql_fragments import LEDGER, scores
from murmur.sources.tables import read_table


def _posts(spark: SparkSession, folder: str, user_fields: tuple[str, ...] = ("id_str",)) -> DataFrame:
    """Posts with the author struct cut to ``user_fields``.

    Nested fields are not pruned through a window, so the struct is rebuilt
    before the first-sighting step; the scan then reads only those fields.
    """
    posts = read_table(spark, folder, "posts")
    user = F.struct(*[F.col(f"user.{f}").alias(f) for f in user_fields]).alias("user")
    return posts.select("id_str", "text", "created_at", "lang", "is_retweet", "poll_seq", user)


def _first(spark: SparkSession, folder: str) -> DataFrame:
    return feed.first_sighting(_posts(spark, folder))


def _mention_first(spark: SparkSession, folder: str) -> DataFrame:
    return feed.first_sighting(feed.filter_mentions(_posts(spark, folder)))


def posts_by_language_daily(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.language_daily(_first(spark, folder))


def trending_hashtags_daily(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.trending_hashtags(_first(spark, folder), 10)


def top_mentioned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.top_mentions(_first(spark, folder), 20)


def top_link_domains(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.top_domains(_first(spark, folder), 20)


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.cooccurrence(_first(spark, folder))


def author_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return authors.daily_rank(_first(spark, folder), 5).select("day", "user_id", "posts", "rank")


def mention_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.volume_anomaly(_mention_first(spark, folder))


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    first = _first(spark, folder).select("id_str", "text", "lang")
    scored = scoring.token_scores(first, "id_str", "text", read_table(spark, folder, "lexicon"), keep=["lang"])
    agg = scored.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"),
                                     F.count_if(F.col("matches") >= 1).alias("matched"))
    return agg.withColumn("share", F.col("matched") / F.col("posts"))


def unmatched_word_topk(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.unmatched_words(_mention_first(spark, folder), read_table(spark, folder, "lexicon"), 50)


def polarity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    first = _first(spark, folder).select("id_str", "text")
    s = scoring.token_scores(first, "id_str", "text", read_table(spark, folder, "lexicon"))
    den = F.col("matches") * 10
    # floor(S / 10M) in exact integer arithmetic: subtract the non-negative
    # remainder before dividing.
    floor_div = F.expr("(score_sum - pmod(score_sum, matches * 10)) div (matches * 10)")
    idx = F.when(F.col("matches") > 0, F.least(floor_div, F.lit(9))).otherwise(F.lit(0))
    b = s.select(idx.alias("idx"), (F.col("matches") == 0).alias("unmatched"), den.alias("_d"))
    return (b.groupBy("idx").agg(F.count(F.lit(1)).alias("posts"), F.count_if("unmatched").alias("unmatched"))
            .select((F.col("idx") / 10.0).alias("bucket_low"), "posts", "unmatched"))


def copy_paste_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return textstats.copy_paste(_first(spark, folder), 3)


def hot_author_share(spark: SparkSession, folder: str) -> DataFrame:
    return authors.hot_authors(_first(spark, folder), 10)


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return authors.sessions(_first(spark, folder), 30)


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    return authors.follower_growth(read_table(spark, folder, "posts"))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids against feed ids in one full outer join and one aggregate."""
    ledger = feed.clean_ledger(read_table(spark, folder, "seen_ids")).select(
        F.col("id_str").alias("lid"))
    fids = read_table(spark, folder, "posts").select(F.col("id_str").alias("fid")).distinct()
    both = ledger.join(fids, ledger["lid"] == fids["fid"], "full_outer")
    agg = both.agg(F.count("lid").alias("ledger_ids"), F.count("fid").alias("feed_ids"),
                   F.count_if(F.col("lid").isNotNull() & F.col("fid").isNotNull()).alias("in_feed"))
    return agg.select("ledger_ids", "feed_ids", "in_feed",
                      (F.col("ledger_ids") - F.col("in_feed")).alias("not_in_feed"),
                      F.try_divide(F.col("in_feed"), F.col("feed_ids")).alias("handled_share"))


# Check SQL (DuckDB): what each plan above returns, stated independently.
_FIRST = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY poll_seq) = 1)"

POSTS_BY_LANGUAGE_DAILY_SQL = f"""
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, lang, count(*) AS posts,
       count(*) FILTER (WHERE is_retweet IS TRUE) AS retweets,
       count(*) FILTER (WHERE is_retweet IS NOT TRUE) AS originals
FROM {_FIRST} GROUP BY 1, 2
"""

AUTHOR_DAILY_RANK_SQL = f"""
SELECT * FROM (
  SELECT day, user_id, posts, (rank() OVER (PARTITION BY day ORDER BY posts DESC))::INT AS rank
  FROM (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, user.id_str AS user_id, count(*) AS posts
        FROM {_FIRST} GROUP BY 1, 2))
WHERE rank <= 5
"""

HOT_AUTHOR_SHARE_SQL = f"""
WITH per AS (SELECT user.id_str AS user_id, count(*) AS posts FROM {_FIRST} GROUP BY 1),
total AS (SELECT count(*) AS n FROM {_FIRST}),
ranked AS (SELECT row_number() OVER (ORDER BY posts DESC, user_id) AS rank, user_id, posts,
                  posts / (SELECT n FROM total) AS share FROM per)
SELECT rank::INT AS rank, user_id, posts, share,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked WHERE rank <= 10
"""

FOLLOWER_GROWTH_SQL = """
WITH k AS (SELECT user.id_str AS user_id, id_str, poll_seq, created_at, user.followers_count AS f
           FROM posts WHERE user.followers_count IS NOT NULL)
SELECT user_id,
       arg_min(f, (poll_seq, created_at, id_str::HUGEINT)) AS first_followers,
       arg_max(f, (poll_seq, created_at, id_str::HUGEINT)) AS last_followers,
       arg_max(f, (poll_seq, created_at, id_str::HUGEINT)) - arg_min(f, (poll_seq, created_at, id_str::HUGEINT)) AS growth
FROM k GROUP BY user_id HAVING count(DISTINCT (id_str, poll_seq)) >= 2
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH l AS ({LEDGER}), f AS (SELECT DISTINCT id_str FROM posts)
SELECT (SELECT count(*) FROM l) AS ledger_ids, (SELECT count(*) FROM f) AS feed_ids,
       (SELECT count(*) FROM l JOIN f USING (id_str)) AS in_feed,
       (SELECT count(*) FROM l) - (SELECT count(*) FROM l JOIN f USING (id_str)) AS not_in_feed,
       (SELECT count(*) FROM l JOIN f USING (id_str)) / (SELECT count(*) FROM f) AS handled_share
"""

POLARITY_HISTOGRAM_SQL = f"""
WITH sc AS ({scores(_FIRST, 'id_str', 'text')})
SELECT idx / 10.0 AS bucket_low, count(*) AS posts, count(*) FILTER (WHERE matches = 0) AS unmatched
FROM (SELECT matches, CASE WHEN matches > 0 THEN least(floor(score_sum / (10 * matches)), 9) ELSE 0 END AS idx
      FROM sc) GROUP BY idx
"""

LEXICON_COVERAGE_SQL = f"""
WITH f AS {_FIRST}, sc AS ({scores('f', 'id_str', 'text')})
SELECT f.lang, count(*) AS posts, count(*) FILTER (WHERE sc.matches >= 1) AS matched,
       (count(*) FILTER (WHERE sc.matches >= 1)) / count(*) AS share
FROM f JOIN sc ON sc.id = f.id_str GROUP BY f.lang
"""
