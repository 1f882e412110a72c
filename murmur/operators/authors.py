"""Author-level operators: profiles, history, growth, sessions, activity.

Per-author work aggregates with combinable functions (max_by, min_by,
counts) wherever possible, so the hot bot account is collapsed map-side
before any shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.timeutil import utc_date

PROFILE_FIELDS = ["screen_name", "location", "followers_count", "friends_count",
                  "statuses_count", "verified"]


def _order_key(df: DataFrame):
    return F.struct(F.col("poll_seq").alias("a"), F.col("created_at").alias("b"),
                    F.col("id_str").try_cast("decimal(38,0)").alias("c"))


def latest_profiles(posts: DataFrame) -> DataFrame:
    """One row per author with the values of their latest sighting."""
    flat = posts.select(F.col("user.id_str").alias("user_id"), "id_str", "poll_seq", "created_at",
                        *[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS])
    key = _order_key(flat)
    latest = F.max_by(F.struct(*PROFILE_FIELDS, F.col("poll_seq").alias("last_poll_seq")), key)
    agg = flat.groupBy("user_id").agg(latest.alias("p"), F.countDistinct("id_str").alias("posts"))
    return agg.select("user_id", *[F.col(f"p.{f}").alias(f) for f in PROFILE_FIELDS],
                      F.col("p.last_poll_seq").alias("last_poll_seq"), "posts")


def latest_names(posts: DataFrame) -> DataFrame:
    """(user_id, screen_name) as in :func:`latest_profiles`, without moving and sorting the other fields."""
    flat = posts.select(F.col("user.id_str").alias("user_id"), F.col("user.screen_name").alias("screen_name"), "id_str", "poll_seq", "created_at")
    return flat.groupBy("user_id").agg(F.max_by("screen_name", _order_key(flat)).alias("screen_name"))


def profile_history(posts: DataFrame) -> DataFrame:
    """Versioned (SCD type 2) history of name, location and verified flag.

    A version starts at an author's first sighting and whenever the three
    attributes differ from the previous sighting (nulls equal nulls).
    """
    return _versions(_attribute_sightings(posts))


def merge_history(stored: DataFrame, posts: DataFrame) -> DataFrame:
    """``stored`` history continued with sightings from later poll rounds.

    Closed versions stay as they are.  An author's current version counts as
    one more sighting ahead of the new ones, so it is closed when they differ
    and goes on when they don't; loading a feed in parts, in the order of its
    rounds, equals loading it at once.
    """
    current = stored.filter("is_current").select(
        "user_id", F.col("valid_from_seq").alias("poll_seq"), F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("decimal(38,0)").alias("_idn"), F.struct("screen_name", "location", "verified").alias("a"))
    return stored.filter(~F.col("is_current")).unionByName(
        _versions(_attribute_sightings(posts).unionByName(current)))


def _attribute_sightings(posts: DataFrame) -> DataFrame:
    return posts.select(F.col("user.id_str").alias("user_id"), "poll_seq", "created_at",
                        F.col("id_str").try_cast("decimal(38,0)").alias("_idn"),
                        F.struct(F.col("user.screen_name").alias("screen_name"),
                                 F.col("user.location").alias("location"),
                                 F.col("user.verified").alias("verified")).alias("a"))


def _versions(flat: DataFrame) -> DataFrame:
    """Runs of equal attributes, found in two levels so no task sorts all of one author:
    within each (author, poll round) bucket, and then each bucket's first
    sighting against the previous bucket's last one (one row per round).
    """
    inner = Window.partitionBy("user_id", "poll_seq").orderBy("created_at", "_idn")
    flat = (flat.withColumn("_rn", F.row_number().over(inner))
            .withColumn("_prev", F.lag("a").over(inner)))
    buckets = flat.groupBy("user_id", "poll_seq").agg(
        F.max_by("a", F.struct("created_at", "_idn")).alias("_last"))
    across = Window.partitionBy("user_id").orderBy("poll_seq")
    prev_bucket = buckets.select("user_id", "poll_seq", F.lag("_last").over(across).alias("_prev_last"))
    heads = flat.filter(F.col("_rn") == 1).join(prev_bucket, ["user_id", "poll_seq"])
    head_starts = heads.filter(~F.coalesce(F.col("_prev_last").eqNullSafe(F.col("a")), F.lit(False)))
    inner_starts = flat.filter((F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(F.col("a")))
    cols = ["user_id", "poll_seq", "created_at", "_idn", "a"]
    starts = head_starts.select(*cols).unionByName(inner_starts.select(*cols))
    v = Window.partitionBy("user_id").orderBy("poll_seq", "created_at", "_idn")
    return starts.select(
        "user_id", F.col("a.screen_name").alias("screen_name"), F.col("a.location").alias("location"),
        F.col("a.verified").alias("verified"), F.col("poll_seq").alias("valid_from_seq"),
        F.lead("poll_seq").over(v).alias("valid_to_seq"),
    ).withColumn("is_current", F.col("valid_to_seq").isNull())


def follower_growth(posts: DataFrame) -> DataFrame:
    flat = posts.filter(F.col("user.followers_count").isNotNull()).select(
        F.col("user.id_str").alias("user_id"), "id_str", "poll_seq", "created_at",
        F.col("user.followers_count").alias("followers"))
    key = _order_key(flat)
    agg = flat.groupBy("user_id").agg(
        F.min_by("followers", key).alias("first_followers"),
        F.max_by("followers", key).alias("last_followers"),
        F.count_distinct("id_str", "poll_seq").alias("_n"))
    return (agg.filter(F.col("_n") >= 2)
            .select("user_id", "first_followers", "last_followers",
                    (F.col("last_followers") - F.col("first_followers")).alias("growth")))


def sessions(first: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per author: posts less than the gap apart chain up.

    Two levels, so a very active author is not sorted on one task:

    1. Session windows within each (author, UTC hour) bucket give partial
       sessions (first post, last post, count); buckets spread an author's
       posts over many tasks.
    2. Each partial session becomes the interval [first, last + gap) and
       Spark's session window with a per-row gap merges overlapping ones per
       author.  An author has at most two partial sessions per hour, so this
       level sorts few rows however much the author posts.

    Spark merges session windows whose start equals the previous end, but
    posts exactly one gap apart belong to different sessions; so windows use
    the gap minus one microsecond, and the reported end adds it back.
    """
    gap_us = gap_minutes * 60 * 1_000_000 - 1
    s = first.select(F.col("user.id_str").alias("user_id"), "created_at",
                     F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)).alias("_hour"))
    local = s.groupBy("user_id", "_hour", F.session_window("created_at", f"{gap_us} microseconds")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    span = F.concat((F.unix_micros("_last") - F.unix_micros("_first") + F.lit(gap_us)).cast("string"),
                    F.lit(" microseconds"))
    merged = local.groupBy("user_id", F.session_window("_first", span).alias("sw")).agg(
        F.sum("_n").alias("posts"))
    end = F.col("sw.end") + F.expr("INTERVAL 1 MICROSECOND")
    return merged.select("user_id", F.col("sw.start").alias("session_start"),
                         end.alias("session_end"), F.col("posts").cast("long").alias("posts"))


def daily_rank(first: DataFrame, top: int = 5) -> DataFrame:
    per = first.groupBy(utc_date(F.col("created_at")).alias("day"),
                        F.col("user.id_str").alias("user_id")).agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)


def hot_authors(first: DataFrame, k: int = 10) -> DataFrame:
    """The k most prolific authors with share and cumulative share of posts."""
    per = first.groupBy(F.col("user.id_str").alias("user_id")).agg(F.count(F.lit(1)).alias("posts"))
    total = first.select(F.count(F.lit(1))).scalar()
    top = per.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("posts").desc(), F.col("user_id").asc())
    ranked = top.select(F.row_number().over(w).alias("rank"), "user_id", "posts",
                        (F.col("posts") / total).alias("share"))
    return ranked.withColumn("cumulative_share", F.sum("share").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


HISTORY_TABLE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("valid_from_seq", T.LongType()),
    T.StructField("valid_to_seq", T.LongType()),
    T.StructField("is_current", T.BooleanType()),
])

# Stored profile table: the public columns plus the full sighting key of the
# latest sighting, so later batches can be merged in exactly.
PROFILE_TABLE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("last_poll_seq", T.LongType()),
    T.StructField("posts", T.LongType()),
    T.StructField("last_created_at", T.TimestampType()),
    T.StructField("last_id_str", T.StringType()),
])

# Index of known post ids and their authors, for exact post counts.
ID_INDEX = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

PUBLIC_PROFILE_COLUMNS = [f.name for f in PROFILE_TABLE.fields][:9]


def merge_profiles(old: DataFrame, known_ids: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of sightings: returns (id index, profiles).

    Each author's row is replaced when the batch holds a later sighting
    (poll round, creation time, id as a number); post counts are recounted
    from the id index, so loading in halves equals loading at once.
    """
    flat = batch.select(F.col("user.id_str").alias("user_id"), "id_str", "poll_seq", "created_at",
                        *[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS])
    batch_ids = flat.select("id_str", "user_id").distinct()
    new_ids = batch_ids.join(known_ids.select("id_str"), "id_str", "left_anti")
    ids = known_ids.select("id_str", "user_id").unionByName(new_ids)
    candidates = flat.select(
        "user_id", *PROFILE_FIELDS, F.col("poll_seq").alias("last_poll_seq"),
        F.col("created_at").alias("last_created_at"), F.col("id_str").alias("last_id_str"))
    prior = old.select("user_id", *PROFILE_FIELDS, "last_poll_seq", "last_created_at", "last_id_str")
    both = candidates.unionByName(prior)
    key = F.struct(F.col("last_poll_seq").alias("a"), F.col("last_created_at").alias("b"),
                   F.col("last_id_str").try_cast("decimal(38,0)").alias("c"))
    payload = F.struct(*PROFILE_FIELDS, "last_poll_seq", "last_created_at", "last_id_str")
    latest = both.groupBy("user_id").agg(F.max_by(payload, key).alias("p"))
    counts = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    profiles = latest.join(counts, "user_id", "left").select(
        "user_id", *[F.col(f"p.{f}").alias(f) for f in PROFILE_FIELDS],
        F.col("p.last_poll_seq").alias("last_poll_seq"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        F.col("p.last_created_at").alias("last_created_at"), F.col("p.last_id_str").alias("last_id_str"))
    return ids, profiles
