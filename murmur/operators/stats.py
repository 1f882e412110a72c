"""Exact percentiles with linear interpolation between closest ranks, for groups of any size.

No task sorts or holds a group.  For each wanted rank a histogram of the group's values tells in which of its
bins the rank lies, and the next histogram divides only that bin, until a bin is a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import checkpoint_root

BINS = 1 << 16

# With more groups than this, their ranks are joined by shuffles instead of being sent to every task.
SENT_GROUPS = 10_000


def percentiles(rows: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Per group: ``n``, the greatest value ``top``, and the percentile at position share * (n - 1) under each name.

    ``value`` holds integers; rows without one don't count.  The percentiles are doubles.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    held = rows.select(F.col(group).alias("held"), F.col(value).cast("long").alias("value")).filter("value IS NOT NULL").checkpoint()
    sizes = held.groupBy("held").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).checkpoint()
    groups, span = sizes.agg(F.count(F.lit(1)), F.max(F.col("high") - F.col("low"))).first()

    def position(share: float) -> Column:
        return F.lit(float(share)) * (F.col("n") - 1)

    ends = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(position(s)), F.ceil(position(s))) for s in shares.values()])))
    # A target is a rank, the range that holds its value, and its place among the values in the range.
    targets = sizes.select(F.col("held").alias("key"), "low", "high", F.explode(ends).alias("rank")).withColumn("place", F.col("rank"))
    before = Window.partitionBy("key", "rank").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    width = F.floor((F.col("high") - F.col("low")) / BINS) + 1
    while span:
        sent = F.broadcast(targets) if groups <= SENT_GROUPS else targets
        within = held.join(sent, held["held"].eqNullSafe(targets["key"]) & F.col("value").between(F.col("low"), F.col("high")))
        counts = within.groupBy("key", "rank", "place", "low", "high", F.floor((F.col("value") - F.col("low")) / width).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"))
        passed = counts.withColumn("passed", F.coalesce(F.sum("n").over(before), F.lit(0)))
        start = F.col("low") + F.col("bin") * width
        targets = passed.filter((F.col("passed") <= F.col("place")) & (F.col("place") < F.col("passed") + F.col("n"))).select(
            "key", start.alias("low"), F.least("high", start + width - 1).alias("high"), "rank",
            (F.col("place") - F.col("passed")).alias("place")).checkpoint()
        span //= BINS
    values = targets.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at"))
    joined = sizes.join(values, sizes["held"].eqNullSafe(values["key"]))

    def between(share: float) -> Column:
        low, high = F.floor(position(share)), F.ceil(position(share))
        mixed = (high - position(share)) * F.col("at")[low] + (position(share) - low) * F.col("at")[high]
        return F.when(low == high, F.col("at")[low].cast("double")).otherwise(mixed)

    return joined.select(F.col("held").alias(group), "n", F.col("high").alias("top"), *[between(s).alias(name) for name, s in shares.items()])
