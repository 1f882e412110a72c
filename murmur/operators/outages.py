"""Service outages, and the reply attempts that fall into them.

An outage may last for months and hold most of all receipts, so outages and receipts are never paired.  What
happened between two instants is the difference of two running totals: the totals of whole minutes, plus what came
before the instant within its own minute.  Only receipts and instants of one minute are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.timeutil import utc_date
from murmur.operators.status import STARTED


def service_outages(health: DataFrame) -> DataFrame:
    """(cluster, service_name, down_from, down_to) for each run of snapshots in which a service isn't started.

    ``down_to`` is the snapshot after the run, null while the service is still down.  Snapshots of unknown state don't count.
    """
    snapshots = Window.partitionBy("cluster", "service_name").orderBy("snapshot_ts")
    up = F.col("state") == STARTED
    marked = health.filter(F.col("state").isNotNull()).select(
        "cluster", "service_name", "snapshot_ts", up.alias("up"), F.coalesce(F.lag(up).over(snapshots), F.lit(True)).alias("was_up"),
        F.min(F.when(up, F.col("snapshot_ts"))).over(snapshots.rowsBetween(1, Window.unboundedFollowing)).alias("next_up"))
    return marked.filter(~F.col("up") & F.col("was_up")).select(
        "cluster", "service_name", F.col("snapshot_ts").alias("down_from"), F.col("next_up").alias("down_to"))


def totals_before(receipts: DataFrame, instants: DataFrame) -> DataFrame:
    """(instant, attempts, failed): how many distinct receipts were sent before each distinct instant."""
    def minute(time: str) -> Column:
        return F.date_trunc("minute", F.col(time))

    sent = receipts.distinct().groupBy("sent_at").agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failed"))
    sent = sent.withColumn("minute", minute("sent_at"))
    asked = instants.filter("instant IS NOT NULL").distinct().withColumn("minute", minute("instant"))
    # Running totals within each day and over the days; instants' minutes are there too, with nothing sent.
    minutes = sent.select("minute", "attempts", "failed").unionByName(
        asked.select("minute", F.lit(0).alias("attempts"), F.lit(0).alias("failed"))).groupBy("minute").agg(
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed")).withColumn("day", utc_date(F.col("minute")))
    days = minutes.groupBy("day").agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    in_day = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    over_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def passed(name: str, window: Window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    earlier_days = days.select("day", passed("attempts", over_days).alias("day_attempts"), passed("failed", over_days).alias("day_failed"))
    earlier = minutes.select("day", "minute", passed("attempts", in_day).alias("attempts"), passed("failed", in_day).alias("failed")).join(
        earlier_days, "day").select("minute", (F.col("attempts") + F.col("day_attempts")).alias("whole_attempts"),
                                    (F.col("failed") + F.col("day_failed")).alias("whole_failed"))
    close = asked.join(sent, "minute", "left").groupBy("minute", "instant").agg(*[
        F.coalesce(F.sum(F.when(F.col("sent_at") < F.col("instant"), F.col(c))), F.lit(0)).alias(c) for c in ("attempts", "failed")])
    return close.join(earlier, "minute").select("instant", (F.col("attempts") + F.col("whole_attempts")).alias("attempts"),
                                                (F.col("failed") + F.col("whole_failed")).alias("failed"))


def failures_during(outages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each outage with its reply attempts, failed ones, and their share (null without attempts)."""
    # Nothing was sent later than this, so it ends outages that go on.
    end = receipts.agg(F.max("sent_at").alias("last")).select((F.col("last") + F.expr("INTERVAL 1 SECOND")).alias("last"))
    closed = outages.withColumn("until", F.coalesce("down_to", end.scalar(), "down_from"))
    instants = closed.select(F.explode(F.array("down_from", "until")).alias("instant"))
    totals = totals_before(receipts, instants)

    def at(edge: str) -> DataFrame:
        return totals.select(F.col("instant").alias(edge), F.struct("attempts", "failed").alias(f"{edge}_total"))

    counted = closed.join(at("down_from"), "down_from").join(at("until"), "until")
    # An outage that began after the last receipt has none.
    attempts, failed = (F.greatest(F.col(f"until_total.{c}") - F.col(f"down_from_total.{c}"), F.lit(0)) for c in ("attempts", "failed"))
    return counted.select("cluster", "service_name", "down_from", "down_to", attempts.alias("attempts"), failed.alias("failed"),
                          F.try_divide(failed, attempts).alias("failed_share"))
