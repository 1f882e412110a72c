"""Approximate aggregates with stated error bounds.

* Distinct authors per day: HyperLogLog sketches (Apache DataSketches, built
  into Spark).  They are exact in their list/set modes for small counts and
  mergeable across days or partitions.
* Heavy-hitter words: Spark's mergeable frequent-items sketch.
* Quantiles: Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: relative standard error about 0.8%.
HLL_LG_K = 14


def distinct_per_group(df: DataFrame, group: list, col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct values of ``col`` per group."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).alias("estimate"))


def heavy_hitters(tokens: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Tokens whose count is at least ``share`` of all token occurrences.

    Spark's frequent-items sketch never underestimates, and with 4 k items tracked it
    overestimates by less than N / (k + 1), so every token at or above the threshold is returned.
    """
    most = int(2 / share)  # more tokens than can pass the threshold
    found = tokens.agg(F.expr(f"approx_top_k(token, {most}, {max(4 * k, most)})").alias("top"), F.count("token").alias("n"))
    return found.select(F.explode("top").alias("t"), "n").filter(F.col("t.count") >= F.lit(share) * F.col("n")).select(
        F.col("t.item").alias("token"), F.col("t.count").alias("count_est"))


def quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(q, value) rows; each value's rank is within n/accuracy of ceil(q n)."""
    arr = df.select(F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))
