"""Reproducible uniform samples per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: list[str], key: str, k: int, seed: int) -> DataFrame:
    """Up to k rows per group, uniformly without replacement, fixed by seed.

    Each row gets a pseudo-random rank from a seeded hash of its key; the k
    smallest per group are kept.  ``row_number() <= k`` lets Spark keep only
    k rows per group in each partition before the shuffle, so a huge group
    never moves whole.
    """
    r = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(*group).orderBy(r, F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
