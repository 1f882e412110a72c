"""Dashboard counts kept as sketches, so that new results are added without reading old ones.

Each batch leaves one small row per day and sentiment with two sketches of distinct ids.  Sketches of
the same ids merge to the same sketch: a replayed batch, or a row stored twice, changes nothing.  The report merges what
is stored and is readable after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.timeutil import utc_date
from murmur.sources.versioned import path_exists

# The estimates' standard error is about 0.6 %; small counts are exact.
SKETCH_BITS = 15

PARTIALS = T.StructType([T.StructField("day", T.DateType()), T.StructField("Sentiment", T.StringType()), T.StructField("posts", T.BinaryType()),
                         T.StructField("authors", T.BinaryType())])


def add_results(results: DataFrame, root: str, batch_id: str) -> None:
    """Store a batch's partial counts; the same batch again replaces its own."""
    partial = results.groupBy(utc_date(F.col("CreatedAT")).alias("day"), "Sentiment").agg(
        F.hll_sketch_agg("TweetID", SKETCH_BITS).alias("posts"), F.hll_sketch_agg("UserID", SKETCH_BITS).alias("authors"))
    partial.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posts and authors per day and sentiment, and per sentiment over all days (null day)."""
    stored = spark.createDataFrame([], PARTIALS)
    if path_exists(spark, root):
        stored = spark.read.schema(PARTIALS).option("recursiveFileLookup", True).parquet(root)
    merged = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("posts", "authors")]
    whole = stored.groupBy("Sentiment").agg(*merged).select(F.lit(None).cast("date").alias("day"), "Sentiment", "posts", "authors")
    return stored.groupBy("day", "Sentiment").agg(*merged).unionByName(whole)
