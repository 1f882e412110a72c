"""Plans built on sketches, graphs, sampling and a trained model."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import tokens
from murmur.functions.timeutil import utc_date
from murmur.operators import authors, feed, graph, model, neardup, results, sampling, sketches, themes
from murmur.session import checkpoint_root
from murmur.sources.tables import read_table
from murmur.sources.versioned import current_version, new_version_path


def distinct_authors_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, "posts").select(
        utc_date(F.col("created_at")).alias("day"), F.col("user.id_str").alias("user_id"))
    est = sketches.distinct_per_group(posts, ["day"], "user_id")
    return est.select("day", F.round("estimate").cast("long").alias("authors_est"))


def heavy_hitter_terms_approx(spark: SparkSession, folder: str) -> DataFrame:
    first = feed.first_sighting(read_table(spark, folder, "posts").select("id_str", "poll_seq", "text"))
    toks = first.select(F.explode(tokens(F.col("text"))).alias("token"))
    return sketches.heavy_hitters(toks, share=0.01, k=2000)


def follower_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    prof = authors.latest_profiles(read_table(spark, folder, "posts"))
    return sketches.quantiles(prof.filter(F.col("followers_count").isNotNull()), "followers_count",
                              [0.5, 0.9, 0.99, 0.999])


def daily_post_sample(spark: SparkSession, folder: str, k: int = 100, seed: int = 42) -> DataFrame:
    first = feed.first_sighting(feed.filter_mentions(read_table(spark, folder, "posts")))
    days = first.select(utc_date(F.col("created_at")).alias("day"), "id_str", "text")
    return sampling.sample_per_group(days, ["day"], "id_str", k, seed)


def near_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    first = feed.first_sighting(read_table(spark, folder, "posts").select("id_str", "poll_seq", "text"))
    return neardup.group_near_duplicates(first.select("id_str", "text"))


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    posts = read_table(spark, folder, "posts")
    first = feed.first_sighting(graph.mentioning(posts))
    return graph.mention_edges(first, authors.latest_names(posts)).checkpoint(eager=True)


def mention_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    ranks = graph.pagerank(edges)
    in_posts = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_posts"))
    return ranks.join(in_posts, "node", "left").select(
        F.col("node").alias("user_id"), F.col("rank").alias("score"),
        F.coalesce(F.col("in_posts"), F.lit(0)).cast("long").alias("in_posts"))


def discussion_themes(spark: SparkSession, folder: str) -> DataFrame:
    """What people say about the hashtag: each matching post's theme and the theme's top words."""
    return themes.themes_of(feed.first_sighting(feed.filter_mentions(read_table(spark, folder, "posts"))))


def mention_communities(spark: SparkSession, folder: str) -> DataFrame:
    comp = graph.components(_edges(spark, folder))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


def model_root(spark: SparkSession, folder: str) -> str:
    """Stable folder holding the versions of the model trained on one result table."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/murmur/models/sentiment-{tag}"


PREDICTIONS_MARKER = "test_predictions/_SUCCESS"


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    latest = results.latest_per_tweet(read_table(spark, folder, "results"))
    is_test = F.pmod(F.col("TweetID").try_cast("decimal(38,0)"), F.lit(5)) == 0
    rows = latest.select("TweetID", F.col("TweetText").alias("text"), F.col("Sentiment").alias("label"),
                         F.coalesce(is_test, F.lit(False)).alias("is_test"))
    return model.with_label_index(rows)


def sentiment_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train on stored labels, save the model and test predictions, report quality."""
    checkpoint_root(spark)
    data = _labelled(spark, folder).checkpoint(eager=True)
    train = data.filter(~F.col("is_test"))
    test = data.filter(F.col("is_test"))
    if train.limit(1).count() == 0:
        # Nothing to learn from: report the row counts and no quality figures.
        return spark.createDataFrame(
            [(0, test.count(), None, None, None)],
            "train_rows bigint, test_rows bigint, accuracy double, macro_f1 double, baseline double")
    fitted = model.build_pipeline("text").fit(train)
    # Each training run writes a new version; the test predictions are
    # written last and mark the version as complete.
    path = new_version_path(spark, model_root(spark, folder))
    fitted.write().save(f"{path}/model")
    pred = model.label_predictions(fitted, test).select("TweetID", "label", "prediction_label")
    pred.write.parquet(f"{path}/test_predictions")
    stored = spark.read.parquet(f"{path}/test_predictions")
    metrics = model.evaluate(stored)
    train_rows = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(train_rows.alias("train_rows"), "test_rows", "accuracy", "macro_f1", "baseline")


def sentiment_model_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Label new hashtag posts with the saved model (trained first if absent)."""
    path = current_version(spark, model_root(spark, folder), PREDICTIONS_MARKER)
    if path is None:
        sentiment_model_train(spark, folder).collect()
        path = current_version(spark, model_root(spark, folder), PREDICTIONS_MARKER)
    if path is None:
        return spark.createDataFrame([], "id_str string, sentiment string")
    fitted = PipelineModel.load(f"{path}/model")
    first = feed.first_sighting(feed.filter_mentions(read_table(spark, folder, "posts")))
    scored = model.label_predictions(fitted, first.select("id_str", "text"))
    return scored.select("id_str", F.col("prediction_label").alias("sentiment"))


