"""Recurring themes of posts, learned without labels.

Each post is a bag of words without links, account names, hashtags and common English words.
Latent Dirichlet allocation explains the posts by a few themes, each a distribution over words, and every post goes to the
theme that explains most of it.  Theme 1 has the most posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import checkpoint_root

THEMES = 8
TOP_WORDS = 8
SEED = 7

# Links, account names and hashtags say where a post belongs, not what it says.
MARKS = r"(?:https?://|[@#＃])\S+"

# A word that only one post has can't recur.
LEAST_POSTS = 2


def fit_themes(posts: DataFrame, themes: int = THEMES, rounds: int = 40, seed: int = SEED) -> PipelineModel:
    """A model of the themes in column ``words_text``."""
    words = RegexTokenizer(inputCol="words_text", outputCol="_all", pattern=r"[^\p{L}']+", minTokenLength=2)
    telling = StopWordsRemover(inputCol="_all", outputCol="_words")
    counts = CountVectorizer(inputCol="_words", outputCol="_counts", minDF=LEAST_POSTS)
    # Each round learns from a random part of the posts, so one round costs the same share at every size.
    lda = LDA(k=themes, maxIter=rounds, seed=seed, featuresCol="_counts", topicDistributionCol="_mix", optimizer="online", subsamplingRate=0.2)
    return Pipeline(stages=[words, telling, counts, lda]).fit(posts)


def words_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARKS, " ")


def themes_of(posts: DataFrame, id_col: str = "id_str", text_col: str = "text", themes: int = THEMES, seed: int = SEED) -> DataFrame:
    """(id_col, theme, share, top_words) for each post: its theme, how much of the post it explains, and the theme's top words.

    A post without telling words goes to theme 1 with share 0.
    """
    checkpoint_root(posts.sparkSession)
    # The fit reads the texts in every round.  One order whatever the files' layout keeps its random choices the same.
    held = posts.select(F.col(id_col).alias("id"), words_text(F.col(text_col)).alias("words_text")).repartition("id").sortWithinPartitions(
        "id", "words_text").checkpoint()
    if held.isEmpty():
        return held.select(F.col("id").alias(id_col), F.lit(0).alias("theme"), F.lit(0.0).alias("share"), F.array(F.lit("")).alias("top_words"))
    model = fit_themes(held, themes, seed=seed)
    mix = vector_to_array("_mix")
    share = F.array_max(mix)
    found = model.transform(held).select("id", F.when(share > 0, F.array_position(mix, share).cast("int") - 1).alias("topic"), share.alias("share")).checkpoint()
    vocabulary = model.stages[-2].vocabulary
    top = {t.topic: [vocabulary[i] for i in t.termIndices] for t in model.stages[-1].describeTopics(TOP_WORDS).collect()}
    named = posts.sparkSession.createDataFrame(list(top.items()), "topic int, top_words array<string>")
    sizes = found.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    order = Window.orderBy(F.desc_nulls_last("posts"), "topic")
    # One row for each theme.
    ranked = named.join(sizes, "topic", "left").withColumn("theme", F.row_number().over(order)).select("topic", "theme", "top_words")
    first = ranked.filter("theme = 1").select("topic").scalar()
    return found.withColumn("topic", F.coalesce("topic", first)).join(F.broadcast(ranked), "topic").select(
        F.col("id").alias(id_col), "theme", "share", "top_words")
