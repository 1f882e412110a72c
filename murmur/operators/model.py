"""A text classifier for sentiment labels, trained with Spark ML.

Complement naive Bayes learns the labels in one pass from which words the texts have, so labels from any
scorer can be learned.  Training and scoring run
on the executors; the fitted pipeline is saved for later scoring runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.sentiment import LABELS


def build_pipeline(text_col: str = "text", buckets: int = 1 << 14) -> Pipeline:
    """Feature pipeline and classifier; expects ``label_index`` when fitting.

    Every word is hashed to one of ``buckets`` features, so no word is left out,
    no vocabulary is gathered, and the model's size does not depend on the corpus.
    """
    tok = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bag = HashingTF(inputCol="_words", outputCol="features", numFeatures=buckets, binary=True)
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index", modelType="complement")
    return Pipeline(stages=[tok, bag, bayes])


def with_label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Label text to a fixed index (0 negative, 1 neutral, 2 positive)."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    return df.withColumn("label_index", (F.array_position(labels, F.col(label_col)) - 1).cast("double"))


def label_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model; adds ``prediction_label`` with the label text."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    scored = model.transform(df)
    return scored.withColumn("prediction_label",
                             F.element_at(labels, F.col("prediction").cast("int") + 1))


def evaluate(pred: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: rows, accuracy, macro F1 over the three labels, majority baseline."""
    p = pred.select(F.col(label_col).alias("y"), F.col("prediction_label").alias("yhat"))
    per = []
    for lab in LABELS:
        tp = F.count_if((F.col("y") == lab) & (F.col("yhat") == lab))
        fp = F.count_if((F.col("y") != lab) & (F.col("yhat") == lab))
        fn = F.count_if((F.col("y") == lab) & (F.col("yhat") != lab))
        per.append(F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)))
    majority = F.greatest(*[F.count_if(F.col("y") == lab) for lab in LABELS])
    return p.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.try_divide(F.count_if(F.col("y") == F.col("yhat")), F.count(F.lit(1))).alias("accuracy"),
        (sum(per[1:], per[0]) / F.lit(len(per))).alias("macro_f1"),
        F.try_divide(majority, F.count(F.lit(1))).alias("baseline"))
