"""The corpus operators as queries over stored tables: (spark, folder) in, one DataFrame out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (
    byte_pairs,
    credentials,
    language,
    matching,
    packing,
    pages,
    quality,
    recompress,
    resampling,
    search,
    simhash,
    vectors,
)
from murmur.llm.text import crc_fold, read


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality.judge(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text decoded from them."""
    return read(spark, folder, "documents").select("doc_id", byte_pairs.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document by partial matching and by a word-count baseline.

    One fold in five is held out of both models.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", (crc_fold(F.col("doc_id"), 5) == 1).alias("held_out"))
    return matching.score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language from its text alone; one labelled fold in four is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def repeat_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the rest."""
    return recompress.remove_repeats(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings within each label."""
    return vectors.near_duplicates(read(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return pages.extract(read(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, with a rank for the tenth that is drawn."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item by their terms."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    found = credentials.scan(read(spark, folder, "documents"))
    return found.select("doc_id", *counts, F.sha2(credentials.listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        credentials.listed(F.col("secrets")).alias("spans"))
