"""Streaming plans: horizon deduplication, hourly mentions, sliding sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.plans.jobs import run_responder
from murmur.session import work_dir
from murmur.sources.tables import table_path
from murmur.streaming.horizon import HorizonConfig, read_first_sightings, start_horizon_dedup
from murmur.streaming.hours import close_all_hours, read_hours, write_closed_hours
from murmur.streaming.responder import read_stored_results
from murmur.streaming.unanswered import AlertConfig, close_alert, read_report, start_alert
from murmur.streaming.windows import sliding_sentiment


def run_horizon_dedup(spark: SparkSession, posts_path: str, root: str,
                      max_files_per_trigger: int | None = None, after_batch=None) -> HorizonConfig:
    cfg = HorizonConfig(posts_path=posts_path, out_root=root, checkpoint=f"{root}/checkpoints/dedup",
                        max_files_per_trigger=max_files_per_trigger)
    start_horizon_dedup(spark, cfg, after_batch=after_batch).awaitTermination()
    return cfg


def stream_dedup_with_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """The feed streamed through deduplication with a two-day horizon."""
    cfg = run_horizon_dedup(spark, table_path(folder, "posts"), work_dir(spark, "horizon"))
    return read_first_sightings(spark, cfg)


def mention_counts_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of deduplicated hashtag mentions, each stored when its hour closes."""
    cfg = run_horizon_dedup(spark, table_path(folder, "posts"), work_dir(spark, "hourly"), after_batch=write_closed_hours)
    close_all_hours(spark, cfg)
    return read_hours(spark, cfg)


def sentiment_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 24-hour sentiment counts over the responder's stored rows."""
    cfg = run_responder(spark, folder, work_dir(spark, "sliding"))
    return sliding_sentiment(read_stored_results(spark, cfg))


def unanswered_posts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Posts without a delivered reply an hour after they were written, as reported while topic and receipts stream in."""
    root = work_dir(spark, "unanswered")
    cfg = AlertConfig(table_path(folder, "messages"), table_path(folder, "receipts"), f"{root}/report", f"{root}/clock", f"{root}/checkpoints/alert")
    start_alert(spark, cfg).awaitTermination()
    close_alert(spark, cfg)
    return read_report(spark, cfg)
