"""Job plans with side effects: each runs a job into a fresh folder under
the shared checkpoint root and returns what it stored, read back."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.timeutil import utc_date
from murmur.operators import authors, feed, results
from murmur.operators import messages as msg
from murmur.schemas import RECORD, RECORD_KEYS, RESULT_COLUMNS, RESULTS
from murmur.session import work_dir
from murmur.sources import catalog, ledger
from murmur.sources import results as result_store
from murmur.sources.tables import read_table, table_path
from murmur.sources.topic import read_topic
from murmur.sources.versioned import path_exists, read_current, write_version
from murmur.streaming.producer import IngestConfig, start_ingest
from murmur.streaming.responder import RespondConfig, read_stored_results, start_responder

RESULTS_DB = "social_listening"
RESULTS_TABLE = "mention_results"


def run_ingest(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
               posts_path: str | None = None) -> IngestConfig:
    """Run the producer over the feed until drained; return its config."""
    cfg = IngestConfig(posts_path=posts_path or table_path(folder, "posts"), topic_path=f"{root}/topic",
                       ledger_root=f"{root}/ledger", checkpoint=f"{root}/checkpoints/ingest",
                       max_files_per_trigger=max_files_per_trigger)
    q = start_ingest(spark, cfg, seed_ledger=feed.clean_ledger(read_table(spark, folder, "seen_ids")))
    q.awaitTermination()
    return cfg


def published_records(spark: SparkSession, topic_path: str) -> DataFrame:
    """Every record on a file-backed topic, decoded (none if nothing was published)."""
    if not path_exists(spark, topic_path):
        return spark.createDataFrame([], RECORD)
    return msg.decode_messages(read_topic(spark, topic_path, streaming=False)).select(*RECORD_KEYS)


def ingest_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Producer: publish new matching posts to the topic, record the ids."""
    root = work_dir(spark, "ingest")
    cfg = run_ingest(spark, folder, root)
    return published_records(spark, cfg.topic_path)


def limit_intake(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                 posts_path: str | None = None) -> DataFrame:
    """Producer with at most ``max_files_per_trigger`` feed files per batch."""
    root = work_dir(spark, "limit_intake")
    cfg = run_ingest(spark, folder, root, max_files_per_trigger, posts_path)
    return published_records(spark, cfg.topic_path)


def run_responder(spark: SparkSession, folder: str, root: str, topic_path: str | None = None) -> RespondConfig:
    cfg = RespondConfig(topic_path=topic_path or table_path(folder, "messages"), out_root=root,
                        checkpoint=f"{root}/checkpoints/respond")
    if topic_path is not None and not path_exists(spark, topic_path):
        return cfg
    q = start_responder(spark, cfg, read_table(spark, folder, "lexicon"), read_table(spark, folder, "receipts"))
    q.awaitTermination()
    return cfg


def respond_to_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer: decode, score, reply and store one result row per post."""
    root = work_dir(spark, "respond")
    cfg = run_responder(spark, folder, root)
    return read_stored_results(spark, cfg)


def end_to_end_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Producer then consumer through the topic; the registered table is read back."""
    root = work_dir(spark, "end_to_end")
    ingest = run_ingest(spark, folder, f"{root}/producer")
    cfg = run_responder(spark, folder, f"{root}/consumer", topic_path=ingest.topic_path)
    # Each run registers its own table, so a later run never reads an earlier
    # run's folder through a name that already exists.
    name = catalog.register_results_table(spark, RESULTS_DB, RESULTS_TABLE + "_" + root.rsplit("-", 1)[1],
                                          cfg.results_path, db_location=f"{root}/catalog",
                                          partition_col="batch_id")
    return catalog.read_results(spark, name).select(*RESULT_COLUMNS)


def clean_seen_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the ledger into one clean id per row, replaced atomically."""
    root = work_dir(spark, "ledger")
    ledger.compact_ledger(spark, read_table(spark, folder, "seen_ids"), root)
    return ledger.read_compacted(spark, root)


def _stored_copy(spark: SparkSession, folder: str, root: str) -> str:
    path = f"{root}/results"
    result_store.append_results(read_table(spark, folder, "results"), path)
    return path


def publish_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored results where they are as an external table; read it back.

    The table is named for the folder, so running this again changes nothing.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    name = catalog.register_results_table(spark, RESULTS_DB, f"{RESULTS_TABLE}_{tag}", table_path(folder, "results"))
    return catalog.read_results(spark, name)


def list_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tables in the result database after the result table is registered."""
    root = work_dir(spark, "catalog")
    path = _stored_copy(spark, folder, root)
    db = "listing_" + root.rsplit("-", 1)[1]
    catalog.register_results_table(spark, db, RESULTS_TABLE, path, db_location=f"{root}/catalog")
    return catalog.list_catalog(spark, db)


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the results as CSV with headers and read the files back."""
    path = work_dir(spark, "export") + "/csv"
    result_store.export_csv(read_table(spark, folder, "results"), path)
    return result_store.read_csv_results(spark, path)


def results_batch_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write each UTC-day batch, then every batch again; copies never pile up."""
    path = work_dir(spark, "batches") + "/results"
    batched = read_table(spark, folder, "results").withColumn("batch_id", utc_date(F.col("CreatedAT")))
    result_store.append_results(batched, path)
    result_store.append_results(batched, path)
    stored = T.StructType(RESULTS.fields + [T.StructField("batch_id", T.DateType())])
    return spark.read.schema(stored).parquet(path).select(*RESULT_COLUMNS, "batch_id")


def merge_receipts_into_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered replies into the stored table, atomically."""
    root = work_dir(spark, "merge")
    store = f"{root}/store"
    first = write_version(spark, results.latest_per_tweet(read_table(spark, folder, "results")), store)
    name = catalog.register_results_table(spark, RESULTS_DB, "merged_" + root.rsplit("-", 1)[1], first,
                                          db_location=f"{root}/catalog")
    current = catalog.read_results(spark, name)
    merged = results.merge_receipts(current, read_table(spark, folder, "receipts"))
    new_path = write_version(spark, merged, store)
    catalog.repoint_table(spark, name, new_path)
    return catalog.read_results(spark, name).select(*RESULT_COLUMNS)


def author_profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a stored profile table keyed by author."""
    root = work_dir(spark, "profiles")
    upsert_profiles(spark, read_table(spark, folder, "posts"), root)
    return read_profiles(spark, root)


def read_profiles(spark: SparkSession, root: str, public: bool = True) -> DataFrame:
    stored = read_current(spark, f"{root}/profiles", authors.PROFILE_TABLE)
    return stored.select(*authors.PUBLIC_PROFILE_COLUMNS) if public else stored


def upsert_profiles(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge a batch of sightings into the stored profiles and id index."""
    ids_root, prof_root = f"{root}/ids", f"{root}/profiles"
    known_ids = read_current(spark, ids_root, authors.ID_INDEX)
    merged_ids, merged_profiles = authors.merge_profiles(
        read_profiles(spark, root, public=False), known_ids, batch)
    write_version(spark, merged_ids, ids_root)
    write_version(spark, merged_profiles, prof_root)


def author_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a stored history of each author's name, location and verified flag."""
    root = work_dir(spark, "profile_history")
    extend_history(spark, read_table(spark, folder, "posts"), root)
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, authors.HISTORY_TABLE)


def extend_history(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Continue the stored history with sightings from later poll rounds; readers switch once all is written."""
    write_version(spark, authors.merge_history(read_history(spark, root), batch), root)
