"""Producer job: post feed -> new matching records -> topic and ledger.

Each micro-batch keeps matching posts, keeps each id once as first seen,
drops ids in the ledger (an id store that holds the seed ledger and the ids of
earlier batches), publishes the flattened records as twice-encoded JSON, and only
then adds the published ids to the ledger.  A replayed batch rewrites
its own topic folder and ledger run and does not see its own ledger entries,
so a restart neither loses nor repeats an id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators import feed
from murmur.operators.messages import encode_records
from murmur.sources.idstore import SEED_BATCH, SEED_LEVEL, IdStore
from murmur.sources.tables import read_posts
from murmur.sources.topic import stream_path, write_topic

# A batch is published in files of about this size, each by one task, however many tasks found its posts.
MESSAGES_PER_FILE = 10_000


@dataclass
class IngestConfig:
    """Where the producer reads and writes.

    With ``topic_format="kafka"`` messages go to the broker topic ``topic``, and ``kafka_options`` needs
    ``kafka.bootstrap.servers``; ``topic_path`` is then unused.
    """

    posts_path: str
    topic_path: str
    ledger_root: str
    checkpoint: str
    topic: str = "mentions"
    term: str = feed.DEFAULT_TERM
    lang: str = feed.DEFAULT_LANG
    since: dt.datetime | str = feed.DEFAULT_SINCE
    max_files_per_trigger: int | None = None
    posts_format: str = "parquet"
    topic_format: str = "parquet"
    kafka_options: dict[str, str] = field(default_factory=dict)


def ingest_batch(batch: DataFrame, number: int, ledger: IdStore, cfg: IngestConfig) -> None:
    """Process one micro-batch of the feed (see module docstring)."""
    if batch.isEmpty():
        return
    found = feed.new_mention_records(batch, None, cfg.term, cfg.lang, cfg.since).persist()
    # Published and recorded from the same rows, whatever the topic is stored in.
    records = ledger.unknown(found, "tweetID", number).persist()
    try:
        rows, ids = records.agg(F.count(F.lit(1)), F.count("tweetID")).first()
        messages = encode_records(records.coalesce(rows // MESSAGES_PER_FILE + 1))
        write_topic(messages, cfg.topic, cfg.topic_path, number, cfg.topic_format, cfg.kafka_options)
        ledger.add(records.selectExpr("tweetID AS id_str"), number, count=ids)
    finally:
        records.unpersist()
        found.unpersist()


def start_ingest(spark: SparkSession, cfg: IngestConfig, seed_ledger: DataFrame | None = None,
                 available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Start the producer stream; ``available_now`` drains the backlog and stops.

    ``seed_ledger`` has ids (column ``id_str``) handled before the ledger folder existed; it is taken over once.
    """
    ledger = IdStore(spark, cfg.ledger_root)
    if seed_ledger is not None and all(r.first != SEED_BATCH for r in ledger.runs()):
        seed = seed_ledger.persist()  # counted, then written
        ledger.add(seed, SEED_BATCH, SEED_LEVEL)
        seed.unpersist()
    base = ledger.first_number(cfg.checkpoint)
    stream = read_posts(spark, stream_path(cfg.posts_path), streaming=True, fmt=cfg.posts_format,
                        max_files_per_trigger=cfg.max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, i: ingest_batch(df, base + i, ledger, cfg))
              .option("checkpointLocation", cfg.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
