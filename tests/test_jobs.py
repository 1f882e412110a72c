"""Jobs with side effects: they write, and what they read back is checked
against the input tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.plans import consumer, dashboards, jobs, producer
from murmur.schemas import RESULT_COLUMNS
from murmur.sources.tables import read_table
from murmur.streaming.responder import RespondConfig, read_stored_results, start_responder
from tests.conftest import assert_same_rows, duck_for, sf_folder, spark_rows
from tests.test_feed_analytics import score_words


def test_export_csv_round_trip(spark):
    folder = sf_folder("odd")
    back = jobs.export_results_csv(spark, folder)
    assert spark_rows(back) == spark_rows(read_table(spark, folder, "results"))


def test_publish_reads_back_every_row(spark):
    folder = sf_folder("odd")
    assert spark_rows(jobs.publish_results_table(spark, folder)) == \
        spark_rows(read_table(spark, folder, "results"))


def test_list_catalog_shows_table(spark):
    rows = jobs.list_catalog(spark, sf_folder("odd")).collect()
    assert [r.tableName for r in rows] == [jobs.RESULTS_TABLE]
    assert rows[0].isTemporary is False


def test_batch_overwrite_keeps_one_copy_per_batch(spark):
    folder = sf_folder("odd")
    back = jobs.results_batch_overwrite(spark, folder).select(*RESULT_COLUMNS)
    assert spark_rows(back) == spark_rows(read_table(spark, folder, "results"))


def test_ingest_equals_batch_records(spark):
    folder = sf_folder("sf0.01")
    got = jobs.ingest_mentions(spark, folder)
    assert_same_rows(got, duck_for(folder), producer.NEW_RECORDS_SQL)


def test_small_batch_is_published_as_one_file(spark, tmp_path):
    jobs.run_ingest(spark, sf_folder("sf0.01"), str(tmp_path))
    assert len(list((tmp_path / "topic").rglob("*.parquet"))) == 1


def test_limit_intake_equals_ingest(spark):
    folder = sf_folder("odd")
    assert spark_rows(jobs.limit_intake(spark, folder)) == spark_rows(jobs.ingest_mentions(spark, folder))


def test_respond_equals_batch_plan(spark):
    folder = sf_folder("sf0.01")
    assert spark_rows(jobs.respond_to_mentions(spark, folder)) == spark_rows(consumer.respond_rows(spark, folder))


def test_responder_reads_the_receipts_once(spark, tmp_path):
    folder = sf_folder("odd")
    receipts, read = read_table(spark, folder, "receipts"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Repeated receipts and one without a post change nothing.
    more = receipts.union(receipts).union(receipts.limit(1).withColumn("tweetID", F.lit(None).cast("string"))).persist()
    cfg = RespondConfig(f"{folder}/messages.parquet", str(tmp_path), f"{tmp_path}/checkpoint")
    start_responder(spark, cfg, read_table(spark, folder, "lexicon"), more.mapInPandas(counted, receipts.schema)).awaitTermination()
    assert read.value == more.count()
    assert spark_rows(read_stored_results(spark, cfg)) == spark_rows(consumer.respond_rows(spark, folder))


def test_end_to_end_keeps_each_mention_once(spark):
    folder = sf_folder("sf0.001")
    lexicon = {r.word: r.weight for r in read_table(spark, folder, "lexicon").collect()}
    answered = {r.tweetID for r in read_table(spark, folder, "receipts").collect() if r.ok}
    want = []
    for m in jobs.ingest_mentions(spark, folder).collect():
        score, _ = score_words(m.tweetText, lexicon)
        label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        want.append((m.userID, m.username, m.location, m.followers, m.tweetID, m.tweetText, m.tweetDate, label,
                     "Yes" if m.tweetID in answered else "No"))
    got = [tuple(r) for r in jobs.end_to_end_mentions(spark, folder).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_clean_ledger_matches_sql(spark):
    folder = sf_folder("odd")
    assert_same_rows(jobs.clean_seen_ledger(spark, folder), duck_for(folder), producer.CLEAN_SEEN_LEDGER_SQL)


def test_merge_is_idempotent_and_sets_yes(spark):
    folder = sf_folder("odd")
    merged = spark_rows(jobs.merge_receipts_into_results(spark, folder))
    latest = spark_rows(dashboards.results_latest_per_tweet(spark, folder))
    assert len(merged) == len(latest)
    ok_ids = {r.tweetID for r in read_table(spark, folder, "receipts").filter("ok").collect()}
    for row in merged:
        if row[4] in ok_ids:
            assert row[8] == "Yes"


def test_quarantine_reasons_daily_adds_up(spark):
    folder = sf_folder("sf0.01")
    rows = consumer.quarantine_reasons_daily(spark, folder).collect()
    assert sum(r.messages for r in rows) == consumer.quarantine_bad_messages(spark, folder).count()
    per_day = {}
    for r in rows:
        per_day[r.day] = per_day.get(r.day, 0) + r.share
    assert all(0 < v <= 1 for v in per_day.values())
