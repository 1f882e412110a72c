"""Producer plans against their check SQL, and hand-computed cases."""

from __future__ import annotations

import pytest

from murmur.plans import producer
from tests.conftest import assert_same_rows, duck_for, sf_folder

CASES = [
    (producer.filter_mentions, producer.FILTER_MENTIONS_SQL),
    (producer.dedup_first_sighting, producer.DEDUP_FIRST_SIGHTING_SQL),
    (producer.exclude_seen_ids, producer.EXCLUDE_SEEN_IDS_SQL),
    (producer.author_popularity, producer.AUTHOR_POPULARITY_SQL),
    (producer.score_post_sentiment, producer.SCORE_POST_SENTIMENT_SQL),
    (producer.hashtag_sentiment_counts, producer.HASHTAG_SENTIMENT_COUNTS_SQL),
    (producer.sentiment_by_popularity_class, producer.SENTIMENT_BY_POPULARITY_CLASS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_check_sql(spark, sf, plan, sql):
    folder = sf_folder(sf)
    assert_same_rows(plan(spark, folder), duck_for(folder), sql)
