"""Dashboard plans against their check SQL."""

from __future__ import annotations

import pytest

from murmur.plans import dashboards as d
from tests.conftest import assert_same_rows, duck_for, sf_folder

CASES = [
    (d.results_latest_per_tweet, d.RESULTS_LATEST_PER_TWEET_SQL),
    (d.sentiment_breakdown, d.SENTIMENT_BREAKDOWN_SQL),
    (d.sentiment_by_location, d.SENTIMENT_BY_LOCATION_SQL),
    (d.sentiment_trend_daily, d.SENTIMENT_TREND_DAILY_SQL),
    (d.reply_rate_by_sentiment, d.REPLY_RATE_BY_SENTIMENT_SQL),
    (d.top_authors_by_followers, d.TOP_AUTHORS_BY_FOLLOWERS_SQL),
    (d.sentiment_rollup, d.SENTIMENT_ROLLUP_SQL),
    (d.replay_duplicate_audit, d.REPLAY_DUPLICATE_AUDIT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_check_sql(spark, sf, plan, sql):
    folder = sf_folder(sf)
    assert_same_rows(plan(spark, folder), duck_for(folder), sql)
