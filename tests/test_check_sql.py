"""More plans against their check SQL, row for row."""

from __future__ import annotations

import pytest

from murmur.plans import consumer as c
from murmur.plans import feed_analytics as fa
from tests.conftest import assert_same_rows, duck_for, sf_folder

CASES = [
    (fa.posts_by_language_daily, fa.POSTS_BY_LANGUAGE_DAILY_SQL),
    (fa.author_daily_rank, fa.AUTHOR_DAILY_RANK_SQL),
    (fa.hot_author_share, fa.HOT_AUTHOR_SHARE_SQL),
    (fa.follower_growth, fa.FOLLOWER_GROWTH_SQL),
    (fa.ledger_reconciliation, fa.LEDGER_RECONCILIATION_SQL),
    (fa.polarity_histogram, fa.POLARITY_HISTOGRAM_SQL),
    (fa.lexicon_coverage, fa.LEXICON_COVERAGE_SQL),
    (c.receipt_latest_state, c.RECEIPT_LATEST_STATE_SQL),
    (c.reply_failure_codes, c.REPLY_FAILURE_CODES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_plan_matches_check_sql(spark, sf, plan, sql):
    folder = sf_folder(sf)
    assert_same_rows(plan(spark, folder), duck_for(folder), sql)
