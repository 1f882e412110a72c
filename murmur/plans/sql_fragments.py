"""Shared fragments of the check SQL for the plans, written for DuckDB over the same tables.

Each constant states what one plan returns, independently of how the plan
computes it; the test suite runs both and compares the rows.  Tables are
registered as views under their names and the connection runs in UTC.
"""

# Posts matching the followed search: term as a whole token, English, from
# 2021-04-10 UTC on, not a retweet.
SEARCH = """
SELECT * FROM posts
WHERE lang = 'en'
  AND created_at >= TIMESTAMPTZ '2021-04-10 00:00:00+00'
  AND NOT coalesce(is_retweet, false)
  AND regexp_matches(lower(text), '(^|[^a-z0-9_])#superleague($|[^a-z0-9_])')
"""

LEDGER = r"""
SELECT DISTINCT regexp_replace(line, '[ \t\r\n]+$', '') AS id_str
FROM seen_ids WHERE length(regexp_replace(line, '[ \t\r\n]+$', '')) > 0
"""

FIRST_SIGHTING = """
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY poll_seq) = 1
"""

def ratio(followers: str, friends: str) -> str:
    return (f"coalesce(round_even({followers}::DOUBLE / nullif({friends}, 0)::DOUBLE, 0), 0.0)")


def popularity(followers: str, friends: str, verified: str) -> str:
    r = ratio(followers, friends)
    return (f"CASE WHEN {r} > 1 AND {verified} IS TRUE THEN 'Verified Celebrity' "
            f"WHEN {r} > 1 AND {verified} IS FALSE THEN 'Potential Celebrity' "
            f"WHEN {r} = 1 THEN 'Conversationalist' ELSE 'Spammer/Normal' END")


def scores(src: str, id_col: str, text_col: str) -> str:
    """CTE body: (id, matches, score_sum, polarity, sentiment) for every id of src."""
    return f"""
    SELECT s.{id_col} AS id, coalesce(m.matches, 0) AS matches, coalesce(m.score_sum, 0) AS score_sum,
           CASE WHEN coalesce(m.matches, 0) > 0 THEN m.score_sum / (100.0 * m.matches) ELSE 0.0 END AS polarity,
           CASE WHEN coalesce(m.score_sum, 0) > 0 THEN 'positive'
                WHEN coalesce(m.score_sum, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
    FROM {src} s LEFT JOIN (
        SELECT t.id, count(l.weight) AS matches,
               sum(CASE WHEN t.i > 1 AND t.tk[t.i - 1] IN ('not', 'no', 'never')
                        THEN -l.weight ELSE l.weight END)::BIGINT AS score_sum
        FROM (SELECT id, tk, generate_subscripts(tk, 1) AS i
              FROM (SELECT {id_col} AS id, regexp_extract_all(lower({text_col}), '[a-z]+') AS tk
                    FROM {src})) t
        LEFT JOIN lexicon l ON l.word = t.tk[t.i]
        GROUP BY t.id) m ON m.id = s.{id_col}
    """


NEW_RECORDS = f"""
WITH f AS ({SEARCH}),
first AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY poll_seq) = 1),
ledger AS ({LEDGER})
SELECT user.id_str AS userID, user.screen_name AS username, user.location AS location,
       user.followers_count AS followers, user.friends_count AS friends,
       user.statuses_count AS statuses_count,
       {popularity('user.followers_count', 'user.friends_count', 'user.verified')} AS user_popularity,
       id_str AS tweetID, text AS tweetText, created_at AS tweetDate
FROM first WHERE id_str NOT IN (SELECT id_str FROM ledger)
"""
