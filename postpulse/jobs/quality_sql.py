"""Reference SQL for the jobs in ``quality``."""

from postpulse.jobs.common_sql import CURRENT_RECORDS, TABLES

MORE_LIKES_THAN_VIEWS = f"""
WITH {TABLES} SELECT user_id, post_id, likes, views FROM merged WHERE likes > views
"""

MORE_REACTIONS_THAN_VIEWS = f"""
WITH {TABLES} SELECT user_id, post_id, likes, dislikes, views FROM rated WHERE reactions_over_views
"""

INCONSISTENT_POSTS_WITH_TEXT = f"""
WITH {TABLES}
SELECT post_id, user_id, views, likes, dislikes, first_name, last_name, title, body
FROM rated
LEFT JOIN users USING (user_id)
LEFT JOIN (SELECT DISTINCT id AS post_id, title, body FROM post_texts) USING (post_id)
WHERE likes_over_views OR reactions_over_views
"""

INCONSISTENCY_FOLLOW_UP = f"""
WITH {CURRENT_RECORDS}
SELECT post_id,
    CASE WHEN fetched_at IS NULL THEN 'not_refetched'
        WHEN likes > views OR likes::BIGINT + dislikes > views THEN 'persists'
        ELSE 'resolved' END AS outcome,
    views, likes, dislikes, fetched_at
FROM (SELECT DISTINCT post_id FROM rated WHERE likes_over_views OR reactions_over_views)
LEFT JOIN (FROM current_posts WHERE fetched_at IS NOT NULL) USING (post_id)
"""

ORPHAN_POSTS = (
    f"WITH {TABLES} FROM posts WHERE user_id NOT IN (SELECT user_id FROM users)"
)

UNKNOWN_AUTHORS = f"""
WITH {TABLES}
SELECT user_id, count(*) AS total_posts, sum(likes)::BIGINT AS total_likes,
    (SELECT timezone('UTC', min(fetched_at)) FROM user_refetches WHERE user_id = posts.user_id)
        AS found_at
FROM posts ANTI JOIN users USING (user_id) GROUP BY user_id
"""

COUNTER_FAULTS = f"WITH {TABLES} " + " UNION ALL ".join(
    f"""SELECT '{counter}' AS counter, count(*) AS row_count,
        count(*) - count({counter}) AS missing_rows,
        count(*) FILTER ({counter} < 0) AS negative_rows,
        count(*) FILTER ({counter} = 2147483647) AS stuck_rows, avg({counter}) AS mean,
        avg({counter}) FILTER ({counter} BETWEEN 0 AND 2147483646) AS sound_mean
    FROM posts""" for counter in ("views", "likes", "dislikes")
)

_WHITESPACE_PATTERN = r"[\x09-\x0D\x{85}\pZ]+"

STRAY_CITY_SPELLINGS = f"""
WITH {TABLES}
SELECT city, user_count, first(city) OVER (name ORDER BY user_count DESC, city) AS usual_spelling,
    (sum(user_count) OVER name)::BIGINT AS users_of_all_spellings
FROM (SELECT city, count(*) AS user_count FROM users GROUP BY city)
WINDOW name AS (
    PARTITION BY lower(nfc_normalize(regexp_replace(city, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')))
)
QUALIFY city <> usual_spelling
"""

REPEATED_POSTS = f"""
WITH {TABLES}
SELECT post_id, count(*) AS row_count,
    count(DISTINCT (user_id, views, likes, dislikes)) AS version_count,
    (sum(likes) - max(likes))::BIGINT AS surplus_likes
FROM posts GROUP BY post_id HAVING row_count > 1
"""

RUN_RECONCILIATION = f"""
WITH {TABLES}, orphans AS (FROM posts ANTI JOIN users USING (user_id))
SELECT
    (SELECT count(*) FROM users) AS user_rows,
    (SELECT count(*) FROM totals WHERE total_posts > 0) AS active_users,
    (SELECT count(*) FROM totals WHERE total_posts = 0) AS inactive_users,
    (SELECT count(*) FROM posts) AS post_rows,
    (SELECT count(DISTINCT post_id) FROM posts) AS distinct_posts,
    (SELECT count(post_id) FROM merged) AS matched_post_rows,
    (SELECT count(*) FROM orphans) AS orphan_post_rows,
    (SELECT count(*) FROM merged) AS merged_rows,
    (SELECT coalesce(sum(likes), 0)::BIGINT FROM merged) AS matched_likes,
    (SELECT coalesce(sum(likes), 0)::BIGINT FROM orphans) AS orphan_likes
"""
