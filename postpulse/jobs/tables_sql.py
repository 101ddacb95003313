"""Reference SQL for the jobs in ``tables``, using their default arguments."""

from postpulse.jobs.common_sql import TABLES

SCAN_USERS = f"WITH {TABLES} FROM users"

SCAN_POSTS = f"WITH {TABLES} FROM posts"

USERS_POSTS_MERGED = f"WITH {TABLES} FROM merged"

CSV_ROUND_TRIP = "SELECT id AS post_id, title, body, user_id FROM post_texts"

FILTERED_SOURCE_SCAN = """
SELECT id AS user_id FROM raw_users WHERE gender = 'female' AND status = 'active'
"""

POSTS_BY_USER = (
    "SELECT id AS post_id, title, body, user_id FROM post_texts WHERE user_id = 7"
)

POSTS_OF_FILTERED_USERS = """
SELECT id AS post_id, title, body, user_id FROM post_texts
WHERE user_id IN (SELECT id FROM raw_users WHERE gender = 'female')
"""

PAGE_SCAN = f"WITH {TABLES} FROM posts ORDER BY ALL NULLS LAST LIMIT 30 OFFSET 60"

PAGE_PLAN = """
SELECT place // 30 * 30 AS page_offset, count(*) AS row_count, min(id) AS first_post_id,
    max(id) AS last_post_id, (SELECT count(*) FROM raw_posts) AS total
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM raw_posts)
GROUP BY page_offset
"""

RESOURCE_COUNT = """
SELECT *, (total + 29) // 30 AS page_count
FROM (
    SELECT 'users' AS resource, count(*) AS total FROM raw_users
    UNION ALL SELECT 'posts', count(*) FROM raw_posts
)
"""
