"""Reference queries for the ``incremental`` jobs, expressed as full reloads."""

from postpulse.jobs.common_sql import CURRENT_RECORDS

UPSERT_POSTS = f"WITH {CURRENT_RECORDS} FROM current_posts"

UPSERT_USERS = f"WITH {CURRENT_RECORDS} FROM current_users"

INCREMENTAL_USER_TOTALS = f"""
WITH {CURRENT_RECORDS}
SELECT user_id, count(post_id) AS total_posts, sum(likes)::BIGINT AS total_likes,
    total_likes / total_posts AS average_likes_per_user
FROM users LEFT JOIN current_posts USING (user_id) GROUP BY user_id
"""

REFRESH_MERGED = f"""
WITH {CURRENT_RECORDS}
SELECT user_id, first_name, last_name, city, state, post_id, views, likes, dislikes
FROM current_users LEFT JOIN current_posts USING (user_id)
"""
