"""Reference SQL for the jobs in ``reports`` with their default arguments."""

from postpulse.jobs import outliers_sql
from postpulse.jobs.common_sql import CURRENT_RECORDS, TABLES

TOP_10_POSTS = f"""
WITH {TABLES}
FROM posts
ORDER BY likes DESC NULLS LAST, post_id, user_id, views NULLS LAST, dislikes NULLS LAST LIMIT 10
"""

TOP_LIKED_USERS = f"""
WITH {TABLES}
SELECT user_id, total_likes FROM totals ORDER BY total_likes DESC NULLS LAST, user_id LIMIT 10
"""

CREATED_POSTS = f"WITH {TABLES} SELECT user_id, total_posts FROM totals"

AVG_LIKES_PER_POST = f"""
WITH {TABLES} SELECT *, total_likes / total_posts AS average_likes_per_user FROM totals
"""

AVG_LIKES_BY_ID_SUM = f"""
WITH {TABLES}
SELECT user_id, sum(likes)::BIGINT AS total_likes, sum(post_id)::DECIMAL(38, 0) AS total_posts,
    sum(likes)::DOUBLE / nullif(sum(post_id), 0)::DOUBLE AS average_likes_per_user
FROM merged GROUP BY user_id
"""

INACTIVE_USERS = f"""
WITH {TABLES} SELECT count(*) AS total_inactive_users FROM totals WHERE total_posts = 0
"""

INACTIVE_USER_LIST = (
    f"WITH {TABLES} FROM users WHERE user_id NOT IN (SELECT user_id FROM posts)"
)

USER_LIKES_LEADERBOARD = f"""
WITH {TABLES}
SELECT *,
    (dense_rank() OVER (ORDER BY total_likes DESC NULLS LAST))::INTEGER AS overall_rank,
    (dense_rank() OVER (PARTITION BY city ORDER BY total_likes DESC NULLS LAST))::INTEGER
        AS city_rank
FROM city_totals
"""

TOP_USER_PER_CITY = f"""
SELECT * EXCLUDE (overall_rank) FROM ({USER_LIKES_LEADERBOARD}) WHERE city_rank = 1
"""

TOP_3_CITIES = (
    f"FROM ({TOP_USER_PER_CITY}) ORDER BY total_likes DESC NULLS LAST, user_id LIMIT 3"
)

TOP_3_CITIES_BY_TOTAL = f"""
WITH {TABLES}
SELECT city, sum(likes)::BIGINT AS total_likes FROM merged GROUP BY city
ORDER BY total_likes DESC NULLS LAST, city NULLS LAST LIMIT 3
"""

TOP_POSTS_PER_USER = f"""
WITH {TABLES}
SELECT *,
    (dense_rank() OVER (PARTITION BY user_id ORDER BY likes DESC NULLS LAST))::INTEGER AS post_rank
FROM posts QUALIFY post_rank <= 3
"""

USER_ENGAGEMENT_PROFILE = f"""
WITH {TABLES}
SELECT user_id, city, state, count(post_id) AS total_posts, sum(views)::BIGINT AS total_views,
    sum(likes)::BIGINT AS total_likes, sum(dislikes)::BIGINT AS total_dislikes,
    total_likes / total_posts AS likes_per_post,
    total_likes / nullif(total_views, 0) AS likes_per_view,
    total_likes / nullif(total_likes + total_dislikes, 0) AS likes_per_reaction,
    first(post_id ORDER BY likes DESC, post_id) FILTER (likes IS NOT NULL) AS best_post_id
FROM merged GROUP BY user_id, city, state
"""

PLACE_ENGAGEMENT = f"""
WITH {TABLES}
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
        AS place_level,
    state, city, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (post_id IS NULL) AS inactive_users, count(post_id) AS total_posts,
    sum(likes)::BIGINT AS total_likes, total_likes / total_posts AS likes_per_post
FROM merged GROUP BY ROLLUP (state, city)
"""

SEGMENT_ENGAGEMENT = f"""
WITH {TABLES},
user_fields AS (
    UNPIVOT (
        SELECT id AS user_id, first_name, last_name, gender, status,
            address.city AS "address.city", address.state AS "address.state"
        FROM raw_users
    ) ON COLUMNS(* EXCLUDE (user_id)) INTO NAME field_name VALUE field_value
),
conditions AS (SELECT *, count(*) OVER (PARTITION BY filter_id) AS needed FROM user_filters),
members AS (
    SELECT filter_id, user_id FROM conditions JOIN user_fields USING (field_name, field_value)
    GROUP BY filter_id, user_id HAVING count(*) = max(needed)
)
SELECT filter_id, count(user_id) AS user_count,
    count(*) FILTER (totals.total_posts = 0) AS inactive_users,
    coalesce(sum(totals.total_posts), 0)::BIGINT AS total_posts,
    sum(totals.total_likes)::BIGINT AS total_likes
FROM (SELECT DISTINCT filter_id FROM user_filters)
LEFT JOIN members USING (filter_id) LEFT JOIN totals USING (user_id)
GROUP BY filter_id
"""

_REPORT_ENTRIES = " UNION ".join(
    f"SELECT '{report}' AS report, {id_column} AS entry_id FROM ({query})"
    for report, id_column, query in [
        ("top_10_posts", "post_id", TOP_10_POSTS),
        ("top_liked_users", "user_id", TOP_LIKED_USERS),
        ("likes_per_user_iqr", "user_id", outliers_sql.EXACT_LIKES_PER_USER_IQR),
        ("likes_per_user_z_score", "user_id", outliers_sql.LIKES_PER_USER_Z_SCORE),
        ("likes_per_post_iqr", "post_id", outliers_sql.EXACT_LIKES_PER_POST_IQR),
        ("likes_per_post_z_score", "post_id", outliers_sql.LIKES_PER_POST_Z_SCORE),
        ("likes_per_view_iqr", "post_id", outliers_sql.EXACT_LIKES_PER_VIEW_IQR),
        ("likes_per_view_z_score", "post_id", outliers_sql.LIKES_PER_VIEW_Z_SCORE),
        (
            "likes_per_reaction_iqr",
            "post_id",
            outliers_sql.EXACT_LIKES_PER_REACTION_IQR,
        ),
        (
            "likes_per_reaction_z_score",
            "post_id",
            outliers_sql.LIKES_PER_REACTION_Z_SCORE,
        ),
    ]
)

# In the ``later`` CTE, the current records replace the typed tables.
REPORT_CHANGES = f"""
WITH new_users AS MATERIALIZED (WITH {CURRENT_RECORDS} FROM current_users),
new_posts AS MATERIALIZED (WITH {CURRENT_RECORDS} FROM current_posts),
earlier AS MATERIALIZED ({_REPORT_ENTRIES}),
later AS MATERIALIZED (
    WITH raw_users AS (SELECT user_id AS id, *, struct_pack(city, state) AS address FROM new_users),
    raw_posts AS (SELECT post_id AS id, *, struct_pack(likes, dislikes) AS reactions FROM new_posts)
    {_REPORT_ENTRIES}
)
SELECT *, 'entered' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
"""
