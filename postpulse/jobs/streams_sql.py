"""Reference SQL for the jobs in ``streams`` after all input has been processed."""

from postpulse.jobs.common_sql import CURRENT_RECORDS, READINGS, TABLES
from postpulse.jobs.ingest_sql import PAGES

STREAM_INGEST_POSTS = f"""
WITH {PAGES}
SELECT response_id, record_no, id AS post_id, author AS user_id, views, likes, dislikes
FROM verdicts WHERE resource = 'posts' AND reason IS NULL
"""

STREAM_TOP_POSTS = f"""
WITH {CURRENT_RECORDS}
FROM current_posts WHERE fetched_at IS NOT NULL ORDER BY likes DESC NULLS LAST, post_id LIMIT 10
"""

STREAM_CITY_LIKES = f"""
WITH {CURRENT_RECORDS}
SELECT city, count(*) AS total_posts, sum(likes)::BIGINT AS total_likes
FROM current_posts JOIN current_users USING (user_id)
WHERE current_posts.fetched_at IS NOT NULL GROUP BY city
"""

STREAM_CONSISTENCY_ALERTS = f"""
WITH {READINGS}
SELECT *, coalesce(likes > views, false) AS likes_over_views,
    coalesce(likes::BIGINT + dislikes > views, false) AS reactions_over_views
FROM readings WHERE likes_over_views OR reactions_over_views
"""

_POST_METRICS = """
unnest(['likes_per_post', 'likes_per_view', 'likes_per_reaction']) AS metric,
unnest([likes, likes / nullif(views, 0), likes / nullif(likes::BIGINT + dislikes, 0)])
    AS metric_value
"""

STREAM_OUTLIER_SCORING = f"""
WITH {TABLES}, {READINGS},
baseline AS (
    SELECT metric, avg(metric_value) AS mean, stddev_samp(metric_value) AS stddev
    FROM (SELECT {_POST_METRICS} FROM posts) GROUP BY metric
)
SELECT refetch_id, metric, post_id, user_id, metric_value, mean, stddev,
    (metric_value - mean) / nullif(stddev, 0) AS z_score
FROM (SELECT *, {_POST_METRICS} FROM readings) JOIN baseline USING (metric)
WHERE abs(z_score) >= 3
"""

STREAM_HOURLY_STATISTICS = f"""
WITH {READINGS}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS reading_count,
    count(*) FILTER (likes > views OR likes::BIGINT + dislikes > views) AS inconsistent_count,
    avg(likes) AS mean, stddev_samp(likes) AS stddev
FROM readings GROUP BY hour_start
"""
