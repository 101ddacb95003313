"""Common table expressions (CTEs) shared by the jobs' reference queries."""

TABLES = """
users AS (
    SELECT id AS user_id, first_name, last_name, address.city AS city, address.state AS state
    FROM raw_users
),
posts AS (
    SELECT id AS post_id, user_id, views, reactions.likes AS likes, reactions.dislikes AS dislikes
    FROM raw_posts
),
merged AS (SELECT * FROM users LEFT JOIN posts USING (user_id)),
totals AS (
    SELECT user_id, sum(likes)::BIGINT AS total_likes, count(post_id) AS total_posts
    FROM merged GROUP BY user_id
),
city_totals AS (
    SELECT user_id, city, sum(likes)::BIGINT AS total_likes FROM merged GROUP BY user_id, city
),
rated AS (
    SELECT *,
        likes / nullif(views, 0) AS likes_per_view,
        likes / nullif(likes::BIGINT + dislikes, 0) AS likes_per_reaction,
        coalesce(likes > views, false) AS likes_over_views,
        coalesce(likes::BIGINT + dislikes > views, false) AS reactions_over_views
    FROM posts
)"""

READINGS = """
readings AS (
    SELECT DISTINCT refetch_id, post_id, user_id, views, reactions.likes AS likes,
        reactions.dislikes AS dislikes, timezone('UTC', fetched_at) AS fetched_at
    FROM post_refetches
)"""

CURRENT_RECORDS = f"""{TABLES}, {READINGS},
current_posts AS (
    SELECT post_id, user_id, views, likes, dislikes, fetched_at
    FROM (FROM posts UNION ALL BY NAME FROM readings)
    QUALIFY row_number() OVER (
        PARTITION BY post_id
        ORDER BY fetched_at DESC NULLS LAST, refetch_id DESC, views DESC NULLS LAST,
            likes DESC NULLS LAST, dislikes DESC NULLS LAST, user_id DESC
    ) = 1
),
current_users AS (
    SELECT user_id, first_name, last_name, address.city AS city, address.state AS state,
        gender, status, timezone('UTC', fetched_at) AS fetched_at
    FROM (SELECT id AS user_id, * FROM raw_users UNION ALL BY NAME FROM user_refetches) AS versions
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY versions.fetched_at DESC NULLS LAST, refetch_id DESC
    ) = 1
)"""

METRICS = f"""{TABLES},
metric_names AS (
    SELECT unnest(['likes_per_user', 'likes_per_post', 'likes_per_view', 'likes_per_reaction'])
        AS metric
),
metric_values AS (
    SELECT 'likes_per_user' AS metric, user_id, NULL::BIGINT AS post_id,
        total_likes::DOUBLE AS metric_value
    FROM totals
    UNION ALL SELECT 'likes_per_post', user_id, post_id, likes FROM merged
    UNION ALL SELECT 'likes_per_view', user_id, post_id, likes_per_view FROM rated
    UNION ALL SELECT 'likes_per_reaction', user_id, post_id, likes_per_reaction FROM rated
),
metric_figures AS (
    SELECT metric, count(metric_value) AS value_count, avg(metric_value) AS mean,
        stddev_samp(metric_value) AS stddev, quantile_disc(metric_value, 0.25) AS q1,
        quantile_disc(metric_value, 0.75) AS q3
    FROM metric_names LEFT JOIN metric_values USING (metric) GROUP BY metric
)"""
