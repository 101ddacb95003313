"""Reference SQL for the jobs in ``outliers`` with their default arguments.

The four ``EXACT_`` queries match the IQR reports when ``relative_error`` is 0.
"""

from postpulse.jobs.common_sql import METRICS, READINGS, TABLES

_BOUNDS = "q3 + 1.5::DOUBLE * (q3 - q1) AS upper_bound, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_bound"


def _quartile(column: str, quantile: float, window: str = "") -> str:
    return f"quantile_disc({column}::DOUBLE, {quantile}) OVER ({window})"


def _z_score(column: str, window: str = "") -> str:
    return f"({column} - avg({column}) OVER ({window})) / nullif(stddev_samp({column}) OVER ({window}), 0)"


def _is_z_outlier(column: str) -> str:
    return f"coalesce(abs({_z_score(column)}) >= 3, false)"


def _is_iqr_outlier(column: str) -> str:
    q1 = _quartile(column, 0.25)
    q3 = _quartile(column, 0.75)
    margin = f"1.5::DOUBLE * ({q3} - {q1})"
    return (
        f"coalesce({column} <= {q1} - {margin} OR {column} >= {q3} + {margin}, false)"
    )


def _iqr_outliers(source_query: str, column: str, window: str = "") -> str:
    return f"""
    WITH {TABLES}
    SELECT * EXCLUDE (q1, q3), {_BOUNDS}
    FROM (
        SELECT *, {_quartile(column, 0.25, window)} AS q1, {_quartile(column, 0.75, window)} AS q3
        FROM ({source_query})
    )
    WHERE {column} <= lower_bound OR {column} >= upper_bound
    """


def _z_score_outliers(source_query: str, column: str, window: str = "") -> str:
    return f"""
    WITH {TABLES}
    SELECT *, avg({column}) OVER ({window}) AS mean, stddev_samp({column}) OVER ({window}) AS stddev,
        {_z_score(column, window)} AS {column}_z_score, abs({column}_z_score) AS abs_z_score
    FROM ({source_query}) QUALIFY abs_z_score >= 3
    """


_PER_USER = "SELECT user_id, total_likes FROM totals", "total_likes"
_PER_POST = "SELECT user_id, post_id, likes FROM merged", "likes"
_PER_VIEW = (
    "SELECT user_id, post_id, likes, views, likes_per_view FROM rated",
    "likes_per_view",
)
_PER_REACTION = (
    "SELECT post_id, likes, dislikes, likes_per_reaction FROM rated",
    "likes_per_reaction",
)

EXACT_LIKES_PER_USER_IQR = _iqr_outliers(*_PER_USER)
EXACT_LIKES_PER_POST_IQR = _iqr_outliers(*_PER_POST)
EXACT_LIKES_PER_VIEW_IQR = _iqr_outliers(*_PER_VIEW)
EXACT_LIKES_PER_REACTION_IQR = _iqr_outliers(*_PER_REACTION)

LIKES_PER_USER_Z_SCORE = _z_score_outliers(*_PER_USER)
LIKES_PER_POST_Z_SCORE = _z_score_outliers(*_PER_POST)
LIKES_PER_VIEW_Z_SCORE = _z_score_outliers(*_PER_VIEW)
LIKES_PER_REACTION_Z_SCORE = _z_score_outliers(*_PER_REACTION)

IQR_OUTLIERS_EXACT = f"""
WITH {METRICS}
SELECT metric, user_id, post_id, metric_value, {_BOUNDS}
FROM metric_values JOIN metric_figures USING (metric)
WHERE metric_value <= lower_bound OR metric_value >= upper_bound
"""

LIKES_PER_USER_IQR_BY_CITY = _iqr_outliers(
    "SELECT *, count(total_likes) OVER (PARTITION BY city) AS peer_count FROM city_totals",
    "total_likes",
    "PARTITION BY city",
)

LIKES_Z_SCORE_BY_AUTHOR = _z_score_outliers(
    "SELECT user_id, post_id, likes FROM posts", "likes", "PARTITION BY user_id"
)

ITERATED_Z_SCORE_OUTLIERS = f"""
WITH RECURSIVE {TABLES},
passes AS (
    SELECT user_id, total_likes, 0 AS round_no, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
        0::DOUBLE AS total_likes_z_score
    FROM totals WHERE total_likes IS NOT NULL
    UNION ALL
    SELECT user_id, total_likes, round_no + 1, avg(total_likes) OVER (),
        stddev_samp(total_likes) OVER (), {_z_score("total_likes")}
    FROM passes WHERE round_no < 10 AND abs(total_likes_z_score) < 3
)
FROM passes WHERE abs(total_likes_z_score) >= 3
"""

_GAINS = f"""
WITH {READINGS}
SELECT refetch_id, post_id, user_id, fetched_at,
    likes::BIGINT - lag(likes) OVER (PARTITION BY post_id ORDER BY fetched_at, refetch_id)
        AS likes_gain
FROM readings WHERE likes IS NOT NULL
"""

LIKES_GAIN_OUTLIERS = f"""
SELECT * EXCLUDE (abs_z_score) FROM ({_z_score_outliers(_GAINS, "likes_gain")})
"""

POST_ANOMALY_FLAGS = f"""
WITH {TABLES},
flags AS (
    SELECT post_id, user_id, likes_over_views, reactions_over_views,
        {_is_iqr_outlier("likes")} AS likes_iqr,
        {_is_z_outlier("likes")} AS likes_z,
        {_is_iqr_outlier("likes_per_view")} AS view_iqr,
        {_is_z_outlier("likes_per_view")} AS view_z,
        {_is_iqr_outlier("likes_per_reaction")} AS reaction_iqr,
        {_is_z_outlier("likes_per_reaction")} AS reaction_z
    FROM rated
)
SELECT *,
    list_sum([
        likes_over_views, reactions_over_views, likes_iqr, likes_z, view_iqr, view_z,
        reaction_iqr, reaction_z
    ]::INTEGER[])::INTEGER AS flag_count
FROM flags WHERE flag_count > 0
"""

ANOMALOUS_AUTHORS = f"""
WITH {TABLES},
tested AS (
    SELECT user_id, likes_over_views OR reactions_over_views AS inconsistent,
        {_is_z_outlier("likes_per_view")} OR {_is_z_outlier("likes_per_reaction")} AS outlier
    FROM rated
)
SELECT user_id, first_name, last_name, count(*) AS total_posts,
    count(*) FILTER (inconsistent) AS inconsistent_posts,
    count(*) FILTER (outlier) AS outlier_posts,
    count(*) FILTER (inconsistent OR outlier) AS flagged_posts,
    flagged_posts / total_posts AS flagged_share
FROM users JOIN tested USING (user_id)
GROUP BY user_id, first_name, last_name HAVING flagged_posts > 0
"""
