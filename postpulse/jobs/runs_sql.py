"""Reference SQL for the run summaries of the 19 datasets, using exact quartiles."""

from postpulse.jobs import (
    ingest_sql,
    outliers_sql,
    quality_sql,
    reports_sql,
    tables_sql,
)

# Each dataset's query and the column summed for its control total.
DATASETS = {
    "users": (tables_sql.SCAN_USERS, "NULL"),
    "posts": (tables_sql.SCAN_POSTS, "likes"),
    "users_posts_merged": (tables_sql.USERS_POSTS_MERGED, "likes"),
    "top_10_posts": (reports_sql.TOP_10_POSTS, "likes"),
    "top_liked_users": (reports_sql.TOP_LIKED_USERS, "total_likes"),
    "created_posts": (reports_sql.CREATED_POSTS, "NULL"),
    "avg_likes_per_post": (reports_sql.AVG_LIKES_PER_POST, "total_likes"),
    "inactive_users": (reports_sql.INACTIVE_USERS, "NULL"),
    "top_3_cities": (reports_sql.TOP_3_CITIES, "total_likes"),
    "more_likes_than_views": (quality_sql.MORE_LIKES_THAN_VIEWS, "likes"),
    "more_reactions_than_views": (quality_sql.MORE_REACTIONS_THAN_VIEWS, "likes"),
    "likes_per_user_iqr": (outliers_sql.EXACT_LIKES_PER_USER_IQR, "total_likes"),
    "likes_per_user_z_score": (outliers_sql.LIKES_PER_USER_Z_SCORE, "total_likes"),
    "likes_per_post_iqr": (outliers_sql.EXACT_LIKES_PER_POST_IQR, "likes"),
    "likes_per_post_z_score": (outliers_sql.LIKES_PER_POST_Z_SCORE, "likes"),
    "likes_per_view_iqr": (outliers_sql.EXACT_LIKES_PER_VIEW_IQR, "likes"),
    "likes_per_view_z_score": (outliers_sql.LIKES_PER_VIEW_Z_SCORE, "likes"),
    "likes_per_reaction_iqr": (outliers_sql.EXACT_LIKES_PER_REACTION_IQR, "likes"),
    "likes_per_reaction_z_score": (outliers_sql.LIKES_PER_REACTION_Z_SCORE, "likes"),
}

DATASET_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count, sum({likes_column})::BIGINT AS likes_sum
    FROM ({query})"""
    for name, (query, likes_column) in DATASETS.items()
)

ENGAGEMENT_RUN_FROM_TABLES = f"SELECT *, 1 AS finished_in_run FROM ({DATASET_TOTALS})"

# The ingested records replace the typed tables.
EXACT_ENGAGEMENT_RUN = f"""
WITH raw_users AS MATERIALIZED (
    SELECT user_id AS id, first_name, last_name, struct_pack(city, state) AS address
    FROM ({ingest_sql.INGEST_USERS})
),
raw_posts AS MATERIALIZED (
    SELECT post_id AS id, user_id, views, struct_pack(likes, dislikes) AS reactions
    FROM ({ingest_sql.INGEST_POSTS})
)
SELECT dataset, row_count, CASE WHEN NOT suffix(dataset, '_iqr') THEN likes_sum END AS likes_sum
FROM ({DATASET_TOTALS})
"""
