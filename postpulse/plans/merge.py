"""Join users and posts, aggregate per author, and find users without posts and orphan posts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from postpulse.operators.joins import filter_by_ids, skew_join
from postpulse.operators.skew import hot_keys_among
from postpulse.schemas import MERGED_COLUMNS
from postpulse.storage import materialize


def merge_users_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Join users to their posts, keeping one row with null post columns for users without posts.

    In a left join, Spark can neither broadcast the users nor split skewed post partitions, as each
    is only supported on the opposite side. Instead, an inner join is unioned with the users without
    posts. A single post count per author identifies both the hot keys and the users without posts.
    """
    post_counts = materialize(posts.groupBy("user_id").count())
    joined = skew_join(
        posts,
        users,
        ["user_id"],
        hot_keys=lambda _, keys: hot_keys_among(post_counts, keys, "count"),
    )
    inactive_users = users_without_posts(users, post_counts)
    return joined.unionByName(inactive_users, allowMissingColumns=True).select(
        *MERGED_COLUMNS
    )


def users_without_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the users who have no posts."""
    return filter_by_ids(users, posts, "user_id", keep=False)


def posts_of(
    users: DataFrame,
    posts: DataFrame,
    *,
    packed_users: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Semi-join ``posts`` to ``users`` on ``user_id``, preserving duplicate posts."""
    return filter_by_ids(posts, users, "user_id", packed=packed_users)


def posts_of_repeated_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post once per matching user record, as in the merged table."""
    return skew_join(posts, users.select("user_id"), ["user_id"])


def find_orphan_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the posts whose author is not in ``users``."""
    return filter_by_ids(posts, users, "user_id", keep=False)


def author_totals(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``total_posts``, ``total_likes`` and any ``extra_aggs`` by ``user_id``.

    ``total_likes`` is null when all of an author's ``likes`` values are null.
    """
    return posts.groupBy("user_id").agg(
        count("*").alias("total_posts"),
        F.sum("likes").alias("total_likes"),
        *extra_aggs
    )


def user_totals(users: DataFrame, posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Left-join ``users`` to ``author_totals``; ``total_posts`` is 0 for users without posts.

    Posts are pre-aggregated, so the join shuffles one row per author regardless of post count.
    """
    return users.join(author_totals(posts, *extra_aggs), "user_id", "left").fillna(
        {"total_posts": 0}
    )


def totals_with_duplicate_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute totals per ``user_id`` and ``city`` when pagination has returned duplicate users.

    As in the merged table, a user's posts are counted once per user record.
    """
    record_counts = users.groupBy("user_id", "city").agg(count("*").alias("records"))
    scaled = {
        column: col(column) * col("records")
        for column in ("total_posts", "total_likes")
    }
    return user_totals(record_counts, posts).withColumns(scaled).drop("records")
