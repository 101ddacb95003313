"""A materialized join of users and posts, in which each batch rewrites only the affected rows.

The result is stored in two tables, because rows with a post are keyed by post and rows without
one are keyed by user. Posts by unknown authors stay in the posts table until the author arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postpulse.operators.joins import skew_join
from postpulse.plans.merge import users_without_posts
from postpulse.schemas import POST_COLUMNS, USER_COLUMNS, USER_SCHEMA
from postpulse.session import run_all_concurrently
from postpulse.sinks.table_store import DELETED_COLUMN, Snapshot, Table, Transaction
from postpulse.storage import materialize
from postpulse.streaming.current import (
    POSTS,
    USERS,
    has_changed,
    merge_readings,
    start_posts,
    start_users,
)

MERGED_WITH_POST = Table(
    "merged_with_post",
    f"{USER_SCHEMA}, post_id bigint, views int, likes int, dislikes int",
    key="post_id",
    looked_up=False,
)
MERGED_WITHOUT_POST = Table(
    "merged_without_post", USER_SCHEMA, key="user_id", looked_up=False
)


def read_merged(snapshot: Snapshot) -> DataFrame:
    """Return the current users left-joined to their current posts."""
    without_posts = snapshot.read(MERGED_WITHOUT_POST)
    return snapshot.read(MERGED_WITH_POST).unionByName(
        without_posts, allowMissingColumns=True
    )


def start_merged(
    transaction: Transaction, accounts: DataFrame, posts: DataFrame
) -> None:
    """Store the initial users and posts, and the result of joining them."""
    users, posts = run_all_concurrently(
        transaction.spark,
        lambda: start_users(transaction, accounts).select(*USER_COLUMNS),
        lambda: start_posts(transaction, posts).select(*POST_COLUMNS),
    )
    run_all_concurrently(
        transaction.spark,
        lambda: transaction.replace(
            MERGED_WITH_POST, skew_join(posts, users, ["user_id"])
        ),
        lambda: transaction.replace(
            MERGED_WITHOUT_POST, users_without_posts(users, posts)
        ),
    )


def update_merged(
    transaction: Transaction, user_readings: DataFrame, post_readings: DataFrame
) -> None:
    """Upsert user and post readings and recompute the joined rows that depend on them.

    All rows are recomputed for users who are new, have changed, or have lost a post and so may have
    none left. For all other users, only the changed posts are recomputed.
    """
    user_changes, post_changes = run_all_concurrently(
        transaction.spark,
        lambda: merge_readings(transaction, user_readings, USERS).filter(
            has_changed(*USER_COLUMNS)
        ),
        lambda: merge_readings(transaction, post_readings, POSTS).filter(
            has_changed(*POST_COLUMNS)
        ),
    )
    new_or_reassigned_posts = post_changes.filter(has_changed("user_id"))
    full_refresh_ids = user_changes.select("user_id").union(
        new_or_reassigned_posts.select("previous.user_id").dropna()
    )
    partial_refresh_ids = post_changes.select("user_id", lit(False).alias("in_full"))
    affected_users = materialize(
        full_refresh_ids.withColumn("in_full", lit(True)).union(partial_refresh_ids)
    )
    full_refresh_users = affected_users.filter("in_full")
    authors, posts = run_all_concurrently(
        transaction.spark,
        lambda: materialize(
            transaction.look_up(USERS, affected_users).select(*USER_COLUMNS)
        ),
        lambda: materialize(
            _affected_posts(transaction, full_refresh_users, post_changes)
        ),
    )

    def refresh_rows_with_post() -> None:
        known_authors = authors.withColumn(DELETED_COLUMN, lit(False))
        joined = skew_join(posts, known_authors, ["user_id"], "left")
        transaction.put(MERGED_WITH_POST, joined.fillna({DELETED_COLUMN: True}))

    def refresh_rows_without_post() -> None:
        without_posts = users_without_posts(authors, posts)
        tombstones = new_or_reassigned_posts.select(
            "user_id", lit(True).alias(DELETED_COLUMN)
        ).distinct()
        transaction.put(
            MERGED_WITHOUT_POST,
            without_posts.unionByName(tombstones, allowMissingColumns=True),
        )

    run_all_concurrently(
        transaction.spark, refresh_rows_with_post, refresh_rows_without_post
    )


def _affected_posts(
    snapshot: Snapshot, full_refresh_users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return all current posts of ``full_refresh_users``, plus the changed posts of other users."""
    changed = changes.select(*POST_COLUMNS)
    if full_refresh_users.isEmpty():
        return changed
    unchanged = snapshot.search(POSTS, full_refresh_users, "user_id", skip=changed)
    return unchanged.select(*POST_COLUMNS).union(changed)
