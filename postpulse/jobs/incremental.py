"""Update stored tables incrementally from the refetch backlog, avoiding a full reload.

The first call with a given ``output_dir`` initializes the stored tables from the raw tables. Each
call then applies the unprocessed files in ``batches`` commits. The latest reading by fetch time is
kept, so batch boundaries, late-arriving rows and replays do not affect the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.sinks.table_store import open_store
from postpulse.sources.tables import read_accounts, read_posts, read_users
from postpulse.streaming import current, merged, totals
from postpulse.streaming.feeds import (
    DEFAULT_BATCHES,
    stream_all_readings,
    split_by_kind,
    stream_post_readings,
    stream_user_readings,
    process_backlog,
)


def upsert_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert refetched and new posts into the stored posts table, and return that table."""
    store = open_store(spark, output_dir, "current_posts")
    store.start(partial(current.start_posts, posts=read_posts(spark, data_dir)))
    upsert = partial(current.upsert, table=current.POSTS)
    process_backlog(stream_post_readings(spark, data_dir), store, upsert, batches)
    return store.snapshot().read(current.POSTS).drop("refetch_id")


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert refetched and new accounts into the stored users table, and return that table."""
    store = open_store(spark, output_dir, "current_users")
    store.start(partial(current.start_users, accounts=read_accounts(spark, data_dir)))
    upsert = partial(current.upsert, table=current.USERS)
    process_backlog(stream_user_readings(spark, data_dir), store, upsert, batches)
    return store.snapshot().read(current.USERS).drop("refetch_id")


def incremental_user_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update stored post counts, like totals and averages, and return them for all known users."""
    store = open_store(spark, output_dir, "user_totals")
    store.start(partial(totals.start_author_totals, posts=read_posts(spark, data_dir)))
    readings = stream_post_readings(spark, data_dir)
    process_backlog(
        readings, store, totals.update_author_totals, batches, read_once=current.POSTS
    )
    return (
        read_users(spark, data_dir)
        .join(store.snapshot().read(totals.AUTHOR_TOTALS), "user_id", "left")
        .select("user_id", "total_posts", "total_likes", "average_likes_per_user")
        .fillna({"total_posts": 0})
    )


def refresh_merged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the materialized join of users and posts with changes from both, and return it."""
    store = open_store(spark, output_dir, "current_merge")
    accounts = read_accounts(spark, data_dir)
    posts = read_posts(spark, data_dir)
    store.start(partial(merged.start_merged, accounts=accounts, posts=posts))
    update = split_by_kind(merged.update_merged)
    process_backlog(
        stream_all_readings(spark, data_dir),
        store,
        update,
        batches,
        read_once=current.POSTS,
    )
    return merged.read_merged(store.snapshot())
