"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import quality
from postpulse.plans.merge import find_orphan_posts, posts_of
from postpulse.sinks.files import published
from postpulse.sources.tables import (
    read_post_readings,
    read_post_texts,
    read_posts,
    read_user_readings,
    read_users,
    read_users_and_posts,
)


@published
def more_likes_than_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish known users' posts that have more likes than views."""
    return quality.likes_over_views(posts_of(*read_users_and_posts(spark, data_dir)))


@published
def more_reactions_than_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts, by any author, whose likes and dislikes together exceed their views."""
    return quality.reactions_over_views(read_posts(spark, data_dir))


def inconsistent_posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with inconsistent counters, enriched with author name and post text."""
    users, posts = read_users_and_posts(spark, data_dir)
    return quality.posts_for_review(users, posts, read_post_texts(spark, data_dir))


def inconsistency_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each post's inconsistency persists or is resolved in its latest reading."""
    return quality.recheck_inconsistent_posts(
        read_posts(spark, data_dir), read_post_readings(spark, data_dir)
    )


def orphan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that the user-post join drops because their author is unknown."""
    return find_orphan_posts(*read_users_and_posts(spark, data_dir))


def unknown_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing authors to fetch for orphan posts, with their post and like totals."""
    users, posts = read_users_and_posts(spark, data_dir)
    return quality.unknown_authors(users, posts, read_user_readings(spark, data_dir))


def counter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, negative and saturated counters, and report their effect on the means."""
    return quality.summarize_counter_faults(read_posts(spark, data_dir))


def stray_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spelling variants that split one city into several groups in the city reports."""
    return quality.stray_city_spellings(read_users(spark, data_dir))


def repeated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts duplicated by pagination, and the resulting overcount of likes."""
    return quality.summarize_duplicate_posts(read_posts(spark, data_dir))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user, post and like totals between the inputs and the merged table."""
    return quality.compute_control_totals(*read_users_and_posts(spark, data_dir))
