"""Engagement reports on posts, users and locations.

Post rows are not deduplicated, orphan posts are excluded from user and location totals, and
strings are compared exactly, with null locations forming a separate group.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.ranking import top_ranks_per_group
from postpulse.plans import reports
from postpulse.plans.editions import diff_reports
from postpulse.plans.merge import user_totals, users_without_posts
from postpulse.plans.segments import activity_by_filter
from postpulse.schemas import POST_COLUMNS
from postpulse.sinks.files import published, write_parquet
from postpulse.sources.tables import (
    read_accounts,
    read_post_readings,
    read_posts,
    read_table,
    read_user_readings,
    read_users_and_posts,
)
from postpulse.storage import materialize, materialize_result, resolve_output_folder
from postpulse.streaming.current import POSTS, USERS, current_records


@published
def top_10_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten post rows with the most likes."""
    return reports.most_liked_posts(read_posts(spark, data_dir))


@published
def top_liked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten users whose posts have the most likes in total."""
    return reports.most_liked_users(_load_user_totals(spark, data_dir))


@published
def created_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's post count."""
    return reports.post_counts(_load_user_totals(spark, data_dir))


@published
def avg_likes_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's average number of likes per post."""
    return reports.average_likes(_load_user_totals(spark, data_dir))


@published
def avg_likes_by_id_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish likes divided by the sum of post ids, the legacy export formula, for comparison."""
    return reports.average_likes_by_id_sum(*read_users_and_posts(spark, data_dir))


@published
def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of users with no posts."""
    return reports.count_inactive_users(_load_user_totals(spark, data_dir))


def inactive_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users with no posts, including their names and locations."""
    return users_without_posts(*read_users_and_posts(spark, data_dir))


@published
def top_3_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top three city leaders, ranking cities by their single most liked user."""
    return reports.top_city_leaders(_load_user_totals(spark, data_dir))


@published
def top_3_cities_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top three cities by total likes across their users."""
    return reports.most_liked_cities(_load_user_totals(spark, data_dir))


def top_user_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most liked user in each city, keeping ties."""
    return reports.city_leaders(_load_user_totals(spark, data_dir))


def top_posts_per_user(
    spark: SparkSession, data_dir: str, *, ranks: int = 3
) -> DataFrame:
    """Find each author's top posts by likes, keeping ties."""
    posts = read_posts(spark, data_dir)
    return top_ranks_per_group(posts, "likes", ["user_id"], ranks, "post_rank")


def user_likes_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's dense rank by total likes, overall and within their city."""
    return reports.leaderboard(_load_user_totals(spark, data_dir))


def user_engagement_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Parquet table with each user's totals, like ratios and most liked post."""
    profiles = reports.engagement_profiles(*read_users_and_posts(spark, data_dir))
    return write_parquet(
        profiles, f"{resolve_output_folder(spark, output_dir)}/user_engagement_profile"
    )


def place_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users, inactive users, posts and likes per city, per state and overall."""
    return reports.activity_by_place(_load_user_totals(spark, data_dir))


def segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users, inactive users, posts and likes for every saved user filter."""
    accounts = read_accounts(spark, data_dir)
    posts = read_posts(spark, data_dir)
    return activity_by_filter(
        accounts, posts, read_table(spark, data_dir, "user_filters")
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that applying all refetches adds to or drops from top-10 and outlier reports."""

    def compute_diff() -> DataFrame:
        base_users = read_accounts(spark, data_dir)
        base_posts = read_posts(spark, data_dir)
        users = current_records(base_users, read_user_readings(spark, data_dir), USERS)
        posts = current_records(base_posts, read_post_readings(spark, data_dir), POSTS)
        users = users.select("user_id", "city")
        posts = posts.select(*POST_COLUMNS)
        return diff_reports(
            (base_users, base_posts), (materialize(users), materialize(posts))
        )

    return materialize_result(spark, compute_diff)


def _load_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_totals(*read_users_and_posts(spark, data_dir))
