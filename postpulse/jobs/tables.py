"""Publish, filter and paginate the base tables."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit

from postpulse.operators.selection import filter_by_fields, paginate
from postpulse.plans.crawl_audit import post_pages
from postpulse.plans.merge import merge_users_posts, posts_of
from postpulse.schemas import PAGE_SIZE, POST_COLUMNS
from postpulse.sinks.files import publish, published
from postpulse.sources.tables import (
    read_post_texts,
    read_posts,
    read_table,
    read_users,
    read_users_and_posts,
)

FEMALE_USERS = MappingProxyType({"gender": "female"})
ACTIVE_FEMALE_USERS = MappingProxyType({"gender": "female", "status": "active"})


def scan_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Publish the users with their address flattened into city and state."""
    users = read_users(spark, data_dir)
    publish(users, "users", output_dir, single_file=single_file)
    return users


def scan_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Publish the posts with their reactions flattened into likes and dislikes."""
    posts = read_posts(spark, data_dir)
    publish(posts, "posts", output_dir, single_file=single_file)
    return posts


@published
def users_posts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish users joined to their posts, including users with no posts."""
    return merge_users_posts(*read_users_and_posts(spark, data_dir))


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export the post texts as CSV and return the data read back from those files."""
    texts = read_post_texts(spark, data_dir)
    return publish(texts, "post_texts", output_dir, single_file=single_file)


def filtered_source_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Mapping[str, object] = ACTIVE_FEMALE_USERS,
    fields: Sequence[str] = ("id",),
) -> DataFrame:
    """Select fields of the users who meet every condition, such as {"address.city": "Oslo"}."""
    users = filter_by_fields(read_table(spark, data_dir, "raw_users"), conditions)
    return users.select(*fields).withColumnRenamed("id", "user_id")


def posts_by_user(spark: SparkSession, data_dir: str, *, user_id: int = 7) -> DataFrame:
    """Look up the titles and bodies of one user's posts."""
    return filter_by_fields(read_post_texts(spark, data_dir), {"user_id": user_id})


def posts_of_filtered_users(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Mapping[str, object] = FEMALE_USERS,
) -> DataFrame:
    """Return the titles and bodies of all posts by users matching the conditions."""
    users = filtered_source_scan(spark, data_dir, conditions=conditions)
    return posts_of(users, read_post_texts(spark, data_dir))


def page_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = 2 * PAGE_SIZE,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Read one page of posts, sorted by all columns so that pages never overlap."""
    return paginate(read_posts(spark, data_dir), POST_COLUMNS, skip, limit)


def page_plan(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per page of posts, with the id range it covers."""
    return post_pages(read_posts(spark, data_dir), page_size)


def resource_count(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the records in each resource and the pages needed to crawl it."""
    user_counts, post_counts = (
        df.agg(lit(resource).alias("resource"), count("*").alias("total"))
        for resource, df in zip(
            ("users", "posts"), read_users_and_posts(spark, data_dir)
        )
    )
    return user_counts.union(post_counts).withColumn(
        "page_count", ceil(col("total") / page_size)
    )
