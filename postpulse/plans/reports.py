"""Engagement reports. ``totals`` is always the result of ``merge.user_totals``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc_nulls_last,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from postpulse.operators.joins import skew_join
from postpulse.operators.ordering import skew_sort
from postpulse.operators.ranking import first_per_group, top_k, with_dense_ranks
from postpulse.plans.merge import user_totals
from postpulse.session import create_local_df
from postpulse.storage import materialize

ACTIVITY_COLUMNS = ("user_count", "inactive_users", "total_posts", "total_likes")

_CITY_TOTAL_COLUMNS = ("user_id", "city", "total_likes")


def most_liked_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` post rows by likes, in rank order."""
    return top_k(posts, "likes", k, ["post_id", "user_id", "views", "dislikes"])


def most_liked_users(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by total likes, in rank order."""
    return top_k(totals.select("user_id", "total_likes"), "total_likes", k, ["user_id"])


def post_counts(totals: DataFrame) -> DataFrame:
    """Return each user's post count, sorted by ``user_id``."""
    return skew_sort(totals.select("user_id", "total_posts"), ["user_id"])


def average_likes(totals: DataFrame) -> DataFrame:
    """Return each user's ``total_likes`` divided by their ``total_posts``."""
    average = try_divide("total_likes", col("total_posts").cast("double"))
    return totals.select(
        "user_id", "total_likes", "total_posts", average.alias("average_likes_per_user")
    )


def average_likes_by_id_sum(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute ``average_likes`` using the sum of each user's post ids as ``total_posts``."""
    id_sum = F.sum(col("post_id").cast("decimal(38, 0)")).alias("id_sum")
    totals = user_totals(users, posts, id_sum)
    return average_likes(totals.withColumn("total_posts", col("id_sum")))


def count_inactive_users(totals: DataFrame) -> DataFrame:
    """Return one row with the number of users who have no posts."""
    return totals.agg(count_if(col("total_posts") == 0).alias("total_inactive_users"))


def top_city_leaders(totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` users by likes among those ranked first in their city, in rank order.

    No city can contribute more than ``k`` rows, so each is limited to ``k`` users before the
    shuffle, even if all its users tie.
    """
    by_likes = desc_nulls_last("total_likes")
    candidates = first_per_group(
        totals.select(*_CITY_TOTAL_COLUMNS), [by_likes, "user_id"], ["city"], k
    )
    rank = dense_rank().over(Window.partitionBy("city").orderBy(by_likes))
    leaders = candidates.withColumn("city_rank", rank).filter(col("city_rank") == 1)
    return top_k(leaders, "total_likes", k, ["user_id"])


def city_leaders(totals: DataFrame) -> DataFrame:
    """Return each city's most liked users, or all of its users if every total is null."""
    users = materialize(totals.select(*_CITY_TOTAL_COLUMNS))
    max_likes = materialize(
        users.groupBy("city").agg(F.max("total_likes").alias("total_likes"))
    )
    leaders = skew_join(
        users, max_likes, ["city", "total_likes"], "left_semi", nulls_match=True
    )
    return leaders.withColumn("city_rank", lit(1))


def most_liked_cities(totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` cities by their users' total likes, in rank order."""
    city_totals = totals.groupBy("city").agg(F.sum("total_likes").alias("total_likes"))
    return top_k(city_totals, "total_likes", k, ["city"])


def leaderboard(totals: DataFrame) -> DataFrame:
    """Return each user's dense rank by total likes, overall and within their city."""
    users = materialize(totals.select(*_CITY_TOTAL_COLUMNS))
    return with_dense_ranks(users, "total_likes", overall_rank=[], city_rank=["city"])


def engagement_profiles(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's totals, their ratios and most liked post; ties go to the lower post id."""
    likes = col("total_likes")
    sort_key = struct(-col("likes").cast("bigint"), "post_id")
    totals = user_totals(
        users,
        posts,
        F.sum("views").alias("total_views"),
        F.sum("dislikes").alias("total_dislikes"),
        F.min(when(col("likes").isNotNull(), sort_key))["post_id"].alias(
            "best_post_id"
        ),
    )
    return totals.select(
        *("user_id", "city", "state"),
        *("total_posts", "total_views", "total_likes", "total_dislikes"),
        try_divide(likes, "total_posts").alias("likes_per_post"),
        try_divide(likes, "total_views").alias("likes_per_view"),
        try_divide(likes, likes + col("total_dislikes")).alias("likes_per_reaction"),
        "best_post_id",
    )


def activity_aggregates() -> list[Column]:
    """Return the ``ACTIVITY_COLUMNS`` aggregates over ``totals`` rows. All are additive."""
    return [
        count("*").alias("user_count"),
        count_if(col("total_posts") == 0).alias("inactive_users"),
        F.sum("total_posts").alias("total_posts"),
        F.sum("total_likes").alias("total_likes"),
    ]


def activity_by_place(totals: DataFrame) -> DataFrame:
    """Aggregate users, posts and likes per city, then roll those up per state and overall."""
    city_totals = totals.groupBy("state", "city").agg(*activity_aggregates())
    levels = city_totals.withColumn(
        "place_level", explode(lit(["city", "state", "all"]))
    )
    default_grand_total = create_local_df(
        totals.sparkSession,
        [("all", 0, 0, 0)],
        "place_level string, user_count bigint, inactive_users bigint, total_posts bigint",
    )
    level = col("place_level")
    return (
        levels.unionByName(default_grand_total, allowMissingColumns=True)
        .groupBy(
            level,
            when(level != "all", col("state")).alias("state"),
            when(level == "city", col("city")).alias("city"),
        )
        .agg(*[F.sum(metric).alias(metric) for metric in ACTIVITY_COLUMNS])
        .withColumn("likes_per_post", try_divide("total_likes", "total_posts"))
    )
