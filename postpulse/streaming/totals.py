"""Incrementally maintained post counts and like totals, per author and per city.

``liked_posts`` counts the posts with non-null likes. It distinguishes a total that has dropped
to 0 from one that should be null because no values remain.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from postpulse.session import run_all_concurrently
from postpulse.sinks.table_store import Table, Transaction
from postpulse.storage import materialize
from postpulse.streaming.current import (
    POSTS,
    USERS,
    has_changed,
    merge_readings,
    start_posts,
)

_SUM_COLUMNS = ("total_posts", "liked_posts", "total_likes")
_SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)

AUTHOR_TOTALS = Table(
    "author_totals",
    f"user_id bigint, {_SUMS_SCHEMA}, average_likes_per_user double",
    "user_id",
)
CITY_TOTALS = Table("city_totals", f"city string, {_SUMS_SCHEMA}")


def start_author_totals(transaction: Transaction, posts: DataFrame) -> None:
    """Store the initial posts and per-author totals, including those of unknown authors."""
    contributions = start_posts(transaction, posts).select(
        inline(array(_post_contribution(struct("*"), 1)))
    )
    transaction.replace(AUTHOR_TOTALS, _author_totals(contributions))


def update_author_totals(transaction: Transaction, readings: DataFrame) -> None:
    """Upsert post readings and rewrite the totals of the affected authors only."""
    _apply_author_deltas(transaction, _author_deltas(transaction, readings))


def update_city_totals(
    transaction: Transaction, user_readings: DataFrame, post_readings: DataFrame
) -> None:
    """Upsert user and post readings and update the author and city totals.

    When a user is new or changes city, their existing totals are transferred to the new city. Post
    deltas apply to the author's current city. Neither step reads an author's other posts.
    """
    user_changes, deltas = run_all_concurrently(
        transaction.spark,
        lambda: merge_readings(transaction, user_readings, USERS),
        lambda: _author_deltas(transaction, post_readings),
    )
    city_changes = user_changes.filter(has_changed("city"))
    transfers = city_changes.join(
        transaction.look_up(AUTHOR_TOTALS, city_changes), "user_id"
    )
    retractions = transfers.filter(col("previous").isNotNull())
    contributions = [
        transaction.read(CITY_TOTALS),
        transfers.select("city", *_SUM_COLUMNS),
        retractions.select(
            "previous.city", *[(-col(name)).alias(name) for name in _SUM_COLUMNS]
        ),
        deltas.join(transaction.look_up(USERS, deltas), "user_id").select(
            "city", *_SUM_COLUMNS
        ),
    ]
    city_totals = _totals_by_key(
        reduce(DataFrame.unionByName, contributions), "city"
    ).filter(col("total_posts") > 0)
    run_all_concurrently(
        transaction.spark,
        lambda: transaction.replace(CITY_TOTALS, city_totals),
        lambda: _apply_author_deltas(transaction, deltas),
    )


def _author_deltas(transaction: Transaction, readings: DataFrame) -> DataFrame:
    """Upsert post readings and return the net change in each author's totals."""
    changes = merge_readings(transaction, readings, POSTS).filter(
        has_changed("user_id", "likes")
    )
    contributions = array(
        _post_contribution(struct("user_id", "likes"), 1),
        _post_contribution(col("previous"), -1),
    )
    return materialize(
        _sum_by_key(
            changes.select(inline(contributions)).dropna(subset="user_id"), "user_id"
        )
    )


def _apply_author_deltas(transaction: Transaction, deltas: DataFrame) -> None:
    stored = transaction.look_up(AUTHOR_TOTALS, deltas).select(deltas.columns)
    transaction.put(AUTHOR_TOTALS, _author_totals(stored.unionByName(deltas)))


def _post_contribution(post: Column, sign: int) -> Column:
    """Return a post's contribution to its author's totals, or its retraction if ``sign`` is -1."""
    return struct(
        post["user_id"].alias("user_id"),
        lit(sign).alias("total_posts"),
        (post["likes"].isNotNull().cast("int") * sign).alias("liked_posts"),
        (post["likes"].cast("bigint") * sign).alias("total_likes"),
    )


def _sum_by_key(contributions: DataFrame, key: str) -> DataFrame:
    return contributions.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _totals_by_key(contributions: DataFrame, key: str) -> DataFrame:
    total_likes = when(col("liked_posts") > 0, col("total_likes"))
    return _sum_by_key(contributions, key).withColumn("total_likes", total_likes)


def _author_totals(contributions: DataFrame) -> DataFrame:
    average = try_divide("total_likes", "total_posts")
    return _totals_by_key(contributions, "user_id").withColumn(
        "average_likes_per_user", average
    )
