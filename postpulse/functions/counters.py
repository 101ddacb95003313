"""Ratios and consistency checks over a post's ``views``, ``likes`` and ``dislikes`` columns.

A ratio is null when an operand is null or its denominator is zero. Consistency checks are
null-safe: they return false when an operand is null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

# Counters that overflow in the source system saturate at the 32-bit maximum.
SATURATED_COUNTER_VALUE = 2**31 - 1


def reactions() -> Column:
    """Return likes plus dislikes as a bigint, since either may be at the 32-bit maximum."""
    return col("likes").cast("bigint") + col("dislikes")


def likes_per_view() -> Column:
    """Return likes divided by views."""
    return try_divide("likes", "views")


def likes_per_reaction() -> Column:
    """Return likes divided by total reactions."""
    return try_divide("likes", reactions())


def like_ratios() -> dict[str, Column]:
    """Return both like ratios, keyed by metric name."""
    return {
        "likes_per_view": likes_per_view(),
        "likes_per_reaction": likes_per_reaction(),
    }


def post_metrics() -> dict[str, Column]:
    """Return all post-level metrics, keyed by metric name."""
    return {"likes_per_post": col("likes"), **like_ratios()}


def consistency_flags() -> dict[str, Column]:
    """Return the checks for likes or reactions exceeding views, keyed by flag name."""
    return {
        "likes_over_views": is_true(col("likes") > col("views")),
        "reactions_over_views": is_true(reactions() > col("views")),
    }


def is_inconsistent() -> Column:
    """Return whether the post has more likes or more reactions than views."""
    return greatest(*consistency_flags().values())


def are_non_negative(*columns: str) -> Column:
    """Return whether all the given counters are non-null and non-negative."""
    return reduce(and_, [col(column) >= 0 for column in columns])


def are_valid_counters(*columns: str) -> Column:
    """Return whether all the given counters are non-null, non-negative and not saturated."""
    return reduce(
        and_,
        [col(column).between(0, SATURATED_COUNTER_VALUE - 1) for column in columns],
    )


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))
