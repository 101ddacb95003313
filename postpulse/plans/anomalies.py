"""Rule-based anomaly detection for posts, authors and readings."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from postpulse.functions import counters
from postpulse.functions.outlier_rules import (
    IQR_FACTOR,
    Z_THRESHOLD,
    is_iqr_outlier,
    is_z_outlier,
)
from postpulse.operators.ordering import with_previous_value
from postpulse.operators.outliers import may_be_outlier
from postpulse.operators.statistics import (
    Summary,
    compute_moments,
    stack_metrics,
    summarize,
)
from postpulse.schemas import READING_ORDER

_FLAG_PREFIXES = {
    "likes_per_post": "likes",
    "likes_per_view": "view",
    "likes_per_reaction": "reaction",
}


def find_anomaly_candidates(
    posts: DataFrame, summaries: Mapping[str, Summary]
) -> DataFrame:
    """Prefilter to the inconsistent posts and potential outliers that the standard reports need."""
    metrics = counters.post_metrics()
    conditions = [
        may_be_outlier(value, summaries[name]) for name, value in metrics.items()
    ]
    return posts.filter(reduce(or_, conditions, counters.is_inconsistent()))


def find_top_post_candidates(
    posts: DataFrame, candidates: DataFrame, likes_summary: Summary, k: int = 10
) -> DataFrame:
    """Return the high outliers by likes in ``candidates``, or all posts if fewer than ``k`` exist.

    Any post with at least as many likes as a high outlier is also one, so the top k are included.
    """
    if not likes_summary.count:
        return posts
    likes = col("likes")
    high_outliers = candidates.filter(
        (likes > likes_summary.q3) & may_be_outlier(likes, likes_summary)
    )
    return high_outliers if len(high_outliers.take(k)) == k else posts


def flag_posts(
    posts: DataFrame, factor: float = IQR_FACTOR, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return two consistency flags and six outlier flags for each post with at least one set."""
    metrics = counters.post_metrics()
    summaries = summarize(stack_metrics(posts, metrics), list(metrics))
    flags = counters.consistency_flags()
    for name, prefix in _FLAG_PREFIXES.items():
        value, summary = metrics[name], summaries[name]
        iqr_flag = is_iqr_outlier(value, summary.q1, summary.q3, factor)
        z_score_flag = is_z_outlier(value, summary.mean, summary.stddev, threshold)
        flags[f"{prefix}_iqr"] = counters.is_true(iqr_flag)
        flags[f"{prefix}_z"] = counters.is_true(z_score_flag)
    return (
        posts.filter(reduce(or_, flags.values()))
        .select(
            "post_id", "user_id", *[flag.alias(name) for name, flag in flags.items()]
        )
        .withColumn("flag_count", sum(col(name).cast("int") for name in flags))
    )


def flag_authors(
    users: DataFrame, posts: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return users who have inconsistent posts or like-ratio outliers, with counts of each."""
    ratios = counters.like_ratios()
    conditions = [
        is_z_outlier(ratios[name], summary.mean, summary.stddev, threshold)
        for name, summary in compute_moments(posts, ratios).items()
    ]
    is_inconsistent = col("inconsistent")
    is_outlier = col("outlier")
    flagged_authors = (
        posts.withColumn("inconsistent", counters.is_inconsistent())
        .withColumn("outlier", reduce(or_, conditions))
        .groupBy("user_id")
        .agg(
            count("*").alias("total_posts"),
            count_if(is_inconsistent).alias("inconsistent_posts"),
            count_if(is_outlier).alias("outlier_posts"),
            count_if(is_inconsistent | is_outlier).alias("flagged_posts"),
        )
        .filter(col("flagged_posts") > 0)
        .withColumn("flagged_share", col("flagged_posts") / col("total_posts"))
    )
    return users.select("user_id", "first_name", "last_name").join(
        flagged_authors, "user_id"
    )


def likes_gains(readings: DataFrame) -> DataFrame:
    """Compute ``likes_gain`` between consecutive non-null readings, omitting each post's first."""
    columns = ["refetch_id", "post_id", "user_id", "fetched_at"]
    non_null_readings = readings.select(*columns, "likes").dropna(subset="likes")
    gain = col("likes").cast("bigint") - col("previous")
    return (
        with_previous_value(non_null_readings, "likes", READING_ORDER, ["post_id"])
        .select(*columns, gain.alias("likes_gain"))
        .dropna(subset="likes_gain")
    )
