"""Builders for the 19 datasets produced by a full engagement run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import build_id_bitmaps
from postpulse.operators.statistics import Summary
from postpulse.plans import anomalies, merge, metrics, quality, reports
from postpulse.session import once
from postpulse.storage import materialize

type Datasets = dict[str, Callable[[], DataFrame]]


def get_dataset_builders(
    users: DataFrame,
    posts: DataFrame,
    relative_error: float,
    *,
    repeated_users: bool = False,
    ordered_outliers: bool = True,
    top_from_suspects: bool = False,
) -> Datasets:
    """Return a mapping from dataset name to builder function.

    To avoid rescanning the posts, the reports share three intermediate results: per-user totals,
    summary statistics for all four metrics, and anomaly candidates. Each is computed lazily and
    at most once, so a resumed run only computes what its remaining datasets need. With
    ``repeated_users``, a user's posts are counted once per user record.

    ``ordered_outliers`` sorts the outlier reports. ``top_from_suspects`` takes the top posts from
    the anomaly candidates, which saves a scan when the outlier reports are also built.
    """
    if repeated_users:
        user_city_totals = once(
            lambda: materialize(merge.totals_with_duplicate_users(users, posts))
        )
        sums = [
            F.sum(column).alias(column) for column in ("total_posts", "total_likes")
        ]
        totals = once(
            lambda: materialize(user_city_totals().groupBy("user_id").agg(*sums))
        )
        match_users = partial(merge.posts_of_repeated_users, users)
    else:
        user_cities = users.select("user_id", "city")
        user_city_totals = totals = once(
            lambda: materialize(merge.user_totals(user_cities, posts))
        )
        user_bitmaps = once(lambda: materialize(build_id_bitmaps(users, "user_id")))
        match_users = partial(merge.posts_of, users, packed_users=user_bitmaps)

    @once
    def get_summaries() -> dict[str, Summary]:
        per_user = metrics.likes_per_user(totals())
        return metrics.AllMetrics(per_user, match_users(posts), posts).summarize(
            relative_error
        )

    candidates = once(
        lambda: materialize(anomalies.find_anomaly_candidates(posts, get_summaries()))
    )
    matched_candidates = once(lambda: materialize(match_users(candidates())))

    def get_top_post_candidates() -> DataFrame:
        if not top_from_suspects:
            return posts
        return anomalies.find_top_post_candidates(
            posts, candidates(), get_summaries()["likes_per_post"]
        )

    def get_outlier_builders(
        name: str, get_metric: Callable[[], metrics.Metric]
    ) -> Datasets:
        return {
            f"{name}_iqr": lambda: get_metric().iqr_report(
                summary=get_summaries()[name], ordered=ordered_outliers
            ),
            f"{name}_z_score": lambda: get_metric().z_score_report(
                summary=get_summaries()[name], ordered=ordered_outliers
            ),
        }

    return {
        "users": lambda: users,
        "posts": lambda: posts,
        "users_posts_merged": lambda: merge.merge_users_posts(users, posts),
        "top_10_posts": lambda: reports.most_liked_posts(get_top_post_candidates()),
        "top_liked_users": lambda: reports.most_liked_users(totals()),
        "created_posts": lambda: reports.post_counts(totals()),
        "avg_likes_per_post": lambda: reports.average_likes(totals()),
        "inactive_users": lambda: reports.count_inactive_users(totals()),
        "top_3_cities": lambda: reports.top_city_leaders(user_city_totals()),
        "more_likes_than_views": lambda: quality.likes_over_views(matched_candidates()),
        "more_reactions_than_views": lambda: quality.reactions_over_views(candidates()),
        **get_outlier_builders(
            "likes_per_user", lambda: metrics.likes_per_user(totals())
        ),
        **get_outlier_builders(
            "likes_per_post", lambda: metrics.likes_per_post(matched_candidates())
        ),
        **get_outlier_builders(
            "likes_per_view", lambda: metrics.likes_per_view(candidates())
        ),
        **get_outlier_builders(
            "likes_per_reaction", lambda: metrics.likes_per_reaction(candidates())
        ),
    }
