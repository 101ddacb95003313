"""Outlier reports: the interquartile-range rule and the z-score test on likes and like ratios.

An IQR report flags values at least ``factor`` interquartile ranges outside the quartiles, which
are approximated within a rank error of ``relative_error``; 0 makes them exact. A z-score report
flags values at least ``threshold`` sample standard deviations from the mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.functions.outlier_rules import (
    IQR_FACTOR,
    QUARTILE_RANK_ERROR,
    Z_THRESHOLD,
)
from postpulse.operators import outliers
from postpulse.plans import anomalies, metrics
from postpulse.plans.merge import posts_of, user_totals
from postpulse.sinks.files import published
from postpulse.sources.tables import (
    read_post_readings,
    read_posts,
    read_users_and_posts,
)
from postpulse.storage import materialize


@published
def likes_per_user_iqr(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = IQR_FACTOR,
    relative_error: float = QUARTILE_RANK_ERROR,
) -> DataFrame:
    """Publish the users whose total likes lie outside the IQR bounds."""
    metric = metrics.likes_per_known_author(*read_users_and_posts(spark, data_dir))
    return metric.iqr_report(factor, relative_error=relative_error)


@published
def likes_per_user_z_score(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Publish the users whose total likes are z-score outliers."""
    metric = metrics.likes_per_known_author(*read_users_and_posts(spark, data_dir))
    return metric.z_score_report(threshold)


@published
def likes_per_post_iqr(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = IQR_FACTOR,
    relative_error: float = QUARTILE_RANK_ERROR,
) -> DataFrame:
    """Publish known users' posts whose likes lie outside the IQR bounds."""
    metric = metrics.likes_per_post(_load_posts_with_known_authors(spark, data_dir))
    return metric.iqr_report(factor, relative_error=relative_error)


@published
def likes_per_post_z_score(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Publish known users' posts whose likes are z-score outliers."""
    metric = metrics.likes_per_post(_load_posts_with_known_authors(spark, data_dir))
    return metric.z_score_report(threshold)


@published
def likes_per_view_iqr(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = IQR_FACTOR,
    relative_error: float = QUARTILE_RANK_ERROR,
) -> DataFrame:
    """Publish the posts whose likes per view lie outside the IQR bounds."""
    metric = metrics.likes_per_view(read_posts(spark, data_dir))
    return metric.iqr_report(factor, relative_error=relative_error)


@published
def likes_per_view_z_score(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Publish the posts whose likes per view are z-score outliers."""
    metric = metrics.likes_per_view(read_posts(spark, data_dir))
    return metric.z_score_report(threshold)


@published
def likes_per_reaction_iqr(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = IQR_FACTOR,
    relative_error: float = QUARTILE_RANK_ERROR,
) -> DataFrame:
    """Publish the posts whose likes per reaction lie outside the IQR bounds."""
    metric = metrics.likes_per_reaction(read_posts(spark, data_dir))
    return metric.iqr_report(factor, relative_error=relative_error)


@published
def likes_per_reaction_z_score(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Publish the posts whose likes per reaction are z-score outliers."""
    metric = metrics.likes_per_reaction(read_posts(spark, data_dir))
    return metric.z_score_report(threshold)


def iqr_outliers_exact(
    spark: SparkSession, data_dir: str, *, factor: float = IQR_FACTOR
) -> DataFrame:
    """List the IQR outliers of all four metrics using exact quartiles."""
    all_metrics = metrics.AllMetrics.of(*read_users_and_posts(spark, data_dir))
    return metrics.exact_iqr_outliers(all_metrics, factor)


def likes_per_user_iqr_by_city(
    spark: SparkSession, data_dir: str, *, factor: float = IQR_FACTOR
) -> DataFrame:
    """Find the users whose total likes are IQR outliers within their city."""
    columns = ["user_id", "city", "total_likes"]
    totals = user_totals(*read_users_and_posts(spark, data_dir)).select(columns)
    non_null_totals = materialize(totals.dropna(subset="total_likes"))
    return outliers.iqr_outliers_by_group(
        non_null_totals, "total_likes", ["city"], factor
    ).select(
        *columns, col("value_count").alias("peer_count"), "upper_bound", "lower_bound"
    )


def likes_z_score_by_author(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Find the posts whose likes are z-score outliers among their author's posts."""
    posts = read_posts(spark, data_dir).select("user_id", "post_id", "likes")
    return outliers.z_score_outliers_by_group(posts, "likes", ["user_id"], threshold)


def iterated_z_score_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = Z_THRESHOLD,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively find z-score outliers of likes per user, including those masked by extremes."""
    metric = metrics.likes_per_known_author(*read_users_and_posts(spark, data_dir))
    return outliers.iterated_z_score_outliers(
        metric.rows, metric.column, threshold, max_passes
    )


def likes_gain_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Find spikes and drops in likes between consecutive readings of a post."""
    gains = materialize(anomalies.likes_gains(read_post_readings(spark, data_dir)))
    return outliers.z_score_outliers(gains, "likes_gain", threshold).drop("abs_z_score")


def post_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = IQR_FACTOR,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return the two consistency flags and six outlier flags for each anomalous post."""
    return anomalies.flag_posts(read_posts(spark, data_dir), factor, threshold)


def anomalous_authors(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Count each user's anomalous posts to identify accounts for review."""
    return anomalies.flag_authors(*read_users_and_posts(spark, data_dir), threshold)


def _load_posts_with_known_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_of(*read_users_and_posts(spark, data_dir))
