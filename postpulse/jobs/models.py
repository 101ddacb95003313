"""Model-based anomaly detection and clustering jobs."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.outlier_rules import Z_THRESHOLD
from postpulse.plans import models
from postpulse.sources.tables import (
    read_post_readings,
    read_posts,
    read_users_and_posts,
)


def expected_likes_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag posts with far more or far fewer likes than a regression on views predicts."""
    return models.find_regression_outliers(read_posts(spark, data_dir), threshold)


def multivariate_post_outliers(
    spark: SparkSession, data_dir: str, *, cutoff: float = models.DISTANCE_CUTOFF
) -> DataFrame:
    """Flag posts that are multivariate outliers across views, likes and dislikes."""
    return models.find_multivariate_outliers(read_posts(spark, data_dir), cutoff)


def user_engagement_clusters(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster active users into segments by post volume and engagement."""
    return models.cluster_authors(*read_users_and_posts(spark, data_dir), segments)


def learned_author_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by how strongly volume, like ratios and like growth suggest manipulation."""
    users, posts = read_users_and_posts(spark, data_dir)
    signals = models.author_signals(users, posts, read_post_readings(spark, data_dir))
    return models.score_authors(signals)
