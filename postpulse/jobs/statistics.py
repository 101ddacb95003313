"""Statistics used by the outlier reports, for publishing, tuning and drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds

from postpulse.functions.counters import likes_per_view
from postpulse.functions.outlier_rules import QUARTILE_RANK_ERROR, iqr_bounds
from postpulse.operators.group_quartiles import (
    approximate_quartiles,
    trailing_quartiles,
)
from postpulse.operators.joins import skew_join
from postpulse.plans.metrics import AllMetrics, build_statistics_table, threshold_sweep
from postpulse.sources.tables import read_post_readings, read_users_and_posts

_SECONDS_PER_DAY = 86_400


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, mean, standard deviation and exact quartiles of all four metrics."""
    return build_statistics_table(spark, _load_metrics(spark, data_dir).summarize())


def outlier_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[float] = (1, 1.5, 2, 3),
    thresholds: Sequence[float] = (2, 2.5, 3, 4),
) -> DataFrame:
    """Count the outliers at each IQR factor and z-score threshold, for per-metric tuning."""
    return threshold_sweep(_load_metrics(spark, data_dir), factors, thresholds)


def approx_metric_quartiles(
    spark: SparkSession, data_dir: str, *, relative_error: float = QUARTILE_RANK_ERROR
) -> DataFrame:
    """Report the approximate quartiles and the bounds that the four IQR reports apply."""
    summaries = _load_metrics(spark, data_dir).summarize(relative_error)
    return _with_bounds(build_statistics_table(spark, summaries).drop("mean", "stddev"))


def approx_city_bounds(
    spark: SparkSession, data_dir: str, *, relative_error: float = QUARTILE_RANK_ERROR
) -> DataFrame:
    """Estimate each city's quartiles and outlier bounds for likes per post."""
    users, posts = read_users_and_posts(spark, data_dir)
    posts_with_city = skew_join(posts, users.select("user_id", "city"), ["user_id"])
    return _with_bounds(
        approximate_quartiles(posts_with_city, "likes", ["city"], relative_error)
    )


def approx_rolling_bounds(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Estimate outlier bounds for likes per view over the trailing ``days``, for each UTC date."""
    epoch_day = floor(unix_seconds("fetched_at") / _SECONDS_PER_DAY).cast("int")
    readings = read_post_readings(spark, data_dir).select(
        "refetch_id",
        date_from_unix_date(epoch_day).alias("fetch_date"),
        likes_per_view().alias("ratio"),
    )
    return _with_bounds(
        trailing_quartiles(readings.distinct(), "ratio", "fetch_date", days)
    )


def _load_metrics(spark: SparkSession, data_dir: str) -> AllMetrics:
    return AllMetrics.of(*read_users_and_posts(spark, data_dir))


def _with_bounds(quartiles: DataFrame) -> DataFrame:
    return quartiles.withColumns(iqr_bounds(col("q1"), col("q3")))
