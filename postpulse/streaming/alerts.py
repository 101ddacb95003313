"""Alerts on individual readings: inconsistent counters, and outliers against a fixed baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from postpulse.functions import counters
from postpulse.functions.outlier_rules import Z_THRESHOLD, z_score
from postpulse.operators.statistics import compute_moments, stack_metrics
from postpulse.schemas import POST_SCHEMA
from postpulse.session import create_local_df
from postpulse.sinks.table_store import Table, Transaction
from postpulse.streaming.redelivery import filter_unseen_rows

ALERTS = Table(
    "alerts",
    f"refetch_id bigint, {POST_SCHEMA}, fetched_at timestamp, "
    "likes_over_views boolean, reactions_over_views boolean",
    key="refetch_id",
    append_only=True,
)
BASELINE = Table(
    "baseline", "metric string, value_count bigint, mean double, stddev double"
)
OUTLIERS = Table(
    "outliers",
    "refetch_id bigint, metric string, post_id bigint, user_id bigint, "
    "metric_value double, mean double, stddev double, z_score double",
    key="refetch_id",
    append_only=True,
)


def raise_alerts(transaction: Transaction, readings: DataFrame) -> None:
    """Append one alert for each inconsistent reading that doesn't already have one."""
    alerts = readings.filter(counters.is_inconsistent()).withColumns(
        counters.consistency_flags()
    )
    distinct_alerts = alerts.select(ALERTS.columns).distinct()
    transaction.put(ALERTS, filter_unseen_rows(transaction, ALERTS, distinct_alerts))


def store_baseline(transaction: Transaction, posts: DataFrame) -> None:
    """Store the mean and standard deviation of each post metric."""
    moments = compute_moments(posts, counters.post_metrics())
    rows = [
        (metric, stats.count, stats.mean, stats.stddev)
        for metric, stats in moments.items()
    ]
    transaction.replace(
        BASELINE, create_local_df(transaction.spark, rows, BASELINE.schema)
    )


def score_readings(
    transaction: Transaction, readings: DataFrame, threshold: float = Z_THRESHOLD
) -> None:
    """Score new readings against the baseline and append metrics with ``abs(z) >= threshold``."""
    baseline = transaction.read(BASELINE)
    outliers = (
        stack_metrics(
            readings, counters.post_metrics(), ["refetch_id", "post_id", "user_id"]
        )
        .join(broadcast(baseline), "metric")
        .withColumn("z_score", z_score(col("metric_value"), col("mean"), col("stddev")))
        .filter(F.abs("z_score") >= threshold)
        .select(OUTLIERS.columns)
        .distinct()
    )
    transaction.put(OUTLIERS, filter_unseen_rows(transaction, OUTLIERS, outliers))
