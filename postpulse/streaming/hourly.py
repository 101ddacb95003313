"""Hourly like statistics and inconsistency counts by fetch time, updated for late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    pmod,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    var_pop,
)

from postpulse.functions.counters import is_inconsistent
from postpulse.sinks.table_store import Table, Transaction
from postpulse.streaming.redelivery import filter_unseen_rows

SEEN_READINGS = Table(
    "seen_readings", "refetch_id bigint", "refetch_id", append_only=True
)
HOURS = Table(
    "hours",
    "hour_start timestamp, reading_count bigint, inconsistent_count bigint, "
    "mean double, stddev double, value_count bigint, squares double",
)

_SECONDS_PER_HOUR = 3600


def update_hours(transaction: Transaction, readings: DataFrame) -> None:
    """Merge new readings into the statistics for their UTC hour, however late they arrive."""
    seconds = unix_seconds("fetched_at")
    metrics = readings.select(
        "refetch_id",
        "likes",
        timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR)).alias(
            "hour_start"
        ),
        is_inconsistent().alias("inconsistent"),
    )
    new_readings = transaction.put(
        SEEN_READINGS,
        filter_unseen_rows(transaction, SEEN_READINGS, metrics).distinct(),
    )
    batch_stats = new_readings.groupBy("hour_start").agg(
        F.count("*").alias("reading_count"),
        count_if("inconsistent").alias("inconsistent_count"),
        avg("likes").alias("mean"),
        F.count("likes").alias("value_count"),
        (var_pop("likes") * F.count("likes")).alias("squares"),
    )
    transaction.replace(
        HOURS, _merge_hourly_stats(transaction.read(HOURS), batch_stats)
    )


def _merge_hourly_stats(stored_stats: DataFrame, batch_stats: DataFrame) -> DataFrame:
    """Merge each hour's stored statistics with those of the new batch.

    ``squares`` is the sum of squared deviations from the mean. The merged value is the sum of both
    partial values plus a correction for the difference in their means, which avoids precision loss.
    """
    count = F.sum("value_count")
    min_count = F.min("value_count").cast("double")
    mean_diff = F.max("mean") - F.min("mean")
    sum_squares = F.sum("squares") + try_divide(
        mean_diff * mean_diff * min_count * (count - min_count), count
    )
    return (
        stored_stats.unionByName(batch_stats, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("inconsistent_count").alias("inconsistent_count"),
            try_divide(F.sum(col("mean") * col("value_count")), count).alias("mean"),
            sqrt(try_divide(sum_squares, count - 1)).alias("stddev"),
            count.alias("value_count"),
            sum_squares.alias("squares"),
        )
    )
