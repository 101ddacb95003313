"""Structured Streaming jobs over the files that land in the input tables.

By default a job processes all available files, stops, and returns its output table; called again
with the same ``output_dir``, it resumes from there. With a trigger interval in ``pace`` it keeps
running. Results are independent of arrival order, micro-batch boundaries, duplicates and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.outlier_rules import Z_THRESHOLD
from postpulse.sinks.table_store import open_store
from postpulse.sources.tables import read_accounts, read_posts
from postpulse.streaming import alerts, current, hourly, records, top_posts, totals
from postpulse.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    stream_all_readings,
    split_by_kind,
    run_stream,
    stream_post_readings,
    read_stream,
)


def stream_ingest_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the valid post records from each incoming response, and quarantine invalid ones."""
    store = open_store(spark, output_dir, "landed_posts")
    responses = read_stream(spark, data_dir, "page_responses", pace)
    run_stream(responses, store, records.append_post_records, pace)
    return store.snapshot().read(records.POST_RECORDS)


def stream_top_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ten most liked posts by latest reading; a post that loses likes can drop out."""
    store = open_store(spark, output_dir, "live_top_posts")
    run_stream(
        stream_post_readings(spark, data_dir, pace),
        store,
        top_posts.update_top_posts,
        pace,
    )
    return store.snapshot().read(top_posts.TOP_POSTS)


def stream_city_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-city totals of refetched posts and likes as counters and user cities change."""
    store = open_store(spark, output_dir, "live_city_likes")
    store.start(partial(current.start_users, accounts=read_accounts(spark, data_dir)))
    readings = stream_all_readings(spark, data_dir, pace)
    run_stream(readings, store, split_by_kind(totals.update_city_totals), pace)
    return store.snapshot().read(totals.CITY_TOTALS).drop("liked_posts")


def stream_consistency_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise one alert for each reading whose likes or reactions exceed its views."""
    store = open_store(spark, output_dir, "consistency_alerts")
    run_stream(
        stream_post_readings(spark, data_dir, pace), store, alerts.raise_alerts, pace
    )
    return store.snapshot().read(alerts.ALERTS)


def stream_outlier_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = Z_THRESHOLD,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag z-score outlier readings against a baseline built from the posts table on first run."""
    store = open_store(spark, output_dir, "scored_readings")
    store.start(partial(alerts.store_baseline, posts=read_posts(spark, data_dir)))
    score_batch = partial(alerts.score_readings, threshold=threshold)
    run_stream(stream_post_readings(spark, data_dir, pace), store, score_batch, pace)
    return store.snapshot().read(alerts.OUTLIERS)


def stream_hourly_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain like statistics and failed check counts per fetch hour, including late data."""
    store = open_store(spark, output_dir, "hourly_statistics")
    run_stream(
        stream_post_readings(spark, data_dir, pace), store, hourly.update_hours, pace
    )
    return store.snapshot().read(hourly.HOURS).drop("value_count", "squares")
