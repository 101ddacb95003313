"""Audit a crawl for listing completeness, missing pages and request outcomes."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    nullifzero,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from postpulse.functions.counters import is_true
from postpulse.operators.ordering import with_row_numbers
from postpulse.operators.ranking import first_per_group
from postpulse.schemas import LISTING_KEY, PAGE_KEY, PAGE_SIZE
from postpulse.sources.retry import OK, SERVER_ERRORS, THROTTLED, RetryPolicy

_PAGES_PER_CHUNK = 100_000
_MAX_CHUNKS = 10_000_000


def page_states(responses: DataFrame) -> DataFrame:
    """Return each page's last status, success flag (``answered``) and latest successful counts."""
    ok_response_id = when(col("http_status") == OK, col("response_id"))
    return responses.groupBy(*PAGE_KEY).agg(
        max_by("http_status", "response_id").alias("last_status"),
        (count(ok_response_id) > 0).alias("answered"),
        max_by("record_count", ok_response_id).alias("record_count"),
        max_by("declared_total", ok_response_id).alias("declared_total"),
    )


def check_completeness(pages: DataFrame) -> DataFrame:
    """Compare each listing's landed record count in ``page_states`` to its max declared total."""
    declared_total = F.max("declared_total")
    landed_count = zeroifnull(F.sum("record_count"))
    return pages.groupBy(*LISTING_KEY).agg(
        declared_total.alias("declared_total"),
        count("record_count").alias("usable_pages"),
        landed_count.alias("landed_records"),
        is_true(landed_count == declared_total).alias("is_complete"),
    )


def missing_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each listing's expected pages that have no usable response, with the ``reason``."""
    totals = pages.groupBy(*LISTING_KEY).agg(F.max("declared_total").alias("total"))
    reason = (
        when(col("answered").isNull(), "not_requested")
        .when(col("answered"), "bad_body")
        .otherwise("failed")
    )
    return (
        _planned_pages(totals, page_size)
        .join(pages, list(PAGE_KEY), "left")
        .filter(col("record_count").isNull())
        .select(*PAGE_KEY, reason.alias("reason"))
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return each listing's duplicate ids with their count and first and last page offsets.

    Duplicates occur when a record inserted during pagination shifts others onto the next page.
    """
    return (
        records.groupBy(*LISTING_KEY, "id")
        .agg(
            count("*").alias("copies"),
            F.min("page_offset").alias("first_offset"),
            F.max("page_offset").alias("last_offset"),
        )
        .filter(col("copies") > 1)
    )


def retry_outcomes(responses: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Replay ``policy`` to derive each page's attempts, last status, outcome and total wait."""
    deduplicated = responses.select(*PAGE_KEY, "response_id", "http_status").distinct()
    allowed_attempts = first_per_group(
        deduplicated, ["response_id"], PAGE_KEY, policy.max_attempts
    )
    sorted_responses = sort_array(collect_list(struct("response_id", "http_status")))
    terminal_attempt = nullifzero(
        array_position(transform("statuses", _is_transient), False)
    )
    attempts = col("attempts")
    last_status = col("last_status")
    outcome = (
        when(last_status == OK, "ok")
        .when(~_is_transient(last_status), "fatal")
        .when(attempts == policy.max_attempts, "exhausted")
        .otherwise("pending")
    )
    total_wait = element_at(lit(list(accumulate(policy.waits()))), attempts)
    return (
        allowed_attempts.groupBy(*PAGE_KEY)
        .agg(sorted_responses["http_status"].alias("statuses"))
        .withColumn(
            "attempts", coalesce(terminal_attempt.cast("int"), size("statuses"))
        )
        .withColumn("last_status", element_at("statuses", attempts))
        .withColumns({"outcome": outcome, "wait_seconds": total_wait})
        .drop("statuses")
    )


def post_pages(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate posts by id and return each page's offset, row count and id range."""
    row_index = col("row_number") - 1
    return (
        with_row_numbers(posts.select("post_id"), ["post_id"])
        .groupBy((row_index - row_index % page_size).alias("page_offset"))
        .agg(
            count("*").alias("row_count"),
            F.min("post_id").alias("first_post_id"),
            F.max("post_id").alias("last_post_id"),
            F.max("group_size").alias("total"),
        )
    )


def _planned_pages(totals: DataFrame, page_size: int) -> DataFrame:
    """Generate page offsets per listing: 0 and every multiple of ``page_size`` below ``total``.

    Each listing is split into chunks, which are repartitioned before being exploded into pages.
    A total of more than a trillion pages can only be bad source data, so it raises an error.
    """
    chunk_size = page_size * _PAGES_PER_CHUNK
    error_template = (
        "listing %s of %s declares %s records, more than any crawl could fetch"
    )
    error = raise_error(format_string(error_template, *LISTING_KEY, "total"))
    exceeds_limit = col("total") > chunk_size * _MAX_CHUNKS
    max_offset = when(exceeds_limit, error).otherwise(greatest("total", lit(1)) - 1)
    chunk_end = least(col("start") + chunk_size - 1, max_offset)
    return (
        totals.withColumn(
            "start", explode(sequence(lit(0), max_offset, lit(chunk_size)))
        )
        .repartition(
            totals.sparkSession.sparkContext.defaultParallelism, *LISTING_KEY, "start"
        )
        .select(*LISTING_KEY, explode(sequence("start", chunk_end, lit(page_size))))
        .toDF(*PAGE_KEY)
    )


def _is_transient(status: Column) -> Column:
    return is_true(
        (status == THROTTLED) | status.between(SERVER_ERRORS[0], SERVER_ERRORS[-1])
    )
