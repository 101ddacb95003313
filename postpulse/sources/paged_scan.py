"""Read an entire paginated resource into a DataFrame, failing if any page or record is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by

from postpulse.sources.client import PageClient
from postpulse.sources.pages import (
    get_valid_records,
    validate_records,
    describe_responses,
    require_valid,
)
from postpulse.sources.retry import OK
from postpulse.storage import materialize


class IncompleteReadError(RuntimeError):
    """Raised when a page can't be read or the record count differs from the declared total."""


def fetch_resource_total(
    spark: SparkSession, client: PageClient, resource: str, listing_id: int = 0
) -> int:
    """Return the total record count declared by the resource's first page."""
    first_page = _read_pages(
        spark.range(1, numPartitions=1), client, resource, listing_id
    )
    total = describe_responses(first_page).select("declared_total").first()[0]
    if total is None or total < 0:
        raise IncompleteReadError(
            f"the first page of {resource} declares no usable total"
        )
    return total


def scan_resource(
    spark: SparkSession, client: PageClient, resource: str, listing_id: int = 0
) -> DataFrame:
    """Read every record of ``resource`` using the client's schema, adding its ``page_offset``.

    Page offsets are partitioned so that each task reads a contiguous range. Pages are
    materialized as they are read, so later actions never refetch from the source.
    """
    total = fetch_resource_total(spark, client, resource, listing_id)
    task_count = client.task_count(spark, pages=len(range(0, total, client.page_size)))
    offsets = spark.range(0, total, client.page_size, task_count)
    pages = _read_pages(offsets, client, resource, listing_id)
    checked = materialize(validate_records(pages, resource, client.records[resource]))
    require_valid(checked)
    records = get_valid_records(checked, "page_offset")
    if (record_count := records.count()) != total:
        raise IncompleteReadError(
            f"{resource} declares {total} records, but {record_count} were read"
        )
    return records


def _read_pages(
    offsets: DataFrame, client: PageClient, resource: str, listing_id: int
) -> DataFrame:
    """Return the successful response for each offset, raising if any page fails."""
    page_keys = offsets.select(
        lit(listing_id).cast("bigint").alias("listing_id"),
        lit(resource).alias("resource"),
        col("id").alias("page_offset"),
    )
    responses = materialize(client.fetch(page_keys, stop_at_failure=True))
    failure = (
        responses.groupBy("page_offset")
        .agg(
            max_by("http_status", "response_id").alias("status"),
            count("*").alias("attempts"),
        )
        .filter(~col("status").eqNullSafe(OK))
        .first()
    )
    if failure:
        raise IncompleteReadError(
            f"the page of {resource} at offset {failure.page_offset} failed with status "
            f"{failure.status} after {failure.attempts} attempt(s)"
        )
    return responses.filter(col("http_status") == OK)
