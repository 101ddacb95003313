"""Fetch data from the paginated API. These are the only jobs that require network access.

Requests are sent from Spark tasks, at most ``workers`` at a time. Every response is persisted, so
rerunning a job with the same ``data_dir`` requests only the missing pages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.functions.outlier_rules import QUARTILE_RANK_ERROR
from postpulse.jobs.runs import engagement_run
from postpulse.jobs.tables import FEMALE_USERS
from postpulse.operators.joins import filter_by_ids
from postpulse.plans.crawl_audit import check_completeness
from postpulse.schemas import (
    ACCOUNT_RECORD,
    PAGE_KEY,
    PAGE_SIZE,
    POST_RECORD,
    POST_TEXT_RECORD,
    RECORD_SCHEMAS,
    USER_ID_RECORD,
)
from postpulse.session import create_local_df
from postpulse.sinks.files import write_parquet
from postpulse.sources import pages
from postpulse.sources.client import PageClient
from postpulse.sources.crawl import crawl
from postpulse.sources.http_service import HttpService
from postpulse.sources.paged_scan import IncompleteReadError, scan_resource
from postpulse.sources.retry import DEFAULT_RETRY_POLICY, RetryPolicy
from postpulse.sources.tables import flatten, read_table, table_path
from postpulse.storage import (
    materialize,
    new_folder_path,
    resolve_output_folder,
    scratch_scope,
)

_POSTS_OF_ONE_USER = "users/{listing_id}/{resource}"


def service_to_reports(
    spark: SparkSession,
    service: HttpService | str,
    output_dir: str | None = None,
    *,
    listings: DataFrame | None = None,
    conditions: Mapping[str, str] | None = None,
    workers: int | None = None,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    strict: bool = False,
    relative_error: float = QUARTILE_RANK_ERROR,
    single_file: bool = False,
) -> DataFrame:
    """Crawl users and posts from the service given as input, and publish all 19 datasets.

    ``listings`` defaults to one listing per resource. Every call runs a full crawl into a new
    directory under ``output_dir/landed``, then calls ``engagement_run``. Pages with no successful
    response are listed in ``quarantine/failed_pages``. If ``strict`` is set, any failed page,
    malformed page or invalid record fails the job.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source = (
        HttpService.from_environment(service) if isinstance(service, str) else service
    )
    client = PageClient(
        source, filters=dict(conditions or {}), retry=retry, workers=workers
    )
    target_listings = (
        _build_default_listings(spark, list(RECORD_SCHEMAS))
        if listings is None
        else listings
    )
    landing_dir = new_folder_path(f"{output_dir}/landed")
    with scratch_scope(spark):
        page_states = crawl(
            target_listings, client, table_path(landing_dir, "page_responses")
        )
        failed_pages = page_states.filter(~col("answered")).select(
            *PAGE_KEY, "last_status"
        )
        quarantined_pages = write_parquet(
            failed_pages, f"{output_dir}/quarantine/failed_pages"
        )
    if strict and (page := quarantined_pages.first()):
        raise IncompleteReadError(f"a page failed: {page.asDict()}")
    return engagement_run(
        spark,
        landing_dir,
        output_dir,
        strict=strict,
        relative_error=relative_error,
        single_file=single_file,
    )


def fetch_resources(
    spark: SparkSession,
    data_dir: str,
    *,
    service: HttpService,
    resources: Sequence[str] = ("users", "posts"),
    conditions: Mapping[str, str] | None = None,
    listing_id: int = 0,
    page_size: int = PAGE_SIZE,
    workers: int | None = None,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Fetch all pages of each resource into ``page_responses`` and report completeness.

    ``conditions`` are server-side filters. A crawl with different conditions is a separate listing
    and needs its own ``listing_id``.
    """
    schemas = {"users": ACCOUNT_RECORD, "posts": POST_RECORD}
    client = PageClient(
        service, schemas, dict(conditions or {}), page_size, retry, workers
    )
    listings = _build_default_listings(spark, resources, listing_id)
    return check_completeness(
        crawl(listings, client, table_path(data_dir, "page_responses"))
    )


def fetch_posts_of_users(
    spark: SparkSession,
    data_dir: str,
    *,
    service: HttpService,
    conditions: Mapping[str, str] = FEMALE_USERS,
    workers: int | None = None,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Fetch the users matching the conditions, then fetch the titles and bodies of their posts.

    Each user's posts are a separate listing, stored under ``data_dir/post_lookups``.
    The job fails if any listing is incomplete or invalid.
    """
    schemas = {"users": USER_ID_RECORD, "posts": POST_TEXT_RECORD}
    client = PageClient(service, schemas, retry=retry, workers=workers)
    users = scan_resource(spark, replace(client, filters=dict(conditions)), "users")

    listings = users.select(
        col("id").alias("listing_id"), lit("posts").alias("resource")
    )
    user_posts_client = replace(
        client, source=replace(service, path=_POSTS_OF_ONE_USER)
    )
    landing_dir = f"{data_dir}/post_lookups"
    page_states = crawl(
        listings, user_posts_client, table_path(landing_dir, "page_responses")
    )
    if (
        incomplete_count := check_completeness(page_states)
        .filter(~col("is_complete"))
        .count()
    ):
        raise IncompleteReadError(
            f"{incomplete_count} users' posts are incomplete; run the job again"
        )

    responses = filter_by_ids(
        read_table(spark, landing_dir, "page_responses"), listings, "listing_id"
    )
    validated = materialize(
        pages.validate_latest_responses(responses, "posts", POST_TEXT_RECORD)
    )
    pages.require_valid(validated)
    return flatten(pages.get_valid_records(validated)).withColumnRenamed(
        "id", "post_id"
    )


def _build_default_listings(
    spark: SparkSession, resources: Sequence[str], listing_id: int = 0
) -> DataFrame:
    rows = [(listing_id, resource) for resource in resources]
    return create_local_df(spark, rows, "listing_id bigint, resource string")
