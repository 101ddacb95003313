"""Ingest raw page responses and audit the crawl that produced them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from postpulse.operators.ranking import latest_per_key
from postpulse.plans import crawl_audit
from postpulse.schemas import ACCOUNT_RECORD, PAGE_KEY, PAGE_SIZE, RECORD_SCHEMAS
from postpulse.session import run_all_concurrently
from postpulse.sinks.files import publish, write_parquet
from postpulse.sources import pages
from postpulse.sources.retry import RetryPolicy
from postpulse.sources.tables import (
    flatten,
    flatten_posts,
    flatten_users,
    read_table,
    table_path,
    rename_service_fields,
)
from postpulse.storage import materialize, resolve_output_folder, scratch_scope


def ingest_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish valid users from raw pages; quarantine invalid records, or fail in strict mode."""
    return _ingest(spark, data_dir, output_dir, "users", strict)


def ingest_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish valid posts from raw pages; quarantine invalid records, or fail in strict mode."""
    return _ingest(spark, data_dir, output_dir, "posts", strict)


def load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``raw_users`` and ``raw_posts``, the inputs to most other jobs, from raw pages.

    Accounts are deduplicated by id, keeping the last record received. Invalid records are
    excluded; ``rejected_records`` lists them. Returns each table's row count.
    """
    responses = _responses(spark, data_dir)
    target_dir = resolve_output_folder(spark, output_dir)
    order_columns = ("response_id", "record_no")
    accounts = pages.get_valid_records(
        pages.validate_latest_responses(responses, "users", ACCOUNT_RECORD),
        *order_columns,
    )
    users = latest_per_key(accounts, ["id"], order_columns).drop(*order_columns)
    posts = pages.get_valid_records(pages.validate_latest_responses(responses, "posts"))

    def write_and_count(name: str, records: DataFrame) -> DataFrame:
        table = write_parquet(
            rename_service_fields(records), table_path(target_dir, name)
        )
        return table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))

    user_count, post_count = run_all_concurrently(
        spark,
        lambda: write_and_count("raw_users", users),
        lambda: write_and_count("raw_posts", posts),
    )
    return user_count.union(post_count)


def json_schema_scan(
    spark: SparkSession, data_dir: str, *, resource: str = "users"
) -> DataFrame:
    """Return each valid record from the raw pages with its source response and position."""
    validated = pages.validate_latest_responses(_responses(spark, data_dir), resource)
    return flatten(pages.get_valid_records(validated, *pages.ORIGIN_COLUMNS))


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine pages and records that fail schema validation, and return them with reasons."""
    responses = _responses(spark, data_dir)
    users, posts = (
        pages.get_rejected_records(pages.validate_latest_responses(responses, resource))
        for resource in RECORD_SCHEMAS
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rejected_records"
    return write_parquet(users.union(posts), path).drop("field", "content")


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's fetched record count with the total reported by the source."""
    return crawl_audit.check_completeness(_load_page_states(spark, data_dir))


def missing_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the list of pages that the next crawl must fetch to complete its listings."""
    with scratch_scope(spark):
        pages_to_fetch = crawl_audit.missing_pages(
            materialize(_load_page_states(spark, data_dir)), page_size
        )
        return write_parquet(
            pages_to_fetch, f"{resolve_output_folder(spark, output_dir)}/missing_pages"
        )


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records within each listing and the overlapping pages they came from."""
    validated_dfs = (
        pages.validate_latest_responses(_responses(spark, data_dir), resource)
        for resource in RECORD_SCHEMAS
    )
    users, posts = (
        pages.get_valid_records(df, *PAGE_KEY).select(*PAGE_KEY, "id")
        for df in validated_dfs
    )
    return crawl_audit.find_duplicate_ids(users.union(posts))


def page_retry_outcomes(
    spark: SparkSession, data_dir: str, *, max_attempts: int = RetryPolicy.max_attempts
) -> DataFrame:
    """Report each page's retry outcome (ok, pending, exhausted or fatal) and total backoff time."""
    return crawl_audit.retry_outcomes(
        _responses(spark, data_dir), RetryPolicy(max_attempts)
    )


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_responses")


def _load_page_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_audit.page_states(
        pages.describe_responses(_responses(spark, data_dir))
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    resource: str,
    strict: bool,
) -> DataFrame:
    flatten_records = flatten_users if resource == "users" else flatten_posts
    target_dir = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        validated = materialize(
            pages.validate_latest_responses(_responses(spark, data_dir), resource)
        )
        if strict:
            pages.require_valid(validated)
        table, _ = run_all_concurrently(
            spark,
            lambda: publish(
                flatten_records(pages.get_valid_records(validated)),
                resource,
                target_dir,
            ),
            lambda: write_parquet(
                pages.get_rejected_records(validated),
                f"{target_dir}/quarantine/{resource}",
            ),
        )
    return table
