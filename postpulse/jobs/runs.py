"""End-to-end batch job that publishes 19 text datasets and resumes interrupted runs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from postpulse.functions.outlier_rules import QUARTILE_RANK_ERROR
from postpulse.plans.crawl_audit import check_completeness, page_states
from postpulse.plans.datasets import get_dataset_builders
from postpulse.schemas import LISTING_KEY
from postpulse.session import run_all_concurrently
from postpulse.sinks.files import write_parquet
from postpulse.sinks.publication import Audit, Publication
from postpulse.sources import pages
from postpulse.sources.tables import (
    flatten_posts,
    flatten_users,
    read_table,
    read_users_and_posts,
    table_path,
)
from postpulse.storage import fingerprint, resolve_output_folder

log = logging.getLogger(__name__)


def engagement_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    relative_error: float = QUARTILE_RANK_ERROR,
    parallelism: int | None = None,
    single_file: bool = False,
    audit: Audit | None = None,
) -> DataFrame:
    """Publish all 19 datasets from landed pages, and return each one's row count and sum of likes.

    Pages are parsed once, into ``output_dir/checked_pages``, which a resumed run reuses. Rejected
    pages and records, and incomplete listings, are written to ``output_dir/quarantine``. The sum
    is a control total, so it is null for the IQR datasets, whose rows depend on approximate
    quartiles.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    inputs = _describe_inputs(
        spark, data_dir, ["page_responses"], relative_error, single_file
    )
    publication = Publication(spark, output_dir, inputs)
    responses = read_table(spark, data_dir, "page_responses")

    def validate(resource: str) -> DataFrame:
        validation_results = pages.validate_latest_responses(responses, resource)
        stored_results = publication.keep(
            f"checked_pages/{resource}", validation_results
        )
        if strict:
            pages.require_valid(stored_results)
        return stored_results

    users, posts = run_all_concurrently(
        spark, partial(validate, "users"), partial(validate, "posts")
    )
    tables = flatten_users(pages.get_valid_records(users)), flatten_posts(
        pages.get_valid_records(posts)
    )
    datasets = get_dataset_builders(*tables, relative_error, repeated_users=True)
    summary, _ = run_all_concurrently(
        spark,
        lambda: publication.publish(
            datasets, parallelism=parallelism, single_file=single_file, audit=audit
        ),
        lambda: _quarantine(
            responses, f"{output_dir}/quarantine", users=users, posts=posts
        ),
    )
    control_total = when(~col("dataset").endswith("_iqr"), col("likes_sum"))
    return summary.select("dataset", "row_count", control_total.alias("likes_sum"))


def engagement_run_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    relative_error: float = 0.0,
    parallelism: int | None = None,
    single_file: bool = False,
    audit: Audit | None = None,
) -> DataFrame:
    """Publish all 19 datasets from the typed tables, and report which run completed each."""
    tables = ["raw_users", "raw_posts"]
    inputs = _describe_inputs(spark, data_dir, tables, relative_error, single_file)
    return Publication(spark, resolve_output_folder(spark, output_dir), inputs).publish(
        get_dataset_builders(*read_users_and_posts(spark, data_dir), relative_error),
        parallelism=parallelism,
        single_file=single_file,
        audit=audit,
    )


def _describe_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    relative_error: float,
    single_file: bool,
) -> dict:
    """Return the inputs and options that must match to reuse an interrupted run's datasets."""
    return {
        "tables": tables,
        "fingerprint": fingerprint(
            spark, *[table_path(data_dir, table) for table in tables]
        ),
        "relative_error": relative_error,
        "single_file": single_file,
    }


def _quarantine(
    responses: DataFrame, quarantine_dir: str, **results_by_resource: DataFrame
) -> None:
    """Write each resource's rejected records and the incomplete listings, without reparsing."""
    for resource, validation_results in results_by_resource.items():
        write_parquet(
            pages.get_rejected_records(validation_results),
            f"{quarantine_dir}/{resource}",
        )

    other_responses = pages.describe_responses(
        responses.filter(~col("resource").isin(*results_by_resource))
    )
    states = responses.select(*LISTING_KEY)
    for page_results in (
        *map(pages.one_per_page, results_by_resource.values()),
        page_states(other_responses),
    ):
        states = states.unionByName(page_results, allowMissingColumns=True)
    path = f"{quarantine_dir}/incomplete_listings"
    if count := write_parquet(
        check_completeness(states).filter(~col("is_complete")), path
    ).count():
        log.warning("%d listings are incomplete; see %s", count, path)
