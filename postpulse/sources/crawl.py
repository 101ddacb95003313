"""Crawl paginated listings into a landing table, resuming from previous crawls."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from postpulse.operators.joins import skew_join
from postpulse.plans.crawl_audit import missing_pages, page_states
from postpulse.schemas import LISTING_KEY, PAGE_KEY, TABLE_SCHEMAS
from postpulse.session import create_local_df
from postpulse.sources.client import PageClient
from postpulse.sources.pages import describe_responses
from postpulse.storage import exists, materialize

log = logging.getLogger(__name__)

_SCHEMA = TABLE_SCHEMAS["page_responses"]


def crawl(
    listings: DataFrame,
    client: PageClient,
    landing_dir: str,
    *,
    pages_per_commit: int = 1_000_000,
) -> DataFrame:
    """Fetch the missing pages of ``listings`` (``listing_id``, ``resource``).

    Every attempt is appended to ``landing_dir`` as Parquet, including failures. The first pass
    requests all pages known to be missing, and the first page of each listing whose total is
    unknown. Later passes request the pages implied by newly declared totals, until none remain.
    Failed pages are left for the next crawl. A pass larger than ``pages_per_commit`` is committed
    in batches, so an interruption loses only the current batch.

    Returns the ``page_states`` of all pages ever requested for these listings.
    """
    spark = listings.sparkSession
    listings = listings.select(*LISTING_KEY).distinct()
    if exists(spark, landing_dir):
        existing_responses = materialize(
            describe_responses(_read_landed_responses(spark, landing_dir))
        )
        responses = skew_join(existing_responses, listings, LISTING_KEY, "left_semi")
        next_id = _next_response_id(spark, landing_dir)
        pending_pages = _find_pending_pages(listings, responses, client.page_size)
    else:
        empty_df = create_local_df(spark, [], _SCHEMA)
        empty_df.write.parquet(landing_dir)
        responses = describe_responses(empty_df)
        next_id = 0
        pending_pages = _first_pages(listings)

    while True:
        pending_pages = materialize(pending_pages.select(*PAGE_KEY))
        if not (page_count := pending_pages.count()):
            return page_states(responses)
        log.info("requesting %d pages for %s", page_count, landing_dir)
        batch_count = math.ceil(page_count / pages_per_commit)
        task_count = client.task_count(spark, page_count // batch_count)
        pass_start_id = next_id
        for batch in _split_into_batches(pending_pages, batch_count):
            sorted_pages = batch.repartitionByRange(
                task_count, *PAGE_KEY
            ).sortWithinPartitions(*PAGE_KEY)
            client.fetch(sorted_pages, next_id).write.mode("append").parquet(
                landing_dir
            )
            next_id = _next_response_id(spark, landing_dir, next_id)
        new_responses = describe_responses(
            _read_landed_responses(spark, landing_dir, pass_start_id)
        )
        responses = materialize(responses.unionByName(new_responses))
        missing = missing_pages(page_states(responses), client.page_size)
        pending_pages = missing.filter(col("reason") == "not_requested")


def _split_into_batches(pages: DataFrame, batch_count: int) -> Iterator[DataFrame]:
    """Hash ``pages`` into roughly equal batches, stored sorted so each read skips the others."""
    if batch_count == 1:
        yield pages
        return
    batched_pages = materialize(
        pages.withColumn("part", pmod(xxhash64(*PAGE_KEY), batch_count)).sort("part")
    )
    for batch_index in range(batch_count):
        yield batched_pages.filter(col("part") == batch_index)


def _read_landed_responses(
    spark: SparkSession, landing_dir: str, first_id: int | None = None
) -> DataFrame:
    responses = spark.read.schema(_SCHEMA).parquet(landing_dir)
    return (
        responses
        if first_id is None
        else responses.filter(col("response_id") >= first_id)
    )


def _next_response_id(
    spark: SparkSession, landing_dir: str, first_id: int | None = None
) -> int:
    """Return the next unused response id, given the known lower bound ``first_id``."""
    next_id = coalesce(F.max("response_id") + 1, lit(first_id or 0))
    return _read_landed_responses(spark, landing_dir, first_id).agg(next_id).first()[0]


def _find_pending_pages(
    listings: DataFrame, responses: DataFrame, page_size: int
) -> DataFrame:
    """Return the missing pages and the first page of each listing with no declared total."""
    with_total = (
        responses.filter(col("declared_total").isNotNull())
        .select(*LISTING_KEY)
        .distinct()
    )
    without_total = listings.join(with_total, list(LISTING_KEY), "left_anti")
    missing = missing_pages(page_states(responses), page_size).select(*PAGE_KEY)
    return _first_pages(without_total).unionByName(missing).distinct()


def _first_pages(listings: DataFrame) -> DataFrame:
    return listings.withColumn("page_offset", lit(0).cast("bigint"))
