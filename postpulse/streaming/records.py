"""Validated post records, appended as page responses arrive."""

from pyspark.sql import DataFrame

from postpulse.operators.ranking import latest_per_mostly_unique_key
from postpulse.schemas import POST_RECORD, POST_SCHEMA
from postpulse.session import run_all_concurrently
from postpulse.sinks.table_store import Table, Transaction
from postpulse.sources import pages
from postpulse.sources.tables import flatten
from postpulse.storage import materialize
from postpulse.streaming.redelivery import filter_unseen_rows

SEEN_RESPONSES = Table(
    "seen_responses", "response_id bigint", "response_id", append_only=True
)
POST_RECORDS = Table(
    "post_records", f"response_id bigint, record_no int, {POST_SCHEMA}"
)
QUARANTINE = Table(
    "quarantine",
    "response_id bigint, record_no int, listing_id bigint, resource string, page_offset bigint, "
    "reason string, field string, content string",
)


def append_post_records(transaction: Transaction, responses: DataFrame) -> None:
    """Validate each new successful response; append valid records and quarantine rejected ones."""
    new_responses = filter_unseen_rows(
        transaction,
        SEEN_RESPONSES,
        pages.filter_successful_responses(responses, "posts"),
    )
    deduplicated = latest_per_mostly_unique_key(
        new_responses, ["response_id"], ["fetched_at"]
    )
    validated = materialize(pages.validate_records(deduplicated, "posts", POST_RECORD))
    records = flatten(pages.get_valid_records(validated, "response_id", "record_no"))
    run_all_concurrently(
        transaction.spark,
        lambda: transaction.put(POST_RECORDS, records.toDF(*POST_RECORDS.columns)),
        lambda: transaction.put(QUARANTINE, pages.get_rejected_records(validated)),
        lambda: transaction.put(
            SEEN_RESPONSES, pages.one_per_page(validated).select("response_id")
        ),
    )
