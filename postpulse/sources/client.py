"""Request pages from a source inside Spark tasks, recording every attempt."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from postpulse.schemas import PAGE_KEY, PAGE_SIZE, RECORD_SCHEMAS
from postpulse.shipping import ship_package
from postpulse.sources.retry import OK, DEFAULT_RETRY_POLICY, PageResponse, RetryPolicy

_PAGES_PER_TASK = 20_000
_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = pa.schema(
    {
        "listing_id": pa.int64(),
        "resource": pa.string(),
        "page_offset": pa.int64(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)


class PageRequest(NamedTuple):
    """A request for ``fields`` of up to ``limit`` records of a listing, starting at ``offset``."""

    listing_id: int
    resource: str
    offset: int
    limit: int
    fields: tuple[str, ...]
    filters: Mapping[str, str]


@dataclass(frozen=True)
class PageClient:
    """A client that fetches pages from ``source``, a picklable callable.

    ``records`` maps each resource to its schema, and only those fields are requested. ``filters``
    are pushed down to the source. ``workers`` limits concurrent requests (default: one per core).
    """

    source: Callable[[PageRequest], PageResponse]
    records: Mapping[str, StructType] = field(default_factory=lambda: RECORD_SCHEMAS)
    filters: Mapping[str, str] = field(default_factory=dict)
    page_size: int = PAGE_SIZE
    retry: RetryPolicy = DEFAULT_RETRY_POLICY
    workers: int | None = None

    def task_count(self, spark: SparkSession, pages: int) -> int:
        """Return the number of tasks to use for fetching the given number of ``pages``.

        Unless ``workers`` is set, tasks are kept small so that a task retry repeats few requests.
        """
        min_tasks = math.ceil(pages / _PAGES_PER_TASK)
        target_tasks = self.workers or max(
            spark.sparkContext.defaultParallelism, min_tasks
        )
        return max(min(target_tasks, pages), 1)

    def fetch(
        self, pages: DataFrame, first_id: int = 0, *, stop_at_failure: bool = False
    ) -> DataFrame:
        """Request ``pages`` and return one row per attempt, in the ``page_responses`` schema.

        Response ids start at ``first_id`` and increase with each attempt for a page. With
        ``stop_at_failure``, a task stops fetching once a page fails permanently. Every action on
        the result resends the requests, so materialize it first.
        """

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_keys = (page for batch in batches for page in batch.to_pylist())
            for rows in batched(
                self._responses(page_keys, stop_at_failure), _RESPONSES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)

        ship_package(pages.sparkSession)
        return (
            pages.select(*PAGE_KEY)
            .mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))
            .select(
                (monotonically_increasing_id() + first_id).alias("response_id"), "*"
            )
        )

    def _responses(
        self, pages: Iterable[dict[str, Any]], stop_at_failure: bool
    ) -> Iterator[dict[str, Any]]:
        for page in pages:
            listing_id, resource, offset = (page[column] for column in PAGE_KEY)
            fields = tuple(self.records[resource].names)
            request = PageRequest(
                listing_id, resource, offset, self.page_size, fields, self.filters
            )
            for status, body in self.retry.attempts(partial(self.source, request)):
                yield page | {
                    "http_status": status,
                    "fetched_at": datetime.now(UTC),
                    "body": body,
                }
            if stop_at_failure and status != OK:
                return
