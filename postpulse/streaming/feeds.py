"""Ingest a table's incoming files into a ``TableStore``, as a stream or as a backlog.

Each batch is one transaction, and its scratch tables are deleted when it ends, so a job can run
indefinitely. Spark's checkpoint tracks the consumed files. After a restart, Spark replays files
that were committed to the store but not yet to the checkpoint, so batch handlers must be
idempotent. They need to be anyway, to handle redelivered rows.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, unix_micros, zeroifnull

from postpulse.schemas import TABLE_SCHEMAS
from postpulse.sinks.table_store import Table, TableStore, Transaction
from postpulse.sources.tables import flatten, table_path
from postpulse.storage import is_file, materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "100000d"

type Apply = Callable[[Transaction, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval``, the stream processes available files and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(spark: SparkSession, data_dir: str, name: str, pace: Pace) -> DataFrame:
    """Read the files of table ``name`` as a stream, using the table's fixed schema."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)


def stream_post_readings(
    spark: SparkSession, data_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read post refetches as a flattened stream."""
    return flatten(read_stream(spark, data_dir, "post_refetches", pace))


def stream_user_readings(
    spark: SparkSession, data_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read user refetches as a flattened stream."""
    return flatten(read_stream(spark, data_dir, "user_refetches", pace))


def stream_all_readings(
    spark: SparkSession, data_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Union user and post readings into one stream, to be separated by ``split_by_kind``."""
    users = stream_user_readings(spark, data_dir, pace)
    posts = stream_post_readings(spark, data_dir, pace)
    return users.unionByName(posts, allowMissingColumns=True)


def split_by_kind(
    handler: Callable[[Transaction, DataFrame, DataFrame], object],
) -> Apply:
    """Wrap ``handler`` to receive a ``stream_all_readings`` batch as user and post readings."""
    is_post = col("post_id").isNotNull()
    return lambda transaction, df: handler(
        transaction, df.filter(~is_post), df.filter(is_post)
    )


def run_stream(
    stream: DataFrame, store: TableStore, handler: Apply, pace: Pace
) -> None:
    """Process each micro-batch in a transaction, until the stream ends or is stopped."""

    def commit(batch: DataFrame) -> None:
        with store.transaction() as transaction:
            handler(transaction, batch)

    _consume(stream, store, commit, pace)


def process_backlog(
    stream: DataFrame,
    store: TableStore,
    handler: Apply,
    num_batches: int = DEFAULT_BATCHES,
    *,
    read_once: Table | None = None,
) -> None:
    """Split the rows of unprocessed files into equal ``landed_at`` spans and commit each span.

    Progress is tracked per file, so rows with out-of-order timestamps are still processed.
    ``read_once`` is a table in which ``handler`` looks up only the keys of its input rows.
    All spans then share a single read of that table.
    """
    if num_batches < 1:
        raise ValueError("a backlog needs at least one batch")

    def commit_spans(batch: DataFrame) -> None:
        landed_us = zeroifnull(unix_micros("landed_at"))
        min_us, max_us = batch.agg(F.min(landed_us), F.max(landed_us)).first()
        if min_us is None:
            return
        span = least(
            floor((landed_us - min_us) / (max_us + 1 - min_us) * num_batches),
            lit(num_batches - 1),
        )
        with scratch_scope(store.spark):
            backlog = materialize(
                batch.withColumn("span", span).sortWithinPartitions("span")
            )
            span_ids = sorted(backlog.select("span").distinct().collect())
            excerpt = None
            if read_once and len(span_ids) > 1:
                excerpt = store.snapshot().excerpt(read_once, backlog)
            for (span_id,) in span_ids:
                with store.transaction(excerpt) as transaction:
                    handler(
                        transaction, backlog.filter(col("span") == span_id).drop("span")
                    )

    _consume(stream, store, commit_spans, AVAILABLE_NOW)


def _consume(
    stream: DataFrame,
    store: TableStore,
    commit: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit(batch)
        log.info("committed batch %d to %s", batch_id, store.root)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
