"""Current-state tables for posts and accounts, maintained by upserting later readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from postpulse.operators.ranking import latest_per_key
from postpulse.schemas import COUNTER_COLUMNS, POST_SCHEMA, READING_ORDER, USER_SCHEMA
from postpulse.sinks.table_store import Table, Transaction

_READING_DDL = "fetched_at timestamp, refetch_id bigint"
_POST_STATE_COLUMNS = (*COUNTER_COLUMNS, "user_id")

POSTS = Table("posts", f"{POST_SCHEMA}, {_READING_DDL}", key="post_id")
USERS = Table(
    "users",
    f"{USER_SCHEMA}, gender string, status string, {_READING_DDL}",
    key="user_id",
)


def current_records(records: DataFrame, readings: DataFrame, table: Table) -> DataFrame:
    """Return the state of ``table`` after merging all ``readings`` into its initial ``records``."""
    versions = (
        _with_null_refetch_columns(records)
        .select(table.columns)
        .union(readings.select(table.columns))
    )
    tiebreakers = [column for column in _POST_STATE_COLUMNS if column in table.columns]
    return latest_per_key(versions, [table.key], [*READING_ORDER, *tiebreakers])


def start_posts(transaction: Transaction, posts: DataFrame) -> DataFrame:
    """Deduplicate and store the initial posts.

    The rows have no timestamp, so the one with the highest counters is kept for each post.
    """
    deduplicated = latest_per_key(posts, ["post_id"], _POST_STATE_COLUMNS)
    return transaction.replace(POSTS, _with_null_refetch_columns(deduplicated))


def start_users(transaction: Transaction, accounts: DataFrame) -> DataFrame:
    """Store the initial accounts, which must be unique."""
    return transaction.replace(USERS, _with_null_refetch_columns(accounts))


def upsert(transaction: Transaction, readings: DataFrame, table: Table) -> DataFrame:
    """Update existing records, insert new ones, and return the records written.

    Stale and duplicate readings are ignored. Only a previously stored reading can take precedence
    over an incoming one, so Parquet statistics prune the never-refetched bulk of the table.
    """
    refetched = transaction.history(table, readings).filter(
        col("refetch_id").isNotNull()
    )
    return transaction.put(
        table, _detect_changes(readings, refetched, table).drop("previous")
    )


def merge_readings(
    transaction: Transaction, readings: DataFrame, table: Table
) -> DataFrame:
    """Upsert readings and return the changes, with the replaced record in ``previous``.

    ``previous`` is null for inserts. Derived tables are maintained from these changes alone.
    """
    if readings.isEmpty():
        return _detect_changes(readings, readings, table).limit(0)
    return transaction.put(
        table, _detect_changes(readings, transaction.history(table, readings), table)
    )


def has_changed(*columns: str) -> Column:
    """Return a predicate matching ``merge_readings`` inserts and updates to any of ``columns``."""
    previous_values = struct(*[f"previous.{column}" for column in columns])
    return col("previous").isNull() | (struct(*columns) != previous_values)


def _detect_changes(readings: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the latest reading per key, if it is newer than every ``stored`` version.

    The latest stored version is returned as ``previous``; a single aggregation finds both.
    Structs compare field by field, with nulls ordered first.
    """
    record = struct(
        *READING_ORDER, *[c for c in table.columns if c not in READING_ORDER]
    )
    incoming = readings.select(table.key, record.alias("latest"))
    existing = stored.select(table.key, record.alias("previous"))
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(table.key)
        .agg(F.max("latest").alias("latest"), F.max("previous").alias("previous"))
        .filter(col("previous").isNull() | (col("latest") > col("previous")))
        .select(*[f"latest.{column}" for column in table.columns], "previous")
    )


def _with_null_refetch_columns(records: DataFrame) -> DataFrame:
    null_value = lit(None)
    return records.withColumns(
        {
            "fetched_at": null_value.cast("timestamp"),
            "refetch_id": null_value.cast("bigint"),
        }
    )
