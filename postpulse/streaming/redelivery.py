"""Deduplicate rows across batches.

Rows may be redelivered any number of times and arbitrarily late, so no watermark could safely
evict their ids. The ids are stored in Parquet on shared storage instead of in executor state.
"""

from pyspark.sql import DataFrame

from postpulse.operators.joins import filter_by_ids
from postpulse.sinks.table_store import Snapshot, Table
from postpulse.storage import materialize


def filter_unseen_rows(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key isn't in ``table`` yet."""
    if table not in snapshot:
        return df
    existing = snapshot.history(table, materialize(df.select(table.key)))
    return filter_by_ids(df, existing, table.key, keep=False)
