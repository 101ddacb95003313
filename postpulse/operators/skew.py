"""Detect hot keys that cause data skew so their rows can be processed separately.

Hot keys only affect how work is partitioned. Every row is processed, and the result does not
depend on which keys are detected.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, xxhash64

from postpulse.storage import materialize

HOT_ROWS_SETTING = "spark.postpulse.hotKeyRows"
DEFAULT_HOT_ROWS = 200_000
TASK_ROWS_SETTING = "spark.postpulse.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Each hot key takes 16 bytes regardless of type, so this caps the broadcast at 32 MB.
_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """A materialized ``table`` of any number of hot keys, hashed with the ``digest`` expression."""

    table: DataFrame
    digest: Column

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_tasks``: the number of tasks the row's key needs, or null if the key isn't hot."""
        return rows.join(self.table, self.digest == col("_digest"), "left").drop(
            "_digest"
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Estimate hot keys from a sample of the key columns. Return None if none are found."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(rows))
    sample = rows.select(*keys).sample(fraction, seed=0)
    key_counts = sample.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))
    return hot_keys_among(key_counts, keys, "_rows")


def hot_keys_among(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys | None:
    """Find hot keys in ``key_counts``, which has one row per key and its count in ``count_col``."""
    threshold = _get_hot_key_threshold(key_counts)
    # Cast so the hash also matches on the other side of a join, whose key type may be narrower.
    key_hash = xxhash64(
        *[col(key).try_cast(key_counts.schema[key].dataType) for key in keys]
    )
    table = materialize(
        key_counts.filter(col(count_col) >= threshold)
        .groupBy(key_hash.alias("_digest"))
        .agg(ceil(F.sum(count_col) / threshold).alias("_tasks"))
    )
    num_hot_keys = table.count()
    if not num_hot_keys:
        return None
    # Above the broadcast limit, use a shuffle join and let Spark split the skewed partitions.
    return HotKeys(
        broadcast(table) if num_hot_keys <= _BROADCAST_KEYS else table, key_hash
    )


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot`` to hot groups and the equivalent ``ordinary`` to the rest, then union them.

    ``ordinary`` may process an entire group in a single task. ``hot`` must not.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return ordinary(rows)
    marked = hot_keys.mark(rows)
    is_hot = col("_tasks").isNotNull()
    return ordinary(marked.filter(~is_hot).drop("_tasks")).unionByName(
        hot(marked.filter(is_hot).drop("_tasks"))
    )


def repartition_by_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep tasks small.

    With a fixed partition count, each task's hash tables would grow with the input. This triggers
    a count, so ``rows`` should come from a materialized table.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = max(
        math.ceil(rows.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *keys)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
