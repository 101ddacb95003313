"""Joins of a large, skewed table with a smaller one.

The smaller side is broadcast when its size and row count allow. Otherwise a shuffle join is used,
with each hot key salted across tasks in proportion to its row count.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from postpulse.operators.skew import HotKeys, find_hot_keys
from postpulse.storage import materialize

_SALTS_PER_TASK = 4
_ID_RANGES = 64
# Spark estimates size from compressed files, where an ID may take 1 byte versus 40 when broadcast.
_BROADCAST_ROWS = 1_000_000
# A bitmap with this many slots takes at most 32 MB.
_FILTER_SLOTS = 2**27


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hot_keys: Callable[[DataFrame, Sequence[str]], HotKeys | None] = find_hot_keys,
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup_df`` without sending a hot key to a single task.

    Unless ``lookup_df`` is broadcast, ``hot_keys`` is called first to detect skew. By default this
    scans the join keys of ``df``, so ``df`` should be materialized.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split by its left side")

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if nulls_match
            else left.join(right, list(on), how)
        )

    unsalted_df = join(df, lookup_df, keys)
    if _broadcasts_right_side(unsalted_df):
        if _has_few_rows(lookup_df):
            return unsalted_df
        unsalted_df = join(df, lookup_df.hint("merge"), keys)
    skewed_keys = hot_keys(df, keys)
    if skewed_keys is None:
        return unsalted_df
    return join(
        *_add_salt(skewed_keys.mark(df), skewed_keys.mark(lookup_df)), [*keys, "_salt"]
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_ids(
    df: DataFrame,
    ids: DataFrame,
    key: str,
    *,
    keep: bool = True,
    packed: Callable[[], DataFrame] | None = None,
    hot_keys: Callable[[DataFrame, Sequence[str]], HotKeys | None] = find_hot_keys,
) -> DataFrame:
    """Semi-join ``df`` to ``ids`` on the integer ``key``, or anti-join if ``keep`` is false.

    Large ID sets are first packed into bitmaps. Sequential IDs shrink 64-fold, so Spark can
    broadcast up to 64 million of them without shuffling ``df``. Beyond that, ``skew_join`` detects
    ``hot_keys`` and falls back to a shuffle join. To reuse bitmaps across filters on the same IDs,
    pass a ``packed`` callable that returns the materialized output of ``build_id_bitmaps``.
    """
    ids = ids.select(key)
    filtered_df = df.join(ids, key, "left_semi" if keep else "left_anti").select(
        df.columns
    )
    if _broadcasts_right_side(filtered_df) and _has_few_rows(ids):
        return filtered_df
    bitmaps_df = packed() if packed else materialize(build_id_bitmaps(ids, key))
    keyed_df = df.withColumn("id_block", _block_index(key))
    joined = skew_join(keyed_df, bitmaps_df, ["id_block"], "left", hot_keys=hot_keys)
    is_match = bit_get("id_bits", _bit_position(key)).eqNullSafe(1)
    return joined.filter(is_match if keep else ~is_match).select(df.columns)


def build_id_range_filter(ids: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that covers all ``ids`` with a few ranges of the integer ``key``.

    An outlying ID gets its own range instead of widening another.
    """
    min_max = F.min(key), F.max(key)
    min_id, max_id = ids.agg(*min_max).first()
    if min_id is None:
        return lit(False)
    shift = ((max_id - min_id) // _ID_RANGES).bit_length()
    buckets_df = ids.dropna(subset=key).groupBy(shiftright(key, shift)).agg(*min_max)
    ranges = []
    for _, start, end in sorted(buckets_df.collect()):
        if ranges and start - ranges[-1][1] <= 2**shift // 4 + 1:
            start, _ = ranges.pop()
        ranges.append((start, end))
    return reduce(or_, [col(key).between(start, end) for start, end in ranges])


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique ``keys`` and possible duplicates.

    Only the keys are shuffled. Duplicate keys are hashed into a fixed-size bitmap, so the more
    there are, the more unique keys collide with them and become false positives.
    """
    slot = pmod(xxhash64(*keys), _FILTER_SLOTS)
    duplicate_slots_df = (
        df.groupBy(*keys).count().filter(col("count") > 1).select(slot.alias("_slot"))
    )
    hashed_df = df.withColumn("_slot", slot).withColumn(
        "id_block", _block_index("_slot")
    )
    joined = hashed_df.join(
        broadcast(build_id_bitmaps(duplicate_slots_df, "_slot")), "id_block", "left"
    )
    is_candidate = bit_get("id_bits", _bit_position("_slot")).eqNullSafe(1)
    unique_df, candidates_df = (
        joined.filter(cond).select(df.columns) for cond in (~is_candidate, is_candidate)
    )
    return unique_df, candidates_df


def build_id_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Pack the distinct integer ``key`` values into one 64-bit ``id_bits`` per ``id_block``."""
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), _bit_position(key))
    return df.groupBy(_block_index(key).alias("id_block")).agg(
        bit_or(bitmask).alias("id_bits")
    )


def _broadcasts_right_side(joined: DataFrame) -> bool:
    """Check whether Spark plans to broadcast the right side of the last join in ``joined``."""
    (plan,) = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).first()
    last_join = re.search(r"\w+Join .*", plan)
    return bool(last_join and re.match("BroadcastHashJoin .*BuildRight", last_join[0]))


def _has_few_rows(df: DataFrame) -> bool:
    """Check whether a broadcast candidate has few enough rows to fit in driver memory."""
    return df.count() <= _BROADCAST_ROWS


def _add_salt(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to each row of ``df`` and replicate ``lookup_df`` rows for every salt.

    Both inputs must have their hot keys marked. The salt is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_salts = coalesce(col("_tasks") * _SALTS_PER_TASK, lit(1))
    num_salts = least(target_salts, lit(num_partitions * _SALTS_PER_TASK))
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    return (
        df.withColumn("_salt", pmod(row_hash, num_salts)).drop("_tasks"),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).drop(
            "_tasks"
        ),
    )


def _block_index(key: str) -> Column:
    return shiftright(col(key).cast("bigint"), 6)


def _bit_position(key: str) -> Column:
    return col(key).bitwiseAND(63).cast("int")
