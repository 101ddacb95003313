"""Top-k, dense ranking and deduplication. Values are ranked descending with nulls last."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, desc_nulls_last

from postpulse.operators.joins import skew_join, split_duplicate_candidates
from postpulse.operators.ordering import Order, with_row_numbers
from postpulse.operators.skew import split_hot_groups
from postpulse.storage import materialize


def top_k(df: DataFrame, column: str, k: int, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``column``, breaking ties by ascending ``tie_breakers``."""
    return df.orderBy(
        desc_nulls_last(column), *map(asc_nulls_last, tie_breakers)
    ).limit(k)


def first_per_group(
    df: DataFrame, order: Order, group_by: Sequence[str], k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at
    most ``k`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= k).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping one row with the highest ``version_cols`` values."""
    return first_per_group(
        df, [desc_nulls_last(column) for column in version_cols], keys
    )


def latest_per_mostly_unique_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` only to duplicate candidates to avoid shuffling wide unique rows."""
    unique_df, candidates_df = split_duplicate_candidates(df, keys)
    return unique_df.union(latest_per_key(candidates_df, keys, version_cols))


def top_ranks_per_group(
    df: DataFrame, column: str, group_by: Sequence[str], max_rank: int, rank_column: str
) -> DataFrame:
    """Return each group's rows with a dense rank up to ``max_rank``, including all ties.

    Every row in a group could be tied, so for hot groups only the distinct values are ranked and
    the top values are joined back.
    """
    rank = dense_rank().over(
        Window.partitionBy(*group_by).orderBy(desc_nulls_last(column))
    )

    def rank_with_window(groups: DataFrame) -> DataFrame:
        return groups.withColumn(rank_column, rank).filter(col(rank_column) <= max_rank)

    def rank_with_join(groups: DataFrame) -> DataFrame:
        top_values = rank_with_window(groups.select(*group_by, column).distinct())
        return skew_join(
            groups, materialize(top_values), [*group_by, column], nulls_match=True
        )

    return split_hot_groups(df, group_by, rank_with_window, rank_with_join)


def with_dense_ranks(
    df: DataFrame, column: str, **rank_specs: Sequence[str]
) -> DataFrame:
    """Add a dense rank by ``column`` for each ``rank_column=group_columns`` argument.

    Empty group columns give a global rank. Only distinct values are sorted, and all ranks are
    joined back to the input in a single join.
    """
    join_keys = list(dict.fromkeys([*chain(*rank_specs.values()), column]))
    values = ranks = materialize(df.select(join_keys).distinct())
    for rank_column, group_by in rank_specs.items():
        rank_keys = [*group_by, column]
        if set(rank_keys) == set(join_keys):
            ranks = _rank_distinct(ranks, column, group_by, rank_column)
        else:
            group_ranks = _rank_distinct(
                values.select(rank_keys).distinct(), column, group_by, rank_column
            )
            ranks = skew_join(ranks, group_ranks, rank_keys, nulls_match=True)
    return skew_join(df, materialize(ranks), join_keys, nulls_match=True)


def _rank_distinct(
    df: DataFrame, column: str, group_by: Sequence[str], rank_column: str
) -> DataFrame:
    numbered = with_row_numbers(df, [desc_nulls_last(column)], group_by)
    return numbered.select(
        *df.columns, col("row_number").cast("int").alias(rank_column)
    )
