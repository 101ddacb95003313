"""Sorting, row numbering and lag for tables and groups too large for one window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from postpulse.operators.joins import null_safe_join, skew_join
from postpulse.operators.skew import split_hot_groups, repartition_by_group
from postpulse.storage import materialize

type Order = Sequence[Column | str]


def skew_sort(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally, allowing rows with the same sort key to span multiple partitions."""
    return df.orderBy(*order, spark_partition_id())


def sort_filtered_rows(df: DataFrame, order: Order) -> DataFrame:
    """Apply ``skew_sort`` to the result of a selective filter on a large table.

    A sort reads its input twice, first to sample range boundaries. Adding a shuffle before it lets
    both reads use the filtered rows, so the table is scanned only once.
    """
    return skew_sort(df.hint("rebalance"), order)


def with_row_numbers(
    df: DataFrame,
    order: Order,
    group_cols: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = lambda numbered_df: numbered_df,
) -> DataFrame:
    """Add a one-based ``row_number`` and ``group_size``, globally or per ``group_cols`` group.

    Regular groups use a window function; global numbering and hot groups use a distributed sort.
    ``transform`` is applied to each result separately, so it can reuse the window's partitioning.
    """
    if not group_cols:
        return transform(_with_global_row_numbers(df, order))

    def number_with_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return groups_df.withColumns(
            {
                "row_number": row_number().over(window).cast("bigint"),
                "group_size": count("*").over(unbounded_window),
            }
        )

    def number_with_sort(groups_df: DataFrame) -> DataFrame:
        numbered_df = _with_global_row_numbers(groups_df, [*group_cols, *order]).drop(
            "group_size"
        )
        group_stats_df = numbered_df.groupBy(*group_cols).agg(
            F.min("row_number").alias("_first"), count("*").alias("group_size")
        )
        return (
            skew_join(
                numbered_df, materialize(group_stats_df), group_cols, nulls_match=True
            )
            .withColumn("row_number", col("row_number") - col("_first") + 1)
            .drop("_first")
        )

    return split_hot_groups(
        df,
        group_cols,
        lambda regular: transform(number_with_window(regular)),
        lambda hot: transform(number_with_sort(hot)),
    )


def with_previous_value(
    df: DataFrame, column: str, order: Order, group_cols: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows and add ``previous``, the lag of ``column`` within each group."""

    def lag_with_window(groups_df: DataFrame) -> DataFrame:
        previous = lag(column).over(Window.partitionBy(*group_cols).orderBy(*order))
        return (
            repartition_by_group(groups_df, group_cols)
            .distinct()
            .withColumn("previous", previous)
        )

    def lag_with_sort(groups_df: DataFrame) -> DataFrame:
        numbered_df = _with_global_row_numbers(
            groups_df.distinct(), [*group_cols, *order]
        )
        lagged_df = numbered_df.select(
            *group_cols,
            (col("row_number") + 1).alias("row_number"),
            col(column).alias("previous"),
        )
        joined = null_safe_join(
            numbered_df, lagged_df, [*group_cols, "row_number"], "left"
        )
        return joined.drop("row_number", "group_size")

    return split_hot_groups(df, group_cols, lag_with_window, lag_with_sort)


def _with_global_row_numbers(df: DataFrame, order: Order) -> DataFrame:
    """Number rows within each sorted partition, offset by the sizes of the preceding partitions.

    The sorted rows are materialized first: range boundaries differ between executions, and the
    partition sizes must come from the same rows they are applied to.
    """
    sorted_df = materialize(
        skew_sort(df, order).withColumns(
            {"_part": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_tick"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    return sorted_df.withColumns(
        {
            "row_number": col("_tick") + lit(offsets)[col("_part")],
            "group_size": lit(total_rows).cast("bigint"),
        }
    ).drop("_part", "_tick")
