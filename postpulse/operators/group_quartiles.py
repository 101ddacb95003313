"""Quartiles per group, for any number of groups of any size.

Each function returns one row per group that has a non-missing value, with the group keys,
``value_count``, ``q1`` and ``q3``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
)

from postpulse.functions.outlier_rules import QUARTILE_RANK_ERROR
from postpulse.operators.ordering import with_row_numbers
from postpulse.operators.statistics import quartile_rank

# A KLL sketch of this size has a rank error of about 0.0005, a twentieth of the allowed error.
_SKETCH_SIZE = 8192


def exact_quartiles(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the values at ascending ranks ceil(n/4) and ceil(3n/4) of each group."""
    numbered_df = with_row_numbers(
        df.select(*group_cols, column).dropna(subset=column), [column], group_cols
    )
    is_q1, is_q3 = (
        col("row_number") == quartile_rank(col("group_size"), q) for q in (1, 3)
    )
    return (
        numbered_df.filter(is_q1 | is_q3)
        .groupBy(*group_cols)
        .agg(
            F.max("group_size").alias("value_count"),
            F.min(column).cast("double").alias("q1"),
            F.max(column).cast("double").alias("q3"),
        )
    )


def approximate_quartiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    relative_error: float = QUARTILE_RANK_ERROR,
) -> DataFrame:
    """Estimate quartiles within ``relative_error`` in rank, using map-side sketches."""
    # Reserve half of the error budget for rank rounding in small groups.
    quartiles = percentile_approx(column, [0.25, 0.75], math.ceil(2 / relative_error))
    return (
        df.dropna(subset=column)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            quartiles[0].cast("double").alias("q1"),
            quartiles[1].cast("double").alias("q3"),
        )
    )


def trailing_quartiles(
    df: DataFrame, column: str, date_col: str, days: int
) -> DataFrame:
    """Estimate quartiles over a rolling window of ``days`` calendar days ending on each date.

    Values are pre-aggregated into daily sketches, so only the sketches are replicated per window.
    """
    if days < 1:
        raise ValueError("a window spans at least one day")
    sketch = kll_sketch_agg_double(col(column).cast("double"), _SKETCH_SIZE)
    daily_df = (
        df.dropna(subset=column)
        .groupBy(date_col)
        .agg(count("*").alias("value_count"), sketch.alias("sketch"))
    )
    rolling_df = (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(date_col, "age").alias(date_col))
        .agg(
            F.min("age").alias("age"),
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    return rolling_df.filter(col("age") == 0).select(
        date_col,
        "value_count",
        kll_sketch_get_quantile_double("sketch", lit(0.25)).alias("q1"),
        kll_sketch_get_quantile_double("sketch", lit(0.75)).alias("q3"),
    )
