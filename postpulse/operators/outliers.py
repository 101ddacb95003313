"""Detect outliers in a numeric column, globally or per group. Null and NaN are never outliers.

Global statistics are inlined as literals, so the outlier test is a plain filter that Spark can
push down through joins and into the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct, when

from postpulse.functions.outlier_rules import (
    IQR_FACTOR,
    QUARTILE_RANK_ERROR,
    Z_THRESHOLD,
    iqr_bounds,
    is_iqr_outlier,
    is_z_outlier,
    z_score,
)
from postpulse.operators.group_quartiles import exact_quartiles
from postpulse.operators.joins import skew_join
from postpulse.operators.statistics import (
    Summary,
    compute_moments,
    sample_stddev,
    summarize_column,
)
from postpulse.storage import materialize


def iqr_outliers(
    df: DataFrame,
    column: str,
    factor: float = IQR_FACTOR,
    *,
    relative_error: float = QUARTILE_RANK_ERROR,
    summary: Summary | None = None,
) -> DataFrame:
    """Return rows at least ``factor`` interquartile ranges outside the quartiles, with both bounds.

    Set ``relative_error`` to 0 for exact quartiles, or pass a ``summary`` to skip computing them.
    """
    summary = summary or summarize_column(df, column, relative_error)
    return (
        df.dropna(subset=column)
        .filter(is_iqr_outlier(col(column), summary.q1, summary.q3, factor))
        .withColumns(iqr_bounds(summary.q1, summary.q3, factor))
    )


def z_score_outliers(
    df: DataFrame,
    column: str,
    threshold: float = Z_THRESHOLD,
    *,
    summary: Summary | None = None,
) -> DataFrame:
    """Return rows at least ``threshold`` standard deviations from the mean.

    Adds ``mean``, ``stddev``, ``<column>_z_score`` and ``abs_z_score``. The result is empty if the
    column is constant or has fewer than two values.
    """
    df = df.dropna(subset=column)
    summary = summary or compute_moments(df, {column: col(column)})[column]
    stats = {"mean": summary.mean, "stddev": summary.stddev}
    literals = {name: lit(value).cast("double") for name, value in stats.items()}
    return _filter_by_z_score(df.withColumns(literals), column, threshold)


def may_be_outlier(
    value: Column,
    summary: Summary,
    factor: float = IQR_FACTOR,
    threshold: float = Z_THRESHOLD,
) -> Column:
    """Build a cheap range prefilter that matches all IQR and z-score outliers and few other rows."""
    if not summary.count:
        return lit(False)
    margin = (summary.q3 - summary.q1) * factor
    lower = summary.q1 - margin
    upper = summary.q3 + margin
    if summary.stddev:
        # Stay slightly below the threshold so that rounding can't exclude an outlier.
        margin = summary.stddev * threshold * 0.999
        lower = max(lower, summary.mean - margin)
        upper = min(upper, summary.mean + margin)
    return (value <= lower) | (value >= upper)


def iqr_outliers_by_group(
    df: DataFrame, column: str, group_cols: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Like ``iqr_outliers``, but use exact per-group quartiles and also add ``value_count``."""
    df = df.dropna(subset=column)
    q1, q3 = col("q1"), col("q3")
    quartiles_df = materialize(exact_quartiles(df, column, group_cols))
    return (
        skew_join(df, quartiles_df, group_cols, nulls_match=True)
        .filter(is_iqr_outlier(col(column), q1, q3, factor))
        .withColumns(iqr_bounds(q1, q3, factor))
        .drop("q1", "q3")
    )


def z_score_outliers_by_group(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Like ``z_score_outliers``, but use the per-group mean and standard deviation.

    Only groups whose minimum or maximum is an outlier are joined back, as the rest contain none.
    """
    df = df.dropna(subset=column)
    group_stats_df = df.groupBy(*group_cols).agg(
        avg(column).alias("mean"),
        sample_stddev(col(column), df.schema[column].dataType).alias("stddev"),
        F.min(column).alias("_least"),
        F.max(column).alias("_greatest"),
    )
    min_is_outlier, max_is_outlier = (
        is_z_outlier(col(extreme), col("mean"), col("stddev"), threshold)
        for extreme in ("_least", "_greatest")
    )
    outlier_groups_df = materialize(
        group_stats_df.filter(min_is_outlier | max_is_outlier).select(
            *group_cols, "mean", "stddev"
        )
    )
    return _filter_by_z_score(
        skew_join(df, outlier_groups_df, group_cols, nulls_match=True),
        column,
        threshold,
    )


def iterated_z_score_outliers(
    df: DataFrame, column: str, threshold: float = Z_THRESHOLD, max_iterations: int = 10
) -> DataFrame:
    """Repeat the z-score test on the remaining rows to find outliers masked by larger ones.

    Adds ``round_no``, the iteration that flagged the row, with that iteration's ``mean``, ``stddev``
    and ``<column>_z_score``. ``df`` is scanned once per iteration, so it should be materialized.
    """
    value = col(column)
    remaining_df = df = df.dropna(subset=column)
    outlier_cases = [
        lit(None).cast("struct<round_no: int, mean: double, stddev: double>")
    ]
    previous_count = None
    for iteration in range(1, max_iterations + 1):
        summary = compute_moments(remaining_df, {column: value})[column]
        if not summary.stddev or summary.count == previous_count:
            break
        is_outlier = is_z_outlier(value, summary.mean, summary.stddev, threshold)
        stats = {"round_no": iteration, "mean": summary.mean, "stddev": summary.stddev}
        outlier_cases.append(
            when(is_outlier, struct([lit(v).alias(k) for k, v in stats.items()]))
        )
        remaining_df = remaining_df.filter(~is_outlier)
        previous_count = summary.count
    return (
        df.withColumn("verdict", coalesce(*outlier_cases))
        .filter(col("verdict").isNotNull())
        .select(*df.columns, "verdict.*")
        .withColumn(f"{column}_z_score", z_score(value, col("mean"), col("stddev")))
    )


def _filter_by_z_score(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Compute z-scores from the ``mean`` and ``stddev`` columns and keep only the outliers."""
    score = z_score(col(column), col("mean"), col("stddev"))
    return df.filter(F.abs(score) >= threshold).withColumns(
        {f"{column}_z_score": score, "abs_z_score": F.abs(score)}
    )
