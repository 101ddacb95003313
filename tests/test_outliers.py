"""Test outlier detection on boundary values and degenerate input."""

import math

import pytest

from postpulse.cli import JOBS
from postpulse.jobs.common_sql import METRICS
from postpulse.operators.outliers import (
    iqr_outliers,
    iterated_z_score_outliers,
    may_be_outlier,
    z_score_outliers,
    z_score_outliers_by_group,
)
from postpulse.operators.statistics import summarize_column
from postpulse.plans.metrics import METRIC_NAMES
from postpulse.session import create_local_df
from tests.support import (
    assert_quartiles_close,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)


@pytest.fixture
def column(spark):
    def make_df(values, data_type="double"):
        return create_local_df(spark, [(value,) for value in values], f"x {data_type}")

    return make_df


def test_values_on_iqr_bounds_are_outliers(column):
    values = [-4, -3.9, 2, 3, 4, 4, 4, 5, 6, 7, 11.9, 12]
    assert_rows_equal(
        iqr_outliers(column(values), "x"), [(-4.0, 12.0, -4.0), (12.0, 12.0, -4.0)]
    )


def test_smaller_iqr_factor_flags_more_outliers(column):
    df = column([n**3 for n in range(60)])
    counts = [iqr_outliers(df, "x", factor).count() for factor in (3, 1, 0.5, 0)]
    assert counts == sorted(set(counts))


def test_z_score_threshold_is_inclusive(column):
    outliers = z_score_outliers(column([0] * 9 + [1, 10], "int"), "x")
    assert outliers.columns == ["x", "mean", "stddev", "x_z_score", "abs_z_score"]
    assert collect_rows(outliers) == [(10, 1.0, 3.0, 3.0, 3.0)]


@pytest.mark.parametrize(("factor", "threshold"), [(1.5, 3), (0, 9), (9, 0.5)])
def test_prefilter_keeps_iqr_and_z_score_outliers(column, factor, threshold):
    df = column([n**3 / 7 for n in range(-20, 60)])
    summary = summarize_column(df, "x")
    iqr_df = iqr_outliers(df, "x", factor, summary=summary).select("x")
    z_score_df = z_score_outliers(df, "x", threshold, summary=summary).select("x")
    candidates = df.filter(may_be_outlier(df.x, summary, factor, threshold))
    assert_rows_equal(candidates, set(collect_rows(iqr_df.union(z_score_df))))


def test_grouped_z_score_threshold_is_inclusive_in_any_row_order(spark):
    values = [0] * 9 + [-1, -10]
    rows = [(n, n + value) for n in range(11) for value in values[n:] + values[:n]]
    outliers = z_score_outliers_by_group(
        create_local_df(spark, rows, "n int, x int"), "x", ["n"]
    )
    assert_rows_equal(
        outliers, [(n, n - 10, n - 1.0, 3.0, -3.0, 3.0) for n in range(11)]
    )


@pytest.mark.parametrize("values", [[], [None, math.nan], [0.1], [0.1] * 50])
def test_iqr_flags_all_and_z_score_flags_none_without_variance(column, values):
    assert_rows_equal(
        iqr_outliers(column(values), "x"), [(0.1, 0.1, 0.1)] * values.count(0.1)
    )
    assert_rows_equal(z_score_outliers(column(values), "x"), [])
    assert_rows_equal(iterated_z_score_outliers(column(values), "x"), [])


def test_nan_is_excluded_from_statistics_and_outliers(column):
    df = column([math.nan, None, 1000, *range(30)])
    assert_rows_equal(iqr_outliers(df, "x").select("x"), [(1000.0,)])
    assert_rows_equal(z_score_outliers(df, "x").select("x"), [(1000.0,)])


def test_iterated_z_score_detects_masked_outliers(column):
    df = column([*range(30), *[100.0**power for power in range(2, 14)]])
    outliers = iterated_z_score_outliers(df, "x").select("x", "round_no")
    assert_rows_equal(
        outliers, [(100.0 ** (14 - round_no), round_no) for round_no in range(1, 11)]
    )


@pytest.mark.parametrize("metric", METRIC_NAMES)
def test_approximate_iqr_reports_have_valid_bounds_and_matching_outliers(
    spark, sample_dir, metric
):
    query = f"WITH {METRICS} SELECT metric_value FROM metric_values WHERE metric = '{metric}'"
    with connect_duckdb(sample_dir) as connection:
        values = [
            value for (value,) in connection.sql(query).fetchall() if value is not None
        ]
    report = collect_rows(JOBS[f"{metric}_iqr"](spark, sample_dir))

    ((upper, lower),) = {row[-2:] for row in report}
    implied_quartiles = [
        lower + (upper - lower) * fraction for fraction in (3 / 8, 5 / 8)
    ]
    q1, q3 = (
        min(values, key=lambda value: abs(value - target))
        for target in implied_quartiles
    )
    assert [q1, q3] == pytest.approx(implied_quartiles)
    assert_quartiles_close(q1, q3, values)
    assert sorted(row[-3] for row in report) == sorted(
        v for v in values if not lower < v < upper
    )
