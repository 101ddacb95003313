"""Test that exact statistics match brute force and approximations stay within their rank error."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from postpulse.jobs.common_sql import METRICS, READINGS, TABLES
from postpulse.jobs.statistics import (
    approx_city_bounds,
    approx_metric_quartiles,
    approx_rolling_bounds,
)
from postpulse.operators.group_quartiles import (
    approximate_quartiles,
    exact_quartiles,
    trailing_quartiles,
)
from postpulse.operators.statistics import (
    Summary,
    compute_moments,
    summarize,
    summarize_column,
)
from postpulse.session import create_local_df
from tests.support import (
    assert_quartiles_close,
    assert_rows_equal,
    connect_duckdb,
    expected_quartiles,
    collect_rows,
)

_rng = random.Random(5)
SAMPLES = {
    "heavy_tail": [_rng.paretovariate(0.5) for _ in range(3000)],
    "both_signs": [_rng.gauss(0, 1e-7) for _ in range(3000)],
    "narrow": [1e9 + _rng.random() for _ in range(3000)],
    "last_bit": [1 + _rng.randrange(50) * 2**-52 for _ in range(3000)] + [1.0001],
    "ties": [float(_rng.choice([0, 0, 0, 1, 2**31])) for _ in range(3000)],
    "constant": [0.1] * 700,
    **{f"size_{n}": [float(value) for value in range(n)] for n in range(1, 10)},
}


@pytest.fixture
def samples(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    return create_local_df(spark, rows, "metric string, metric_value double")


def test_exact_summaries(samples):
    summaries = summarize(samples, [*SAMPLES, "absent"])
    assert summaries["absent"] == Summary()
    for name, values in SAMPLES.items():
        summary = summaries[name]
        assert (summary.count, summary.q1, summary.q3) == (
            len(values),
            *expected_quartiles(values),
        )
        assert summary.mean == pytest.approx(statistics.fmean(values), rel=1e-9, abs=0)
        if len(values) > 1:
            assert summary.stddev == pytest.approx(
                statistics.stdev(values), rel=1e-6, abs=0
            )
        else:
            assert summary.stddev is None


def test_approximate_summaries_are_independent_of_partitioning(samples):
    first, second = (
        summarize(samples.repartition(n), list(SAMPLES), 0.01) for n in (1, 7)
    )
    for name, values in SAMPLES.items():
        assert_quartiles_close(first[name].q1, first[name].q3, values)
        assert (first[name].q1, first[name].q3) == (second[name].q1, second[name].q3)


@examples(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=60))
def test_exact_quartiles_of_arbitrary_floats(spark, values):
    df = create_local_df(
        spark, [(value,) for value in [*values, None, math.nan]], "x double"
    )
    summary = summarize_column(df, "x")
    assert (summary.q1, summary.q3) == expected_quartiles(values)


def test_rejects_relative_error_large_enough_to_swap_quartiles(samples):
    with pytest.raises(ValueError, match="relative_error"):
        summarize(samples, ["ties"], 0.25)


def test_constant_values_have_zero_stddev_despite_rounding(spark):
    constant_df = spark.range(1000, numPartitions=7).select(
        (col("id") * 0 + 0.1).alias("x")
    )
    assert compute_moments(constant_df, {"x": col("x")})["x"].stddev == 0


def test_exact_quartiles_per_group(samples, at_any_size):
    expected = [
        (name, len(values), *expected_quartiles(values))
        for name, values in SAMPLES.items()
    ]
    assert_rows_equal(exact_quartiles(samples, "metric_value", ["metric"]), expected)


def test_quantile_sketches_of_large_groups_stay_within_rank_error(spark):
    day = date_add(lit(date(2025, 3, 3)), (col("id") / 100_000).cast("int"))
    df = spark.range(300_000, numPartitions=40).withColumn("day", day)
    for n, (_, _, q1, q3) in enumerate(
        sorted(collect_rows(approximate_quartiles(df, "id", ["day"])))
    ):
        assert_quartiles_close(q1, q3, range(n * 100_000, (n + 1) * 100_000))
    for n, (_, _, q1, q3) in enumerate(
        sorted(collect_rows(trailing_quartiles(df, "id", "day", 2)))
    ):
        assert_quartiles_close(
            q1, q3, range(max(n - 1, 0) * 100_000, (n + 1) * 100_000)
        )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_values_by_key(data_dir, query):
    groups = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for key, value in connection.sql(query).fetchall():
            if value is not None:
                groups[key].append(value)
    return dict(groups)


def assert_iqr_bounds(rows, groups):
    assert sorted((row[0] for row in rows), key=repr) == sorted(groups, key=repr)
    for key, count, q1, q3, upper, lower in rows:
        assert count == len(groups[key])
        assert_quartiles_close(q1, q3, groups[key])
        assert (upper, lower) == (q3 + 1.5 * (q3 - q1), q1 - 1.5 * (q3 - q1))


def test_approximate_bounds_per_metric(spark, data_dir):
    query = f"WITH {METRICS} SELECT metric, metric_value FROM metric_values"
    groups = collect_values_by_key(data_dir, query)
    rows = collect_rows(approx_metric_quartiles(spark, data_dir))
    assert len(rows) == 4
    assert all(
        row[1:] == (0, None, None, None, None) for row in rows if row[0] not in groups
    )
    assert_iqr_bounds([row for row in rows if row[0] in groups], groups)


def test_approximate_bounds_per_city(spark, at_any_size, data_dir):
    groups = collect_values_by_key(
        data_dir, f"WITH {TABLES} SELECT city, likes FROM merged"
    )
    assert_iqr_bounds(collect_rows(approx_city_bounds(spark, data_dir)), groups)


def test_approximate_bounds_per_trailing_week(spark, data_dir):
    query = f"WITH {READINGS} SELECT fetched_at::DATE, likes / nullif(views, 0) FROM readings"
    values_by_day = collect_values_by_key(data_dir, query)
    values_by_window = {
        day: [
            value
            for days_ago in range(7)
            for value in values_by_day.get(day - timedelta(days_ago), [])
        ]
        for day in values_by_day
    }
    assert_iqr_bounds(
        collect_rows(approx_rolling_bounds(spark, data_dir)), values_by_window
    )
