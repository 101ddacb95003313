"""Validate row numbers, lag values, ranks and pagination against plain Python equivalents."""

import random

import pytest
from pyspark.sql.functions import col

from postpulse.operators.ordering import (
    with_row_numbers,
    skew_sort,
    with_previous_value,
)
from postpulse.operators.ranking import top_k, top_ranks_per_group, with_dense_ranks
from postpulse.operators.selection import paginate
from postpulse.operators.skew import TASK_ROWS_SETTING
from postpulse.session import create_local_df
from tests.support import assert_rows_equal, max_partition_size, collect_rows, settings

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot", "hot", None, f"g{n % 70}"]),
        n,
        _rng.choice([None, -1, 0, 5, 5, n]),
    )
    for n in range(300)
]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS[::-1], "team string, n long, score int")


def dense_rank(score, group_rows):
    distinct_scores = {value for *_, value in group_rows if value is not None}
    return 1 + sum(score is None or value > score for value in distinct_scores)


def get_team_rows(team):
    return [row for row in ROWS if row[0] == team]


def test_skew_sort_spreads_equal_keys_across_partitions(spark):
    skewed_df = spark.range(16_000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    assert max_partition_size(skew_sort(skewed_df, ["key"])) <= 4_000


def test_global_row_numbers(rows):
    assert_rows_equal(
        with_row_numbers(rows, ["n"]), [(*row, row[1] + 1, len(ROWS)) for row in ROWS]
    )


def test_duplicates_get_consecutive_row_numbers(spark):
    duplicates = spark.range(900, numPartitions=9).select((col("id") % 3).alias("key"))
    assert_rows_equal(
        with_row_numbers(duplicates, ["key"]),
        [(n // 300, n + 1, 900) for n in range(900)],
    )


def test_row_numbers_per_group(rows, at_any_size):
    expected = [
        (*row, get_team_rows(row[0]).index(row) + 1, len(get_team_rows(row[0])))
        for row in ROWS
    ]
    assert_rows_equal(with_row_numbers(rows, ["n"], ["team"]), expected)


def test_previous_value_deduplicates_and_lags_within_group(rows, at_any_size):
    last_score_by_team, expected = {}, []
    for team, n, score in ROWS:
        expected.append((team, n, score, last_score_by_team.get(team)))
        last_score_by_team[team] = score
    assert_rows_equal(
        with_previous_value(rows.union(rows), "score", ["n"], ["team"]), expected
    )


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_previous_value_bounds_partition_size_as_input_grows(spark, count):
    df = spark.range(count).selectExpr("id div 2 AS team", "id AS n")
    with settings(spark, {TASK_ROWS_SETTING: 1000}):
        lagged_df = with_previous_value(df, "n", ["n"], ["team"])
        assert max_partition_size(lagged_df) < 1200
        assert_rows_equal(
            lagged_df, [(n // 2, n, n - 1 if n % 2 else None) for n in range(count)]
        )


def test_top_ranks_keep_ties_and_put_nulls_last(rows, at_any_size):
    ranked_rows = [(*row, dense_rank(row[2], get_team_rows(row[0]))) for row in ROWS]
    result = top_ranks_per_group(rows, "score", ["team"], 2, "rank")
    assert_rows_equal(result, [row for row in ranked_rows if row[-1] <= 2])


def test_dense_ranks_overall_and_per_group(rows, at_any_size):
    expected = [
        (*r, dense_rank(r[2], ROWS), dense_rank(r[2], get_team_rows(r[0])))
        for r in ROWS
    ]
    assert_rows_equal(
        with_dense_ranks(rows, "score", overall=[], in_team=["team"]), expected
    )


def test_top_k_breaks_ties_and_allows_k_above_row_count(spark):
    scores = create_local_df(
        spark, [(None, 1), (5, None), (5, 3), (5, 2), (9, 4)], "score int, id int"
    )
    expected = [(9, 4), (5, 2), (5, 3), (5, None), (None, 1)]
    assert collect_rows(top_k(scores, "score", 2, ["id"])) == expected[:2]
    assert collect_rows(top_k(scores, "score", 99, ["id"])) == expected


@pytest.mark.parametrize("skip", [0, 9_970, 9_971, 19_990, 20_000])
def test_paginate_at_any_offset(spark, skip):
    ids = spark.range(20_000).repartition(5)
    expected = [(n,) for n in range(20_000)[skip : skip + 30]]
    assert collect_rows(paginate(ids, ["id"], skip, 30)) == expected


def test_paginate_rejects_negative_offset(rows):
    with pytest.raises(ValueError, match="negative"):
        paginate(rows, ["n"], -1, 30)
