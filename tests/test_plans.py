"""Test that physical plans retain the optimizations needed for large inputs."""

import re
from unittest.mock import patch

import pytest

from postpulse import storage
from postpulse.jobs import ingest, tables
from postpulse.jobs import reports as report_jobs
from postpulse.operators.joins import filter_by_ids
from postpulse.operators.skew import TASK_ROWS_SETTING
from postpulse.operators.statistics import Summary
from postpulse.plans import merge, metrics, quality, reports
from postpulse.sources.tables import read_users_and_posts
from tests.support import assert_rows_equal, max_partition_size, plan_of, settings


@pytest.fixture
def users_and_posts(spark, sample_dir):
    return read_users_and_posts(spark, sample_dir)


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = plan_of(tables.filtered_source_scan(spark, sample_dir))
    assert "EqualTo(gender,female)" in plan and "EqualTo(status,active)" in plan
    assert "ReadSchema: struct<id:bigint,gender:string,status:string>" in plan
    assert "EqualTo(user_id,7)" in plan_of(tables.posts_by_user(spark, sample_dir))


def test_top_k_avoids_sort_and_shuffle(users_and_posts):
    operators = get_plan_operators(reports.most_liked_posts(users_and_posts[1]))
    assert "TakeOrderedAndProject" in operators and not {"Sort", "Exchange"} & set(
        operators
    )


def test_user_totals_prune_columns_and_partially_aggregate_before_shuffle(
    users_and_posts, as_if_huge
):
    top_users = reports.most_liked_users(merge.user_totals(*users_and_posts))
    assert "ReadSchema: struct<user_id:bigint,reactions:struct<likes:int>>" in plan_of(
        top_users
    )
    assert "HashAggregate Exchange HashAggregate" in " ".join(
        get_plan_operators(top_users)
    )
    assert get_plan_operators(top_users).count("Exchange") == 2


def test_city_ranking_applies_window_group_limit_before_shuffle(
    users_and_posts, as_if_huge
):
    leaders = reports.top_city_leaders(merge.user_totals(*users_and_posts))
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(leaders))


def test_merge_broadcasts_small_users_table_or_joins_posts_once(
    users_and_posts, request
):
    assert "Exchange" not in get_plan_operators(
        merge.merge_users_posts(*users_and_posts)
    )
    request.getfixturevalue("as_if_huge")
    with patch.object(storage, "_store", wraps=storage._store) as store_spy:
        merged_df = merge.merge_users_posts(*users_and_posts)
    plans = "".join(
        map(plan_of, [*(call.args[0] for call in store_spy.call_args_list), merged_df])
    )
    key_schema, full_schema = re.findall(
        r"(?s)/raw_posts\.parquet.*?ReadSchema: (\S+)", plans
    )
    assert key_schema == "struct<user_id:bigint>" and "likes" in full_schema


def test_filter_by_ids_avoids_shuffle_for_large_id_set(spark, users_and_posts):
    ids = spark.range(5_000_000).toDF("user_id")
    assert "Exchange" not in get_plan_operators(
        filter_by_ids(users_and_posts[1], ids, "user_id")
    )


def test_outlier_filter_runs_before_author_join_shuffle(users_and_posts, as_if_huge):
    metric = metrics.likes_per_post(merge.posts_of(*users_and_posts))
    plan = plan_of(metric.iqr_report(summary=Summary(q1=1000.0, q3=3000.0)))
    pre_shuffle_plan = re.split(r"\(\d+\) Exchange", plan)[0]
    assert ">= 6000" in pre_shuffle_plan


def test_page_bodies_are_parsed_once_without_python_udfs(spark, sample_dir):
    plan = plan_of(ingest.listing_completeness(spark, sample_dir))
    # The second parseJson call is a fallback for bodies that the first fails to parse.
    (parse_line,) = [line for line in plan.splitlines() if "parseJson" in line]
    assert (
        parse_line.count("parseJson") == 2
        and "coalesce" in parse_line
        and "Python" not in plan
    )


def test_retry_audit_prunes_body_column(spark, sample_dir):
    assert "body" not in plan_of(ingest.page_retry_outcomes(spark, sample_dir))


@pytest.mark.parametrize("job", [tables.page_plan, report_jobs.user_likes_leaderboard])
def test_global_ordering_avoids_single_partition(spark, sample_dir, as_if_huge, job):
    assert "SinglePartition" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize("ids", [5_000, 20_000])
def test_duplicate_detection_bounds_partition_size_as_input_grows(spark, ids):
    counter_exprs = "1 AS views", "3 AS likes", "id % 2 AS dislikes"
    posts = spark.range(2 * ids).selectExpr(
        "id div 2 AS post_id", "7 AS user_id", *counter_exprs
    )
    with settings(spark, {TASK_ROWS_SETTING: 1000}):
        duplicates = quality.summarize_duplicate_posts(posts)
        assert max_partition_size(duplicates) < 600
        assert_rows_equal(duplicates, [(post_id, 2, 2, 3) for post_id in range(ids)])
