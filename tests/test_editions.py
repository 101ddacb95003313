"""Tests that diffs between report versions are complete and avoid redundant computation."""

import pytest

from postpulse.jobs.reports import report_changes
from postpulse.jobs.reports_sql import REPORT_CHANGES
from postpulse.plans.editions import diff_reports
from postpulse.sources.tables import read_users_and_posts
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    plan_of,
    filter_by_input_folder,
    recorded_writes,
)


def write_editions(data_dir, high_outliers):
    """Write the input tables for two report versions and return their directory.

    Posts include normal rows, a duplicate, null likes, low outliers, and tied high outliers
    from an unknown author.
    """

    def make_post(post_id, user_id, likes):
        return post_id, user_id, 10_000, {"likes": likes, "dislikes": 1}

    posts = [make_post(n, n % 3, 100 + n) for n in range(80)]
    posts += [make_post(100 + n, 1, -900) for n in range(11)] + [
        make_post(200, 1, None)
    ]
    posts += [make_post(300 + n, 99, 5000) for n in range(high_outliers)]
    refetches = [
        (1, *make_post(5, 2, 7000), START, START),
        (2, *make_post(79, 1, None), START, START),
    ]
    append_parquet_file(
        data_dir, "raw_users", [(n, None, "", None, None, None) for n in range(4)]
    )
    append_parquet_file(data_dir, "raw_posts", posts + posts[-1:])
    append_parquet_file(data_dir, "user_refetches", [])
    append_parquet_file(data_dir, "post_refetches", refetches * 2)
    return str(data_dir)


@pytest.mark.parametrize("high_outliers", [8, 9, 12])
def test_report_changes_match_sql_for_outlier_counts_around_top_n_limit(
    spark, tmp_path, high_outliers
):
    data_dir = write_editions(tmp_path, high_outliers)
    assert_matches_sql(report_changes(spark, data_dir), REPORT_CHANGES, data_dir)


def test_diff_reuses_intermediate_results_and_avoids_global_sort(
    spark, as_if_huge, tmp_path
):
    snapshot = read_users_and_posts(spark, write_editions(tmp_path, high_outliers=12))
    with recorded_writes() as written_dfs:
        changes_df = diff_reports(snapshot, snapshot)
    all_dfs = [*written_dfs, changes_df]
    assert not any("rangepartitioning" in plan_of(df) for df in all_dfs)
    post_scan_dfs = filter_by_input_folder("raw_posts.parquet", all_dfs)
    assert post_scan_dfs and not any(
        "TakeOrdered" in plan_of(df) for df in post_scan_dfs
    )
    bitmap_dfs = [df for df in all_dfs if "id_bits" in df.columns]
    assert len(bitmap_dfs) == 2
