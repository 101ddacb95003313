"""Test report results, output format and sort order on small example datasets."""

import csv
from decimal import Decimal

import pytest

from postpulse.cli import JOBS
from postpulse.jobs import reports, tables
from postpulse.storage import count_glob_matches, get_shared_folder
from tests.awkward import LONG_MAX
from tests.support import (
    assert_rows_equal,
    append_parquet_file,
    collect_rows,
    read_text_lines,
)


@pytest.fixture
def example(tmp_path):
    """Write four users (60 and 60 likes in one city, 100 in another, no posts) and an orphan post."""
    profiles = [
        (1, "Arles", "female"),
        (2, "Arles", "male"),
        (3, "Bergen", "male"),
        (4, None, None),
    ]
    users = [
        (n, "N", "N", {"city": city, "state": "S"}, gender, "active")
        for n, city, gender in profiles
    ]
    posts = [
        (10, 1, 15),
        (20, 1, 45),
        (30, 2, 60),
        (LONG_MAX, 3, 100),
        (5, 3, None),
        (6, 9, 999),
    ]
    append_parquet_file(tmp_path, "raw_users", users)
    append_parquet_file(
        tmp_path,
        "raw_posts",
        [(p, u, 500, {"likes": n, "dislikes": 0}) for p, u, n in posts],
    )
    append_parquet_file(
        tmp_path,
        "post_texts",
        [(post_id, "title", "body", user_id) for post_id, user_id, _ in posts],
    )
    return str(tmp_path)


def test_average_likes_by_post_count_and_by_id_sum(spark, example):
    assert_rows_equal(
        reports.avg_likes_per_post(spark, example),
        [(1, 60, 2, 30.0), (2, 60, 1, 60.0), (3, 100, 2, 50.0), (4, None, 0, None)],
    )
    assert_rows_equal(
        reports.avg_likes_by_id_sum(spark, example),
        [
            (1, 60, Decimal(30), 2.0),
            (2, 60, Decimal(30), 2.0),
            (3, 100, Decimal(LONG_MAX + 5), 100 / (LONG_MAX + 5)),
            (4, None, None, None),
        ],
    )


def test_city_rankings_by_top_user_and_by_total_likes(spark, example):
    expected_leaders = [(3, "Bergen", 100, 1), (1, "Arles", 60, 1), (2, "Arles", 60, 1)]
    expected_totals = [("Arles", 120), ("Bergen", 100), (None, None)]
    assert collect_rows(reports.top_3_cities(spark, example)) == expected_leaders
    assert (
        collect_rows(reports.top_3_cities_by_total(spark, example)) == expected_totals
    )


def test_filters_and_fields_are_configurable(spark, example):
    conditions = {"address.city": "Arles", "gender": "male"}
    fields = ["id", "status"]
    users = tables.filtered_source_scan(
        spark, example, conditions=conditions, fields=fields
    )
    assert_rows_equal(users, [(2, "active")])
    posts = tables.posts_of_filtered_users(spark, example, conditions=conditions)
    assert_rows_equal(posts, [(30, "title", "body", 2)])
    assert_rows_equal(
        tables.posts_by_user(spark, example, user_id=2), [(30, "title", "body", 2)]
    )


def test_filter_with_no_matches_preserves_columns(spark, example):
    posts = tables.posts_of_filtered_users(spark, example, conditions={"gender": None})
    assert posts.columns == ["post_id", "title", "body", "user_id"]
    assert_rows_equal(posts, [])


def test_thousands_of_saved_filters_are_all_applied(spark, example):
    append_parquet_file(
        example, "user_filters", [(n, "address.city", f"Town {n}") for n in range(3000)]
    )
    append_parquet_file(example, "user_filters", [(-1, "address.city", "Arles")])
    expected = [(-1, 2, 0, 3, 120), *[(n, 0, 0, 0, None) for n in range(3000)]]
    assert_rows_equal(reports.segment_engagement(spark, example), expected)


def test_ranking_is_sorted_and_overwrites_previous_output(spark, example, tmp_path):
    for _ in range(2):
        reports.top_liked_users(spark, example, str(tmp_path / "out"))
    actual = read_text_lines(tmp_path / "out/top_liked_users")
    assert actual == [["user_id|total_likes", "3|100", "1|60", "2|60", "4|"]]


@pytest.mark.parametrize(
    "name",
    [
        "created_posts",
        "more_likes_than_views",
        "more_reactions_than_views",
        *[name for name in JOBS if name.startswith("likes_per") and "city" not in name],
    ],
)
def test_reports_are_sorted_by_user_id_even_if_column_is_omitted(spark, tmp_path, name):
    def get_author_id(post_id):
        return post_id * 37 % 211

    def make_reactions(post_id):
        return (
            {"likes": 900, "dislikes": 0}
            if post_id % 30 == 0
            else {"likes": 1, "dislikes": 1}
        )

    append_parquet_file(
        tmp_path, "raw_users", [(get_author_id(n), *[None] * 5) for n in range(211)]
    )
    append_parquet_file(
        tmp_path,
        "raw_posts",
        [(n, get_author_id(n), 10, make_reactions(n)) for n in range(211)],
    )
    JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))

    files = read_text_lines(tmp_path / "out" / name)
    rows = [row for lines in files for row in csv.DictReader(lines, delimiter="|")]
    author_ids = [
        int(row.get("user_id") or get_author_id(int(row["post_id"]))) for row in rows
    ]
    assert len(author_ids) > 5 and author_ids == sorted(author_ids)
    assert ("user_id" in rows[0]) == ("per_reaction" not in name)


def test_city_names_with_leading_or_trailing_whitespace_are_flagged(spark, tmp_path):
    untrimmed_cities = ["\tOslo", "Oslo\n", "\u00a0Oslo ", "Oslo\u3000"]
    cities = ["Oslo", "Oslo", "Os lo", *untrimmed_cities]
    users = [(n, "N", "N", {"city": city}, None, None) for n, city in enumerate(cities)]
    append_parquet_file(tmp_path, "raw_users", users)
    result = JOBS["stray_city_spellings"](spark, str(tmp_path))
    assert_rows_equal(result, [(city, 1, "Oslo", 6) for city in untrimmed_cities])


@pytest.mark.parametrize(
    "job", ["users_posts_merged", "likes_per_user_iqr", "missing_pages"]
)
def test_publishing_job_cleans_up_scratch_tables(spark, awkward_dir, tmp_path, job):
    scratch_glob = f"{get_shared_folder(spark)}/scratch/*"
    count_before = count_glob_matches(spark, scratch_glob)
    assert collect_rows(JOBS[job](spark, awkward_dir, str(tmp_path)))
    assert count_glob_matches(spark, scratch_glob) == count_before
