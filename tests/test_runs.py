"""Test that the full job writes the expected datasets, resumes after failure and restarts if needed."""

import csv
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from postpulse.jobs import ingest_sql, runs_sql
from postpulse.jobs.runs import engagement_run, engagement_run_from_tables
from postpulse.plans.datasets import get_dataset_builders
from postpulse.sinks.files import read_delimited
from postpulse.sinks.publication import Publication
from postpulse.sources.pages import InvalidRecordError
from postpulse.sources.tables import read_users_and_posts
from tests.support import assert_matches_sql, collect_rows, read_text_lines


def make_failing_audit(dataset):
    def audit(name, path):
        if name == dataset:
            next(Path(path).glob("part-*")).write_text("cut off")
            raise InterruptedError

    return audit


def list_part_files(directory):
    return sorted(directory.glob("part-*"))


def test_resumed_run_skips_completed_datasets(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    completed_datasets = ["users", "posts", "users_posts_merged"]
    with pytest.raises(InterruptedError):
        engagement_run_from_tables(
            spark,
            awkward_dir,
            output_dir,
            parallelism=1,
            audit=make_failing_audit("top_10_posts"),
        )
    files_before = [list_part_files(tmp_path / name) for name in completed_datasets]

    summary = collect_rows(engagement_run_from_tables(spark, awkward_dir, output_dir))
    assert [
        name for name, *_, run_number in summary if run_number == 1
    ] == completed_datasets
    assert [
        list_part_files(tmp_path / name) for name in completed_datasets
    ] == files_before
    builders = get_dataset_builders(*read_users_and_posts(spark, awkward_dir), 0)
    for name, (query, _) in runs_sql.DATASETS.items():
        output_df = read_delimited(
            spark, f"{output_dir}/{name}", builders[name]().schema
        )
        assert_matches_sql(output_df, query, awkward_dir)


def test_run_from_pages_reports_row_counts_and_quarantines_bad_data(
    spark, awkward_dir, tmp_path
):
    summary = collect_rows(
        engagement_run(spark, awkward_dir, str(tmp_path), single_file=True)
    )
    assert len(summary) == 19
    for name, row_count, _ in summary:
        (part_file,) = list_part_files(tmp_path / name)
        with part_file.open(newline="") as csv_file:
            assert len(list(csv.reader(csv_file, delimiter="|"))) == 1 + row_count

    quarantine_dir = tmp_path / "quarantine"
    rejected_df = spark.read.parquet(
        str(quarantine_dir / "users"), str(quarantine_dir / "posts")
    )
    assert_matches_sql(
        rejected_df.drop("field", "content"), ingest_sql.REJECTED_RECORDS, awkward_dir
    )
    assert_matches_sql(
        spark.read.parquet(str(quarantine_dir / "incomplete_listings")),
        f"FROM ({ingest_sql.LISTING_COMPLETENESS}) WHERE NOT is_complete",
        awkward_dir,
    )


def test_resumed_run_does_not_reparse_pages(spark, awkward_dir, tmp_path):
    run_job = partial(
        engagement_run, spark, awkward_dir, str(tmp_path), relative_error=0
    )
    with pytest.raises(InterruptedError):
        run_job(parallelism=1, audit=make_failing_audit("posts"))
    parsed_files = list_part_files(tmp_path / "checked_pages/posts")
    assert_matches_sql(run_job(), runs_sql.EXACT_ENGAGEMENT_RUN, awkward_dir)
    assert (
        parsed_files
        and list_part_files(tmp_path / "checked_pages/posts") == parsed_files
    )

    for name in ("created_posts", "more_reactions_than_views", "likes_per_view_iqr"):
        files = read_text_lines(tmp_path / name)
        author_ids = [int(line.split("|")[0]) for lines in files for line in lines[1:]]
        assert author_ids and author_ids == sorted(author_ids)


def test_strict_run_publishes_nothing_if_pages_are_invalid(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(InvalidRecordError):
        engagement_run(spark, awkward_dir, str(tmp_path), strict=True)
    assert not any((tmp_path / name).exists() for name in runs_sql.DATASETS)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that publishes datasets a, b and c, each containing ``likes``.

    It returns the number of the run that completed each dataset.
    """

    def publish(likes, fail_on=None):
        datasets = dict.fromkeys(
            "abc", lambda: spark.range(1).select(lit(likes).alias("likes"))
        )
        summary = Publication(spark, str(tmp_path), {"likes": likes}).publish(
            datasets, parallelism=1, single_file=True, audit=make_failing_audit(fail_on)
        )
        assert all(
            read_text_lines(tmp_path / name) == [["likes", str(likes)]]
            for name in datasets
        )
        return [finished_in_run for *_, finished_in_run in collect_rows(summary)]

    return publish


def test_job_resumes_after_multiple_failures(run):
    for dataset in "bc":
        with pytest.raises(InterruptedError):
            run(1, fail_on=dataset)
    assert run(1) == [1, 2, 3]


def test_rerunning_completed_job_overwrites_all_datasets(run, tmp_path):
    run(1)
    files_before = list_part_files(tmp_path / "a")
    assert run(1) == [1, 1, 1]
    assert list_part_files(tmp_path / "a") != files_before


def test_changed_inputs_trigger_full_restart(run):
    with pytest.raises(InterruptedError):
        run(1, fail_on="c")
    assert run(2) == [1, 1, 1]


def test_stale_output_from_previous_job_is_not_treated_as_complete(run):
    run(1)
    with pytest.raises(InterruptedError):
        run(2, fail_on="b")
    assert run(2) == [1, 2, 2]


def test_dataset_corrupted_between_runs_is_rewritten(run, tmp_path):
    with pytest.raises(InterruptedError):
        run(1, fail_on="c")
    list_part_files(tmp_path / "a")[0].write_text("")
    assert run(1) == [2, 1, 2]
