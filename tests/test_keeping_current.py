"""Stored tables reach the same state however rows arrive and wherever a run is stopped."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from importlib import import_module

import pytest
from pyspark.errors import StreamingQueryException

from postpulse.jobs import incremental, streams
from postpulse.sinks.table_store import TableStore
from postpulse.sources.tables import read_post_readings
from postpulse.storage import Journal
from postpulse.streaming import current, records
from postpulse.streaming.feeds import Pace
from tests import awkward
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_parquet_file,
    filter_by_input_folder,
    recorded_writes,
    collect_rows,
)

STREAMING_JOBS = [
    streams.stream_ingest_posts,
    streams.stream_top_posts,
    streams.stream_city_likes,
    streams.stream_consistency_alerts,
    streams.stream_outlier_scoring,
    streams.stream_hourly_statistics,
]
INCREMENTAL_JOBS = [
    incremental.upsert_posts,
    incremental.upsert_users,
    incremental.incremental_user_totals,
    incremental.refresh_merged,
]


def assert_up_to_date(job, spark, folder, **arguments):
    statement = getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper())
    result = job(spark, str(folder), str(folder / "out"), **arguments)
    assert_matches_sql(result, statement, str(folder))


def interrupt_at_next_commit(job, spark, folder, *, committed):
    """Run ``job`` until it is just before, or just after, its next commit."""
    append, stops = Journal.append, []

    def append_and_stop(journal, entry):
        if committed:
            append(journal, entry)
        stops.append(entry)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, suppress(
        InterruptedError, StreamingQueryException
    ):
        patch.setattr(Journal, "append", append_and_stop)
        job(spark, str(folder), str(folder / "out"))
    assert len(stops) == 1


@pytest.mark.parametrize(
    "job", STREAMING_JOBS + INCREMENTAL_JOBS, ids=lambda job: job.__name__
)
def test_stops_and_redeliveries_change_nothing(spark, tmp_path, job):
    tables = awkward.tables(seed=7)
    append_parquet_file(tmp_path, "raw_users", tables["raw_users"])
    append_parquet_file(tmp_path, "raw_posts", tables["raw_posts"])

    def deliver(third):
        for name in ("post_refetches", "user_refetches", "page_responses"):
            rows = tables[name]
            start, end = (len(rows) * n // 3 for n in (third, third + 1))
            append_parquet_file(tmp_path, name, rows[start:end] + rows[:start:5])

    deliver(0)
    assert_up_to_date(job, spark, tmp_path)
    for third, committed in ((1, False), (2, True)):
        deliver(third)
        interrupt_at_next_commit(job, spark, tmp_path, committed=committed)
        assert_up_to_date(job, spark, tmp_path)


def make_post_reading(number, post_id, user_id, likes, fetched=None):
    landed = START + timedelta(hours=number)
    fetched_at = landed if fetched is None else START + timedelta(hours=fetched)
    return (
        number,
        post_id,
        user_id,
        100,
        {"likes": likes, "dislikes": 0},
        fetched_at,
        landed,
    )


def make_user_reading(number, user_id, city):
    landed = START + timedelta(hours=number)
    return (
        number,
        user_id,
        "N",
        "N",
        {"city": city, "state": None},
        None,
        None,
        landed,
        landed,
    )


def test_a_leader_that_falls_gives_way_to_a_post_read_long_ago(spark, tmp_path):
    batches = [
        [make_post_reading(n, n, 1, likes=n) for n in range(1, 14)],
        [make_post_reading(20, 1, 1, likes=50)],
        [
            make_post_reading(21, 13, 1, likes=None),
            make_post_reading(22, 12, 1, likes=0),
        ],
        [make_post_reading(23, 13, 1, likes=99, fetched=15)],
    ]
    for batch in batches:
        append_parquet_file(tmp_path, "post_refetches", batch)
    top = streams.stream_top_posts(spark, str(tmp_path), pace=Pace(files_per_batch=1))
    assert [row[0] for row in collect_rows(top)] == [1, 11, 10, 9, 8, 7, 6, 5, 4, 3]


@pytest.mark.parametrize(
    "job",
    [
        incremental.refresh_merged,
        incremental.incremental_user_totals,
        streams.stream_city_likes,
    ],
    ids=lambda job: job.__name__,
)
def test_a_post_arrives_changes_author_and_the_author_arrives_late(
    spark, tmp_path, job
):
    append_parquet_file(
        tmp_path,
        "raw_users",
        [(1, "N", "N", {"city": "Arles", "state": None}, None, None)],
    )
    append_parquet_file(tmp_path, "raw_posts", [])
    steps = [
        ([], [make_post_reading(1, 10, user_id=1, likes=5)]),
        ([], [make_post_reading(2, 10, user_id=2, likes=5)]),
        ([make_user_reading(3, 2, "Bergen")], []),
        (
            [make_user_reading(4, 2, None)],
            [make_post_reading(4, 10, user_id=2, likes=None)],
        ),
    ]
    for users, posts in steps:
        append_parquet_file(tmp_path, "user_refetches", users)
        append_parquet_file(tmp_path, "post_refetches", posts)
        assert_up_to_date(job, spark, tmp_path)


@pytest.mark.parametrize("batches", [1, 11])
def test_the_number_of_batches_does_not_matter(spark, tmp_path, batches):
    for name, rows in awkward.tables().items():
        append_parquet_file(tmp_path, name, rows)
    assert_up_to_date(incremental.upsert_posts, spark, tmp_path, batches=batches)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_a_backdated_file_is_applied_by_the_next_call(spark, tmp_path, job):
    append_parquet_file(tmp_path, "raw_users", [(1, "N", "N", None, None, None)])
    append_parquet_file(tmp_path, "raw_posts", [])
    append_parquet_file(tmp_path, "user_refetches", [make_user_reading(10, 1, "Arles")])
    append_parquet_file(
        tmp_path, "post_refetches", [make_post_reading(10, 5, 1, likes=1, fetched=1)]
    )
    job(spark, str(tmp_path), str(tmp_path / "out"))
    append_parquet_file(tmp_path, "user_refetches", [make_user_reading(9, 2, "Bergen")])
    append_parquet_file(
        tmp_path, "post_refetches", [make_post_reading(9, 5, 1, likes=77, fetched=2)]
    )
    for file in tmp_path.glob("*_refetches.parquet/0001.parquet"):
        os.utime(file, (1000, 1000))
    assert_up_to_date(job, spark, tmp_path)


def make_initial_post(post_id, user_id, likes):
    return post_id, user_id, 100, {"likes": likes, "dislikes": 0}


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (incremental.refresh_merged, "current_merge"),
        (incremental.incremental_user_totals, "user_totals"),
    ],
)
def test_the_batches_of_a_backlog_share_one_read_of_the_stored_posts(
    spark, as_if_huge, tmp_path, job, store
):
    append_parquet_file(tmp_path, "raw_users", [(1, "N", "N", None, None, None)])
    append_parquet_file(
        tmp_path, "raw_posts", [make_initial_post(n, 1, likes=n) for n in range(20)]
    )
    append_parquet_file(tmp_path, "user_refetches", [])
    append_parquet_file(tmp_path, "post_refetches", [])
    job(spark, str(tmp_path), str(tmp_path / "out"))
    (first_load,) = (
        TableStore(spark, str(tmp_path / "out" / store)).snapshot().folders["posts"]
    )
    append_parquet_file(
        tmp_path,
        "post_refetches",
        [make_post_reading(n, 5, 1, likes=50 + n) for n in (1, 2)],
    )
    with recorded_writes() as written:
        assert_up_to_date(job, spark, tmp_path)
    assert len(filter_by_input_folder(first_load, written)) == 1


@pytest.fixture
def odd_backlog(tmp_path):
    """Null and repeated ids, a late reading, and a post that changes its author twice."""
    append_parquet_file(
        tmp_path, "raw_users", [(n, None, "", None, None, None) for n in (1, 2, 3)]
    )
    posts = [
        (10, 1, 1),
        (10, 1, 1),
        (10, 2, 0),
        (11, 2, None),
        (12, None, 4),
        (None, 3, 8),
    ]
    append_parquet_file(
        tmp_path, "raw_posts", [make_initial_post(*post) for post in posts]
    )
    append_parquet_file(
        tmp_path,
        "user_refetches",
        [make_user_reading(2, 2, "Arles"), make_user_reading(3, 2, None)] * 2,
    )
    readings = [
        make_post_reading(1, 10, user_id=2, likes=5),
        make_post_reading(2, 10, user_id=3, likes=None),
        make_post_reading(3, 10, user_id=1, likes=99, fetched=0),
    ]
    append_parquet_file(tmp_path, "post_refetches", readings * 2)
    return str(tmp_path)


def test_the_merge_keeps_odd_rows_through_a_backlog(spark, odd_backlog):
    assert_rows_equal(
        incremental.refresh_merged(spark, odd_backlog),
        [
            (1, None, "", None, None, None, None, None, None),
            (2, "N", "N", None, None, 11, 100, None, 0),
            (3, None, "", None, None, None, 100, 8, 0),
            (3, None, "", None, None, 10, 100, None, 0),
        ],
    )


def test_the_totals_count_odd_rows_once_through_a_backlog(spark, odd_backlog):
    totals = incremental.incremental_user_totals(spark, odd_backlog)
    assert_rows_equal(totals, [(1, 0, None, None), (2, 1, None, None), (3, 2, 8, 4.0)])


def test_a_replay_writes_no_rows(spark, awkward_dir, tmp_path):
    incremental.upsert_posts(spark, awkward_dir, str(tmp_path))
    readings = read_post_readings(spark, awkward_dir)
    with TableStore(
        spark, str(tmp_path / "current_posts")
    ).transaction() as transaction:
        assert current.upsert(transaction, readings, current.POSTS).isEmpty()
        assert current.merge_readings(transaction, readings, current.POSTS).isEmpty()


def test_a_running_stream_takes_in_files_as_they_land(spark, tmp_path):
    append_parquet_file(tmp_path, "post_refetches", [])
    pace = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_consistency_alerts, spark, str(tmp_path), pace=pace
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for number in (1, 2, 1):
                append_parquet_file(
                    tmp_path,
                    "post_refetches",
                    [make_post_reading(number, 10, 1, likes=500)],
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(job.result().select("refetch_id"), [(1,), (2,)])


def test_the_baseline_survives_changes_to_the_posts_table(spark, tmp_path):
    def posts(*likes):
        return [
            (n, 1, None, {"likes": each, "dislikes": None})
            for n, each in enumerate(likes)
        ]

    for number, likes in enumerate([(0, 1, 2), (5000, 9000)]):
        append_parquet_file(tmp_path, "raw_posts", posts(*likes))
        append_parquet_file(
            tmp_path, "post_refetches", [make_post_reading(number, 10, 1, likes=4)]
        )
        scored = streams.stream_outlier_scoring(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows_equal(
        scored, [(n, "likes_per_post", 10, 1, 4.0, 1.0, 1.0, 3.0) for n in (0, 1)]
    )


def test_streamed_rejects_are_quarantined_once(spark, tmp_path):
    # Both bodies are damaged on purpose.
    bodies = ["<html>", '{"posts":[{"id":1}]}']
    for _ in range(2):
        rows = [(n, 1, "posts", 0, 200, START, body) for n, body in enumerate(bodies)]
        append_parquet_file(tmp_path, "page_responses", rows)
    streams.stream_ingest_posts(
        spark, str(tmp_path), str(tmp_path), pace=Pace(files_per_batch=1)
    )
    stored = (
        TableStore(spark, str(tmp_path / "landed_posts"))
        .snapshot()
        .read(records.QUARANTINE)
    )
    expected = [("bad_page", "<html>"), ("missing_key", '{"id":1}')]
    assert_rows_equal(stored.select("reason", "content"), expected)
