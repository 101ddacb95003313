"""Tests for scanning and crawling paginated resources. All URLs and credentials are fake."""

import errno
import json
import pickle
import tracemalloc
from dataclasses import replace
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark import TaskContext

from postpulse.jobs import archive, fetch, ingest, tables, tables_sql
from postpulse.plans.crawl_audit import check_completeness
from postpulse.session import create_local_df
from postpulse.sinks.json_pages import write_pages
from postpulse.sources import page_files
from postpulse.sources.client import PageClient, PageRequest
from postpulse.sources.crawl import crawl
from postpulse.sources.http_service import HttpService, ServiceError
from postpulse.sources.page_files import PageFiles
from postpulse.sources.paged_scan import (
    IncompleteReadError,
    fetch_resource_total,
    scan_resource,
)
from postpulse.sources.pages import InvalidRecordError
from postpulse.sources.retry import PageResponse, RetryPolicy
from postpulse.sources.tables import read_table, table_path
from tests.awkward import TEXTS
from tests.fake_service import FakeService
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

USERS = [
    {
        "id": n,
        "firstName": f"N{n}",
        "gender": "female" if n % 2 else "male",
        "phone": "000",
    }
    for n in range(251)
]
NO_BACKOFF_POLICY = RetryPolicy(first_wait=0)
FIRST_PAGE = PageRequest(0, "users", 0, 30, ("id", "firstName"), {})


def service(users=USERS, **service_options):
    opener = FakeService({"/users": users}, **service_options)
    return HttpService("https://service.invalid/", opener=opener)


def make_client(source, **options):
    return PageClient(source, retry=NO_BACKOFF_POLICY, workers=3, **options)


def listings(spark, *rows):
    return create_local_df(spark, rows, "listing_id long, resource string")


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [
        ([200], []),
        ([404], []),
        ([None], []),
        ([429, 599, 200], [1, 2]),
        ([500] * 9, [1, 2, 4, 8]),
    ],
)
def test_only_transient_errors_are_retried(statuses, waits):
    responses = map(PageResponse, statuses)
    actual_waits = []
    actual_statuses = [
        response.status
        for response in RetryPolicy().attempts(
            lambda: next(responses), actual_waits.append
        )
    ]
    assert (actual_statuses, actual_waits) == (statuses[:5], waits)


def test_exponential_backoff_is_capped_at_ten_seconds():
    assert RetryPolicy(max_attempts=7).waits() == [0, 1, 2, 4, 8, 10, 10]


def test_url_includes_pagination_fields_and_encoded_filters():
    filtered_request = FIRST_PAGE._replace(
        offset=60, filters={"gender": "female", "city": "A&B"}
    )
    assert service().url(filtered_request) == (
        "https://service.invalid/users/filter?key=gender&value=female&key=city&value=A%26B"
        "&limit=30&skip=60&select=id,firstName"
    )


def test_login_authenticates_without_exposing_token_in_repr():
    unauthenticated = service(token="made-up-token")
    assert unauthenticated(FIRST_PAGE).status == 401
    with pytest.raises(ServiceError, match="400"):
        unauthenticated.log_in("someone", "wrong")
    authenticated = unauthenticated.log_in("someone", "made-up")
    assert authenticated(FIRST_PAGE).status == 200
    assert "made-up" not in repr(authenticated)


def test_crawl_refreshes_expired_token(spark, tmp_path):
    authenticated = service(token="made-up-token", token_uses=2).log_in(
        "someone", "made-up"
    )
    states_df = crawl(
        listings(spark, (0, "users")),
        make_client(authenticated),
        str(tmp_path / "landed"),
    )
    assert_rows_equal(check_completeness(states_df), [(0, "users", 251, 9, 251, True)])


def test_failed_token_refresh_returns_401():
    expired_source = service(token="made-up-token", token_uses=0).log_in(
        "someone", "made-up"
    )
    assert expired_source(FIRST_PAGE).status == 401
    assert replace(expired_source, refresh_token="revoked")(FIRST_PAGE).status == 401


def test_credentials_are_read_from_environment(monkeypatch):
    monkeypatch.setattr(
        HttpService,
        "log_in",
        lambda self, *credentials: replace(self, token=credentials),
    )
    env_vars = {"USERNAME": "someone", "PASSWORD": "made-up", "TOKEN": "made-up-token"}
    for name in env_vars:
        monkeypatch.delenv(f"POSTPULSE_{name}", raising=False)
    tokens = [HttpService.from_environment("https://service.invalid").token]
    for name, value in env_vars.items():
        monkeypatch.setenv(f"POSTPULSE_{name}", value)
        tokens.append(HttpService.from_environment("https://service.invalid").token)
    assert tokens == [None, ("someone", ""), ("someone", "made-up"), "made-up-token"]


def test_post_returns_created_document():
    assert service().post("users/add", {"firstName": "N"}) == {
        "id": 1,
        "firstName": "N",
    }


def test_scan_reads_every_record_once_despite_transient_failures(spark):
    flaky_client = make_client(service(failures={0: [429], 90: [500, 502, 503, 504]}))
    assert fetch_resource_total(spark, flaky_client, "users") == 251
    expected = [(n // 30 * 30, n, f"N{n}", None, None) for n in range(251)]
    assert_rows_equal(scan_resource(spark, flaky_client, "users"), expected)


@pytest.mark.parametrize(
    ("source", "error", "message"),
    [
        (
            service(failures={60: [503] * 5}),
            IncompleteReadError,
            "60 .* 503 after 5 attempt",
        ),
        (
            service(failures={60: [404]}),
            IncompleteReadError,
            "60 .* 404 after 1 attempt",
        ),
        (
            service(failures={0: [None]}),
            IncompleteReadError,
            "0 .* None after 1 attempt",
        ),
        (service(surplus=1), IncompleteReadError, "declares 252 records, but 251"),
        (service(surplus=0.5), IncompleteReadError, "no usable total"),
        (
            service([*USERS, {"firstName": "N"}]),
            InvalidRecordError,
            "missing_key in field id",
        ),
    ],
)
def test_scan_raises_on_incomplete_or_invalid_data(spark, source, error, message):
    with pytest.raises(error, match=message):
        scan_resource(spark, make_client(source), "users")


def test_crawl_records_every_attempt_and_rerun_backfills_failed_pages(spark, tmp_path):
    landing_path = table_path(str(tmp_path), "page_responses")
    listings_df = listings(spark, (0, "users"))
    failing_source = service(failures={30: [429, 503], 60: [503] * 5, 90: [404]})
    first_run_df = crawl(listings_df, make_client(failing_source), landing_path)
    assert_rows_equal(
        check_completeness(first_run_df), [(0, "users", 251, 7, 191, False)]
    )
    outcomes_df = ingest.page_retry_outcomes(spark, str(tmp_path)).filter(
        "page_offset IN (30, 60, 90)"
    )
    assert_rows_equal(
        outcomes_df.select("attempts", "outcome"),
        [(3, "ok"), (5, "exhausted"), (1, "fatal")],
    )

    for _ in range(2):
        rerun_df = crawl(listings_df, make_client(service()), landing_path)
        assert_rows_equal(
            check_completeness(rerun_df), [(0, "users", 251, 9, 251, True)]
        )
    responses_df = read_table(spark, str(tmp_path), "page_responses")
    response_rows = collect_rows(responses_df.select("response_id", "body"))
    assert len(dict(response_rows)) == len(response_rows) == 15 + 2
    assert not any("phone" in body for _, body in response_rows)
    assert_rows_equal(
        ingest.ingest_users(spark, str(tmp_path)).select("user_id"), zip(range(251))
    )


def test_crawl_fetches_new_pages_when_total_grows(spark, tmp_path):
    def fetch_with_growing_total(request):
        page = {
            "users": USERS[request.offset :][:30],
            "total": min(request.offset + 31, 220),
        }
        return PageResponse(200, json.dumps(page))

    states_df = crawl(
        listings(spark, (0, "users")),
        make_client(fetch_with_growing_total),
        str(tmp_path / "landed"),
    )
    assert_rows_equal(states_df.select("page_offset"), zip(range(0, 220, 30)))


def test_service_to_reports_end_to_end(spark, tmp_path):
    def run_pipeline(failures, **options):
        posts = [
            {"id": n, "userId": n % 5, "reactions": {"likes": 2}} for n in range(70)
        ]
        opener = FakeService({"/users": USERS[:40], "/posts": posts}, failures)
        source = HttpService("https://service.invalid", opener=opener)
        summary_df = fetch.service_to_reports(
            spark, source, str(tmp_path), retry=NO_BACKOFF_POLICY, **options
        )
        return {name: tuple(metrics) for name, *metrics in collect_rows(summary_df)}

    with pytest.raises(
        IncompleteReadError, match="'posts', 'page_offset': 60, 'last_status': 404"
    ):
        run_pipeline({60: [404]}, strict=True)
    assert not (tmp_path / "posts").exists()
    assert run_pipeline({60: [404]})["posts"] == (60, 120)
    failed_pages_df = spark.read.parquet(str(tmp_path / "quarantine/failed_pages"))
    assert_rows_equal(failed_pages_df, [(0, "posts", 60, 404)])
    metrics = run_pipeline({30: [503]}, strict=True, single_file=True)
    assert len(metrics) == 19 and metrics["users_posts_merged"] == (70 + 35, 140)


def test_downstream_jobs_read_fetched_resources(spark, tmp_path):
    source = service(failures={30: [429]})
    completeness_df = fetch.fetch_resources(
        spark,
        str(tmp_path),
        service=source,
        resources=["users"],
        conditions={"gender": "female"},
        page_size=10,
        retry=NO_BACKOFF_POLICY,
    )
    assert_rows_equal(completeness_df, [(0, "users", 125, 13, 125, True)])
    ingest.load_tables(spark, str(tmp_path), str(tmp_path))
    female_users_df = tables.filtered_source_scan(
        spark, str(tmp_path), conditions={"gender": "female"}
    )
    assert_rows_equal(female_users_df, zip(range(1, 251, 2)))


def test_fetch_posts_of_users_returns_all_posts_or_raises(spark, tmp_path):
    def fetch_posts(**service_options):
        posts_by_user = {
            n: [{"id": p, "userId": n} for p in range((n - 1) * 9)] for n in range(6)
        }
        routes = {"/users": USERS[:6]} | {
            f"/users/{n}/posts": posts for n, posts in posts_by_user.items()
        }
        source = HttpService(
            "https://service.invalid", opener=FakeService(routes, **service_options)
        )
        return fetch.fetch_posts_of_users(spark, str(tmp_path), service=source)

    with pytest.raises(IncompleteReadError, match="1 users' posts are incomplete"):
        fetch_posts(failures={30: [404]})
    assert_rows_equal(
        fetch_posts(), [(p, None, None, n) for n in (3, 5) for p in range((n - 1) * 9)]
    )


def test_task_retry_writes_each_page_exactly_once(spark, tmp_path):
    healthy_source = service([{"id": n} for n in range(700)])

    def fetch_with_task_failure(request):
        if request.offset == 600 and TaskContext.get().attemptNumber() == 0:
            raise SystemError("stands for a lost executor")
        return healthy_source(request)

    landing_path = str(tmp_path / "landed")
    crawl(
        listings(spark, (0, "users")),
        PageClient(fetch_with_task_failure, page_size=1, workers=1),
        landing_path,
    )
    assert_rows_equal(
        spark.read.parquet(landing_path).select("page_offset"), zip(range(700))
    )


def test_interrupted_crawl_resumes_from_committed_batches(spark, tmp_path):
    listings_df = listings(spark, (0, "users"))
    landing_path = str(tmp_path / "landed")
    failing_client = Mock(wraps=make_client(service()), page_size=30)
    failing_client.fetch.side_effect = [DEFAULT, DEFAULT, InterruptedError]
    with pytest.raises(InterruptedError):
        crawl(listings_df, failing_client, landing_path, pages_per_commit=4)
    assert 1 < spark.read.parquet(landing_path).count() < 9
    crawl(listings_df, make_client(service()), landing_path)
    assert_rows_equal(
        spark.read.parquet(landing_path).select("page_offset"), zip(range(0, 251, 30))
    )


def test_task_count_scales_with_pages_up_to_worker_limit(spark):
    assert PageClient(service()).task_count(spark, pages=10**9) == 50_000
    assert [
        make_client(service()).task_count(spark, pages) for pages in (0, 2, 10**9)
    ] == [1, 2, 3]


@pytest.mark.parametrize("count", [0, 60, 251])
def test_records_round_trip_through_page_files(spark, tmp_path, count):
    names = [*TEXTS, " ", "\x85", "\x00", "%s"]
    rows = [(n * 3, names[n % len(names)]) for n in range(count)]
    source = PageFiles(f"file:{tmp_path}/with space")
    records_df = create_local_df(spark, rows[::-1], "id long, firstName string")
    write_pages(records_df, source.folder, "users", pages_per_file=2)

    assert json.loads(source(FIRST_PAGE).body)["total"] == count
    expected = [(n // 30 * 30, *row, None, None) for n, row in enumerate(rows)]
    assert_rows_equal(scan_resource(spark, make_client(source), "users"), expected)


@pytest.mark.parametrize(
    ("resource", "statement"),
    [("users", tables_sql.SCAN_USERS), ("posts", tables_sql.SCAN_POSTS)],
    ids=["users", "posts"],
)
def test_table_round_trips_through_archive(
    spark, awkward_dir, tmp_path, resource, statement
):
    archive.write_archive(spark, awkward_dir, str(tmp_path), resource=resource)
    restored_df = archive.read_archive(spark, str(tmp_path), resource=resource)
    assert_matches_sql(restored_df.drop("page_offset"), statement, awkward_dir)


def test_read_archive_resolves_path_against_spark_filesystem(spark, monkeypatch):
    monkeypatch.setattr(archive, "PageFiles", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        archive.read_archive(spark, "/data/pages")
    archive.PageFiles.assert_called_once_with("file:/data/pages")


@pytest.mark.parametrize(
    ("fault", "transient"),
    [
        (TimeoutError(), True),
        (OSError(errno.ESTALE, "stale handle"), True),
        (OSError("the store is unreachable"), True),
        (PermissionError(), False),
        (FileNotFoundError(), False),
    ],
)
def test_page_files_distinguish_transient_and_permanent_storage_errors(
    monkeypatch, fault, transient
):
    def raise_fault(location):
        raise fault

    monkeypatch.setattr(page_files, "_read_folder", raise_fault)
    response = PageFiles("anywhere")(FIRST_PAGE)
    assert response.status != 200 and response.is_transient == transient


@pytest.fixture(scope="module")
def long_file(spark, tmp_path_factory):
    """Return a directory with 1000 pages (30 MB in total) stored in a single file."""
    pages_dir = str(tmp_path_factory.mktemp("pages"))
    records_df = spark.range(30_000).selectExpr("id", "repeat('x', 1000) AS firstName")
    write_pages(records_df, pages_dir, "users", pages_per_file=2000)
    return pages_dir


def first_id_at(source, offset):
    return json.loads(source(FIRST_PAGE._replace(offset=offset)).body)["users"][0]["id"]


def test_page_file_is_read_once_with_bounded_memory(long_file, monkeypatch):
    monkeypatch.setattr(page_files, "_read_folder", Mock(wraps=page_files._read_folder))
    source = PageFiles(long_file)
    tracemalloc.start()
    try:
        assert all(
            first_id_at(source, offset) == offset for offset in range(0, 30_000, 30)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5_000_000
    assert page_files._read_folder.call_count == 2


def test_page_files_support_random_access_and_pickling(long_file):
    source = PageFiles(long_file)
    offsets = [600, 600, 30, 29_970, 0, 60]
    assert [first_id_at(source, offset) for offset in offsets] == offsets
    assert first_id_at(pickle.loads(pickle.dumps(source)), 90) == 90
    assert source(FIRST_PAGE._replace(offset=30_000)).status == 404


def test_page_can_be_retried_after_mid_file_read_error(long_file, monkeypatch):
    original_read_folder = page_files._read_folder
    pending_errors = [TimeoutError()]

    def read_with_transient_error(location):
        for line_index, line in enumerate(original_read_folder(location)):
            if line_index == 1 and pending_errors:
                raise pending_errors.pop()
            yield line

    monkeypatch.setattr(page_files, "_read_folder", read_with_transient_error)
    source = PageFiles(long_file)
    assert first_id_at(source, 0) == 0
    assert source(FIRST_PAGE._replace(offset=30)).is_transient
    assert first_id_at(source, 30) == 30
