"""Test strict validation of raw page responses. All bodies, even malformed ones, are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from postpulse.jobs import ingest
from postpulse.plans import crawl_audit
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.session import create_local_df
from postpulse.sources import pages
from postpulse.sources.retry import RetryPolicy
from postpulse.sources.tables import flatten, read_accounts, read_posts
from tests.awkward import INT_MAX, LONG_MAX, START
from tests.support import (
    assert_rows_equal,
    append_parquet_file,
    collect_rows,
    read_text_lines,
)

POST_VALIDATION_CASES = {
    '{"id":1,"userId":2}': (None, None),
    f'{{"id":{LONG_MAX},"userId":{-LONG_MAX - 1},"views":{-INT_MAX - 1}}}': (
        None,
        None,
    ),
    '{"id":1,"userId":2,"views":null,"reactions":{"Likes":"x"},"extra":{"id":"x"}}': (
        None,
        None,
    ),
    '{"\\u0069d" : -0,\n"userId":2,"tag":1,"tag":2}': (None, None),
    "null": ("missing_key", None),
    "[1]": ("missing_key", None),
    '"{\\"id\\":1,\\"userId\\":2}"': ("missing_key", None),
    '{"id":null,"userId":2}': ("missing_key", "id"),
    '{"id":"x","userid":2}': ("missing_key", "userId"),
    '{"id":"1","userId":2}': ("wrong_type", "id"),
    '{"id":1.0,"userId":2}': ("wrong_type", "id"),
    '{"id":1e2,"userId":2}': ("wrong_type", "id"),
    '{"id":true,"userId":2}': ("wrong_type", "id"),
    f'{{"id":1,"userId":{LONG_MAX + 1}}}': ("wrong_type", "userId"),
    f'{{"id":1,"userId":2,"views":{INT_MAX + 1}}}': ("wrong_type", "views"),
    '{"id":1,"userId":2,"reactions":[]}': ("wrong_type", "reactions"),
    '{"id":1,"userId":2,"reactions":"{}"}': ("wrong_type", "reactions"),
    '{"id":1,"userId":2,"reactions":{"dislikes":{}}}': (
        "wrong_type",
        "reactions.dislikes",
    ),
}

INVALID_BODIES = [
    None,
    "",
    "<html>",
    '{"posts":[{"id":1,"userId":2}',
    '{"posts":[]} and more',
    '{"posts":[]}}',
    '{"posts":[]},{"posts":[]}',
    '{"posts":[]}]',
    '{"posts":[],}',
    "{'posts':[]}",
    '{"posts":[],"total":NaN}',
    '[{"posts":[]}]',
    '{"Posts":[]}',
    '{"posts":null}',
    '{"posts":{}}',
    '{"posts":"[]"}',
    '{"users":[]}',
]


def make_responses_df(spark, rows, resource="posts"):
    """Build one listing's responses from (page_offset, http_status, body) rows in request order."""
    records = [
        (n, 1, resource, offset, status, START, body)
        for n, (offset, status, body) in enumerate(rows)
    ]
    return create_local_df(spark, records, TABLE_SCHEMAS["page_responses"])


def test_records_are_validated_independently(spark):
    body = f'{{"posts":[{",".join(POST_VALIDATION_CASES)}]}}'
    validated_df = pages.validate_latest_responses(
        make_responses_df(spark, [(0, 200, body)]), "posts"
    )
    expected = [
        (n, *outcome) for n, outcome in enumerate(POST_VALIDATION_CASES.values(), 1)
    ]
    assert_rows_equal(validated_df.select("record_no", "reason", "field"), expected)


def test_invalid_body_quarantines_entire_page(spark):
    responses = make_responses_df(
        spark, [(n, 200, body) for n, body in enumerate(INVALID_BODIES)]
    )
    rejected_df = pages.get_rejected_records(
        pages.validate_latest_responses(responses, "posts")
    )
    expected = [(0, "bad_page", body) for body in INVALID_BODIES]
    assert_rows_equal(rejected_df.select("record_no", "reason", "content"), expected)
    assert set(
        collect_rows(pages.describe_responses(responses).select("record_count"))
    ) == {(None,)}


def test_value_exceeding_parser_limits_does_not_affect_other_values(spark):
    long_number = "7" * 1200
    long_string = "x\\n" * 10_500_000
    records = [
        f'{{"id":{long_number}}}',
        f'{{"id":2,"firstName":"\\"{long_number}","rank":0.{long_number}}}',
        f'{{"id":3,"note":"{long_string}"}}',
    ]
    bodies = [
        f'{{"users":[{",".join(records)}]}}',
        f'{{"users":[{{"id":0{long_number}}}]}}',
    ]
    responses = make_responses_df(
        spark, [(n, 200, body) for n, body in enumerate(bodies)], "users"
    )
    assert_rows_equal(
        pages.validate_latest_responses(responses, "users").select(
            "record.id", "record.firstName", "reason"
        ),
        [(2, f'"{long_number}', None), (3, None, None)]
        + [(None, None, reason) for reason in ("wrong_type", "bad_page")],
    )


def test_strings_are_decoded_without_type_coercion(spark):
    body = r"""{"users":[
        {"id":1,"firstName":" é😀\"\n","lastName":"","address":{"city":"null"}},
        {"id":2,"firstName":7}, {"id":3,"address":{"state":["x"]}}, {"id":4,"lastName":false}]}"""
    validated_df = pages.validate_latest_responses(
        make_responses_df(spark, [(0, 200, body)], "users"), "users"
    )
    assert_rows_equal(
        flatten(pages.get_valid_records(validated_df)),
        [(1, ' é😀"\n', "", "null", None)],
    )


def test_latest_successful_response_is_used_even_if_body_is_invalid(spark):
    first_body, second_body = (f'{{"posts":[{{"id":{n},"userId":2}}]}}' for n in (1, 2))
    rows = [
        (0, 200, first_body),
        (0, 200, second_body),
        (0, 503, first_body),
        (30, 200, first_body),
        (30, 200, ""),
    ]
    responses = make_responses_df(spark, rows)
    validated_df = pages.validate_latest_responses(responses.union(responses), "posts")
    assert_rows_equal(pages.get_valid_records(validated_df).select("id"), [(2,)])


def test_ingest_publishes_and_quarantines_or_fails_if_strict(spark, tmp_path):
    body = '{"posts":[{"id":1,"userId":2,"views":3},{"id":"4","userId":2}]}'
    append_parquet_file(
        tmp_path, "page_responses", [(9, 1, "posts", 0, 200, START, body)]
    )
    with pytest.raises(
        pages.InvalidRecordError, match="wrong_type in field id.*record_no=2"
    ):
        ingest.ingest_posts(spark, str(tmp_path), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    ingest.ingest_posts(spark, str(tmp_path), str(tmp_path / "out"))
    actual = read_text_lines(tmp_path / "out/posts")
    assert actual == [["post_id|user_id|views|likes|dislikes", "1|2|3||"]]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine/posts")),
        [(9, 2, 1, "posts", 0, "wrong_type", "id", '{"id":"4","userId":2}')],
    )


def test_load_tables_keeps_latest_record_per_account_and_all_posts(spark, tmp_path):
    bodies = [
        ("users", '{"users":[{"id":1,"firstName":"old"},{"id":2,"gender":"male"}]}'),
        ("users", '{"users":[{"id":1,"address":{"city":"Arles"}},{"id":"3"}]}'),
        (
            "posts",
            '{"posts":[{"id":5,"userId":1,"reactions":{"likes":2}},{"id":5,"userId":1}]}',
        ),
    ]
    rows = [
        (n, 1, resource, n * 30, 200, START, body)
        for n, (resource, body) in enumerate(bodies)
    ]
    append_parquet_file(tmp_path, "page_responses", rows)
    ingest.load_tables(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        read_accounts(spark, str(tmp_path)).select(
            "user_id", "first_name", "city", "gender"
        ),
        [(1, None, "Arles", None), (2, None, None, "male")],
    )
    assert_rows_equal(
        read_posts(spark, str(tmp_path)),
        [(5, 1, None, 2, None), (5, 1, None, None, None)],
    )


def test_missing_pages_are_reported_with_reasons(spark):
    rows = [
        (0, 200, '{"posts":[],"total":31}'),
        (30, 503, '{"posts":[],"total":9999}'),
        (60, 200, '{"total":9999}'),
        (120, 200, '{"posts":[],"total":150}'),
        (150, 404, None),
    ]
    states = crawl_audit.page_states(
        pages.describe_responses(make_responses_df(spark, rows))
    )
    missing_df = crawl_audit.missing_pages(states).select("page_offset", "reason")
    assert_rows_equal(
        missing_df, [(30, "failed"), (60, "bad_body"), (90, "not_requested")]
    )


def test_large_listing_generates_all_offsets_across_multiple_partitions(spark):
    responses = make_responses_df(spark, [(0, 200, '{"posts":[],"total":60000001}')])
    missing_df = crawl_audit.missing_pages(
        crawl_audit.page_states(pages.describe_responses(responses))
    )
    stats = missing_df.selectExpr(
        "count(*)", "count(DISTINCT page_offset)", "max(page_offset)"
    )
    assert collect_rows(stats) == [(2_000_000, 2_000_000, 60_000_000)]
    assert missing_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_excessive_total_raises_error_identifying_listing(spark):
    responses = make_responses_df(
        spark, [(0, 200, f'{{"posts":[],"total":{LONG_MAX}}}')]
    )
    missing_df = crawl_audit.missing_pages(
        crawl_audit.page_states(pages.describe_responses(responses))
    )
    with pytest.raises(
        SparkRuntimeException, match=f"listing 1 of posts declares {LONG_MAX}"
    ):
        missing_df.count()


def test_retry_outcomes(spark):
    expected_by_history = {
        (200, 503): (1, 200, "ok", 0),
        (429, 500, 599, 502, 200): (5, 200, "ok", 15),
        (503, 503, 503, 503, 503, 200): (5, 503, "exhausted", 15),
        (429, 429, 429): (3, 429, "pending", 3),
        (500, None, 200): (2, None, "fatal", 1),
        (600,): (1, 600, "fatal", 0),
    }
    rows = [
        (page, status, None)
        for page, history in enumerate(expected_by_history)
        for status in history
    ]
    responses = make_responses_df(spark, rows)
    outcomes = crawl_audit.retry_outcomes(responses.union(responses), RetryPolicy())
    assert_rows_equal(
        outcomes,
        [
            (1, "posts", n, *outcome)
            for n, outcome in enumerate(expected_by_history.values())
        ],
    )
