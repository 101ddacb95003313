"""Tests that delimited text round-trips losslessly and writes only overwrite previous output."""

from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from postpulse.session import create_local_df
from postpulse.sinks.files import publish, write_delimited, write_parquet
from tests.awkward import TEXTS
from tests.support import assert_rows_equal, collect_rows, read_text_lines

EDGE_CASE_TEXTS = [
    *TEXTS,
    "\r",
    '"',
    '\\"',
    '" a',
    "\x00",
    "﻿a",
    "#a",
    "a",
    "b",
    "x" * 200_000,
]


def test_edge_case_string_pairs_round_trip(spark, tmp_path):
    rows = list(product(EDGE_CASE_TEXTS, repeat=2))
    assert_rows_equal(
        publish(create_local_df(spark, rows, "a string, b string"), "t", str(tmp_path)),
        rows,
    )


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text('"|\\\r\n a')), min_size=20
    )
)
def test_arbitrary_strings_round_trip(spark, rows):
    assert_rows_equal(
        publish(create_local_df(spark, rows, "a string, b string"), "t", None), rows
    )


def test_numbers_and_timestamps_round_trip_exactly(spark, tmp_path):
    timestamp = datetime(2025, 3, 3, 1, 2, 3, 456789, UTC)
    rows = [(-(2**63), 1 / 3, timestamp), (0, 5e-324, None), (None, None, None)]
    df = create_local_df(spark, rows, "n long, x double, at timestamp")
    assert set(collect_rows(publish(df, "t", str(tmp_path)))) == set(collect_rows(df))


def test_null_is_written_as_empty_field_and_empty_string_is_quoted(spark, tmp_path):
    df = create_local_df(spark, [(None, ""), ("a|b", 'say "hi"')], "a string, b string")
    write_delimited(df, str(tmp_path), single_file=True)
    assert read_text_lines(tmp_path) == [["a|b", '|""', '"a|b"|"say ""hi"""']]


def test_overwrite_with_empty_dataframe_leaves_only_header(spark, tmp_path):
    write_delimited(spark.range(100, numPartitions=4), str(tmp_path))
    assert len(read_text_lines(tmp_path)) == 4
    write_delimited(spark.range(0), str(tmp_path))
    assert read_text_lines(tmp_path) == [["id"]]


@pytest.mark.parametrize("write", [write_delimited, write_parquet])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
