"""Tests that substring deduplication matches a brute-force window scan. All texts are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postpulse.llm.suffix_buckets import (
    Routing,
    bucket_loads,
    chunk_texts,
    plan_routing,
)
from postpulse.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, texts_by_id, documents, random_text
from tests.support import assert_rows_equal


def brute_force(rows, window_size):
    seen, expected = set(), []
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if is_dup
        ]
        deduped_bytes = bytes(
            byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        expected.append((doc_id, len(data), spans, deduped_bytes))
    return expected


def assert_matches_brute_force(spark, rows, window_size, **options):
    result_df = remove_repeated_passages(documents(spark, rows), window_size, **options)
    assert_rows_equal(result_df.drop("text"), brute_force(rows, window_size))


def test_removes_repeated_passages_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60) + " é😀ß" * 9
    rows = [
        (
            n,
            random_text(rng, 20)
            + passage[rng.randrange(99) :][: rng.choice([49, 50, 51, 400])]
            + str(n),
        )
        for n in rng.sample(range(500), 120)
    ]
    boundary_rows = [
        (600, "A" + "-+" * 12),
        (601, "*/" * 12 + "Z"),
        (602, f"A{'-+' * 12}{'*/' * 12}Z"),
    ]
    periodic_rows = [(700, "ab" * 400), (701, "ba" * 30), (702, "x" * 51)]
    assert_matches_brute_force(
        spark,
        rows + boundary_rows + periodic_rows + EDGE_CASE_ROWS,
        50,
        bucket_windows=20_000,
    )


@pytest.mark.parametrize("window", [1, 9, 17])
def test_window_sizes_with_skewed_buckets_and_multiple_shuffles(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab\0", [9, 2, 1], k=rng.randrange(150))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, bucket_windows=60, fan_out=5
    )


def test_routing_reduces_bucket_skew_from_frequent_phrase(spark):
    rng = random.Random(2)
    phrase = "all rights reserved by the makers of this"
    rows = [(n, f"{random_text(rng, 3)} {phrase} {n}") for n in range(3000)]
    texts_df = documents(spark, rows).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    chunks_df = chunk_texts(texts_df, 50)
    planned_routing = plan_routing(chunks_df, 50, bucket_windows=1000)
    baseline_routing = Routing(50, planned_routing.buckets)
    baseline_max_load, planned_max_load = (
        bucket_loads(chunks_df, routing).agg(F.max("windows")).first()[0]
        for routing in (baseline_routing, planned_routing)
    )
    assert baseline_max_load > 10_000 and planned_max_load < 3000


def test_distinguishes_sparse_candidates_among_many_suffixes(spark):
    rng = random.Random(3)
    rows = [(n, rng.randbytes(2000).hex()) for n in range(200)]
    rows += [
        (200 + n, rows[n][1][99:][:length] + "-" * n)
        for n, length in enumerate([50, 49, 48])
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_partially_removed_utf8_sequence_decodes_to_replacement_character(spark):
    docs = documents(spark, [(1, "abcé"), (2, "<abcè>")])
    assert_rows_equal(
        remove_repeated_passages(docs, 4).select("text"), [("abcé",), ("<\ufffd>",)]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])
