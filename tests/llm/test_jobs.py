"""Tests that the corpus jobs produce the expected results on the sample tables."""

import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postpulse.llm import jobs, jobs_sql
from tests.llm.test_secret_scan import pattern_spans
from tests.llm.test_suffix_dedup import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]


@pytest.mark.parametrize(
    "job", [jobs.exact_copies, jobs.near_copies], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), getattr(jobs_sql, job.__name__.upper()), sample_dir
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(texts, 50)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)


def test_secret_spans_match_reference_regexes(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = pattern_spans(text, whole_matches=True)
        spans_str = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        counts = map(spans_str.count, ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(spans_str.encode()).hexdigest()))
    assert_rows_equal(
        jobs.secret_spans(spark, sample_dir).drop("spans", "n_learned"), expected
    )


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # These are fake credentials used only for testing.
    cases = {
        "é😀 Token = 'madeup'": "assign:3:18",
        f"secret:{'ab' * 12}": "assign:0:31,hex:7:31",
        f"API_KEY=AKIA{'MADEUP12' * 2} passwd=short": "assign:0:28,access:8:28",
        None: "",
    }
    documents = pa.table({"doc_id": range(len(cases)), "text": list(cases)})
    pq.write_table(documents, tmp_path / "documents.parquet")
    kinds = "assign", "access", "hex"
    expected = [
        (
            doc_id,
            *map(spans_str.count, kinds),
            sha256(spans_str.encode()).hexdigest(),
            spans_str,
            0,
        )
        for doc_id, spans_str in enumerate(cases.values())
    ]
    assert_rows_equal(jobs.secret_spans(spark, str(tmp_path)), expected)


def test_flags_only_documents_containing_a_benchmark_item(spark, sample_dir, texts):
    def normalize(text):
        return "".join(filter(str.isalpha, text.casefold()))

    items = [normalize(row["text"]) for row in table(sample_dir, "benchmark")]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    flags_df = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(flag for _, flag in expected)
    assert_rows_equal(flags_df, expected)


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [
        (jobs.quality_scores, 3, 1),
        (jobs.toxicity_scores, 4, 2),
        (jobs.document_languages, 3, 1),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, folds, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    # Deliberately corrupt the held-out labels; the output must not change.
    for name, overrides in [
        ("documents", {"lang": "xx"}),
        ("labels", {"quality": 0, "toxic": 1}),
    ]:
        rows = table(sample_dir, name)
        rows = [row | overrides if is_held_out(row["doc_id"]) else row for row in rows]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    baseline = collect_rows(job(spark, sample_dir))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in baseline)
    assert_rows_equal(job(spark, str(tmp_path)), baseline)
