"""Tests that each pipeline stage drops exactly the rows it targets. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from postpulse.session import create_local_df
from postpulse.storage import count_glob_matches, materialize, get_shared_folder
from tests.llm.corpus import LONG_TEXT, documents, random_text
from tests.support import assert_rows_equal, collect_rows

COLUMNS = "lang string, source string, n_chars long"

_rng = random.Random(9)
BENCHMARK_ITEM = random_text(_rng, 30).split()
CLEAN_TEXTS = dict(enumerate([LONG_TEXT, *(random_text(_rng, 120) for _ in range(59))]))
REJECTS = {
    "language_id": {
        100: None,
        101: "12 + 34",
        102: "совсем другой язык",
        None: CLEAN_TEXTS[4],
    },
    "exact_dedup": {110: CLEAN_TEXTS[1], 111: CLEAN_TEXTS[1].replace(" ", "")},
    "near_dedup": {120: f"{CLEAN_TEXTS[2]} kalo", 121: CLEAN_TEXTS[2].upper()},
    "decontamination": {
        130: " ".join(
            [*BENCHMARK_ITEM[15:], random_text(_rng, 99), *BENCHMARK_ITEM[:15]]
        )
    },
}
ROWS = [
    (
        doc_id,
        text,
        "aa" if doc_id in CLEAN_TEXTS else None,
        ["a", "b", None][(doc_id or 0) % 3],
        None,
    )
    for texts in (CLEAN_TEXTS, {3: CLEAN_TEXTS[3]}, *REJECTS.values())
    for doc_id, text in texts.items()
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_local_df(
        spark, [(1, " ".join(BENCHMARK_ITEM))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    documents(spark, ROWS, COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def collect_doc_ids(docs):
    return [doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))]


def test_full_run_matches_individual_stages_and_cleans_up_intermediates(
    spark, corpus_dir
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(collect_doc_ids(filtered_df)) == sorted(
            set(collect_doc_ids(docs)) - REJECTS[name].keys()
        )
        docs = filtered_df
    assert_rows_equal(docs.select("doc_id", "text"), CLEAN_TEXTS.items())
    mixed_ids = collect_doc_ids(mix_stage(spark, docs, corpus_dir))
    assert len(set(mixed_ids)) < len(mixed_ids) and set(mixed_ids) <= CLEAN_TEXTS.keys()

    scratch_glob = f"{get_shared_folder(spark)}/scratch/*"
    count_before = count_glob_matches(spark, scratch_glob)
    assert sorted(collect_doc_ids(corpus_pipeline.run(spark, corpus_dir))) == sorted(
        mixed_ids
    )
    assert count_glob_matches(spark, scratch_glob) == count_before + 1


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[1:]))
def test_downstream_stages_handle_nulls_and_duplicate_rows(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, None), (2, ""), (3, "some words"), (3, "some words"), (None, "no id")]
    docs = documents(spark, [(*row, None, None, None) for row in rows], COLUMNS)
    expected = [1, 3] if name == "exact_dedup" else [1, 2, 3]
    assert sorted(collect_doc_ids(stage(spark, docs, corpus_dir))) == expected


def test_all_stages_handle_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert_rows_equal(stage(spark, documents(spark, [], COLUMNS), corpus_dir), [])
