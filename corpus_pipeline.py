"""Build a training mix from a raw corpus: filter by language, deduplicate, decontaminate, resample.

Each stage filters the output of the previous stage and leaves all columns unchanged. The last
stage also upsamples documents and numbers the repeats in ``epoch``. Every stage drops rows with a
null ``doc_id``, treats rows with the same ``doc_id`` as one document, treats null text as empty,
and returns an empty result for empty input.

Usage: spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.llm.decontamination import find_benchmark_overlaps
from postpulse.llm.documents import (
    deduplicate_by_id,
    read_corpus_table,
    select_documents,
)
from postpulse.llm.exact_dedup import find_exact_copies
from postpulse.llm.jobs import SOURCE_WEIGHTS
from postpulse.llm.language_id import language_of_text, train_language_model
from postpulse.llm.mixing import document_sizes, plan_mix, apply_mix
from postpulse.llm.near_dedup import find_near_copies
from postpulse.sinks.files import write_parquet
from postpulse.storage import materialize_result, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents in other languages.

    Documents with no letters are also dropped. If no document has a label, the result is empty.
    """
    docs = deduplicate_by_id(docs)
    prediction = language_of_text(spark, train_language_model(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    docs = deduplicate_by_id(docs)
    duplicates = materialize_result(
        spark, lambda: find_exact_copies(docs).filter(~col("kept"))
    )
    return _exclude_documents(docs, duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs, find_near_copies(docs, similarity=0.8).filter(~col("kept"))
    )


def drop_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of an item in ``sf_dir``'s ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_documents(docs, find_benchmark_overlaps(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to distribute the original word count across sources by weight."""
    return apply_mix(docs, plan_mix(document_sizes(docs), SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and deleted as soon as
    the next stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = stages[-1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(stages[:-1]), sf_dir)
        )

    return run_stages(STAGES)


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return select_documents(docs, rejected, keep=False)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with scratch_scope(session):
        write_parquet(run(session, sys.argv[1]), sys.argv[2])
