"""Jobs that apply one operator to a corpus directory and return per-document results.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``conversations``. Jobs report texts as digests; use the operators to get the full texts and spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    length,
    sha2,
    size,
    transform,
)

from postpulse.llm import mixing, quality, secret_scan, toxicity
from postpulse.llm.decontamination import find_benchmark_overlaps
from postpulse.llm.documents import read_corpus_table
from postpulse.llm.exact_dedup import find_exact_copies
from postpulse.llm.language_id import identify_languages, train_language_model
from postpulse.llm.near_dedup import find_near_copies
from postpulse.llm.suffix_dedup import remove_repeated_passages
from postpulse.llm.training import in_fold

# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    return remove_repeated_passages(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the size of the corpus."""
    sizes = mixing.document_sizes(_read_documents(spark, data_dir))
    sampled_words = col("size") * col("copies")
    return mixing.count_copies(sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item and report their maximum coverage."""
    docs = _read_documents(spark, data_dir)
    overlaps = find_benchmark_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
        .select(
            "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "coverage"
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    steps = quality.train_quality_model, quality.score_quality
    return _classify(spark, data_dir, *steps, held_out=in_fold(3, 1), cutoff=0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a quarter of the labels for evaluation."""
    steps = toxicity.train_toxicity_model, toxicity.score_toxicity
    return _classify(spark, data_dir, *steps, held_out=in_fold(4, 2), cutoff=0.3)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the document to keep in each group of exact duplicates, ignoring whitespace."""
    return find_exact_copies(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the fixed-pattern matches."""
    docs = _read_documents(spark, data_dir)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.LEARNED_KIND
    )
    formats = secret_scan.learn_formats(docs)
    return secret_scan.scan_secrets(docs, formats, whole_matches=True).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in secret_scan.PATTERNS],
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.LEARNED_KIND),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_copies(_read_documents(spark, data_dir), similarity=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _classify[Model](
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame, DataFrame], Model],
    score_fn: Callable[[DataFrame, Model], DataFrame],
    held_out: Column,
    cutoff: float,
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    model = train_fn(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= cutoff).cast("int")
    return score_fn(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
