"""Sample labelled documents for classifier training and evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    make_valid_utf8,
    map_from_arrays,
    xxhash64,
)

from postpulse.llm.documents import text_or_empty
from postpulse.storage import materialize

MAX_LABELS = 1000


class TrainingSample(NamedTuple):
    """Materialized ``rows`` of ``doc_id``, ``label`` and ``text``, with the row count.

    Weighting each row by its label's entry in ``weights`` restores the original class distribution.
    """

    rows: DataFrame
    size: int
    weights: dict


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, using a CRC32 of its ID that any tool can reproduce."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows where ``column`` is 0 or 1."""
    label = col(column).try_cast("int")
    return labels.filter(label.isin(0, 1)).select("doc_id", label.alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> TrainingSample:
    """Draw a stratified sample of at most ``max_examples`` labelled documents by hashing their IDs.

    Each class contributes about the same number of examples, or all it has, so rare classes stay
    represented. Null labels and labels without a matching document are ignored.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        labels.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    class_size = map_from_arrays(
        lit(list(label_counts)), lit(list(label_counts.values()))
    )[col("label")]
    # Approximate the row's rank in a random ordering of its class.
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * (
        class_size if label_counts else 0
    )
    sampled_labels_df = (
        labels.filter(approx_rank < max_examples)
        .orderBy(approx_rank, "label")
        .limit(max_examples)
    )
    sample_df = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(make_valid_utf8(text_or_empty())).alias("text"))
    )
    sample_counts = dict(sample_df.groupBy("label").count().collect())
    size = sum(sample_counts.values())
    population = sum(label_counts[label] for label in sample_counts)
    weights = {
        label: label_counts[label] / population * size / sample_counts[label]
        for label in sorted(sample_counts)
    }
    return TrainingSample(sample_df, size, weights)
