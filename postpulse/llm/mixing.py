"""Mix sources to target weights using hash-based sampling on document ids.

A source sampled at 1.4 times its size contributes every document once, plus a second copy of those
whose hash is below a threshold. The threshold is found from word count histograms by source and
hash bucket: only the bucket where the cumulative sum crosses the target is subdivided, until it
contains one document. Documents are never sorted. All budgets use the same hash order, so the mix
for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postpulse.llm.arrays import flatten_bytes
from postpulse.llm.documents import map_texts, deduplicate_by_id
from postpulse.operators.joins import null_safe_join, skew_join
from postpulse.operators.ordering import with_row_numbers
from postpulse.session import create_local_df
from postpulse.storage import materialize, materialize_result

_HASH_BITS = 60
_BUCKET_BITS = 10
_MIX_KEY = ("source", "budget")

type Weights = Mapping[str | None, float] | Sequence[float]


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count, 0 for null).

    Null and duplicate ids are handled as in ``deduplicate_by_id``, and other columns are ignored.
    """
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", col("source").cast("string"), "text")
    )
    return materialize(map_texts(unique_docs, _count_words, "size long"))


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    *,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for each source and budget from the output of ``document_sizes``.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin
    to the sources in code point order, nulls last. A budget is a multiple of the total word count.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight to the other sources, up to their own caps.

    Returns one row per ``source`` and ``budget``, with ``source_size`` and ``target`` in words and
    the ``epochs``, ``threshold`` and ``seed`` that meet the target to within half a document. Null
    is a valid source, a source with no words gets target 0, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError("a mix needs weights and budgets, and none may be negative")

    def build_plan() -> DataFrame:
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _with_weights(totals, weights)
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        targets = reduce(
            DataFrame.union,
            [_allocate_budget(sources, budget, max_epochs) for budget in set(budgets)],
        ).withColumns({"epochs": epochs, "seed": lit(seed)})
        remainder = col("target") - col("epochs") * col("source_size")
        partial_epochs = targets.filter(remainder > 0).select(
            *_MIX_KEY, remainder.alias("missing")
        )
        thresholds = _find_hash_thresholds(
            sizes.withColumn("seed", lit(seed)), partial_epochs
        )
        return null_safe_join(targets, thresholds, _MIX_KEY, "left").fillna(
            {"threshold": 0}
        )

    return materialize_result(sizes.sparkSession, build_plan)


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents to ``plan`` by source and compute ``copies`` per document and budget."""
    copies = col("epochs") + (_hash_position() < col("threshold")).cast("int")
    joined = skew_join(sizes, plan, ["source"], nulls_match=True)
    return joined.withColumn("copies", copies).drop("epochs", "threshold", "seed")


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return the mixed corpus by resampling ``docs`` according to the ``plan`` for ``budget``.

    Adds an ``epoch`` column that numbers each document's copies from 0, replacing any existing one.
    """
    unique_docs = deduplicate_by_id(docs).select(
        "doc_id", col("source").cast("string"), struct("*").alias("row")
    )
    sampled = count_copies(unique_docs, plan.filter(col("budget") == budget)).filter(
        col("copies") > 0
    )
    doc_cols = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    ]
    epoch = explode(sequence(lit(0), col("copies").cast("int") - 1))
    return sampled.select(*doc_cols, epoch.alias("epoch"))


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_boundary = np.append(True, is_whitespace)
    after_boundary[offsets] = True
    return [
        np.diff(
            np.searchsorted(
                np.flatnonzero(after_boundary[:-1] & ~is_whitespace), offsets
            )
        )
    ]


def _hash_position() -> Column:
    """Return the seeded hash of ``doc_id`` that determines the sampling order."""
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("bigint"), "seed"), 64 - _HASH_BITS
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return materialize(
            null_safe_join(sources, weights_df, ["source"], "left").fillna(
                {"weight": 0}
            )
        )
    weight_array = lit([float(weight) for weight in weights])
    weight = weight_array[((col("row_number") - 1) % len(weights)).cast("int")]
    numbered = with_row_numbers(sources, [asc_nulls_last("source")])
    return numbered.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing capped sources' excess (water-filling)."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        estimate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            target = least(cap, col("weight") * words_per_weight)
            allocation_cols = {"budget": lit(float(budget)), "target": target}
            return sources.withColumns(allocation_cols).drop("weight")
        words_per_weight = estimate


def _find_hash_thresholds(sizes: DataFrame, pending: DataFrame) -> DataFrame:
    """Find the hash threshold that samples the ``missing`` word count per source and budget."""
    pending = pending.withColumn("prefix", lit(0).cast("bigint"))
    results = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = sizes.filter(col("size") > 0).withColumns(
            {
                "prefix": shiftright(_hash_position(), shift + _BUCKET_BITS),
                "bucket": shiftright(_hash_position(), shift),
            }
        )
        bucket_window = Window.partitionBy(*_MIX_KEY).orderBy("bucket")
        preceding_words = F.sum("words").over(bucket_window) - col("words")
        boundaries = materialize(
            skew_join(bucketed, pending, ["source", "prefix"], nulls_match=True)
            .groupBy(*_MIX_KEY, "missing", "bucket")
            .agg(F.sum("size").alias("words"), count("*").alias("documents"))
            .withColumn("missing", col("missing") - preceding_words)
            .filter((col("missing") >= 0) & (col("missing") < col("words")))
        )
        is_resolved = (col("documents") == 1) | lit(shift == 0)
        round_up = (2 * col("missing") >= col("words")).cast("int")
        threshold = shiftleft(col("bucket") + round_up, shift)
        results.append(
            boundaries.filter(is_resolved).select(
                *_MIX_KEY, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~is_resolved).select(
            *_MIX_KEY, "missing", col("bucket").alias("prefix")
        )
        if not pending.count():
            break
    return reduce(DataFrame.union, results)
