"""Score text quality with logistic regression on hashed word n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches"). Training runs in parallel on shards of the examples, and the optimizer states are
averaged after every epoch. The L1 penalty leaves most weights at exactly zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from postpulse.llm.arrays import (
    run_start_mask,
    hash_strings,
    lengths_to_offsets,
    sigmoid,
    split_batches,
)
from postpulse.llm.documents import SLICE_BYTES, Batches, map_batches, map_texts
from postpulse.llm.training import TrainingSample, binary_labels, labelled_sample
from postpulse.llm.words import TokenizedTexts, bare, split_words
from postpulse.storage import scratch_scope

_EXAMPLES_PER_SHARD = 1250
_BIAS_INDEX = 0


@dataclass(frozen=True)
class Features:
    """Counts of n-grams of up to ``max_n`` words, hashed into ``2 ** bits`` features.

    Each word has three representations: its normalized spelling, its shape (capitalization and
    punctuation), and whether it repeats the previous word. The last two generalize to words and
    languages missing from the training data.
    """

    max_n: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's row and feature index, and each text's normalization factor."""
        words = split_words(texts)
        rows, indices = [], []
        for representation in _word_representations(words):
            for n in range(1, self.max_n + 1):
                starts, hashes = words.ngrams(representation, n)
                rows.append(words.rows[starts])
                indices.append(
                    np.maximum(hashes >> 64 - self.bits, _BIAS_INDEX + 1).view(np.int64)
                )
        return (
            np.concatenate(rows),
            np.concatenate(indices),
            np.maximum(words.counts, 1) ** -0.5,
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state has two rows: adjusted and squared gradient sums."""

    alpha: float = 0.1
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def updated(
        self, state: np.ndarray, values: np.ndarray, label: int, sample_weight: float
    ) -> np.ndarray:
        """Return the ``state`` of an example's active features after one training step."""
        weights = self.weights(state)
        gradient = sample_weight * (sigmoid((weights * values).sum()) - label) * values
        rate_change = (np.sqrt(state[1] + gradient**2) - np.sqrt(state[1])) / self.alpha
        return state + [gradient - rate_change * weights, gradient**2]


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    features: Features
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality, using a sparse dot product."""
        rows, indices, scales = self.features.of(texts)
        dot_products = np.bincount(rows, self.weights[indices], len(texts)) * scales
        return sigmoid(dot_products + self.weights[_BIAS_INDEX])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    epochs: int = 3,
    features: Features = Features(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels are ignored, duplicate labels count once, and a document with both labels counts
    toward both classes. With no training examples, the model scores every text 0.5.
    """
    state = np.zeros((2, 2**features.bits))
    with scratch_scope(docs.sparkSession):
        sample = labelled_sample(docs, binary_labels(labels, "quality"), max_examples)
        for epoch in range(epochs if sample.size else 0):
            state = state + _mean_state_update(sample, state, epoch, features, ftrl)
    return QualityModel(features, ftrl.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score the full text of every row in ``docs``, returning ``doc_id`` and ``score`` (0 to 1).

    A null or empty text is scored on the bias alone. IDs pass through unchanged, including nulls
    and duplicates, and other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df, lambda texts: [model_bc.value.probabilities(texts)], "score double"
    )


def _word_representations(words: TokenizedTexts) -> Iterator[np.ndarray]:
    yield hash_strings(bare(words.distinct))[words.codes]
    punctuation = pc.replace_substring_regex(
        words.distinct, r"[\pL\pM\pN]+", ""
    ).dictionary_encode()
    shapes = hash_strings(punctuation.dictionary)[punctuation.indices.to_numpy()]
    for case_predicate in (pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = shapes * 2 + case_predicate(words.distinct).to_numpy(
            zero_copy_only=False
        )
    yield shapes[words.codes]
    yield run_start_mask(words.rows, words.codes) + np.uint64(1)


def _mean_state_update(
    sample: TrainingSample,
    initial_state: np.ndarray,
    epoch: int,
    features: Features,
    ftrl: Ftrl,
) -> np.ndarray:
    """Train each shard for one epoch from ``initial_state`` and return the mean state delta."""
    num_shards = math.ceil(sample.size / _EXAMPLES_PER_SHARD)
    state_bc = sample.rows.sparkSession.sparkContext.broadcast(initial_state)
    label_weights = sample.weights

    def train_shard(batches: Batches) -> Iterator[tuple]:
        state = state_bc.value.copy()
        for batch in split_batches(batches, "text", SLICE_BYTES):
            vectors = _sparse_vectors(features, batch["text"])
            for (indices, values), label in zip(vectors, batch["label"].to_pylist()):
                state[:, indices] = ftrl.updated(
                    state[:, indices], values, label, label_weights[label]
                )
        changed_indices = np.flatnonzero((state != state_bc.value).any(axis=0))
        yield changed_indices, *(state - state_bc.value)[:, changed_indices]

    shuffle_key = xxhash64("doc_id", "label", lit(epoch))
    sharded = sample.rows.repartitionById(
        num_shards, pmod(shuffle_key, num_shards).cast("int")
    )
    deltas = map_batches(
        sharded.sortWithinPartitions(shuffle_key),
        train_shard,
        "slot long, z double, n double",
    )
    indices, *delta_sums = deltas.groupBy("slot").sum("z", "n").toArrow().columns
    state_bc.destroy()
    mean_delta = np.zeros_like(initial_state)
    mean_delta[:, indices.to_numpy()] = [
        column.to_numpy() / num_shards for column in delta_sums
    ]
    return mean_delta


def _sparse_vectors(
    features: Features, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices and their values, including the bias term."""
    rows, indices, scales = features.of(texts)
    indices = indices[np.argsort(rows, kind="stable")]
    bounds = pairwise(lengths_to_offsets(np.bincount(rows, minlength=len(texts))))
    for (start, end), scale in zip(bounds, scales):
        distinct, counts = np.unique(indices[start:end], return_counts=True)
        yield np.append(distinct, _BIAS_INDEX), np.append(counts * scale, 1.0)
