"""Identify languages with unigram models over a fixed public subword vocabulary.

Each language assigns a probability to each token. A word's probability is the sum over all its
segmentations, computed with the forward algorithm on the word's lattice, so no single tokenization
biases the result towards a language. Training uses expectation maximization on those lattices.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from postpulse.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    list_array,
    concat_ranges,
    split_batches,
)
from postpulse.llm.documents import Batches, map_batches, map_texts, text_udf_column
from postpulse.llm.training import labelled_sample
from postpulse.llm.vocabulary import read_vocabulary
from postpulse.llm.words import split_words
from postpulse.storage import materialize, scratch_scope

UNDETERMINED = "und"

# Longer words are split into chunks of this size so that probabilities can't underflow a double.
_PART_BYTES = 32
_LATTICE_BYTES = 2**17
# Interpolation weights for the per-language, pooled and uniform distributions.
_OWN_SHARE = 0.98
_POOLED_SHARE = 0.019
_EVEN_SHARE = 0.001
# Allow any word to be a quotation or loanword, so a foreign passage can't outweigh a longer text.
_FOREIGN_SHARE = 0.1
# Longer words, as in scripts written without spaces, are weighted as multiple words.
_LONG_WORD_BYTES = 12


class PieceTrie:
    """Trie for vectorized matching of subword tokens at many start positions."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        token_ids = {token: token_id for token_id, token in enumerate(tokens)}
        prefixes = sorted(
            {token[:end] for token in token_ids for end in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(token_ids)
        self._moves = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._pieces = np.array([token_ids.get(prefix, -1) for prefix in prefixes])

    def matches(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked starts, ends and token ids for matches ending within ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = self._moves.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            token_ids = self._pieces[nodes]
            match_starts = starts[token_ids >= 0]
            yield np.stack(
                [match_starts, match_starts + length, token_ids[token_ids >= 0]]
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        lengths = np.diff(offsets)
        depth = (concat_ranges(np.zeros_like(lengths), lengths) % _PART_BYTES).astype(
            np.uint8
        )
        byte_to_chunk = np.cumsum(depth == 0) - 1
        bounds = np.append(np.flatnonzero(depth == 0), len(data))
        # Each chunk has one node before each byte and one after the last byte.
        self._nodes = len(data) + len(bounds) - 1
        self._first_nodes = bounds[:-1] + np.arange(len(bounds) - 1)
        self._last_nodes = self._first_nodes + np.diff(bounds)
        self._word_of_part = np.searchsorted(offsets, bounds[:-1], "right") - 1
        edges = np.hstack(list(trie.matches(data, bounds[byte_to_chunk + 1])))
        starts, ends, token_ids = edges.take(
            np.argsort(depth[edges[0]], kind="stable"), axis=1
        )
        chunk_ids = byte_to_chunk[starts]
        columns = starts + chunk_ids, ends + chunk_ids, token_ids, chunk_ids
        # Edges starting at the same depth never share a target, so their updates can be vectorized.
        step_offsets = [*np.flatnonzero(run_start_mask(depth[starts])), len(starts)]
        self._steps = [
            [column[a:b] for column in columns] for a, b in pairwise(step_offsets)
        ]

    def log_likelihoods(self, probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood given token ``probs``, over all its segmentations."""
        return np.bincount(
            self._word_of_part, np.log(self._forward(probs)[self._last_nodes])
        )

    def expected_counts(self, probs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return expected token counts, weighting each segmentation by its probability."""
        forward = self._forward(probs)
        backward = np.zeros(self._nodes)
        backward[self._last_nodes] = 1
        scale = word_counts[self._word_of_part] / forward[self._last_nodes]
        counts = np.zeros(len(probs))
        for sources, targets, token_ids, chunk_ids in reversed(self._steps):
            suffix_probs = probs[token_ids] * backward[targets]
            np.add.at(backward, sources, suffix_probs)
            np.add.at(
                counts, token_ids, forward[sources] * suffix_probs * scale[chunk_ids]
            )
        return counts

    def _forward(self, probs: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._nodes)
        forward[self._first_nodes] = 1
        for sources, targets, token_ids, _ in self._steps:
            forward[targets] += forward[sources] * probs[token_ids]
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models, with one row of token probabilities in ``chances`` per language."""

    languages: tuple[str, ...]
    trie: PieceTrie
    chances: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = split_words(texts, _normalize_words)
        word_logits = self._votes(words.distinct)
        text_logits = np.array(
            [
                np.bincount(words.rows, row[words.codes], len(texts))
                for row in word_logits
            ]
        )
        likelihoods = np.exp(text_logits - text_logits.max(axis=0))
        predictions = np.array(self.languages, object)[text_logits[:-1].argmax(axis=0)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = likelihoods[:-1].max(axis=0) / likelihoods.sum(axis=0)
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter

    def _votes(self, words: pa.Array) -> np.ndarray:
        """Return word log-likelihoods up to a constant: one row per language, one for unknown."""
        # A uniform background model represents all languages not seen in training.
        models = [*self.chances, np.full(self.trie.size, 1 / self.trie.size)]
        batch_logits = [np.empty((len(models), 0))]
        for batch in split_batches(
            [pa.record_batch({"word": words})], "word", _LATTICE_BYTES
        ):
            lattice = Lattice(batch["word"], self.trie)
            scores = np.array([lattice.log_likelihoods(probs) for probs in models])
            scores = np.exp(scores - scores.max(axis=0))
            smoothed = (1 - _FOREIGN_SHARE) * scores + _FOREIGN_SHARE * scores.mean(
                axis=0
            )
            lengths = pc.binary_length(batch["word"]).to_numpy()
            batch_logits.append(
                np.log(smoothed) * np.maximum(lengths / _LONG_WORD_BYTES, 1)
            )
        return np.hstack(batch_logits)


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 4000,
    iterations: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Train a unigram model per ``lang``, using at most ``max_examples`` documents in total.

    Rows with a null ``lang`` or ``doc_id`` are ignored, and duplicate rows count once.
    """
    trie = PieceTrie(read_vocabulary(vocabulary_path))
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    with scratch_scope(docs.sparkSession):
        sample = labelled_sample(docs, labels, max_examples)
        languages = tuple(sample.weights)
        model = LanguageModel(
            languages, trie, np.full((len(languages), trie.size), 1 / trie.size)
        )
        if languages:
            word_counts = _count_words(sample.rows.drop("doc_id"))
            for _ in range(iterations):
                model = replace(
                    model, chances=_smooth_counts(_expected_counts(word_counts, model))
                )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based on its full text.

    The score is the predicted language's probability. It is near 0 for text unlike any training
    language, and ties are broken by code point order. Text that is null or has no letters is
    ``UNDETERMINED`` with score 0, as is all text if the model has no languages. Ids pass through
    unchanged, including nulls and duplicates, and other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", language_of_text(docs.sparkSession, model).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def language_of_text(spark: SparkSession, model: LanguageModel) -> Column:
    """Return the ``identify_languages`` result as a struct column, for filtering without a join."""
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return text_udf_column(
        spark, lambda texts: broadcast_model.value.predict(texts), schema
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _count_words(examples: DataFrame) -> DataFrame:
    def extract_words(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, _normalize_words)
        return [list_array(words.distinct.take(words.codes), words.counts)]

    words = map_texts(examples, extract_words, "words array<string>")
    occurrences = words.select("label", explode("words").alias("word"))
    return materialize(occurrences.groupBy("label", "word").count())


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected token counts per language from the word counts in ``words`` (E-step)."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def compute_partial_counts(batches: Batches) -> Iterator[tuple]:
        languages = broadcast_model.value.languages
        probs = broadcast_model.value.chances
        counts = np.zeros_like(probs)
        for batch in split_batches(batches, "word", _LATTICE_BYTES):
            for label in batch["label"].unique():
                group = batch.filter(pc.equal(batch[0], label))
                row = languages.index(label.as_py())
                lattice = Lattice(group["word"], broadcast_model.value.trie)
                counts[row] += lattice.expected_counts(
                    probs[row], group["count"].to_numpy()
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        words, compute_partial_counts, "cell long, uses double"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    broadcast_model.destroy()
    counts = np.zeros_like(model.chances)
    counts.put(flat_indices.to_numpy(), totals.to_numpy())
    return counts


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (
        _OWN_SHARE * probs
        + _POOLED_SHARE * probs.mean(axis=0)
        + _EVEN_SHARE / counts.shape[1]
    )
