"""Score toxicity by comparing compressed sizes under a toxic and a non-toxic dictionary.

A toxic document is mostly benign prose, so a dictionary of its most frequent strings would be too.
The toxic Zstandard dictionary is therefore built from the word windows that discriminate toxic
examples, and the non-toxic (``ordinary``) one from the most frequent windows of the other examples.
Every window of a text is compressed with both. Substrings also match, so unseen variants of a known
word are detected.

A holdout set calibrates the compression savings needed to flag a window (an alarm), and maps the
alarm density of a text's most toxic passage to a probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, inline, length, pmod, xxhash64

from postpulse.llm.arrays import (
    GOLDEN_RATIO,
    as_bytes,
    list_array,
    lengths_to_offsets,
    sigmoid,
)
from postpulse.llm.documents import map_texts
from postpulse.llm.training import binary_labels, labelled_sample
from postpulse.llm.words import TokenizedTexts, bare, split_words
from postpulse.storage import materialize, scratch_scope

_CANDIDATE_THRESHOLDS = np.linspace(0.1, 1, 10)
_FALSE_POSITIVE_RATE = 0.01
_PASSAGE_WINDOWS = 200
_SHORT_PASSAGE_ALLOWANCE = 50

# A window is a toxic candidate if it is at least _MIN_LIFT times as frequent in toxic text. The
# false discovery rate caps the fraction selected by chance, which only affects rare windows.
_MIN_LIFT = 10
_FALSE_DISCOVERY_RATE = 0.05
_RARE_COUNT = 100
_MAX_ENTRY_LENGTH = 100

# Delimiters around every window. A non-toxic word that is a suffix of a toxic one must encode the
# opening delimiter as literals, which costs enough to survive rounding to whole bytes.
_OPENING, _CLOSING = b"\x01\x02", b"\x03"
# Zstandard stores tiny inputs uncompressed and doesn't search an input's last bytes for matches.
_PADDING = bytes(24)
# Zstandard also doesn't index the first and last bytes of a dictionary.
_MARGIN = b"\n" * 8
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 4,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 20,
}
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Dictionaries:
    """Toxic and non-toxic dictionary entries, for sliding windows of ``window_words`` words."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    window_words: int

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return each window's relative size reduction with the toxic vs. non-toxic dictionary.

        Sizes exclude the fixed overhead of a perfect match, so a perfect match scores 1.
        """
        if not self.toxic:
            return np.zeros(len(windows))
        perfect_match = self.toxic[0].encode()
        frames = [
            _add_delimiters(window) + _PADDING
            for window in (*as_bytes(windows), perfect_match)
        ]
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(entries).compress, frames)),
                np.int64,
                len(frames),
            )
            for entries in (self.toxic, self.ordinary)
        )
        return (
            (ordinary_sizes - toxic_sizes)
            / np.maximum(ordinary_sizes - toxic_sizes[-1], 3)
        )[:-1]

    def alarms(self, texts: pa.Array, thresholds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each text's window count, and its alarm count and peak density per threshold."""
        windows = _sliding_windows(texts, self.window_words)
        savings = self.savings(windows.distinct)[windows.codes]
        totals, peaks = np.zeros((2, len(thresholds), len(texts)))
        for total, peak, threshold in zip(totals, peaks, thresholds):
            flagged = np.flatnonzero(savings >= threshold)
            row_indices = windows.rows[flagged]
            ends = np.minimum(
                flagged + _PASSAGE_WINDOWS,
                lengths_to_offsets(windows.counts)[row_indices + 1],
            )
            np.add.at(total, row_indices, 1)
            np.maximum.at(
                peak,
                row_indices,
                np.searchsorted(flagged, ends) - np.arange(len(flagged)),
            )
        passage_lengths = np.minimum(
            windows.counts + _SHORT_PASSAGE_ALLOWANCE, _PASSAGE_WINDOWS
        )
        return (
            windows.counts,
            totals.T,
            np.log1p(peaks * _PASSAGE_WINDOWS / passage_lengths).T,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of alarm densities: one weight per threshold, followed by the intercept."""

    dictionaries: Dictionaries
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        *_, densities = self.dictionaries.alarms(texts, self.thresholds)
        return sigmoid(densities @ self.weights[:-1] + self.weights[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    window_words: int = 1,
    dictionary_windows: int = 10_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Each dictionary holds up to ``dictionary_windows`` windows of ``window_words`` words and at most
    100 characters, lowercased and stripped of punctuation. Wider windows capture phrases but weaken
    the signal from individual words.

    Other label values are ignored, duplicate labels count once, and a document with both labels
    counts in both classes. If no window is discriminative, every text scores roughly the toxic
    base rate, or 0.5 if there are no examples.
    """
    with scratch_scope(docs.sparkSession):
        sample = labelled_sample(docs, binary_labels(labels, "toxic"), max_examples)
        examples_df = sample.rows.withColumn(
            "held_back", pmod(xxhash64("text"), 3) == 0
        )
        counts_df = _count_contexts(examples_df.drop("doc_id"), window_words)
        calibration_dicts, final_dicts = (
            Dictionaries(
                *_select_dictionary_windows(df, dictionary_windows), window_words
            )
            for df in (counts_df.filter(~col("held_back")), counts_df)
        )
        return ToxicityModel(
            final_dicts,
            *_calibrate(
                examples_df.filter("held_back"), calibration_dicts, sample.weights
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row of ``docs``.

    The score comes from the most toxic passage, so a long text doesn't dilute it. Null or empty
    texts score the same as any text without alarms. IDs pass through unchanged, including nulls
    and duplicates, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df,
        lambda texts: [broadcast_model.value.probabilities(texts)],
        "score double",
    )


def _add_delimiters(window: bytes) -> bytes:
    return _OPENING + window + _CLOSING


def _build_compressor(windows: tuple[str, ...]) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    content = (
        _MARGIN
        + b"".join(_add_delimiters(window.encode()) for window in windows)
        + _MARGIN
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _sliding_windows(texts: pa.Array, width: int) -> TokenizedTexts:
    """Return one window starting at each word, truncated at the end of its text."""
    words = split_words(texts, bare)
    if width == 1:
        return words
    ends = lengths_to_offsets(words.counts)[words.rows + 1]
    positions = (np.arange(len(words.codes)) + offset for offset in range(width))
    codes = (
        pa.array(words.codes.take(pos, mode="clip"), mask=pos >= ends)
        for pos in positions
    )
    separator = pa.scalar(" ", words.distinct.type)
    encoded = pc.binary_join_element_wise(
        *map(words.distinct.take, codes), separator, null_handling="skip"
    ).dictionary_encode()
    return words._replace(distinct=encoded.dictionary, codes=encoded.indices.to_numpy())


def _count_contexts(examples_df: DataFrame, width: int) -> DataFrame:
    """Count the distinct contexts of each ``window``, by ``label`` and ``held_back``.

    With raw occurrence counts, duplicates of one toxic document would mark all its words as toxic.
    """

    def extract_contexts(texts: pa.Array) -> list[pa.Array]:
        windows = _sliding_windows(texts, width)
        hashes = windows.hashes()
        same_text = windows.rows[1:] == windows.rows[:-1]
        context = np.zeros_like(hashes)
        context[1:] += hashes[:-1] * same_text * GOLDEN_RATIO
        context[:-1] += hashes[1:] * same_text
        fields = [windows.distinct.take(windows.codes), context.view(np.int64)]
        pairs = pa.StructArray.from_arrays(fields, ["window", "context"])
        return [list_array(pairs, windows.counts)]

    contexts_df = map_texts(
        examples_df,
        extract_contexts,
        "found array<struct<window: string, context: long>>",
    )
    return materialize(
        contexts_df.select("label", "held_back", inline("found"))
        .filter(length("window") <= _MAX_ENTRY_LENGTH)
        .groupBy("window", "context", "label")
        .agg(bool_and("held_back").alias("held_back"))
        .groupBy("window", "label", "held_back")
        .count()
    )


def _select_dictionary_windows(
    counts_df: DataFrame, limit: int
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Select the toxic and non-toxic dictionary entries, ordered with the most useful last."""
    totals = dict(counts_df.groupBy("label").sum("count").collect())
    if len(totals) < 2:
        return (), ()
    base_rate = totals[1] / sum(totals.values())
    windows_df = materialize(
        counts_df.groupBy("window").agg(
            F.sum(col("count") * col("label")).alias("toxic"),
            F.sum(col("count") * (1 - col("label"))).alias("ordinary"),
        )
    )
    toxic = col("toxic")
    ordinary = col("ordinary")
    log_odds = _lift_log_odds(toxic, ordinary, base_rate).alias("evidence")
    has_min_lift = toxic * (1 - base_rate) >= _MIN_LIFT * ordinary * base_rate
    candidates = windows_df.filter(has_min_lift).select("window", log_odds)
    candidates = candidates.orderBy(desc("evidence"), "window").take(limit)
    rare_counts_df = (
        windows_df.filter(toxic + ordinary < _RARE_COUNT)
        .groupBy(toxic + ordinary)
        .count()
    )
    null_log_odds, expected_counts = _null_distribution(
        dict(rare_counts_df.collect()), base_rate
    )
    false_positives = [
        expected_counts[null_log_odds >= row.evidence].sum() for row in candidates
    ]
    cutoff = max(
        (
            n
            for n, fp in enumerate(false_positives, 1)
            if fp <= _FALSE_DISCOVERY_RATE * n
        ),
        default=0,
    )
    common_df = windows_df.filter(~has_min_lift & (ordinary > 1)).orderBy(
        ordinary.desc(), "window"
    )
    return (
        tuple(row.window for row in reversed(candidates[:cutoff])),
        tuple(row.window for row in reversed(common_df.take(limit))),
    )


def _lift_log_odds[Count](toxic: Count, ordinary: Count, base_rate: float) -> Count:
    """Return the log-odds that a window with these counts has ``_MIN_LIFT`` rather than no lift."""
    return toxic * math.log(_MIN_LIFT) - (toxic + ordinary) * math.log1p(
        (_MIN_LIFT - 1) * base_rate
    )


def _null_distribution(
    windows_by_count: dict[int, int], base_rate: float
) -> np.ndarray:
    """Return two rows: log-odds values and their expected window counts under random labels."""
    outcomes = [
        (
            _lift_log_odds(k, n - k, base_rate),
            num_windows * math.comb(n, k) * base_rate**k * (1 - base_rate) ** (n - k),
        )
        for n, num_windows in windows_by_count.items()
        for k in range(n + 1)
        if k * (1 - base_rate) >= _MIN_LIFT * (n - k) * base_rate
    ]
    return np.array(outcomes).reshape(-1, 2).T


def _calibrate(
    holdout_df: DataFrame, dictionaries: Dictionaries, label_weights: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Select thresholds with a low false positive rate and fit weights for their alarm densities.

    Thresholds with a negative weight are dropped, so an alarm never lowers a score.
    """

    def extract_features(texts: pa.Array) -> list:
        window_counts, alarm_counts, densities = dictionaries.alarms(
            texts, _CANDIDATE_THRESHOLDS
        )
        return [window_counts, alarm_counts.tolist(), densities.tolist()]

    schema = "windows long, totals array<double>, densities array<double>"
    features = map_texts(
        holdout_df.select("label", "text"), extract_features, schema
    ).toArrow()
    labels = features["label"].to_numpy()
    window_counts = features["windows"].to_numpy()
    alarm_counts, densities = (
        pc.list_flatten(features[name])
        .to_numpy()
        .reshape(-1, len(_CANDIDATE_THRESHOLDS))
        for name in ("totals", "densities")
    )
    false_positive_rates = alarm_counts[labels == 0].sum(axis=0) / max(
        window_counts[labels == 0].sum(), 1
    )
    first_index = np.count_nonzero(false_positive_rates[:-1] > _FALSE_POSITIVE_RATE)
    sample_weights = np.array([label_weights[label] for label in labels])
    selected = np.arange(first_index, len(_CANDIDATE_THRESHOLDS))
    while True:
        coefficients = _fit_logistic(densities[:, selected], labels, sample_weights)
        if (coefficients[:-1] >= 0).all():
            return _CANDIDATE_THRESHOLDS[selected], coefficients
        selected = np.delete(selected, coefficients[:-1].argmin())


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method; return coefficients, intercept last."""
    features = np.column_stack([features, np.ones(len(features))])
    coefficients = np.zeros(features.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + penalty @ coefficients
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
