"""Detect credentials using fixed regex patterns and formats learned from known credentials.

A candidate is any long run of characters that are valid in a key. Pattern matches serve as positive
examples, and plain words and numbers as negative examples. An automaton is inferred for each kind.
The remaining candidates are then classified by their likelihood under those formats, which detects
keys even without a prefix such as ``password=``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, min_by, pmod, xxhash64

from postpulse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    hash_strings,
    list_array,
    concat_ranges,
    split_batches,
)
from postpulse.llm.automata import Automaton, infer_automaton
from postpulse.llm.documents import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    text_or_empty,
)


class SecretPattern(NamedTuple):
    """A detection rule. The last group of ``regex`` is a secret if at least ``min_length`` long."""

    kind: str
    regex: bytes
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", rb"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", rb"([0-9a-f]{24,})", 24),
)
LEARNED_KIND = "learned"

_KINDS = [*(pattern.kind for pattern in PATTERNS), LEARNED_KIND]
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ALPHABET = b"".join(re.findall(_KEY_CHARACTER.encode(), bytes(range(128))))
_IS_KEY_CHARACTER = np.isin(np.arange(256), list(_ALPHABET))
_MIN_CANDIDATE_LENGTH = 12
_MAX_EXAMPLE_LENGTH = 256
_NON_SECRET_PATTERNS = {
    "word": "^[A-Za-z/_-]*[a-z][A-Za-z/_-]*$",
    "capitals": "^[A-Z/_-]+$",
    "number": "^[0-9+/_-]+$",
}


@dataclass(frozen=True)
class Formats:
    """Automata for ``secret`` and ``ordinary`` (non-secret) string formats, keyed by kind."""

    secret: dict[str, Automaton]
    ordinary: dict[str, Automaton]

    def log_odds(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each string's log-likelihood ratio of best secret to best non-secret format."""

        def max_log_likelihood(automata: dict[str, Automaton]) -> np.ndarray:
            scores = [
                automaton.log_likelihoods(data, starts, ends)
                for automaton in automata.values()
            ]
            return np.max([np.full(len(starts), -np.inf), *scores], axis=0)

        return max_log_likelihood(self.secret) - max_log_likelihood(self.ordinary)


def learn_formats(
    docs: DataFrame, credentials: DataFrame | None = None, *, max_examples: int = 1000
) -> Formats:
    """Infer formats from all of ``docs`` and any known ``credentials`` (``kind``, ``value``).

    Each kind is learned from at most ``max_examples`` distinct strings of up to 256 characters,
    sampled by hash. Nulls are ignored. If neither input contains credentials, no secret format is
    learned and a scan returns only pattern matches.
    """

    def sample_examples(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            for is_secret, kind, values in _labelled_candidates(batch["text"]):
                values = values.filter(
                    pc.less_equal(pc.binary_length(values), _MAX_EXAMPLE_LENGTH)
                )
                hashes = (hash_strings(values) >> 1).view(np.int64)
                order = np.lexsort((hashes, hashes % max_examples))
                selected = order[run_start_mask(hashes[order] % max_examples)]
                yield [is_secret] * len(selected), [kind] * len(selected), hashes[
                    selected
                ], values.take(selected)

    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    sampled = map_batches(
        texts, sample_examples, "is_secret boolean, kind string, lot long, value string"
    )
    if credentials is not None:
        is_valid = col("value").rlike(
            rf"\A{_KEY_CHARACTER}{{1,{_MAX_EXAMPLE_LENGTH}}}\z"
        )
        valid_credentials = credentials.filter(is_valid & col("kind").isNotNull())
        sampled = sampled.union(
            valid_credentials.select(lit(True), "kind", xxhash64("value"), "value")
        )
    # Keep the value with the minimum hash per kind and bucket, so partitioning cannot affect the sample.
    buckets = sampled.groupBy("is_secret", "kind", pmod("lot", max_examples))
    examples = {True: defaultdict(list), False: defaultdict(list, random=[])}
    for is_secret, kind, _, value in buckets.agg(min_by("value", "lot")).collect():
        examples[is_secret][kind].append(value.encode())
    secret, ordinary = (
        {
            kind: infer_automaton(values, _ALPHABET)
            for kind, values in sorted(by_kind.items())
        }
        for by_kind in examples.values()
    )
    return Formats(secret, ordinary)


def scan_secrets(
    docs: DataFrame,
    formats: Formats,
    *,
    min_log_odds: float = 12.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan the full text of every row in ``docs``, returning ``doc_id`` and ``secrets``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Secrets are sorted by start, then by their order in ``PATTERNS``. Matches of one pattern are
    leftmost and never overlap; matches of different patterns may. A candidate that overlaps no
    match is reported as ``LEARNED_KIND`` if it scores at least ``min_log_odds`` under ``formats``.
    With ``whole_matches``, the span of an assigned value includes its prefix, e.g. ``password=``.

    A null or empty text has no secrets. IDs pass through unchanged, including nulls and duplicates,
    and other columns are ignored.
    """
    formats_bc = docs.sparkSession.sparkContext.broadcast(formats)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(texts)
        matches = _find_pattern_matches(texts, offsets)
        starts, ends = _find_candidate_spans(data, offsets, matches)
        is_secret = formats_bc.value.log_odds(data, starts, ends) >= min_log_odds
        learned = np.stack(
            [np.full(len(starts), _KINDS.index(LEARNED_KIND)), starts, ends]
        )[:, is_secret]
        spans = np.hstack([matches[[0, 3 if whole_matches else 1, 2]], learned])
        kinds, starts, ends = spans[:, np.lexsort(spans[:2])]
        rows = np.searchsorted(offsets, starts, "right") - 1
        # Convert to code point offsets. Secrets are ASCII, so only preceding text can be multibyte.
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        extra_bytes = np.searchsorted(continuations, starts) - np.searchsorted(
            continuations, offsets[rows]
        )
        shift = offsets[rows] + extra_bytes
        fields = [pa.array(_KINDS).take(kinds), starts - shift, ends - shift]
        secrets = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return [list_array(secrets, np.bincount(rows, minlength=len(texts)))]

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs.select("doc_id", "text"), scan_batch, schema)


def _find_pattern_matches(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a ``(4, n)`` array of pattern index, secret start, secret end and full match start.

    Positions are byte offsets into the flattened batch.
    """
    matches = []
    for pattern_idx, (_, regex, min_length) in enumerate(PATTERNS):
        # Prefilter with Arrow's linear-time regex engine, so few texts are searched for positions.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, regex)
        ).to_pylist():
            for match in re.finditer(regex, texts[row].as_buffer().to_pybytes()):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    base = offsets[row]
                    matches.append(
                        (pattern_idx, base + start, base + end, base + match.start())
                    )
    return np.array(matches, np.int64).reshape(-1, 4).T


def _find_candidate_spans(
    data: np.ndarray, offsets: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of long runs of key characters that do not overlap ``matches``."""
    is_key_char = _IS_KEY_CHARACTER[data]
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = is_key_char[1:] & is_key_char[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(is_key_char & ~continues[:-1])
    ends = np.flatnonzero(is_key_char & ~continues[1:])
    is_long = ends + 1 - starts >= _MIN_CANDIDATE_LENGTH
    starts, ends = starts[is_long], ends[is_long] + 1
    num_started = np.searchsorted(np.sort(matches[1]), ends)
    num_ended = np.searchsorted(np.sort(matches[2]), starts, "right")
    return starts[num_started == num_ended], ends[num_started == num_ended]


def _labelled_candidates(texts: pa.Array) -> Iterator[tuple[bool, str, pa.Array]]:
    """Yield ``(is_secret, kind, values)`` for each kind of training example."""
    data, offsets = flatten_bytes(texts)

    def extract_strings(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return binary_array(
            data[concat_ranges(starts, ends - starts)], ends - starts
        ).cast(pa.string())

    matches = _find_pattern_matches(texts, offsets)
    for pattern_idx, pattern in enumerate(PATTERNS):
        values = extract_strings(*matches[1:3, matches[0] == pattern_idx])
        parts = pc.split_pattern_regex(values, "[.=]").flatten()
        is_long = pc.greater_equal(pc.binary_length(parts), _MIN_CANDIDATE_LENGTH)
        yield True, pattern.kind, parts.filter(is_long)
    unmatched = extract_strings(*_find_candidate_spans(data, offsets, matches)).unique()
    for kind, regex in _NON_SECRET_PATTERNS.items():
        yield False, kind, unmatched.filter(pc.match_substring_regex(unmatched, regex))
