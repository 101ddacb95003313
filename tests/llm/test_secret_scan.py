"""Tests for secret detection by patterns and learned formats. All keys and passwords are fake."""

import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.arrays import flatten_bytes
from postpulse.llm.automata import infer_automaton
from postpulse.llm.secret_scan import LEARNED_KIND, learn_formats, scan_secrets
from postpulse.session import create_local_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows_equal, collect_rows

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "PassWord",
        "api_key",
        "APIKEY",
        "token",
        "to\u212aen",
        "\u017fecret",
        " = ",
        ":",
        '"',
        "'",
    ),
    *(
        "AKIA",
        "MADEUP12",
        "0123456789ab",
        "abc",
        "x.y=",
        " ",
        "\n",
        "é😀",
        "=",
        "token=",
    ),
]


def pattern_spans(text, whole_matches=False):
    matches = [
        (start, rule_index, {"kind": kind, "start": start, "end": match.end()})
        for rule_index, (kind, regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
        for start in [match.start(0 if whole_matches else group)]
    ]
    return [span for *_, span in sorted(matches)]


def key(rng, prefix, alphabet, length):
    return prefix + "".join(rng.choices(alphabet, k=length))


def likelihoods(automaton, strings):
    data, offsets = flatten_bytes(pa.array(strings))
    return automaton.log_likelihoods(data, offsets[:-1], offsets[1:])


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(200)))) for n in range(400)
    ]
    rows += [
        (500, f"é{LONG_TEXT} AKIA{'MADEUP12' * 2}"),
        (501, "ab" * 6),
        (502, "ab" * 6),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    pattern_spans_expr = f"filter(secrets, span -> span.kind != '{LEARNED_KIND}')"
    result_df = scan_secrets(docs, learn_formats(docs)).selectExpr(
        "doc_id", pattern_spans_expr
    )
    assert_rows_equal(
        result_df,
        [(doc_id, pattern_spans(text)) for doc_id, text in rows + EDGE_CASE_ROWS],
    )


def test_learned_formats_detect_keys_missed_by_patterns(spark):
    rng = random.Random(2)
    formats = [
        ("madeup_", string.ascii_letters + string.digits, 20),
        ("", "0123456789abcdef", 18),
    ]
    vendor_format = ("zz-live-", string.ascii_uppercase, 12)
    assignments = [
        f"{random_text(rng, 9)} token={key(rng, *rng.choice(formats))}"
        for _ in range(600)
    ]
    clean_texts = [
        f"{word} {word.upper()} {word.title()}. {key(rng, '', string.digits, 16)} {word}2024"
        for word in (random_text(rng, 4).replace(" ", "") for _ in range(600))
    ]
    bare_keys = [key(rng, *key_format) for key_format in [*formats, vendor_format] * 20]
    texts = [
        *(f"é see {secret}, then" for secret in bare_keys),
        *assignments,
        *clean_texts,
    ]
    known_keys = [("vendor", key(rng, *vendor_format)) for _ in range(200)] + [
        (None, "x"),
        ("odd", "é"),
    ]
    docs = documents(spark, enumerate(texts))
    learned_formats = learn_formats(
        docs, create_local_df(spark, known_keys, "kind string, value string")
    )
    detected_keys = [
        texts[doc_id][span["start"] : span["end"]]
        for doc_id, spans in sorted(collect_rows(scan_secrets(docs, learned_formats)))
        for span in spans
        if span["kind"] == LEARNED_KIND
    ]
    assert detected_keys == bare_keys


def test_state_merging_recovers_a_prefix_and_a_loop():
    rng = np.random.default_rng(3)
    suffixes = (rng.choice([*b"ac"], n - 1).tolist() for n in rng.geometric(0.5, 4000))
    strings = [b"ab" + bytes(suffix) for suffix in suffixes]
    automaton = infer_automaton(strings, b"abc", significance=0.001)
    # Two states for the prefix, one for the loop, and a fallback state for unseen transitions.
    assert len(automaton.successors) == 4
    probabilities = np.exp(likelihoods(automaton, ["ab", "abca", "ba"]))
    assert probabilities == pytest.approx([1 / 2, 1 / 32, 0], abs=0.02)
    all_strings = [
        "".join(chars)
        for length in range(11)
        for chars in product("abc", repeat=length)
    ]
    assert np.exp(likelihoods(automaton, all_strings)).sum() == pytest.approx(
        1, abs=0.01
    )


def test_handles_empty_input(spark):
    formats = learn_formats(documents(spark, []))
    assert_rows_equal(scan_secrets(documents(spark, []), formats), [])
    assert_rows_equal(
        scan_secrets(documents(spark, [(1, "a1b2c3d4e5f6a7b8")]), formats), [(1, [])]
    )
