"""Tests that merge-tree deduplication matches dict-based grouping. All texts are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from postpulse.llm import exact_dedup
from postpulse.llm.exact_dedup import find_exact_copies
from tests.llm.corpus import EDGE_CASE_ROWS, texts_by_id, documents, split_on_whitespace
from tests.support import assert_rows_equal

_rng = random.Random(4)
ROWS = EDGE_CASE_ROWS + [
    (
        n,
        _rng.choice(["", " ", "\r\n"]).join(
            "hot" if n % 3 == 0 else f"é{_rng.randrange(700)}"
        ),
    )
    for n in _rng.sample(range(2000), 2000)
]


def brute_force(normalize=lambda text: "".join(split_on_whitespace(text))):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(ROWS).items():
        groups[sha256(normalize(text).encode()).hexdigest()].append(
            (-len(text), doc_id)
        )
    return [
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], digest)
        for digest, members in groups.items()
        for _, doc_id in members
    ]


@pytest.mark.parametrize(
    "tree", [{}, {"fan_in": 2}, {"fan_in": 4, "node_rows": 100}], ids=str
)
def test_result_is_independent_of_merge_tree_shape(spark, tree):
    assert_rows_equal(find_exact_copies(documents(spark, ROWS), **tree), brute_force())


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: shiftleft(xxhash64(text), 62)
    )
    assert_rows_equal(
        find_exact_copies(documents(spark, ROWS), fan_in=2), brute_force()
    )


def test_supports_whitespace_sensitive_matching(spark):
    assert_rows_equal(
        find_exact_copies(documents(spark, ROWS), ignore_blanks=False), brute_force(str)
    )
