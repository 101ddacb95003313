"""Tests for data mixing: source targets, the epoch cap and nested samples, on synthetic text."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from postpulse.llm.mixing import count_copies, document_sizes, plan_mix, apply_mix
from tests.llm.corpus import EDGE_CASE_ROWS, texts_by_id, documents, split_on_whitespace
from tests.support import assert_rows_equal, collect_rows

BUDGETS = (0.1, 0.35, 1.0, 5.0)

_rng = random.Random(3)
SOURCES = {"hot": 3000, "Zed": 200, "é": 5, "": 300, "😀": 150, "ｚ": 40, None: 100}
ROWS = [
    (n, "w " * _rng.randint(0, 40), source)
    for n, source in enumerate(
        name for name, count in SOURCES.items() for _ in range(count)
    )
] + [(9000, None, "wordless")]


def expected_targets(source_sizes, budget):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        remaining = budget * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS, "source string")
    sizes_df = document_sizes(docs)
    plan = plan_mix(sizes_df, (5, 2, 1), BUDGETS)
    return docs, plan, count_copies(sizes_df, plan).collect()


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampled_size_per_source_is_within_half_a_document_of_target(mix, budget):
    rows = [row for row in mix[2] if row.budget == budget]
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = expected_targets(source_sizes, budget)
    assert len(rows) == len(ROWS) and max(row.copies for row in rows) <= 3
    assert {row.source: row.source_size for row in rows} == dict(source_sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_smaller_budget_sample_is_subset_of_larger_budget_sample(mix):
    copies_by_id = defaultdict(list)
    for row in sorted(mix[2], key=lambda row: row.budget):
        copies_by_id[row.doc_id].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies_by_id.values())


def test_mixed_corpus_is_independent_of_partitioning(spark, mix, as_if_huge):
    docs = mix[0].repartition(5, "text")
    mixed_df = apply_mix(docs, plan_mix(document_sizes(docs), (5, 2, 1)))
    expected = [(r.doc_id, n) for r in mix[2] if r.budget == 1 for n in range(r.copies)]
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert_rows_equal(mixed_df.select("doc_id", "epoch"), expected)


def test_excludes_sources_missing_from_weight_mapping(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "c d", None), (3, "e f", "y")], "source string"
    )
    mixed_df = apply_mix(docs, plan_mix(document_sizes(docs), {"x": 2.0, None: 1.0}))
    assert sorted(collect_rows(mixed_df.select("doc_id"))) == [(1,), (1,), (2,)]


def test_document_sizes_handles_edge_case_rows(spark):
    docs = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], "source string")
    expected = [
        (doc_id, None, len(split_on_whitespace(text)))
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
    ]
    assert_rows_equal(document_sizes(docs), expected)


def test_rejects_negative_weights(mix):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(mix[0], (1, -1))
