"""Tests that near-duplicate clusters match an all-pairs comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import near_dedup
from postpulse.llm.arrays import flatten_bytes
from postpulse.llm.components import connected_components
from postpulse.llm.near_dedup import find_near_copies
from postpulse.llm.odd_sketch import (
    SAMPLES,
    SKETCH_BITS,
    Sketcher,
    pairwise_hamming_distances,
)
from postpulse.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = split_on_whitespace(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def naive_connected_components(doc_ids, edges):
    component = {doc_id: doc_id for doc_id in doc_ids}
    for edge in edges:
        low, high = sorted(component[node] for node in edge)
        component = {
            doc_id: low if root == high else root for doc_id, root in component.items()
        }
    return component


def brute_force(rows, similarity):
    shingle_sets = {n: shingles(text) for n, text in texts_by_id(rows).items()}
    threshold = Fraction(str(similarity))
    edges = [
        (m, n)
        for (m, left), (n, right) in combinations(shingle_sets.items(), 2)
        if left
        and (overlap := len(left & right))
        >= threshold * (len(left) + len(right) - overlap)
    ]
    component = naive_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component[n], component[n] == n) for n in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    rng = random.Random(7)
    base_text = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # The first pair has a Jaccard similarity of exactly 0.85; the second falls just below it.
    words = [f"w{n}" for n in range(104)]
    boundary_cases = [words, words[:89], words[::-1], words[::-1][:88]]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(40)),
        *chain,
        *map(" ".join, boundary_cases),
        *["Short  TEXT", "short text", "É a", "é a"],
    ]
    return list(zip(rng.sample(range(900), len(texts)), texts)) + EDGE_CASE_ROWS


@pytest.mark.parametrize("similarity", [0.85, 1])
def test_components_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        find_near_copies(documents(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_finds_near_duplicates_across_blocks_of_a_bucket(spark, as_if_huge):
    rows = make_near_duplicate_rows()
    result_df = find_near_copies(documents(spark, rows), 0.85, block_size=8)
    assert_rows_equal(result_df, brute_force(rows, 0.85))


def test_large_clusters_and_boilerplate_skip_cross_block_comparison(spark, monkeypatch):
    rng = random.Random(1)
    tile_row_counts = []
    original_links_in_tiles = near_dedup._links_in_tiles

    def spy_links_in_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    text = random_text(rng, 80)
    footer = random_text(rng, 80)
    duplicate_rows = [(n, f"{text} page {n}") for n in range(600)]
    boilerplate_rows = [
        (n, f"{random_text(rng, 25)} {footer}") for n in range(600, 1200)
    ]
    result_df = find_near_copies(
        documents(spark, duplicate_rows + boilerplate_rows), block_size=32
    )
    assert_rows_equal(
        result_df.filter("kept").select("doc_id"), zip([0, *range(600, 1200)])
    )
    assert tile_row_counts[0] and not tile_row_counts[1]


def test_odd_sketches_estimate_high_jaccard_similarities():
    rng = random.Random(2)
    sketcher = Sketcher(5, 0.85)
    errors = []
    for _ in range(200):
        text = random_text(rng, 300)
        pair = [text, apply_random_edits(rng, text, rng.randint(1, 5))]
        left, right = map(shingles, pair)
        distance = pairwise_hamming_distances(
            flatten_bytes(sketcher.sketch(pa.array(pair))[-1])[0]
        )[0, 1]
        estimate = 1 + SKETCH_BITS / 4 / SAMPLES * np.log(
            1 - 2 * distance / SKETCH_BITS
        )
        errors.append(estimate - len(left & right) / len(left | right))
        assert distance <= sketcher.max_distance < 0.3 * SKETCH_BITS
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.025


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((399, n) for n in range(300, 399)),
    ]
    edges += [rng.sample(range(400, 600), 2) for _ in range(130)]
    edges_df = create_local_df(
        spark, [sorted(edge)[::-1] for edge in edges], "high long, low long"
    )
    expected = [
        row
        for row in naive_connected_components(range(600), edges).items()
        if row[0] != row[1]
    ]
    assert_rows_equal(connected_components(edges_df), expected)
