"""Tests for greedy string tiling and detection of reordered benchmark items, on synthetic text."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import decontamination
from postpulse.llm.decontamination import find_benchmark_overlaps, greedy_tiles
from postpulse.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

STOCK_PHRASE = "which of the following is true about"


def naive_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, d):
        pairs = enumerate(zip([*item[i:], None], [*doc[d:], None]))
        return next(n for n, (left, right) in pairs if left is None or left != right)

    while True:
        starts = [
            (i, d)
            for i in range(len(item))
            for d in range(len(doc))
            if item[i] == doc[d]
        ]
        i, d = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (length := match_length(i, d)) < min_match:
            return sorted(tiles)
        tiles.append((i, d, length))
        item[i : i + length] = doc[d : d + length] = [None] * length


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


token_runs_strategy = st.lists(
    st.sampled_from([[0], [1], [0, 1, 2], list(range(20))]), max_size=12
)


@settings(deadline=None, database=None, max_examples=200)
@given(token_runs_strategy, token_runs_strategy, st.integers(1, 5))
def test_running_karp_rabin_tiling_matches_naive_search(item, doc, min_match):
    item, doc = sum(item, []), sum(doc, [])
    assert greedy_tiles(item, doc, min_match) == naive_tiles(item, doc, min_match)


def test_finds_all_pairs_meeting_coverage_threshold(spark, at_any_size):
    rng = random.Random(5)
    items = [
        f"{STOCK_PHRASE} {random_text(rng, rng.choice([3, 9, 30]))}".split()
        for _ in range(12)
    ]
    texts = []
    for _ in range(60):
        item, step = rng.choice(items), rng.randint(3, 9)
        parts = [" ".join(item[n : n + step]) for n in range(0, len(item), step)]
        parts = [part for part in parts if rng.random() < 0.8] + [
            random_text(rng, 8),
            random_text(rng, 1),
        ]
        texts.append(" ".join(rng.sample(parts, len(parts))))
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = naive_tiles(item, text.split(), 4)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                tile_dicts = [decontamination.Tile(*tile)._asdict() for tile in tiles]
                expected.append((doc_id, item_id, coverage, tile_dicts))
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 30
    assert_rows_equal(
        find_benchmark_overlaps(documents(spark, enumerate(texts)), items_df), expected
    )


def test_finds_overlaps_despite_casing_punctuation_and_edge_case_rows(spark):
    item = "Über den Fluß, sagte er: kommt heute niemand."
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "said twice")]
    rows = [
        (1, f"{LONG_TEXT} über!! DEN | fluß sagte\ner kommt heute niemand"),
        (2, "über den"),
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows + EDGE_CASE_ROWS), benchmark(spark, items)
    )
    tiles = [{"item_start": 0, "doc_start": 60_000, "length": 8}]
    assert_rows_equal(overlaps_df, [(1, 1, 1.0, tiles), (1, None, 1.0, tiles)])


def test_prefix_filter_seeds_exclude_phrase_shared_by_all_items(spark):
    rng = random.Random(6)
    rows = [(n, f"{STOCK_PHRASE} topic{n} {random_text(rng, 19)}") for n in range(50)]
    items_df = decontamination._extract_excerpts(
        create_local_df(spark, rows, "item long, text string"), 4, None
    )
    seeds = collect_rows(
        decontamination._select_prefix_filter_seeds(items_df, 4, 0.5).select("seed")
    )
    assert len(seeds) == len(set(seeds)) == 50 * 20


def test_empty_benchmark_returns_no_overlaps(spark):
    assert_rows_equal(
        find_benchmark_overlaps(
            documents(spark, EDGE_CASE_ROWS[:2]), benchmark(spark, [])
        ),
        [],
    )
