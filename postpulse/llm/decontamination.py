"""Find benchmark items inside documents by greedy string tiling, even if they were rearranged.

A seed is a word n-gram. A Bloom filter of the benchmark's seeds prunes each document map-side to
the spans that could match an item. A join on seeds pairs those excerpts with items, and each
candidate pair is covered with tiles: its longest non-overlapping common word sequences.
See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching".
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    bit_or,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from postpulse.llm.arrays import list_array, lengths_to_offsets
from postpulse.llm.documents import Batches, map_batches, map_texts, texts_by_id
from postpulse.llm.words import bare, split_words
from postpulse.operators.joins import skew_join
from postpulse.storage import materialize, materialize_result

# The Bloom filter uses four 64-bit words per seed, capped at 32 MB.
_MAX_FILTER_WORDS = 2**22
_FILTER_BIT_SHIFTS = (46, 52, 58)

_INITIAL_SEARCH_LENGTH = 16
_KARP_RABIN_BASE = 1_000_003
_KARP_RABIN_MODULUS = 2**61 - 1

_OVERLAP_COLUMNS = (
    "doc_id long, item long, coverage double,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


class Tile(NamedTuple):
    """A match of ``length`` words, with its start positions in the item and the document."""

    item_start: int
    doc_start: int
    length: int


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find documents that overlap a benchmark item, using tiles of at least ``min_match`` words.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case and punctuation.

    Returns one row per ``doc_id`` and ``item_id`` whose ``coverage``, the fraction of the item's
    words covered by tiles, is at least ``min_coverage``. ``tiles`` uses zero-based word positions.
    Ties in match length are broken by earliest position in the item, then in the document.

    On either side, null texts and texts with fewer than ``min_match`` words never match. Items are
    deduplicated and ``item_id`` may be null. Null and duplicate document ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile has at least one word, and coverage lies above 0 and up to 1"
        )
    spark = docs.sparkSession

    def compute_overlaps() -> DataFrame:
        items = materialize(
            _extract_excerpts(
                benchmark.select("item_id", "text").distinct(), min_match, None
            ).withColumn("item", monotonically_increasing_id())
        )
        excerpts = materialize(
            _extract_excerpts(
                texts_by_id(docs), min_match, _build_seed_bloom_filter(items)
            )
        )
        doc_seeds = excerpts.select(
            "doc_id", explode(array_distinct("seeds")).alias("seed")
        )
        seed_matches = skew_join(
            doc_seeds,
            _select_prefix_filter_seeds(items, min_match, min_coverage),
            ["seed"],
        )
        pairs = materialize(seed_matches.select("doc_id", "item").distinct())
        item_words = items.select("item", col("words").alias("item_words"))
        candidates = skew_join(pairs, item_words, ["item"]).join(
            excerpts.drop("seeds"), "doc_id"
        )
        return (
            map_batches(candidates, partial(_tile_pairs, min_match), _OVERLAP_COLUMNS)
            .filter(col("coverage") >= min_coverage)
            .join(items.select("item", "item_id"), "item")
            .select("doc_id", "item_id", "coverage", "tiles")
        )

    return materialize_result(spark, compute_overlaps)


def greedy_tiles(item: Sequence[int], doc: Sequence[int], min_match: int) -> list[Tile]:
    """Greedily select the longest non-overlapping matches of at least ``min_match`` words."""
    item_unmarked = [True] * len(item)
    doc_unmarked = [True] * len(doc)
    tiles = []
    search_length = max(min_match, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = list(
            _maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        heapq.heapify(heap)
        while heap:
            neg_length, i, d = heapq.heappop(heap)
            unmarked = [
                item_unmarked[i + offset] and doc_unmarked[d + offset]
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append(Tile(i, d, len(unmarked)))
                item_unmarked[i : i + len(unmarked)] = doc_unmarked[
                    d : d + len(unmarked)
                ] = [False] * len(unmarked)
                continue
            # This match overlaps an existing tile. Requeue its unmarked segments.
            for is_unmarked, offsets in groupby(
                range(len(unmarked)), unmarked.__getitem__
            ):
                offsets = list(offsets)
                if is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        heap, (-len(offsets), i + offsets[0], d + offsets[0])
                    )
        if search_length == min_match or not any(item_unmarked):
            return sorted(tiles)
        search_length = max(min_match, search_length // 2)


def _maximal_matches(
    item: Sequence[int],
    doc: Sequence[int],
    item_unmarked: list[bool],
    doc_unmarked: list[bool],
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, doc start) for unmarked matches of at least ``search_length``."""

    def is_match(i: int, d: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= d < len(doc)
        return in_bounds and item[i] == doc[d] and item_unmarked[i] and doc_unmarked[d]

    item_starts = defaultdict(list)
    for i, fingerprint in _karp_rabin(item, item_unmarked, search_length):
        item_starts[fingerprint].append(i)
    for d, fingerprint in _karp_rabin(doc, doc_unmarked, search_length):
        for i in item_starts.get(fingerprint, ()):
            if not is_match(i - 1, d - 1):
                length = 0
                while is_match(i + length, d + length):
                    length += 1
                if length >= search_length:
                    yield -length, i, d


def _karp_rabin(
    words: Sequence[int], unmarked: list[bool], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of every run of ``length`` unmarked words."""
    outgoing_weight = pow(_KARP_RABIN_BASE, length, _KARP_RABIN_MODULUS)
    fingerprint = run_length = 0
    for index, word in enumerate(words):
        fingerprint = fingerprint * _KARP_RABIN_BASE + word
        if index >= length:
            fingerprint -= words[index - length] * outgoing_weight
        fingerprint %= _KARP_RABIN_MODULUS
        run_length = run_length + 1 if unmarked[index] else 0
        if run_length >= length:
            yield index - length + 1, fingerprint


def _extract_excerpts(
    df: DataFrame, min_match: int, seed_filter: np.ndarray | None
) -> DataFrame:
    """Extract ``seeds`` passing the filter, their hashed ``words`` and positions (``places``)."""
    broadcast_filter = df.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, bare)
        hashes = words.hashes()
        starts, seeds = words.ngrams(hashes, min_match)
        if broadcast_filter.value is not None:
            for shift in _FILTER_BIT_SHIFTS:
                blocks = broadcast_filter.value[seeds & len(broadcast_filter.value) - 1]
                is_hit = (blocks >> (seeds >> shift & 63) & 1).astype(bool)
                starts, seeds = starts[is_hit], seeds[is_hit]
        covered = np.unique(starts[:, None] + np.arange(min_match))
        row_indices = words.rows[covered]
        counts = np.bincount(row_indices, minlength=len(texts))
        return [
            list_array(
                seeds.view(np.int64),
                np.bincount(words.rows[starts], minlength=len(texts)),
            ),
            list_array(hashes[covered].view(np.int64), counts),
            list_array(covered - lengths_to_offsets(words.counts)[row_indices], counts),
        ]

    output_schema = "seeds array<long>, words array<long>, places array<int>"
    return map_texts(df, extract_batch, output_schema).filter(size("seeds") > 0)


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of item seeds. Saturation adds false positives, not false negatives."""
    seeds = items.select(explode("seeds").alias("seed"))
    blocks = np.zeros(
        min(4 << seeds.count().bit_length(), _MAX_FILTER_WORDS), np.uint64
    )
    bits = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_BIT_SHIFTS
    )
    block_masks = (
        seeds.groupBy(pmod("seed", len(blocks))).agg(bit_or(expr(bits))).toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy().view(np.uint64)
    return blocks


def _select_prefix_filter_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select seeds per ``item`` so that any document reaching ``min_coverage`` has at least one.

    An item's most frequent seeds are dropped as long as they alone can't reach the threshold. This
    prevents a boilerplate phrase from pairing every item and every document that contain it.
    """
    seeds = items.select("item", posexplode("seeds").alias("start", "seed"))
    seeds_with_counts = skew_join(
        seeds, materialize(seeds.groupBy("seed").count()), ["seed"]
    )
    sorted_seeds = array_sort(collect_list(struct("start", "seed", "count")))
    n_words = size("counts") + min_match - 1
    max_count_per_word = transform(
        sequence(lit(1), n_words),
        lambda position: array_max(
            F.slice(
                "counts",
                greatest(position - min_match + 1, lit(1)),
                least(position, lit(min_match)),
            )
        ),
    )
    min_words = greatest(floor(n_words * min_coverage), lit(1)).cast("int")
    return materialize(
        seeds_with_counts.groupBy("item")
        .agg(sorted_seeds.alias("seeds"))
        .withColumn("counts", col("seeds.count"))
        .withColumn(
            "cutoff", element_at(sort_array(max_count_per_word, False), min_words)
        )
        .select("item", "cutoff", inline("seeds"))
        .filter(col("count") <= col("cutoff"))
        .select("item", "seed")
    )


def _tile_pairs(min_match: int, batches: Batches) -> Iterator[zip]:
    def tile_pair(pair: dict) -> tuple:
        item = pair["item_words"]
        positions = pair["places"]
        # Fill each gap in the excerpt with a sentinel that matches no word.
        steps = (1 + (curr - prev > 1) for prev, curr in zip(positions, positions[1:]))
        indices = list(accumulate(steps, initial=0))
        doc = [2**64] * (indices[-1] + 1)
        doc_positions = dict(zip(indices, positions))
        for index, word in zip(indices, pair["words"]):
            doc[index] = word
        tiles = [
            (i, doc_positions[d], length)
            for i, d, length in greedy_tiles(item, doc, min_match)
        ]
        return (
            pair["doc_id"],
            pair["item"],
            sum(tile[2] for tile in tiles) / len(item),
            tiles,
        )

    for batch in filter(len, batches):
        yield zip(*(tile_pair(pair.as_py()) for pair in batch.to_struct_array()))
