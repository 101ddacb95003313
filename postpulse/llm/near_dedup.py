"""Cluster near-duplicates using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with the same band hash form a bucket, and each bucket is compared in tiles (pairs of
blocks) of bounded size. A tile is first filtered by sketch distance, so texts are joined only for
members of a candidate pair. A tile emits at most one edge per member, not every matching pair.

A large bucket is first compared only within its blocks, which differ from band to band. That is
enough to connect a large cluster of near-duplicates. Next, members that share too few shingles with
other components to reach the threshold are pruned, such as those that share only boilerplate.
Only those still outside the bucket's largest component are then compared with all that remain.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from postpulse.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    group_batches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from postpulse.llm.components import connected_components
from postpulse.llm.documents import Batches, map_batches, map_texts, texts_by_id
from postpulse.llm.odd_sketch import Sketcher, pairwise_hamming_distances
from postpulse.operators.joins import filter_by_ids, skew_join
from postpulse.operators.skew import hot_keys_among
from postpulse.session import freeing_shuffles
from postpulse.storage import materialize, materialize_result

_TILE = ("bucket", "first_block", "second_block")
_MEMBER = ("band", "block", "doc_id", "component_id", "bands", "sketch")
# A longer text counts as several documents, so that a block of long texts fits in memory too.
_SHINGLES_PER_WEIGHT = 2000


def find_near_copies(
    docs: DataFrame,
    similarity: float = 0.8,
    *,
    shingle_words: int = 5,
    block_size: int = 512
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least ``similarity``.

    Similarity is computed on shingle sets. Texts are split on whitespace, with A-Z lowercased. A
    text with fewer than ``shingle_words`` words forms a single shingle. Bands and sketches have a
    false negative rate below 1 in 100,000 at the threshold, and far lower for more similar pairs.
    A task compares two blocks of about ``block_size`` documents at a time.

    Returns every document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether the two ids are equal). A null text or one without
    words is never linked. Null and duplicate ids are handled as in ``deduplicate_by_id``, other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity lies above 0 and up to 1, and a shingle has at least one word"
        )
    sketcher = Sketcher(shingle_words, similarity)

    def cluster_documents() -> DataFrame:
        texts = texts_by_id(docs)
        sketch_schema = (
            "n_shingles long, set_digest binary, bands array<long>, sketch binary"
        )
        sketched = materialize(map_texts(texts, sketcher.sketch, sketch_schema))
        duplicates = _find_identical_shingle_sets(sketched.filter("n_shingles > 0"))
        representatives = filter_by_ids(
            sketched.filter("n_shingles > 0"), duplicates, "doc_id", keep=False
        )
        components = _components(representatives, texts, sketcher, block_size)
        all_docs = sketched.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        with_first_id = all_docs.withColumn("first_id", coalesce("first_id", "doc_id"))
        component_id = coalesce("component_id", "first_id")
        # Spark splits the skewed join partition when one text has many exact duplicates.
        clustered = with_first_id.join(
            components.toDF("first_id", "component_id"), "first_id", "left"
        )
        return clustered.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )

    with freeing_shuffles(docs.sparkSession):
        return materialize_result(docs.sparkSession, cluster_documents)


def _components(
    sketched: DataFrame, texts: DataFrame, sketcher: Sketcher, block_size: int
) -> DataFrame:
    members = _bucket_members(sketched)
    block = _assign_block(ceil(col("size") / block_size))
    diagonal_tiles = members.withColumns(
        dict.fromkeys(("block", *_TILE[1:]), block) | {"component_id": col("doc_id")}
    )
    edges = _links_in_tiles(diagonal_tiles, sketched, texts, sketcher)
    large_bucket_members = members.filter(col("size") > block_size)
    if large_bucket_members.count():
        initial_components = connected_components(edges)
        linkable_docs = _filter_linkable_documents(
            filter_by_ids(texts, large_bucket_members, "doc_id"),
            initial_components,
            sketcher,
        )
        tiles = _build_cross_component_tiles(
            large_bucket_members.drop("size").join(linkable_docs, "doc_id"), block_size
        )
        edges = initial_components.union(
            _links_in_tiles(tiles, sketched, texts, sketcher)
        )
    return connected_components(edges)


def _find_identical_shingle_sets(sketched: DataFrame) -> DataFrame:
    """Map each duplicate document to ``first_id``, the smallest id with the same shingle set."""
    duplicate_groups = materialize(
        sketched.groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    group_members = _join_sized_groups(
        sketched.select("doc_id", "set_digest"), duplicate_groups, "set_digest"
    )
    return materialize(
        group_members.filter("doc_id > first_id").select("doc_id", "first_id")
    )


def _bucket_members(sketched: DataFrame) -> DataFrame:
    """Return a row per document and ``band`` with the bucket ``size``, omitting singleton buckets."""
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    members = sketched.select(
        "doc_id", weight, posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.sum("weight").alias("size"), count("*").alias("count")
    )
    shared_buckets = materialize(buckets.filter("count > 1").drop("count"))
    return materialize(_join_sized_groups(members, shared_buckets, "bucket"))


def _join_sized_groups(df: DataFrame, sized_groups: DataFrame, key: str) -> DataFrame:
    """Run a ``skew_join`` that detects hot keys from the groups' ``size`` instead of sampling."""
    return skew_join(
        df,
        sized_groups,
        [key],
        hot_keys=lambda _, on: hot_keys_among(sized_groups, on, "size"),
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), num_blocks)


def _filter_linkable_documents(
    texts: DataFrame, components: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for ``texts`` that could link to another component.

    To qualify, at least a ``similarity`` fraction of a text's shingles must occur in other components.
    """

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = sketcher.shingles(batch)
        return [
            list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
        ]

    shingle_sets = materialize(
        map_texts(
            texts.join(components, "doc_id", "left"),
            compute_shingles,
            "set array<long>",
        )
    )
    shingles = shingle_sets.select(
        "doc_id",
        coalesce("component_id", "doc_id").alias("component_id"),
        floor(size("set") * sketcher.similarity).alias("needed"),
        explode("set").alias("shingle"),
    )
    is_shared = F.min("component_id") < F.max("component_id")
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("size"), is_shared.alias("shared")
    )
    return materialize(
        _join_sized_groups(
            shingles, materialize(shingle_counts.filter("shared")), "shingle"
        )
        .groupBy("doc_id", "component_id", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("doc_id", "component_id")
    )


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing the members outside each bucket's largest component with the whole bucket."""
    largest_component = F.max(struct("weight", "component_id"))
    buckets = materialize(
        members.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("size"),
            largest_component["component_id"].alias("largest_id"),
            ceil(largest_component["weight"] / block_size).alias("inner_blocks"),
            ceil((F.sum("weight") - largest_component["weight"]) / block_size).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    is_outside = col("component_id") != col("largest_id")
    block = when(is_outside, _assign_block(outer_blocks)).otherwise(
        outer_blocks + _assign_block(inner_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outside, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
    )
    return (
        _join_sized_groups(members, buckets, "bucket")
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumn("first_block", least("block", "partner"))
        .withColumn("second_block", greatest("block", "partner"))
    )


def _links_in_tiles(
    tiles: DataFrame, sketched: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return edges, larger id first, that connect components with similar documents in a tile."""
    tiles = tiles.join(sketched, "doc_id").select(*_TILE, *_MEMBER)
    candidates = materialize(
        map_batches(
            _partition_by_tile(tiles),
            partial(_filter_candidates, sketcher),
            tiles.schema,
        )
    )
    with_texts = candidates.join(filter_by_ids(texts, candidates, "doc_id"), "doc_id")
    return map_batches(
        _partition_by_tile(with_texts),
        partial(_verify_candidates, sketcher),
        "high long, low long",
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE).sortWithinPartitions(*_TILE)


def _find_candidate_pairs(
    sketcher: Sketcher, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs within the maximum sketch distance, skipping those other tiles cover."""
    component_ids = tile["component_id"].to_numpy()
    candidate_mask = (
        pairwise_hamming_distances(flatten_bytes(tile["sketch"])[0])
        <= sketcher.max_distance
    )
    candidate_mask &= component_ids[:, None] < component_ids
    if tile["first_block"][0] != tile["second_block"][0]:
        block_ids = tile["block"].to_numpy()
        candidate_mask &= block_ids[:, None] != block_ids
    left, right = np.nonzero(candidate_mask)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    for earlier_band in bands.T[: tile["band"].to_numpy().min()]:
        if not len(left):
            break
        no_collision = earlier_band[left] != earlier_band[right]
        left = left[no_collision]
        right = right[no_collision]
    return left, right


def _filter_candidates(
    sketcher: Sketcher, batches: Batches
) -> Iterator[list[pa.Array]]:
    for tile in group_batches(batches, _TILE):
        left, right = _find_candidate_pairs(sketcher, tile)
        if len(left):
            yield tile.take(np.flatnonzero(np.bincount(np.append(left, right)))).columns


def _verify_candidates(
    sketcher: Sketcher, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    threshold = Fraction(sketcher.similarity).limit_denominator()
    for tile in group_batches(batches, _TILE):
        left, right = _find_candidate_pairs(sketcher, tile)
        shingle_sets = sketcher.shingles(tile["text"])
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        shingle_codes = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        last_row_by_shingle = np.full(len(shingle_codes), -1, np.int32)
        original_ids = tile["component_id"].to_numpy()
        component_ids = original_ids.copy()
        for start, end in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
            row, candidates = left[start], right[start:end]
            candidates = candidates[component_ids[candidates] != component_ids[row]]
            if not len(candidates):
                continue
            last_row_by_shingle[shingle_codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_row_by_shingle[
                    shingle_codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]
            ids_to_merge = component_ids[np.append(matches, row)]
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
        yield original_ids[component_ids < original_ids], component_ids[
            component_ids < original_ids
        ]
