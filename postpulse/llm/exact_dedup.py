"""Deduplicate exact matches by merging sorted runs of digests in a binomial tree.

Each batch of documents becomes one sorted run at one of 2^n nodes. In each shuffle round, nodes
whose ids differ only in a few bits exchange slices of their runs, and each merges the slices for
one digest range. Every range therefore has its own tree and root, which keeps the nodes balanced.
Each merge keeps one entry per text, so a duplicate group shrinks at every level and can't cause
skew, whatever its size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from postpulse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    group_batches,
)
from postpulse.llm.documents import Batches, map_batches, texts_by_id
from postpulse.llm.words import WHITESPACE_PATTERN
from postpulse.operators.joins import skew_join
from postpulse.storage import materialize

_PROOF_BYTES = 32
_ENTRY = np.dtype(
    [
        ("digest", "u8"),
        ("proof", f"S{_PROOF_BYTES}"),
        ("length", "i8"),
        ("doc_id", "i8"),
        ("copies", "i8"),
    ]
)


def find_exact_copies(
    docs: DataFrame,
    *,
    ignore_blanks: bool = True,
    node_rows: int = 500_000,
    fan_in: int = 8,
) -> DataFrame:
    """Group exact duplicates, keeping the longest text per group and breaking ties by smallest id.

    Whitespace is ignored in the comparison unless ``ignore_blanks`` is false. Runs are sorted by a
    64-bit digest, which will have collisions in a large corpus, so every merge verifies the texts'
    SHA-256 before combining two entries. Each node holds about ``node_rows`` entries and merges
    the runs of ``fan_in`` nodes at a time. ``fan_in`` must be a power of two.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the
    compared text for every document. Null text is treated as empty, and empty texts are duplicates
    of each other. Null and duplicate ids are handled as in ``deduplicate_by_id``, other columns
    are ignored, and empty input returns no rows.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    normalized = (
        regexp_replace("text", WHITESPACE_PATTERN, "") if ignore_blanks else col("text")
    )
    entries = materialize(
        texts_by_id(docs)
        .select("doc_id", length("text").alias("length"), normalized.alias("compared"))
        .withColumns(
            {"digest": _digest("compared"), "proof": unhex(sha2("compared", 256))}
        )
        .drop("compared")
    )
    duplicate_groups = materialize(_merge_tree(entries, node_rows, fan_in))
    keep_id = coalesce("keep_id", "doc_id")
    return skew_join(
        entries.select("doc_id", "proof"), duplicate_groups, ["proof"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("proof")).alias("text_sha256"),
    )


def _digest(column: str) -> Column:
    return xxhash64(column)


def _merge_tree(entries: DataFrame, node_rows: int, fan_in: int) -> DataFrame:
    """Return ``proof`` (SHA-256), ``keep_id`` and ``group_size`` for each duplicated text."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    node_bits = max(entries.count() // node_rows, num_partitions - 1, 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    runs, read_runs = entries, partial(_build_leaf_runs, nodes=2**node_bits)
    for high_bit in range(node_bits, 0, -bits_per_round):
        mask = 2**high_bit - 2 ** max(high_bit - bits_per_round, 0)

        def exchange_runs(
            batches: Batches, read_runs=read_runs, mask=mask
        ) -> Iterator[zip]:
            for node, run in read_runs(batches):
                yield zip(*_partition_run(node, run, node_bits, mask))

        slices = map_batches(runs, exchange_runs, "node long, run binary")
        runs, read_runs = (
            slices.repartition("node").sortWithinPartitions("node"),
            _merge_runs_by_node,
        )
    return map_batches(
        runs, _extract_duplicate_groups, "proof binary, keep_id long, group_size long"
    )


def _build_leaf_runs(batches: Batches, nodes: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in filter(len, batches):
        run = np.ones(len(batch), _ENTRY)
        run["digest"] = batch["digest"].to_numpy().view(np.uint64)
        run["proof"] = flatten_bytes(batch["proof"])[0].view(_ENTRY["proof"])
        run["length"], run["doc_id"] = (
            batch["length"].to_numpy(),
            batch["doc_id"].to_numpy(),
        )
        yield (
            int(run["digest"][0]) + int(run["doc_id"][0])
        ) % nodes, _merge_sorted_runs(run)


def _merge_runs_by_node(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for group in group_batches(batches, ["node"]):
        yield group["node"][0].as_py(), _merge_sorted_runs(
            flatten_bytes(group["run"])[0].view(_ENTRY)
        )


def _merge_sorted_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping one entry per text (longest, then smallest id)."""
    # The stable sort detects the presorted runs, so it only has to merge them.
    run = runs[np.argsort(runs["digest"], kind="stable")]
    if not np.array_equal(run_start_mask(run["digest"]), run_start_mask(run["proof"])):
        run = run[np.lexsort((run["proof"], run["digest"]))]
    is_group_start = run_start_mask(run["proof"])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    merged = run[group_starts]
    merged["copies"] = np.add.reduceat(run["copies"], group_starts)
    merged["length"] = np.maximum.reduceat(run["length"], group_starts)
    candidate_ids = np.where(
        run["length"] == merged["length"][group_ids], run["doc_id"], 2**63 - 1
    )
    merged["doc_id"] = np.minimum.reduceat(candidate_ids, group_starts)
    return merged


def _partition_run(
    node: int, run: np.ndarray, node_bits: int, mask: int
) -> Iterator[tuple[int, bytes]]:
    """Partition a run by target node id: ``mask`` bits from the root, the rest from ``node``."""
    roots = run["digest"] >> 64 - node_bits
    target_nodes = (roots & mask) | (node & ~mask)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(target_nodes)), len(run)]
    ):
        yield int(target_nodes[start]), run[start:end].tobytes()


def _extract_duplicate_groups(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for _, run in _merge_runs_by_node(batches):
        run = run[run["copies"] > 1]
        sha256_hashes = binary_array(
            run["proof"].tobytes(), np.full(len(run), _PROOF_BYTES)
        )
        yield sha256_hashes, run["doc_id"], run["copies"]
