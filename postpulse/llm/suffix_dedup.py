"""Deduplicate passages across documents using a depth-limited suffix sort.

Two suffixes start with the same window if and only if a radix sort on their first ``window`` bytes
puts them in the same group, so sorting stops at that depth.

The most significant digits of a suffix's sort key come from its window's anchor. Those passes run
as Spark shuffles, which colocate equal windows in one bucket. The remaining passes run within each
bucket on the raw bytes. Hashes are only used for routing, so collisions cannot cause false matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, make_valid_utf8, struct

from postpulse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    list_array,
    concat_ranges,
    split_batches,
)
from postpulse.llm.documents import SLICE_BYTES, Batches, map_batches, texts_by_id
from postpulse.llm.pieces import (
    BLOCK_BYTES,
    anchors_at,
    uint64_prefixes,
    merge_spans,
    pieces_to_spans,
    deduplicate_pieces,
)
from postpulse.llm.suffix_buckets import (
    chunk_texts,
    shuffle_to_buckets,
    plan_routing,
    unpack,
)
from postpulse.session import freeing_shuffles
from postpulse.storage import materialize

_SPAN_COLUMNS = "doc_id long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_windows: int = 2**20,
    fan_out: int = 4096
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ID.

    Texts are compared as raw UTF-8 bytes, and a match never crosses a document boundary. A task
    sorts about ``bucket_windows`` suffixes at a time, and each preceding shuffle splits the
    suffixes into at most ``fan_out`` parts.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, ends exclusive), ``kept``
    (the remaining bytes) and ``text`` (``kept`` decoded; a split character becomes U+FFFD).

    A null text is treated as empty. Texts shorter than the window and repeats within a single
    document are preserved. Null and duplicate IDs are handled as in ``deduplicate_by_id``, other
    columns are ignored, and empty input returns no rows.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "a window holds at least one byte, and a shuffle makes at least two parts"
        )
    texts = texts_by_id(docs).select("doc_id", col("text").cast("binary").alias("data"))
    chunks = chunk_texts(texts, window)
    packets = shuffle_to_buckets(
        chunks, plan_routing(chunks, window, bucket_windows), fan_out
    )
    spans = map_batches(packets, partial(_sort_buckets, window), _SPAN_COLUMNS)
    with freeing_shuffles(docs.sparkSession):
        all_spans = collect_list(struct("start", "end"))
        spans_by_doc = materialize(
            spans.groupBy("doc_id").agg(all_spans.alias("spans"))
        )
    return map_batches(
        texts.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _sort_buckets(window: int, packets: Batches) -> Iterator[np.ndarray]:
    """Yield possibly overlapping spans that together cover exactly the duplicate windows."""
    buffer, buffered_bytes = [], 0
    for payload in unpack(packets):
        if isinstance(payload, np.ndarray):
            yield payload
            continue
        if buffer and payload["bucket"][0] != buffer[0]["bucket"][0]:
            yield from _sort_bucket(buffer, window)
            buffered_bytes = 0
        elif buffered_bytes >= BLOCK_BYTES:
            # Every block may have sent the same passage, so deduplicate to buffer only one copy.
            pieces, duplicate_spans = deduplicate_pieces(buffer)
            yield duplicate_spans
            buffer, buffered_bytes = [pieces], 0
        buffer.append(payload)
        buffered_bytes += payload["data"].get_total_buffer_size()
    if buffer:
        yield from _sort_bucket(buffer, window)


def _sort_bucket(batches: list[pa.RecordBatch], window: int) -> Iterator[np.ndarray]:
    """MSD radix sort a bucket's suffixes on their first ``window`` bytes and yield duplicate spans."""
    pieces, duplicate_spans = deduplicate_pieces(batches)
    yield duplicate_spans
    data, offsets = flatten_bytes(pieces["data"])
    doc_id, start, _ = pieces_to_spans(pieces)
    prefixes = uint64_prefixes(data)

    # Recomputing the anchors is cheaper than shuffling them.
    piece, group, _ = _radix_pass(anchors_at(offsets[:-1], prefixes, window), doc_id)
    counts = np.diff(offsets)[piece] - window + 1
    suffix = concat_ranges(offsets[piece], counts)
    piece = piece.repeat(counts)
    group = group.repeat(counts)
    depth = 0
    while depth < window:
        if not len(suffix):
            return
        # Each digit uses as many bytes as fit in a uint64 alongside the group ID.
        width = min((64 - int(group.max() + 1).bit_length()) // 8, window - depth)
        digit = prefixes[suffix + depth] >> (64 - 8 * width)
        order, group, is_duplicate = _radix_pass(
            (group << 8 * width) | digit, doc_id[piece]
        )
        suffix = suffix[order]
        piece = piece[order]
        depth = depth + width
    suffix = suffix[is_duplicate]
    piece = piece[is_duplicate]
    doc_offset = start[piece] + suffix - offsets[piece]
    yield merge_spans(doc_id[piece], doc_offset, doc_offset + window)


def _radix_pass(keys: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort and group by ``keys``, dropping groups that contain only one document.

    Returns each remaining element's original index, its group ID, and whether its group contains
    a smaller ``doc_id``.
    """
    order = np.argsort(keys, kind="stable")
    doc_id = doc_id[order]
    is_start = run_start_mask(keys[order])
    group_starts = np.flatnonzero(is_start)
    group = np.cumsum(is_start) - 1
    min_doc_id = np.minimum.reduceat(doc_id, group_starts)
    is_shared = (min_doc_id < np.maximum.reduceat(doc_id, group_starts))[group]
    return (
        order[is_shared],
        group[is_shared].view(np.uint64),
        (doc_id > min_doc_id[group])[is_shared],
    )


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches(batches, "data", SLICE_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        spans, sizes = batch["spans"], np.diff(offsets)
        row = np.repeat(
            np.arange(len(batch)), spans.value_lengths().fill_null(0).to_numpy()
        )
        row, start, end = merge_spans(row, *map(np.asarray, spans.flatten().flatten()))
        merged_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        remaining_data = np.delete(
            data, concat_ranges(offsets[row] + start, end - start)
        )
        removed_sizes = np.bincount(row, end - start, len(batch)).astype(np.int64)
        removed = list_array(merged_spans, np.bincount(row, minlength=len(batch)))
        yield batch["doc_id"], sizes, removed, binary_array(
            remaining_data, sizes - removed_sizes
        )
