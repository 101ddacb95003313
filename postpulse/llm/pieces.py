"""Split documents into pieces (``doc_id``, ``start``, ``data``), the unit for shuffling suffixes.

A window's anchor (its minimizer) is the minimum hash over its substrings of a given length. Equal
windows have equal anchors, and so do most adjacent windows. One piece can therefore encode a run of
suffixes routed to the same bucket in little more than the bytes of a single window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.arrays import (
    GOLDEN_RATIO,
    binary_array,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
)

PIECE_COLUMNS = ("doc_id", "start", "data")

# CHUNK_BYTES is the fastest input size for hashing. A task buffers BLOCK_BYTES of pieces at a time.
CHUNK_BYTES = 2**16
BLOCK_BYTES = 2**24


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, preserving their sort order."""
    return np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,)
    )


def anchor_lengths(window: int) -> list[int]:
    """Return the distinct anchor lengths: one third, two thirds and all of ``window``."""
    return sorted({max(window * thirds // 3, 1) for thirds in (1, 2, 3)})


def split_at_anchors(
    pieces: pa.RecordBatch, window: int, anchor_length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split pieces wherever the anchor changes, and return the new pieces and their anchors."""
    data, offsets = flatten_bytes(pieces["data"])
    anchors = _substring_hashes(uint64_prefixes(data).astype(np.uint64), anchor_length)
    num_covered = 1
    num_substrings = window - anchor_length + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        num_covered += step
    is_start = run_start_mask(anchors)
    is_start[offsets[:-1]] = True
    start = np.flatnonzero(is_start)
    parent = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(anchors)) + window - 1, offsets[parent + 1]
    )
    # Drop pieces that start too close to the end of their parent to contain a full window.
    start, end, parent = (
        column[end - start >= window] for column in (start, end, parent)
    )
    columns = [
        pieces["doc_id"].take(parent),
        pieces["start"].to_numpy()[parent] + start - offsets[parent],
        binary_array(data[concat_ranges(start, end - start)], end - start),
    ]
    return pa.record_batch(columns, PIECE_COLUMNS), anchors[start]


def anchors_at(starts: np.ndarray, prefixes: np.ndarray, window: int) -> np.ndarray:
    """Compute the shortest anchor of each window at ``starts`` from ``uint64_prefixes`` output."""
    windows = sliding_window_view(prefixes, window)
    length = anchor_lengths(window)[0]
    batches = np.array_split(starts, len(starts) * window // CHUNK_BYTES + 1)
    hashes = (
        _substring_hashes(windows[batch].astype(np.uint64), length) for batch in batches
    )
    return np.concatenate([batch_hashes.min(axis=1) for batch_hashes in hashes])


def deduplicate_pieces(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Concatenate ``batches`` and drop pieces identical to a piece with a smaller ``doc_id``.

    Clears ``batches`` in place. The dropped pieces are known duplicates that need no sorting, and
    are returned as spans. A block therefore emits a passage only once, however many documents
    contain it.
    """
    pieces = pa.concat_batches(batches)
    batches.clear()
    codes = pieces["data"].dictionary_encode().indices.to_numpy()
    pa.default_memory_pool().release_unused()
    doc_id = pieces["doc_id"].to_numpy()
    min_doc_id = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, codes, doc_id)
    is_duplicate = doc_id > min_doc_id[codes]
    return pieces.filter(~is_duplicate), merge_spans(
        *pieces_to_spans(pieces)[:, is_duplicate]
    )


def pieces_to_spans(pieces: pa.RecordBatch) -> np.ndarray:
    """Return a ``(3, n)`` array of each piece's document ID, start and end."""
    start = pieces["start"].to_numpy()
    length = pc.binary_length(pieces["data"]).to_numpy()
    return np.stack([pieces["doc_id"].to_numpy(), start, start + length])


def merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, ordered by document and start."""
    # With starts and ends sorted independently, a start past the previous end begins a new span.
    order = np.lexsort((start, doc_id))
    end = end[np.lexsort((end, doc_id))]
    doc_id, start = doc_id[order], start[order]
    is_start = run_start_mask(doc_id)
    is_start[1:] |= start[1:] > end[:-1]
    return np.stack([doc_id[is_start], start[is_start], end[np.roll(is_start, -1)]])


def _substring_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring, given ``uint64_prefixes`` along the last axis."""
    count = prefixes.shape[-1] - length + 1
    hashes = np.zeros((*prefixes.shape[:-1], count), np.uint64)
    for offset in range(0, length, 8):
        hashes ^= hashes >> 32
        hashes ^= prefixes[..., offset : offset + count] >> 8 * max(
            offset + 8 - length, 0
        )
        hashes *= GOLDEN_RATIO
    return hashes
