"""Compute MinHash LSH band keys and odd sketches from the word shingles of a batch of texts.

An odd sketch flips one bit for each MinHash sample. Samples shared by two texts cancel in the XOR
of their sketches, so the Hamming distance depends only on the few samples that differ. At high
similarities, a 64-byte sketch is therefore nearly as precise as the 1 KB signature it replaces.
See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches".
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postpulse.llm.arrays import (
    binary_array,
    run_start_mask,
    list_array,
    lengths_to_offsets,
    mix64,
)
from postpulse.llm.words import split_words

SAMPLES = 256
SKETCH_BITS = 512

_MAX_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STDDEVS = 5
_MULTIPLIERS = (mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> 32).astype(
    np.uint32
) | 1


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of ``width``-word shingles for a given Jaccard ``similarity`` threshold."""

    width: int
    similarity: float

    @cached_property
    def band_size(self) -> int:
        """The largest band size that meets the target false negative rate at the threshold."""
        sizes = range(1, SAMPLES + 1)
        miss_rates = {
            size: (1 - self.similarity**size) ** (SAMPLES // size) for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= _MAX_FALSE_NEGATIVE_RATE),
            default=1,
        )

    @cached_property
    def max_distance(self) -> float:
        """A high-probability upper bound on the Hamming distance of a pair at the threshold."""
        flips = 2 * SAMPLES * (1 - self.similarity)
        slope = math.exp(-2 * flips / SKETCH_BITS)
        mean = SKETCH_BITS / 2 * (1 - slope)
        sampling_variance = 2 * flips * self.similarity * slope**2
        collision_variance = SKETCH_BITS / 4 * (1 - slope**2) - flips * slope**2
        return mean + _MARGIN_STDDEVS * math.sqrt(
            sampling_variance + collision_variance
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        _, shingles = words.ngrams(hashes, self.width)
        word_offsets = lengths_to_offsets(words.counts)
        shingle_offsets = lengths_to_offsets(
            np.maximum(words.counts - self.width + 1, 0)
        )
        shingle_sets = []
        for row, count in enumerate(words.counts.tolist()):
            if 0 < count < self.width:
                text_hash = xxhash.xxh3_64_intdigest(
                    hashes[word_offsets[row] : word_offsets[row + 1]]
                )
                shingle_sets.append(np.array([text_hash], np.uint64))
            else:
                row_shingles = np.sort(
                    shingles[shingle_offsets[row] : shingle_offsets[row + 1]]
                )
                shingle_sets.append(row_shingles[run_start_mask(row_shingles)])
        return shingle_sets

    def sketch(self, texts: pa.Array) -> tuple:
        """Return each text's shingle count, shingle set digest, band keys and odd sketch."""
        shingle_sets = self.shingles(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        samples = _min_hashes(np.concatenate(shingle_sets), sizes)
        num_bands = SAMPLES // self.band_size
        band_keys = (
            samples[:, : num_bands * self.band_size]
            .reshape(-1, self.band_size)
            .sum(axis=1)
        )
        bits = np.zeros((len(shingle_sets), SKETCH_BITS), np.uint8)
        for bit_indices in (samples % SKETCH_BITS).T:
            bits[np.arange(len(shingle_sets)), bit_indices] ^= 1
        return (
            sizes,
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            list_array(band_keys.view(np.int64), np.full(len(shingle_sets), num_bands)),
            binary_array(
                np.packbits(bits), np.full(len(shingle_sets), SKETCH_BITS // 8)
            ),
        )


def pairwise_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix for ``sketches``, given as concatenated bytes."""
    words = sketches.view(np.uint64).reshape(-1, SKETCH_BITS // 64)
    distances = np.zeros((len(words), len(words)), np.uint16)
    for word in words.T:
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


def _min_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each shingle set.

    Each sample is hashed with its index so that samples at different positions cannot collide.
    """
    values = (shingles >> 32).astype(np.uint32) | 1
    nonempty_rows = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[nonempty_rows]
    permuted = np.empty_like(values)
    min_values = np.zeros((len(sizes), SAMPLES), np.uint64)
    for sample_idx, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(values, multiplier, out=permuted)
        min_values[nonempty_rows, sample_idx] = np.minimum.reduceat(permuted, starts)
    return mix64(min_values << 32 | np.arange(SAMPLES, dtype=np.uint64))
