"""Tokenize texts into dictionary-encoded words, so expensive steps run once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.arrays import GOLDEN_RATIO, hash_strings, mix64

# Words are separated by ASCII whitespace: spaces, tabs, line breaks and form feeds.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``. Text ``t`` has
    ``counts[t]`` words.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_strings(self.distinct)[self.codes]

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start indices of the n-grams that don't cross a text boundary."""
        end_rows = self.rows[n - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start index and a hash combined from the ``hashes`` of its words."""
        combined = hashes
        for offset in range(1, n):
            combined = combined[:-1] * GOLDEN_RATIO + hashes[offset:]
        starts = self.ngram_starts(n)
        return starts, mix64(combined[starts])


def split_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> TokenizedTexts:
    """Split ``texts`` on whitespace, optionally ``normalize`` the words, and drop empty ones."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    if normalize:
        normalized = normalize(distinct).dictionary_encode()
        distinct = normalized.dictionary
        codes = normalized.indices.to_numpy()[codes]
    is_word = (pc.binary_length(distinct).to_numpy() > 0)[codes]
    row_indices = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())[
        is_word
    ]
    return TokenizedTexts(
        distinct,
        codes[is_word],
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def bare(words: pa.Array) -> pa.Array:
    """Lowercase words and strip everything except letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
