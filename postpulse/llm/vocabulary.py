"""Load the byte-level BPE vocabularies of public tokenizers from rank files."""

import base64
import os
from pathlib import Path

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"

# Regex these vocabularies use to split text before applying BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-ID mapping, by default from the multilingual file in ``TOKENIZER_DIR``.

    Only the driver needs the file: operators broadcast the data they derive from it.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL)
    entries = map(bytes.split, file.read_bytes().splitlines())
    token_ids = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in token_ids for byte in range(256)):
        raise ValueError(f"{file} lacks single bytes, so it can't spell every text")
    return token_ids
