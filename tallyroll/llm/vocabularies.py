"""Loaders for pretrained tokenizer files. Files are read on the driver and sent to the executors."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern used by the pretrained byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BPE_VOCAB_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BPE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

Ranks = dict[bytes, int]


def read_tokenizer_file(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return (Path(folder) / filename).read_bytes()


def read_ranks(filename: str = BPE_VOCAB_FILE, folder: str | None = None) -> Ranks:
    """Read the token-to-id mapping from a tiktoken file. Ids are also merge ranks: lower ids merge first."""
    lines = (
        line.split()
        for line in read_tokenizer_file(filename, folder).splitlines()
        if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}
