"""Load the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

# Tokenizer files used by the queries and the pipeline.
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_vocabulary(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.

    The file is read once on the driver and broadcast, so executors do not need a local copy.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return (Path(tokenizer_dir) / filename).read_bytes()
