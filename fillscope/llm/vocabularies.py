"""Locate and read trained tokenizer files."""

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so only the driver needs the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
