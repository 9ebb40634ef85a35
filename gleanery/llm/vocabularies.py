"""Locate and read tokenizer files on the driver, for broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes, raising ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer file")
    return Path(path).read_bytes()
