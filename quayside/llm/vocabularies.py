"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``. Only the driver needs it."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
