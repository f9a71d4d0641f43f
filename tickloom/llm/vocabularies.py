"""Helpers for locating and reading public tokenizer files."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to `$TOKENIZER_DIR`. Executors never open the file."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}
