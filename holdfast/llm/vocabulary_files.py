"""Locate the vocabulary files of public tokenizers. They are read on the driver, not on executors."""

import os
from pathlib import Path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_MODEL_FILE = "byte_bpe_50k.json"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
