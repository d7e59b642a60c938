"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from feedgate.storage import SharedPath

# Vocabularies are broadcast, so files that exceed this size are rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary from a Spark-readable URI or a driver-local path. Executors do not need access to it."""
    file = SharedPath(
        spark, path if urlsplit(path).scheme else f"file://{Path(path).absolute()}"
    )
    if file.size_bytes() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_bytes()
