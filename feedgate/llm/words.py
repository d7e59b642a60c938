"""Split a batch of texts into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from feedgate.llm.arrays import run_start_mask
from feedgate.llm.columns import WHITE_SPACE

_SPACE = ord(" ")

# Translation tables that map each delimiter byte to a space and lowercase ASCII letters.
WHITE_SPACE_SPLIT_TABLE = bytes(
    _SPACE if chr(byte) in WHITE_SPACE else byte for byte in range(256)
).lower()
ALPHANUMERIC_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all of its bytes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` indexes into the ``vocabulary`` of distinct words, and ``counts`` holds the word count of each text.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], split_table: bytes) -> EncodedWords:
        """Translate ``texts`` with ``split_table`` and split them on spaces."""
        joined = b" ".join(texts).translate(split_table)
        in_word = np.frombuffer(joined, np.uint8) != _SPACE
        starts = np.flatnonzero(run_start_mask(in_word))
        return cls.among_pieces(texts, joined, starts, in_word[starts])

    @classmethod
    def among_pieces(
        cls,
        texts: Sequence[bytes],
        joined: bytes,
        starts: np.ndarray,
        is_word: np.ndarray,
    ) -> EncodedWords:
        """Split ``joined`` at ``starts`` and encode the segments flagged by ``is_word``.

        ``joined`` is the concatenation of ``texts`` with a one-byte separator.
        """
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(joined))),
            pa.py_buffer(joined),
        ]
        encoded = (
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            .filter(is_word)
            .dictionary_encode()
        )
        ends = np.searchsorted(
            starts[is_word], np.cumsum([len(text) + 1 for text in texts])
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.diff(ends, prepend=0)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return hash_words(self.vocabulary)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.codes)
        )
