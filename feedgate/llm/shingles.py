"""Sets of hashed word shingles, and the Jaccard similarity threshold used to match them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feedgate.llm.arrays import HASH_MULTIPLIER, run_start_mask
from feedgate.llm.words import WHITE_SPACE_SPLIT_TABLE, EncodedWords

Sizes = TypeVar("Sizes", np.ndarray, Column)


class JaccardThreshold:
    """A minimum Jaccard similarity, checked in integer arithmetic so that rounding cannot affect a match."""

    def __init__(self, similarity: float):
        self._part, self._whole = (
            Fraction(str(similarity)).limit_denominator(10**6).as_integer_ratio()
        )
        if not 0 < self._part <= self._whole:
            raise ValueError("the similarity must be above 0 and at most 1")

    def is_met(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Return whether ``intersection_size / union_size`` meets the threshold."""
        return intersection_size * self._whole >= union_size * self._part

    def misses(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of tokens that can be missing from a matching set."""
        return sizes * (self._whole - self._part) // self._whole


@dataclass(frozen=True)
class TokenSets:
    """A batch of sets, stored as a flat array of ``tokens`` and the per-set ``sizes``."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[bytes], shingle_size: int) -> TokenSets:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = EncodedWords.split(texts, WHITE_SPACE_SPLIT_TABLE)
        hashes = words.vocabulary_hashes()[words.codes]
        remaining = words.remaining()
        doc_indices = words.owners()
        shingles = hashes.copy()
        for offset in range(1, shingle_size):
            acc = shingles[:-offset]
            np.copyto(
                acc,
                (acc ^ acc >> 32) * HASH_MULTIPLIER + hashes[offset:],
                where=remaining[:-offset] > offset,
            )
        is_start = remaining >= np.minimum(words.counts, shingle_size)[doc_indices]
        tokens = shingles[is_start].view(np.int64)
        doc_indices = doc_indices[is_start]
        for doc_tokens in cls(
            tokens, np.bincount(doc_indices, minlength=len(texts))
        ).each():
            doc_tokens.sort()
        is_first = run_start_mask(doc_indices, tokens)
        return cls(
            tokens[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))
        )

    @classmethod
    def chained(cls, parts: Sequence[TokenSets]) -> TokenSets:
        return cls(
            np.concatenate([part.tokens for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> TokenSets:
        return cls(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(self.sizes)).astype(np.int32), self.tokens
        )

    def each(self) -> list[np.ndarray]:
        """Return a view of each set's tokens."""
        ends = np.cumsum(self.sizes).tolist()
        return [self.tokens[start:end] for start, end in zip([0, *ends], ends)]

    def owners(self) -> np.ndarray:
        """Return the index of the set that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def heads(self, lengths: np.ndarray) -> TokenSets:
        """Return a prefix of each set, with at most ``lengths[i]`` tokens from set ``i``."""
        ends = np.cumsum(self.sizes) - self.sizes + lengths
        in_prefix = np.arange(len(self.tokens)) < np.repeat(ends, self.sizes)
        return TokenSets(self.tokens[in_prefix], np.minimum(self.sizes, lengths))
