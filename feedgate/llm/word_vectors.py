"""Word vectors built by random indexing, and document features pooled from them.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors of adjacent
words across the corpus, so words that occur in similar contexts get similar vectors after a single pass.
Whole words are hashed into a fixed number of slots, so no word is dropped and the table size is corpus-independent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from feedgate.llm.arrays import code_points, run_start_mask, normalize_rows
from feedgate.llm.columns import encode_utf8
from feedgate.llm.words import EncodedWords
from feedgate.workers import prepare_workers

NUM_SLOTS = 1 << 15
# The table is broadcast, and each task accumulates its own partial table. At this limit, each takes 256 MB.
MAX_SLOTS = 1 << 20
DIMENSIONS = 64

# Weights of the pooled features, scaled so that an entire vector counts as much as one summary statistic.
POOLED_FEATURE_WEIGHTS = np.concatenate(
    [np.full(2 * DIMENSIONS, DIMENSIONS**-0.5), np.ones(5)]
)
POOLED_WIDTH = len(POOLED_FEATURE_WEIGHTS)

_SIGNS_PER_INDEX = 4
# Partial tables are summed per stripe in two stages: within each group of tasks, then across all groups.
_SLOTS_PER_STRIPE = 128
_TASKS_PER_GROUP = 1000

# Character classes. Later patterns take precedence, and unmatched characters default to _MARK.
_MARK, _LETTER, _UNSPACED, _SPACE, _LINE_BREAK = range(5)
_CHARACTER_CLASS_PATTERNS = {
    _LETTER: r"[\p{L}\p{M}\p{N}]+",
    _UNSPACED: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]+",
    _SPACE: r"\p{White_Space}+",
    _LINE_BREAK: r"\n",
}


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in _CHARACTER_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _hash_words_to_slots(texts: list[bytes], slots: int) -> list[np.ndarray]:
    """Split each text into words and return their hash slots.

    A word is a run of characters of the same class, so punctuation, line breaks and case are significant. In
    scripts written without spaces, each character is a word.
    """
    texts = [
        text if text.isascii() else text.decode(errors="replace").encode()
        for text in texts
    ]
    joined = b" ".join(texts)
    classes = _character_class_table()[code_points(joined.decode())]
    is_start = run_start_mask(classes) | (classes == _UNSPACED)
    is_start_byte = np.frombuffer(joined, np.uint8) >> 6 != 0b10
    is_start_byte[is_start_byte.copy()] = is_start
    words = EncodedWords.among_pieces(
        texts,
        joined,
        np.flatnonzero(is_start_byte),
        classes.compress(is_start) != _SPACE,
    )
    code_to_slot = (words.vocabulary_hashes() % slots).astype(np.int32)
    return np.split(code_to_slot[words.codes], np.cumsum(words.counts))[:-1]


@cache
def _index_entries(slots: int) -> list[tuple[np.ndarray, np.int32]]:
    """Return the index vectors in sparse form, as ``(dimension per slot, sign)`` pairs."""
    dims = np.random.default_rng(0).integers(
        DIMENSIONS, size=(_SIGNS_PER_INDEX, slots), dtype=np.uint8
    )
    return [(slot_dims, np.int32((-1) ** i)) for i, slot_dims in enumerate(dims)]


def index_vectors(slots: int) -> np.ndarray:
    """Return a matrix with the sparse random index vector of each slot."""
    vectors = np.zeros((slots, DIMENSIONS), np.float32)
    for dims, sign in _index_entries(slots):
        vectors[np.arange(slots), dims] += sign
    return vectors


def _stripes_to_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = [values.tobytes() for values in sums.values()]
    return pa.record_batch(
        {
            "stripe": pa.array(sums, pa.int32()),
            "sums": pa.array(serialized, pa.binary()),
        }
    )


def _sum_contexts(
    slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's context vectors and split them into stripes.

    The index vector of the following word is rotated to encode word order.
    """
    sums = np.zeros(slots * DIMENSIONS, "<i4")
    for batch in batches:
        slots_per_text = _hash_words_to_slots(batch["text"].to_pylist(), slots)
        left, right = np.concatenate(
            [[word_slots[:-1], word_slots[1:]] for word_slots in slots_per_text], axis=1
        )
        for dims, sign in _index_entries(slots):
            np.add.at(sums, right * DIMENSIONS + dims[left], sign)
            np.add.at(sums, left * DIMENSIONS + (dims[right] + 1) % DIMENSIONS, sign)
    stripes = sums.reshape(-1, _SLOTS_PER_STRIPE * DIMENSIONS)
    yield _stripes_to_batch(
        {stripe: values for stripe, values in enumerate(stripes) if values.any()}
    )


def _sum_stripes(
    kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, partial_sums in zip(
            batch["stripe"].to_pylist(), batch["sums"].to_pylist()
        ):
            totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                partial_sums, kind
            ).astype("<i8")
    yield _stripes_to_batch(totals)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per slot: the sum of its unit-length context and index vectors."""

    table: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: Column | str = "text", slots: int = NUM_SLOTS
    ) -> WordVectors:
        """Fit on the full text of every document. Sums are integers, so partitioning does not affect the result.

        Words that hash to the same slot share a vector, so increase ``slots`` for large vocabularies. Each slot
        takes 256 bytes.
        """
        if not 0 < slots <= MAX_SLOTS or slots % _SLOTS_PER_STRIPE:
            raise ValueError(
                f"the slots must be a multiple of {_SLOTS_PER_STRIPE}, up to {MAX_SLOTS}"
            )
        prepare_workers(docs.sparkSession)
        schema = "stripe int, sums binary"
        task_sums = docs.select(encode_utf8(text_col).alias("text")).mapInArrow(
            partial(_sum_contexts, slots), schema
        )
        with_task_group = task_sums.withColumn(
            "crew", floor(spark_partition_id() / _TASKS_PER_GROUP)
        )
        subtotals = with_task_group.repartition("stripe", "crew").mapInArrow(
            partial(_sum_stripes, "<i4"), schema
        )
        contexts = np.zeros(
            (slots // _SLOTS_PER_STRIPE, _SLOTS_PER_STRIPE * DIMENSIONS)
        )
        for stripe, sums in (
            subtotals.repartition("stripe")
            .mapInArrow(partial(_sum_stripes, "<i8"), schema)
            .collect()
        ):
            contexts[stripe] = np.frombuffer(sums, "<i8")
        return cls(
            normalize_rows(contexts.reshape(slots, DIMENSIONS)).astype(np.float32)
            + normalize_rows(index_vectors(slots))
        )

    def _pooled(self, words: np.ndarray) -> np.ndarray:
        if not len(words):
            return np.zeros(POOLED_WIDTH, np.float32)
        slots, counts = np.unique(words, return_counts=True)
        vectors = self.table.take(slots, axis=0)
        weights = (counts / len(words)).astype(np.float32)
        mean = weights @ vectors
        std = np.sqrt(np.maximum(weights @ np.square(vectors) - np.square(mean), 0))
        distinct_bigrams = (
            np.count_nonzero(
                np.diff(np.sort(words[:-1] * np.int64(MAX_SLOTS) + words[1:]))
            )
            + 1
        )
        diversity = np.array(
            [len(slots), distinct_bigrams, np.count_nonzero(run_start_mask(words))]
        ) / len(words)
        return np.concatenate(
            [mean, std, [np.log(len(words)), np.sqrt(mean @ mean)], diversity],
            dtype=np.float32,
        )

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return one feature row per text, starting with the mean and standard deviation of its word vectors.

        Five summary statistics follow: the log word count, the norm of the mean vector, and the fractions of distinct
        words, distinct bigrams and words that differ from the previous word. Texts with no words get all zeros.
        """
        pooled = list(map(self._pooled, _hash_words_to_slots(texts, len(self.table))))
        return np.array(pooled, np.float32).reshape(-1, POOLED_WIDTH)
