"""Sample the documents most similar to a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams. Each bucket has a log probability ratio (``gains``) of the
target corpus to the raw corpus, and a document's log importance weight is the sum of these ratios over its n-grams.
Adding Gumbel noise and taking the top-k scores samples without replacement in proportion to importance. Log ratios,
weights and scores are fixed-point integers scaled by 1000, so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
)

from feedgate.llm.arrays import to_struct_array
from feedgate.llm.columns import (
    restore_input_columns,
    encode_utf8,
    with_working_columns,
)
from feedgate.llm.cutoff import SKETCH_ERROR, find_cutoff
from feedgate.llm.words import ALPHANUMERIC_SPLIT_TABLE, EncodedWords
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

NUM_BUCKETS = 10_000
# The log-ratio array is broadcast and takes 32 MB at this many buckets.
MAX_BUCKETS = 1 << 22
FIXED_POINT_SCALE = 1000

_SPACE_CRC = zlib.crc32(b" ")


@lru_cache(maxsize=4096)
def _crc_shift_table(length: int) -> np.ndarray:
    """Build a lookup table of each CRC-32 byte's contribution to the checksum after ``length`` more bytes."""
    zeros = bytes(length)
    table = np.zeros((4, 1), np.uint32)
    bit_crcs = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(zlib.crc32(zeros))
    for bit in range(8):
        table = np.hstack([table, table ^ bit_crcs[bit::8, None]])
    return table.ravel()


def ngram_checksums(words: EncodedWords, max_n: int) -> Iterator[np.ndarray]:
    """Yield the CRC-32 of every space-joined word n-gram for each n up to ``max_n``, ignoring text boundaries.

    CRC-32 is linear, so each n-gram's checksum is derived from those of its (n-1)-gram prefix and its last word.
    """
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    checksums = np.fromiter(map(zlib.crc32, vocabulary), "<u4")[words.codes]
    suffix_crcs = np.fromiter(
        (zlib.crc32(word, _SPACE_CRC) for word in vocabulary), "<u4"
    )[words.codes]
    lengths, length_indices = np.unique(
        pc.binary_length(words.vocabulary).to_numpy() + 1, return_inverse=True
    )
    tables = np.array(list(map(_crc_shift_table, lengths.tolist())), np.uint32).ravel()
    table_offsets = (length_indices * 1024).astype(np.int32)[words.codes]
    yield checksums
    for step in range(1, max_n):
        prefix_crc_bytes = checksums[:-1].view(np.uint8)
        checksums = suffix_crcs[step:].copy()
        for byte in range(4):
            checksums ^= tables[256 * byte :].take(
                table_offsets[step:] + prefix_crc_bytes[byte::4]
            )
        yield checksums


@dataclass(frozen=True)
class Features:
    """Word n-grams of length 1 to ``longest``, hashed into ``buckets`` with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    buckets: int = NUM_BUCKETS
    longest: int = 3

    def __post_init__(self):
        if not 0 < self.buckets <= MAX_BUCKETS or self.longest < 1:
            raise ValueError(
                f"there must be 1 to {MAX_BUCKETS} buckets, and a feature has at least one word"
            )

    def of(self, words: EncodedWords) -> Iterator[np.ndarray]:
        """Yield one array of bucket indices per n-gram length, ordered by text."""
        remaining = words.remaining()
        for offset, checksums in enumerate(ngram_checksums(words, self.longest)):
            yield checksums[remaining[: len(checksums)] > offset] % np.uint32(
                self.buckets
            )

    def _count_in_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        for batch in batches:
            for buckets in self.of(
                EncodedWords.split(batch["text"].to_pylist(), ALPHANUMERIC_SPLIT_TABLE)
            ):
                counts += np.bincount(buckets, minlength=self.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    def count(self, docs: DataFrame, text: Column | str = "text") -> np.ndarray:
        """Count features per bucket over the full texts. Each task pre-aggregates to one count per bucket."""
        prepare_workers(docs.sparkSession)
        partial_counts = docs.select(encode_utf8(text).alias("text")).mapInArrow(
            self._count_in_task, "bucket bigint, features bigint"
        )
        buckets, feature_counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = feature_counts.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios (``gains``) for each bucket of ``features``."""

    features: Features
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: Features = Features(),
        text: Column | str = "text",
    ) -> ImportanceModel:
        """Fit on all rows of ``docs`` and ``target``. Uses add-one smoothing, so either may be empty."""
        raw_counts, target_counts = (
            features.count(corpus, text) + 1 for corpus in (docs, target)
        )
        ratios = (
            target_counts
            * float(raw_counts.sum())
            / (raw_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array(
                [
                    math.floor(FIXED_POINT_SCALE * math.log(ratio))
                    for ratio in ratios.tolist()
                ]
            ),
        )

    def _weighed(self, texts: list[bytes]) -> pa.StructArray:
        words = EncodedWords.split(texts, ALPHANUMERIC_SPLIT_TABLE)
        n_features, weight = np.zeros((2, len(texts)), np.int64)
        for offset, buckets in enumerate(self.features.of(words)):
            counts = np.maximum(words.counts - offset, 0)
            prefix_sums = np.append(0, np.cumsum(self.gains.take(buckets)))
            weight += np.diff(prefix_sums[np.cumsum(counts)], prepend=0)
            n_features += counts
        return to_struct_array(
            n_words=words.counts, n_features=n_features, weight=weight
        )

    def weights(self, docs: DataFrame, text: Column | str = "text") -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` per row, all zero if the text has no words."""
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("struct<n_words bigint, n_features bigint, weight bigint>")
        def compute_importance(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._weighed(texts.to_pylist())

        return compute_importance(encode_utf8(text))


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Return Gumbel noise scaled by 1000, derived from the SHA-256 of ``<seed>:<id>`` so any tool can reproduce it."""
    digest = sha2(concat_ws(":", lit(str(seed)), id_col.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


class ImportanceResampler:
    """Samples a fraction ``share`` of the documents with at least ``min_words`` words, rounding the count down.

    Texts are not truncated. Null and empty texts have no features and a weight of 0. Ties are broken by ascending
    id, nulls last. Duplicate rows are counted separately and get consecutive ranks, so the sample size is exact.
    Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        model: ImportanceModel,
        share: float,
        min_words: int = 0,
        seed: int = 42,
        id_column: str = "doc_id",
        text: Column | str = "text",
        sketch_error: float = SKETCH_ERROR,
    ):
        if not 0 <= share <= 1:
            raise ValueError("the share must be from 0 to 1")
        weighted = with_working_columns(
            docs, id=id_column, weighed=model.weights(docs, text)
        )
        score_columns = {
            "n_features": col("weighed.n_features"),
            "weight": col("weighed.weight"),
            "score": col("weighed.weight") + gumbel_noise(col("id"), seed),
            "eligible": col("weighed.n_words") >= min_words,
        }
        self._docs = docs
        self._rows = weighted.withColumns(score_columns)
        self._scores = materialize(
            self._rows.select("id", *score_columns), "importance"
        )
        eligible = self._scores.filter("eligible")
        n_eligible = eligible.count()
        self.cutoff = find_cutoff(
            eligible,
            math.floor(Fraction(str(share)) * n_eligible),
            n_eligible,
            sketch_error,
        )
        self._reaches_cutoff = col("eligible") & self.cutoff.is_reached()

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if unsampled) per input row."""
        ranked = self.cutoff.ranked(self._scores.filter(self._reaches_cutoff))
        all_scores = ranked.unionByName(
            self._scores.filter(~self._reaches_cutoff), allowMissingColumns=True
        )
        return all_scores.select(
            col("id").alias("doc_id"), "n_features", "weight", "score", "rank"
        )

    def documents(self) -> DataFrame:
        """Return sampled rows with their input columns and ``rank``. The cutoff filter runs before any shuffle."""
        ranked = self.cutoff.ranked(
            materialize(self._rows.filter(self._reaches_cutoff), "drawn")
        )
        return restore_input_columns(
            ranked.filter(col("rank").isNotNull()), self._docs, "rank"
        )
