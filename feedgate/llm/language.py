"""Language identification using hyperdimensional n-gram profiles.

Each letter maps to a fixed random +1/-1 vector. An n-gram is encoded by *binding* its letter vectors: rotating each
by its position and multiplying them element-wise. A text's profile is the sum (*bundle*) of its n-gram vectors, and
a language's prototype is the sum of its texts' profiles. Distinct n-grams are nearly orthogonal, so the cosine
similarity of two profiles compares their n-gram frequencies without needing a vocabulary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from feedgate.llm.arrays import (
    as_lists,
    code_points,
    decode_utf8,
    run_start_mask,
    to_struct_array,
    normalize_rows,
)
from feedgate.llm.columns import (
    as_column,
    restore_input_columns,
    encode_utf8,
    with_working_columns,
)
from feedgate.workers import prepare_workers

UNDETERMINED = "und"
# Prototypes are broadcast, so training rejects more distinct labels than this.
MAX_LANGUAGES = 2000

# Batch size limits. Long texts are split into passages whose profiles are summed.
_PASSAGE_CHARACTERS = 1 << 16
_CHARACTERS_PER_GROUP = 1 << 18
_PASSAGES_PER_GROUP = 128
_NGRAM_BATCH_SIZE = 2048
_TEXT_BATCH_SIZE = 1024


@lru_cache(maxsize=1 << 14)
def _letter_vector(code: int, dimensions: int, seed: int) -> np.ndarray:
    digest = hashlib.shake_128(f"{seed} {code}".encode()).digest(dimensions)
    return (np.frombuffer(digest, np.int8) >> 7) | 1


@dataclass(frozen=True)
class NgramProfiler:
    """Encodes texts as profile vectors of character n-grams over lowercased letters and word separators."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.gram_length <= 3:
            raise ValueError("n-grams have one to three letters")

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return the +1/-1 vector for a letter in any script. It is derived from a hash, so no table is needed."""
        return _letter_vector(ord(letter), self.dimensions, self.seed)

    def _groups(
        self, texts: Sequence[str], label_ids: Sequence[int]
    ) -> Iterator[list[tuple[int, str]]]:
        group, n_chars = [], 0
        for label_id, text in zip(label_ids, texts):
            padded = f" {text.lower()} "
            for start in range(0, len(padded), _PASSAGE_CHARACTERS):
                group.append(
                    (
                        label_id,
                        padded[
                            start : start + _PASSAGE_CHARACTERS + self.gram_length - 1
                        ],
                    )
                )
                n_chars += len(group[-1][1])
                if (
                    n_chars >= _CHARACTERS_PER_GROUP
                    or len(group) == _PASSAGES_PER_GROUP
                ):
                    yield group
                    group, n_chars = [], 0
        if group:
            yield group

    def _count_grams(self, passages: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet (space first), then n-gram ids, passage ids and counts sorted by n-gram."""
        codes = code_points("".join(passages))
        distinct_codes = np.flatnonzero(np.bincount(codes)).tolist()
        alphabet = np.array(
            [ord(" "), *(code for code in distinct_codes if chr(code).isalpha())]
        )
        key_type = np.min_scalar_type(len(alphabet) ** self.gram_length * len(passages))
        code_to_index = np.zeros(max(distinct_codes[-1], ord(" ")) + 1, key_type)
        code_to_index[alphabet] = np.arange(len(alphabet))
        letters = code_to_index[codes]
        passage_ids = np.repeat(
            np.arange(len(passages), dtype=np.uint8), [len(text) for text in passages]
        )
        keep_mask = (letters != 0) | run_start_mask(letters, passage_ids)
        letters, passage_ids = letters[keep_mask], passage_ids[keep_mask]
        n_windows = max(0, len(letters) - self.gram_length + 1)
        ngrams = sum(
            letters[pos : pos + n_windows] * len(alphabet) ** pos
            for pos in range(self.gram_length)
        )
        within_passage = passage_ids[:n_windows] == passage_ids[self.gram_length - 1 :]
        keys, counts = np.unique(
            (ngrams * len(passages) + passage_ids[:n_windows])[within_passage],
            return_counts=True,
        )
        return alphabet, *np.divmod(keys, len(passages)), counts

    def _bundle(
        self, passages: Sequence[str], passage_to_row: np.ndarray
    ) -> np.ndarray:
        """Sum weighted n-gram vectors per output row. Integer weights keep the sums exact regardless of batching."""
        alphabet, ngrams, passage_ids, counts = self._count_grams(passages)
        letter_vectors = np.array([self.letter_vector(chr(code)) for code in alphabet])
        rotated = [
            np.roll(letter_vectors, pos, axis=1) for pos in range(self.gram_length)
        ]
        is_run_start = run_start_mask(ngrams)
        n_rows = passage_to_row.max() + 1
        distinct_ngrams = ngrams[is_run_start]
        col_indices = np.cumsum(is_run_start) - 1
        # Square-root scaling prevents a few very frequent n-grams, or one repeated word, from dominating the profile.
        weights = np.rint(4 * np.sqrt(counts))
        sums = np.zeros((n_rows, self.dimensions))
        for start in range(0, len(distinct_ngrams), _NGRAM_BATCH_SIZE):
            batch = distinct_ngrams[start : start + _NGRAM_BATCH_SIZE]
            ngram_vectors = np.ones((len(batch), self.dimensions), np.int8)
            for pos, vectors in enumerate(rotated):
                ngram_vectors *= vectors[batch // len(alphabet) ** pos % len(alphabet)]
            batch_slice = slice(
                *np.searchsorted(col_indices, [start, start + len(batch)])
            )
            flat_indices = (
                passage_to_row[passage_ids[batch_slice]] * len(batch)
                + col_indices[batch_slice]
                - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[batch_slice], n_rows * len(batch)
            ).reshape(n_rows, -1)
            sums += weight_matrix.astype(np.float32) @ ngram_vectors.astype(np.float32)
        return sums

    def bundles(
        self, texts: Sequence[str], label_ids: Sequence[int], n_labels: int
    ) -> np.ndarray:
        """Sum the text profiles for each label id."""
        sums = np.zeros((n_labels, self.dimensions))
        for group in self._groups(texts, label_ids):
            passage_labels, passages = zip(*group)
            distinct_labels, passage_to_row = np.unique(
                passage_labels, return_inverse=True
            )
            sums[distinct_labels] += self._bundle(passages, passage_to_row)
        return sums

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        """Return one profile vector per text."""
        return self.bundles(texts, range(len(texts)), len(texts))


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit vector for each of ``languages``."""

    profiler: NgramProfiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language: Column | str = "lang",
        text: Column | str = "text",
        profiler: NgramProfiler = NgramProfiler(),
    ) -> LanguageModel:
        """Train on the full text of every row with a non-null ``language``. Rows are not deduplicated.

        Each task pre-aggregates its profiles by language, so only partial sums are shuffled.
        """
        prepare_workers(docs.sparkSession)

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["language"].dictionary_encode()
                sums = profiler.bundles(
                    decode_utf8(batch["text"]),
                    labels.indices.to_pylist(),
                    len(labels.dictionary),
                )
                yield pa.record_batch(
                    {
                        "language": labels.dictionary,
                        "sums": as_lists(sums.astype(np.int64)),
                    }
                )

        labelled = (
            docs.select(as_column(language).cast("string"), encode_utf8(text))
            .toDF("language", "text")
            .dropna()
        )
        prototypes = (
            labelled.mapInArrow(sum_by_language, "language string, sums array<bigint>")
            .select("language", posexplode("sums").alias("place", "part"))
            .groupBy("language", "place")
            .agg(F.sum("part").alias("total"))
            .groupBy("language")
            .agg(sort_array(collect_list(struct("place", "total"))).getField("total"))
        )
        language_vectors = dict(prototypes.orderBy("language").take(MAX_LANGUAGES + 1))
        if len(language_vectors) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        sums = np.array(list(language_vectors.values()), np.float64).reshape(
            -1, profiler.dimensions
        )
        return cls(profiler, tuple(language_vectors), normalize_rows(sums))

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the nearest language and its cosine similarity for each text."""
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        scorable_rows = [
            row
            for row, text in enumerate(texts)
            if self.languages and any(map(str.isalpha, text))
        ]
        for start in range(0, len(scorable_rows), _TEXT_BATCH_SIZE):
            rows = scorable_rows[start : start + _TEXT_BATCH_SIZE]
            profiles = normalize_rows(
                self.profiler.profiles([texts[row] for row in rows])
            )
            similarities = np.einsum("td,ld->tl", profiles, self.prototypes)
            scores[rows] = similarities.max(axis=1).clip(0, 1)
            for row, nearest in zip(rows, similarities.argmax(axis=1)):
                languages[row] = self.languages[nearest]
        return languages, scores

    def _with_predictions(self, docs: DataFrame, text: Column | str) -> DataFrame:
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            languages, scores = broadcast_model.value.predict(decode_utf8(texts))
            return to_struct_array(
                lang_pred=pa.array(languages, pa.string()), score=scores
            )

        return with_working_columns(
            docs, prediction=predict_language(encode_utf8(text))
        ).select("*", "prediction.*")

    def identify(self, docs: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), overwriting columns with those names.

        Predictions use the full text and no other column. If the text is null or has no letters, or the model has
        no languages, the result is ``und`` with a score of 0. Ties are broken by language name. Rows are scored
        independently without a shuffle, so duplicates are preserved and empty input produces empty output.
        """
        return restore_input_columns(
            self._with_predictions(docs, text), docs, "lang_pred", "score"
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float,
        wanted: Sequence[str] | None = None,
        text: Column | str = "text",
    ) -> DataFrame:
        """Return the rows, unchanged, predicted as a ``wanted`` language (default: any) with at least ``min_score``."""
        languages = [
            name
            for name in (self.languages if wanted is None else wanted)
            if name != UNDETERMINED
        ]
        is_recognised = col("lang_pred").isin(languages) & (col("score") >= min_score)
        return restore_input_columns(
            self._with_predictions(docs, text).filter(is_recognised), docs
        )
