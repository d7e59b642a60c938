"""A bag-of-words corpus index, either tokenized on the fly or persisted for reuse across searches.

Documents are processed in *packs*, one per batch of texts, and terms are dictionary-encoded against the pack's own
small vocabulary. This avoids both a global dictionary and a document shuffle. The index stores frequencies rather
than scores, so segments saved at different times can be combined into one corpus under any scoring parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedgate.llm.columns import encode_utf8
from feedgate.llm.words import ALPHANUMERIC_SPLIT_TABLE, EncodedWords
from feedgate.storage import SharedPath
from feedgate.workers import prepare_workers

# Sentinel for corpus totals: documents with at least one term, and all term occurrences. Real terms are never empty.
ANY_TERM = b""

_PACK_SCHEMA = "ids array<bigint>, vocabulary array<binary>, sizes array<int>, codes array<int>, frequencies array<int>"
_COUNTS_SCHEMA = "term binary, documents bigint, occurrences bigint"
# Each pack takes megabytes. Small row groups keep the Parquet writer and reader from buffering hundreds at once.
_PACK_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class Postings:
    """Each text's distinct term ``codes`` (ascending) and ``frequencies``. ``sizes`` counts the postings per text."""

    vocabulary: pa.BinaryArray
    sizes: np.ndarray
    codes: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Postings:
        words = EncodedWords.split(texts, ALPHANUMERIC_SPLIT_TABLE)
        vocab_size = max(1, len(words.vocabulary))
        keys, frequencies = np.unique(
            words.owners() * vocab_size + words.codes, return_counts=True
        )
        text_indices, codes = np.divmod(keys, vocab_size)
        return cls(
            words.vocabulary.cast(pa.binary()),
            np.bincount(text_indices, minlength=len(texts)),
            codes,
            frequencies,
        )

    def owners(self) -> np.ndarray:
        """Return the text index of each posting."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def lengths(self) -> np.ndarray:
        """Return the number of terms in each text, including repeats."""
        return np.diff(
            np.append(0, np.cumsum(self.frequencies))[np.cumsum(self.sizes)], prepend=0
        )

    def take(self, text_indices: np.ndarray) -> Postings:
        """Return the postings for ``text_indices``, which must be in ascending order."""
        if len(text_indices) == len(self.sizes):
            return self
        is_selected = np.isin(self.owners(), text_indices)
        return Postings(
            self.vocabulary,
            self.sizes[text_indices],
            self.codes[is_selected],
            self.frequencies[is_selected],
        )

    def term_counts(self) -> pa.RecordBatch:
        """Count the ``documents`` and ``occurrences`` of each ``term``, including ``ANY_TERM``."""
        doc_counts = np.bincount(self.codes, minlength=len(self.vocabulary) + 1)
        occurrences = np.bincount(self.codes, self.frequencies, len(doc_counts)).astype(
            np.int64
        )
        doc_counts[-1], occurrences[-1] = (
            np.count_nonzero(self.sizes),
            self.frequencies.sum(),
        )
        terms = pa.concat_arrays(
            [self.vocabulary, pa.array([ANY_TERM], self.vocabulary.type)]
        )
        return pa.record_batch(
            {"term": terms, "documents": doc_counts, "occurrences": occurrences}
        )


@dataclass(frozen=True)
class DocumentPack:
    """The nullable ``ids`` and the ``postings`` of a batch of documents."""

    ids: pa.Int64Array
    postings: Postings

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch) -> Iterator[DocumentPack]:
        yield cls(docs["doc_id"], Postings.of(docs["text"].to_pylist()))

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch) -> Iterator[DocumentPack]:
        for row in zip(*rows.columns):
            ids, vocabulary, *int_arrays = (column.values for column in row)
            yield cls(
                ids,
                Postings(
                    vocabulary,
                    *(array.to_numpy().astype(np.int64) for array in int_arrays),
                ),
            )

    def as_row(self) -> pa.RecordBatch:
        int_arrays = {
            name: getattr(self.postings, name).astype(np.int32)
            for name in ("sizes", "codes", "frequencies")
        }
        columns = {"ids": self.ids, "vocabulary": self.postings.vocabulary} | int_arrays
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in columns.items()
            }
        )

    def named_slices(self, batch_size: int) -> Iterator[tuple[np.ndarray, Postings]]:
        """Yield the ids and postings of documents with a non-null id, at most ``batch_size`` at a time."""
        non_null_indices = np.flatnonzero(
            self.ids.is_valid().to_numpy(zero_copy_only=False)
        )
        for indices in (
            non_null_indices[start : start + batch_size]
            for start in range(0, len(non_null_indices), batch_size)
        ):
            yield self.ids.take(indices).to_numpy(), self.postings.take(indices)


@dataclass(frozen=True)
class BatchScan:
    """A DataFrame of ``rows`` and a ``read`` function that decodes items from each record batch."""

    rows: DataFrame
    read: Callable[[pa.RecordBatch], Iterable[Any]]

    def per_task(
        self, func: Callable[[Iterator[Any]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's items and return the resulting rows."""
        read = self.read
        return self.rows.mapInArrow(
            lambda batches: func(chain.from_iterable(map(read, batches))), schema
        )


def _scan_term_counts(packs: BatchScan) -> BatchScan:
    read = packs.read
    return BatchScan(
        packs.rows, lambda batch: (pack.postings.term_counts() for pack in read(batch))
    )


def _scan_saved_packs(*index_dirs: SharedPath) -> BatchScan:
    reader = index_dirs[0].spark.read.schema(_PACK_SCHEMA)
    return BatchScan(
        reader.parquet(*(str(index_dir / "packs") for index_dir in index_dirs)),
        DocumentPack.of_rows,
    )


@dataclass(frozen=True)
class TermIndex:
    """All ``packs`` of a corpus, plus batches of partial ``term_counts`` that sum to the corpus totals.

    A term is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Texts are never
    truncated, and null or empty texts have no terms. Every row counts as a document, including duplicates.
    """

    packs: BatchScan
    term_counts: BatchScan
    is_saved: bool

    @classmethod
    def of_texts(
        cls, docs: DataFrame, id_column: str = "doc_id", text: Column | str = "text"
    ) -> TermIndex:
        """Create a lazy index that persists nothing and tokenizes ``docs`` on every read."""
        prepare_workers(docs.sparkSession)
        packs = BatchScan(
            docs.select(col(id_column).cast("bigint"), encode_utf8(text)).toDF(
                "doc_id", "text"
            ),
            DocumentPack.of_texts,
        )
        return cls(packs, _scan_term_counts(packs), is_saved=False)

    @classmethod
    def load(cls, index_dir: SharedPath, *extra_dirs: SharedPath) -> TermIndex:
        """Load the indexes saved in one or more directories as a single corpus."""
        prepare_workers(index_dir.spark)
        counts = index_dir.spark.read.schema(_COUNTS_SCHEMA).parquet(
            *(str(path / "terms") for path in (index_dir, *extra_dirs))
        )
        return cls(
            _scan_saved_packs(index_dir, *extra_dirs),
            BatchScan(counts, lambda batch: [batch]),
            is_saved=True,
        )

    def save(self, index_dir: SharedPath) -> TermIndex:
        """Atomically write this index to a new ``index_dir``. Only per-task term counts are shuffled."""

        def write(staging_dir: SharedPath) -> None:
            rows = self.packs.per_task(
                lambda packs: map(DocumentPack.as_row, packs), _PACK_SCHEMA
            )
            rows.write.options(**_PACK_PARQUET_OPTIONS).parquet(
                str(staging_dir / "packs")
            )
            counts = _scan_term_counts(_scan_saved_packs(staging_dir)).per_task(
                lambda batches: batches, _COUNTS_SCHEMA
            )
            totals = counts.groupBy("term").agg(
                *(F.sum(name).alias(name) for name in ("documents", "occurrences"))
            )
            totals.write.parquet(str(staging_dir / "terms"))

        if not index_dir.publish(write):
            raise FileExistsError(f"{index_dir} exists already")
        return self.load(index_dir)
