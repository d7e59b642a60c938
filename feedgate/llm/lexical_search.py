"""Exact BM25 search that prunes most documents using hashed max-sketches.

A score is the sum, over a query's terms, of the term's *weight* in the corpus times its *impact* in the document.
A document's impacts are hashed into a short vector that keeps the maximum per coordinate, so a lookup never
underestimates a term's impact. One lookup per term gives score upper bounds for a whole batch of documents.
These are then scored exactly in descending order of upper bound, until a bound falls below the k-th best score.

Documents are never shuffled. Queries are broadcast in blocks of bounded size, and each task emits only its top k
per query. All scores are 64-bit integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    octet_length,
    spark_partition_id,
)

from feedgate.llm.columns import encode_utf8
from feedgate.llm.term_index import ANY_TERM, DocumentPack, Postings, TermIndex
from feedgate.llm.words import hash_words
from feedgate.operators.skew import (
    PartialAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from feedgate.session import create_empty_df
from feedgate.storage import materialize, new_work_folder

SKETCH_WIDTH = 4096
# Approximate per-task memory limit for a broadcast query block and its results combined.
BLOCK_BYTES = 4 << 20

MAX_IMPACT = 1_000_000
# Sketches quantize each impact to one byte using this step size, rounding up.
_IMPACT_STEP = math.ceil(MAX_IMPACT / 255)
_SKETCH_BYTES = 32 << 20
_RESULT_BYTES = 16
# Per-task results are first merged in groups of this many tasks, so that no reducer receives rows from every task.
_TASKS_PER_GROUP = 1000


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) in tenths, and length normalization (b) in percent."""

    saturation_tenths: int = 8
    length_percent: int = 75

    def __post_init__(self):
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "the saturation cannot be negative, and length counts from 0 to 100 percent"
            )

    def damping(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return the length term in each document's impact denominator, using Python integers to avoid overflow."""
        b_percent = self.length_percent
        length_norms = [
            100 - b_percent + b_percent * length * num_docs // total_terms
            for length in lengths.tolist()
        ]
        return self.saturation_tenths * np.array(length_norms, np.int64)


def _lookup_term_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each term in ``vocabulary``, compared bytewise, or -1 if it is missing."""
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()


def _sketch_coordinates(vocabulary: pa.Array, width: int) -> np.ndarray:
    """Hash each term to two sketch coordinates. A lookup takes the minimum of their values."""
    return (hash_words(vocabulary).view(np.uint32).reshape(-1, 2).T % width).astype(
        np.int64
    )


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries and the corpus statistics needed to score them.

    Query ``n`` is the slice ``starts[n]:starts[n + 1]`` of ``weights`` and of ``terms``, which holds indices into
    ``vocabulary``. ``coordinates`` maps the vocabulary into a sketch of size ``sketch_width``.
    """

    vocabulary: pa.Array
    coordinates: np.ndarray
    sketch_width: int
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    corpus_documents: int
    corpus_terms: int

    @classmethod
    def prepare(
        cls, texts: list[bytes], index: TermIndex, sketch_width: int
    ) -> QueryBlock:
        """Compute IDF weights for the query ``texts`` in one pass over the term counts of ``index``."""
        postings = Postings.of(texts)
        *doc_freqs, num_docs, total_terms = _corpus_counts(
            index, postings.vocabulary
        ).tolist()
        idf = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs
        ]
        starts = np.append(0, np.cumsum(postings.sizes))
        weights = np.array(idf, np.int64)[postings.codes] * postings.frequencies
        coordinates = _sketch_coordinates(postings.vocabulary, sketch_width)
        return cls(
            postings.vocabulary,
            coordinates,
            sketch_width,
            starts,
            postings.codes,
            weights,
            num_docs,
            total_terms,
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def query(self, query_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's distinct terms and their weights, which account for repeated terms."""
        span = slice(self.starts[query_no], self.starts[query_no + 1])
        return self.terms[span], self.weights[span]


def _corpus_counts(index: TermIndex, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's document frequency, followed by the number of non-empty documents and the total term count."""
    lookup_terms = pa.concat_arrays([vocabulary, pa.array([ANY_TERM])])
    terms_bc = index.term_counts.rows.sparkSession.sparkContext.broadcast(lookup_terms)
    size = len(lookup_terms) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            indices = _lookup_term_indices(terms_bc.value, batch["term"])
            np.add.at(
                counts,
                indices[indices >= 0],
                batch["documents"].to_numpy()[indices >= 0],
            )
            counts[-1] += (
                batch["occurrences"]
                .filter(pc.equal(batch["term"], ANY_TERM))
                .to_numpy()
                .sum()
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"term": nonzero, "count": counts[nonzero]})

    partial_counts = index.term_counts.per_task(
        count_partition, "term bigint, count bigint"
    )
    terms, sums = partial_counts.groupBy("term").sum("count").toArrow().columns
    terms_bc.destroy()
    totals = np.zeros(size, np.int64)
    totals[terms.to_numpy()] = sums.to_numpy()
    return totals


class SketchedDocuments:
    """Exact impacts for a document batch, plus a sketch matrix with a row per coordinate and a column per document."""

    def __init__(self, postings: Postings, block: QueryBlock, scoring: Bm25):
        doc_indices = postings.owners()
        num_docs = len(postings.sizes)
        self._block = block
        self._width = len(postings.vocabulary)
        self._keys = doc_indices * self._width + postings.codes
        damping = scoring.damping(
            postings.lengths(), block.corpus_documents, block.corpus_terms
        )[doc_indices]
        self._impacts = (
            1000
            * MAX_IMPACT
            * postings.frequencies
            // (1000 * postings.frequencies + damping)
        )
        self._codes = _lookup_term_indices(postings.vocabulary, block.vocabulary)
        quantized = (-(-self._impacts // _IMPACT_STEP)).astype(np.uint8)
        self._sketches = np.zeros((block.sketch_width, num_docs), np.uint8)
        for coordinates in _sketch_coordinates(postings.vocabulary, block.sketch_width):
            np.maximum.at(
                self._sketches.ravel(),
                coordinates[postings.codes] * num_docs + doc_indices,
                quantized,
            )

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score for this query."""
        quantized_bounds = np.zeros(self._sketches.shape[1], np.int64)
        chunk_size = self._block.sketch_width
        for start in range(0, len(terms), chunk_size):
            first, second = self._sketches[
                self._block.coordinates[:, terms[start : start + chunk_size]]
            ]
            quantized_bounds += np.einsum(
                "t,td->d",
                weights[start : start + chunk_size],
                np.minimum(first, second),
            )
        return quantized_bounds * _IMPACT_STEP

    def scores(
        self, doc_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of the documents at ``doc_indices``."""
        codes, keys = self._codes[terms], self._keys
        lookup_keys = doc_indices[:, None] * self._width + codes[codes >= 0]
        positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        return (
            np.where(keys[positions] == lookup_keys, self._impacts[positions], 0)
            @ weights[codes >= 0]
        )


class TopK:
    """A task's running top ``k`` ``ids`` and ``scores`` for one query."""

    def __init__(self, k: int):
        self.k = k
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)

    def _threshold(self) -> int:
        """Return the minimum score that can enter the top k. A tie qualifies only with a smaller id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def challenge(
        self,
        batch: SketchedDocuments,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> int:
        """Merge a batch into the top k and return the number of documents scored exactly."""
        bounds = batch.bounds(terms, weights)
        candidates = np.flatnonzero(bounds >= self._threshold())
        candidates = candidates[np.argsort(-bounds[candidates])]
        num_scored = 0
        while len(candidates):
            chunk_size = max(
                1, min(max(self.k, num_scored), _SKETCH_BYTES // 32 // len(terms))
            )
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            merged_scores = np.append(self.scores, batch.scores(chunk, terms, weights))
            merged_ids = np.append(self.ids, ids[chunk])
            top = np.lexsort((merged_ids, -merged_scores))[
                : min(self.k, np.count_nonzero(merged_scores))
            ]
            self.ids, self.scores, num_scored = (
                merged_ids[top],
                merged_scores[top],
                num_scored + len(chunk),
            )
            candidates = candidates[bounds[candidates] >= self._threshold()]
        return num_scored


class LexicalSearch:
    """BM25 search over ``index`` for any number of queries, which are tokenized the same way as the documents.

    Null and empty texts have no terms: as documents they are neither counted nor returned, and as queries they match
    nothing. An empty corpus gives no results. A duplicate row is returned once per occurrence. Rows with a null id
    count toward the statistics but are never returned. ``sketch_width`` affects only performance, never results.
    """

    def __init__(
        self, index: TermIndex, scoring: Bm25 = Bm25(), sketch_width: int = SKETCH_WIDTH
    ):
        if not 0 < sketch_width <= _SKETCH_BYTES:
            raise ValueError(f"a sketch has from 1 to {_SKETCH_BYTES} coordinates")
        self._index = index
        self._scoring = scoring
        self._sketch_width = sketch_width

    def top_k(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "query_id",
        text: Column | str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents scoring above 0.

        Ties go to the smaller id. Query rows are deduplicated, and different texts with the same id (including null)
        are ranked separately. The index is scanned once per ``block_bytes`` of queries. With multiple blocks, an
        unsaved index is first written to a work folder so that documents are tokenized only once.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduped = (
            queries.select(id_column, encode_utf8(text))
            .toDF("query_id", "text")
            .distinct()
        )
        aggregates = {
            "offset": PartialAggregate.sum(octet_length("text") + k * _RESULT_BYTES)
        }
        with_offsets = with_running_aggregates(
            deduped, [], ["query_id", "text"], aggregates
        )
        blocks = materialize(
            with_offsets.withColumn("block", floor(col("offset") / block_bytes)),
            "queries",
            "block",
        )
        schema = f"query_id {deduped.schema[0].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
        block_ids = [
            block_id for (block_id,) in blocks.select("block").distinct().collect()
        ]
        if len(block_ids) > 1 and not self._index.is_saved:
            self._index = self._index.save(
                new_work_folder(queries.sparkSession, "term-index")
            )
        results = (
            self._search(blocks.filter(col("block") == block_id), k)
            for block_id in block_ids
        )
        return reduce(
            DataFrame.union, results, create_empty_df(queries.sparkSession, schema)
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        query_table = queries.toArrow()
        scoring = self._scoring
        query_block = QueryBlock.prepare(
            query_table["text"].to_pylist(), self._index, self._sketch_width
        )
        block_bc = queries.sparkSession.sparkContext.broadcast(
            (query_block, query_table["query_id"].combine_chunks())
        )

        def search_partition(packs: Iterator[DocumentPack]) -> Iterator[pa.RecordBatch]:
            block, query_ids = block_bc.value
            top_hits = _find_top_k(packs, block, scoring, k)
            query_indices = np.repeat(
                np.arange(len(block)), [len(hits.ids) for hits in top_hits]
            )
            ids, scores = np.concatenate(
                [[hits.ids, hits.scores] for hits in top_hits], axis=1
            )
            query_columns = {
                "query_no": query_indices,
                "query_id": query_ids.take(query_indices),
            }
            yield pa.record_batch(query_columns | {"doc_id": ids, "score": scores})

        id_type = queries.schema["query_id"].dataType.simpleString()
        schema = f"query_no bigint, query_id {id_type}, doc_id bigint, score bigint"
        matches = self._index.packs.per_task(search_partition, schema)
        matches = matches.withColumn(
            "crew", floor(spark_partition_id() / _TASKS_PER_GROUP)
        )
        for keys in (["query_no", "crew"], ["query_no"]):
            matches = top_n_per_group(matches, keys, [desc("score"), asc("doc_id")], k)
        results = materialize(
            matches.select("query_id", col("line_no").alias("rank"), "doc_id", "score"),
            "found",
        )
        block_bc.destroy()
        return results


def _find_top_k(
    packs: Iterator[DocumentPack], block: QueryBlock, scoring: Bm25, k: int
) -> list[TopK]:
    """Return each query's top ``k`` among one task's documents. Pruning thresholds carry over between packs."""
    top_hits = [TopK(k) for _ in range(len(block))]
    batch_size = _SKETCH_BYTES // block.sketch_width
    for pack in (pack for pack in packs if len(pack.postings.codes)):
        for ids, postings in pack.named_slices(batch_size):
            sketched = SketchedDocuments(postings, block, scoring)
            for query_no, hits in enumerate(top_hits):
                hits.challenge(sketched, ids, *block.query(query_no))
    return top_hits
