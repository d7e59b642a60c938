"""Exact maximum inner product search that prunes candidates using precomputed distances to pivots.

For every pivot ``p``, the distance between a query ``q`` and a candidate ``x`` is at least
``|d(q, p) - d(x, p)|``. The largest of these lower bounds gives an upper bound on the score, because
``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``. Candidates are scored in descending order of upper bound, until no
remaining bound reaches the k-th best score.

Pruning depends on the data: it skips most candidates if the vectors are clustered, and almost none if
they are spread uniformly over many dimensions. The result is exact either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from feedgate.llm.arrays import as_lists, as_matrix
from feedgate.llm.columns import as_column
from feedgate.operators.skew import (
    PartialAggregate,
    LookupTable,
    top_n_per_group,
    with_running_aggregates,
)
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

PIVOTS = 32
PIVOT_SAMPLE_SIZE = 2048
VALUES_PER_BLOCK = 1 << 20
QUERIES_PER_BLOCK = 1024
# The zone map is broadcast. This many zones take 1 MB with the default number of pivots.
MAX_ZONES = 4096

# Distances are stored as float32. Bounds are relaxed by this relative tolerance to cover all rounding error.
_ROUNDING_TOLERANCE = 1e-6
_MAX_EXACT_FLOAT32_INT = 1 << 24
_SCORE_LIMITS = np.iinfo(np.int64)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or a component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with a row per pivot and a column per vector."""
    points = vectors.astype(np.float64)
    return np.array(
        [np.linalg.norm(points - pivot, axis=1) for pivot in pivots], np.float32
    )


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_dist = np.full(len(sample), np.inf)
    while (
        len(pivots) < max_pivots
        and (min_dist := np.minimum(min_dist, _distances(sample, pivots[-1:])[0])).any()
    ):
        pivots.append(sample[min_dist.argmax()])
    return np.array(pivots, np.float64)


class CandidateBlock:
    """One task's candidate vectors and their ``distances``, stored as one row per pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self._distances = np.ascontiguousarray(distances)
        # Access is random, so use the narrowest signed type to keep the vectors in the CPU cache.
        self._vectors = vectors.astype(
            np.min_scalar_type(min(vectors.min(), ~vectors.max()))
        )
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._longest = math.sqrt(self._squares.max())
        self._farthest = float(distances.max())

    def score_limits(self, query: np.ndarray, pivot_dists: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score."""
        differences = self._distances - pivot_dists[:, None]
        gap = np.abs(differences, out=differences).max(axis=0)
        min_dist = np.maximum(
            gap.astype(np.float64)
            - _ROUNDING_TOLERANCE * (self._farthest + float(pivot_dists.max())),
            0,
        )
        squared_norms = self._squares + np.square(query, dtype=np.float64).sum()
        return (squared_norms * (1 + _ROUNDING_TOLERANCE) - min_dist**2) / 2

    def scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return exact inner products, clamped to the int64 range."""
        vectors = self._vectors.take(indices, axis=0)
        max_abs_score = self._longest * np.linalg.norm(query)
        if max_abs_score < _MAX_EXACT_FLOAT32_INT:
            return (vectors.astype(np.float32) @ query.astype(np.float32)).astype(
                np.int64
            )
        if max_abs_score < _SCORE_LIMITS.max / 2:
            return vectors @ query
        exact = vectors.astype(object) @ query.astype(object)
        return np.clip(exact, _SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(np.int64)

    def best(
        self,
        query: np.ndarray,
        pivot_dists: np.ndarray,
        allowed: np.ndarray,
        k: int,
        min_score: int = _SCORE_LIMITS.min,
    ) -> tuple[list, list]:
        """Return the ids and scores of the top ``k`` allowed candidates that score at least ``min_score``.

        Candidates are scored in descending order of upper bound, in batches that grow fourfold.
        """
        bounds = np.maximum(self.score_limits(query, pivot_dists), _SCORE_LIMITS.min)
        indices = np.flatnonzero(allowed)
        splits = list(
            takewhile(
                lambda split: split < len(indices), (k * 4**step for step in count(1))
            )
        )
        ids = scores = np.empty(0, np.int64)
        for batch in np.split(
            indices[np.argpartition(-bounds[indices], splits)] if splits else indices,
            splits,
        ):
            threshold = scores[-1] if len(scores) == k else min_score
            candidates = batch[bounds[batch] >= threshold]
            if not candidates.size:
                break
            batch_scores = self.scores(candidates, query)
            qualifies = batch_scores >= threshold
            ids = np.append(ids, self.ids[candidates[qualifies]])
            scores = np.append(scores, batch_scores[qualifies])
            order = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids.tolist(), scores.tolist()


def _get_valid_vectors(
    df: DataFrame, id_column: str, vector: Column | str
) -> DataFrame:
    """Drop rows with a null id, vector or component, and deduplicate to the smallest ``vector`` per ``id``."""
    typed = df.select(
        col(id_column).cast("bigint"), as_column(vector).cast("array<bigint>")
    ).toDF("id", "vector")
    valid = typed.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        valid.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


@dataclass(frozen=True)
class ZoneMap:
    """Min (``nearest``) and max (``farthest``) distance to each pivot, per block range from ``first`` to ``last``.

    All vectors in a zone share the same nearest pivot. The zone count is at most ``MAX_ZONES`` plus the pivot count.
    """

    first: np.ndarray
    last: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, block_count: int, pivot_count: int) -> ZoneMap:
        range_id = floor(col("block") / math.ceil(max(1, block_count) / MAX_ZONES))
        bounds = (
            F.array(*(agg(col("distances")[pivot]) for pivot in range(pivot_count)))
            for agg in (F.min, F.max)
        )
        zones = (
            blocks.groupBy(range_id, "cell")
            .agg(F.min("block"), F.max("block"), *bounds)
            .toArrow()
        )
        first, last, nearest, farthest = zones.columns[2:]
        return cls(
            first.to_numpy(),
            last.to_numpy(),
            as_matrix(nearest, pivot_count),
            as_matrix(farthest, pivot_count),
        )

    def score_limits(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return an upper bound on each zone's scores. Distances to the first pivot, the origin, are the norms."""
        nearest, farthest, dists = (
            array.astype(np.float64)
            for array in (self.nearest, self.farthest, pivot_dists)
        )
        gaps = np.maximum(nearest - dists, dists - farthest) - _ROUNDING_TOLERANCE * (
            farthest + dists
        )
        return (
            (farthest[:, 0] ** 2 + dists[0] ** 2) * (1 + _ROUNDING_TOLERANCE)
            - gaps.max(axis=1, initial=0) ** 2
        ) / 2

    def likeliest_block(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return the first block of the zone that best matches the query's distances; empty if there are no zones."""
        dissimilarity = np.abs(self.nearest + self.farthest - 2 * pivot_dists).sum(
            axis=1
        )
        return self.first[np.lexsort((self.first, dissimilarity))[:1]]

    def blocks_reaching(self, pivot_dists: np.ndarray, min_score: int) -> np.ndarray:
        """Return the blocks whose upper bound is at least ``min_score``, excluding :meth:`likeliest_block`."""
        qualifies = (
            np.maximum(self.score_limits(pivot_dists), _SCORE_LIMITS.min) >= min_score
        )
        blocks = np.concatenate(
            [
                self.first[:0],
                *map(np.arange, self.first[qualifies], self.last[qualifies] + 1),
            ]
        )
        return np.setdiff1d(blocks, self.likeliest_block(pivot_dists))


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<float>")
    def pivot_distances(batch: pa.Array) -> pa.Array:
        return as_lists(_distances(as_matrix(batch, pivots.shape[1]), pivots).T)

    return vectors.withColumn("distances", pivot_distances("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of integer vectors and their distances to ``pivots``.

    Rows with a null id, vector or component are dropped from both candidates and queries. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and an empty index or query set returns no rows.
    """

    table: DataFrame
    pivots: np.ndarray
    size: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector: Column | str = "vector",
        max_pivots: int = PIVOTS,
        pivot_sample: int = PIVOT_SAMPLE_SIZE,
    ) -> PivotIndex:
        """Index every row. Only pivot selection uses a sample, of at most ``pivot_sample`` rows."""
        prepare_workers(df.sparkSession)
        vectors = _get_valid_vectors(df, id_column, vector)
        size, dim = vectors.agg(
            F.count("*"), greatest(F.max(F.size("vector")), lit(1))
        ).first()
        sample = vectors.orderBy(xxhash64("id"), "id").limit(pivot_sample).toArrow()
        pivots = _select_pivots(as_matrix(sample["vector"], dim), max_pivots)
        dists = F.slice("distances", 2, len(pivots))
        nearest_pivot = {
            "cell": array_position(dists, array_min(dists)),
            "reach": array_min(dists),
        }
        assigned = materialize(
            _with_distances(vectors, pivots).withColumns(nearest_pivot), "pivots"
        )
        numbered = with_running_aggregates(
            assigned,
            [],
            [*nearest_pivot, "id"],
            earlier={"place": PartialAggregate.count()},
        )
        return cls(materialize(numbered.drop("reach"), "pivot-index"), pivots, size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector: Column | str = "vector",
        skip_own_id: bool = False,
        values_per_block: int = VALUES_PER_BLOCK,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id. The index is ordered by nearest pivot and split into evenly sized blocks.
        Each query first probes its most promising block. The k-th score from that block is then used to prune the
        other blocks with the :class:`ZoneMap`, so most of them are skipped when the vectors are clustered.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        pivot_count, dim = self.pivots.shape
        rows_per_block = max(1, values_per_block // dim)
        blocks = self.table.withColumn(
            "block", call_function("div", col("place"), lit(rows_per_block))
        )
        zone_map = ZoneMap.of(
            blocks, math.ceil(self.size / rows_per_block), pivot_count
        )
        zone_map_bc = queries.sparkSession.sparkContext.broadcast(zone_map)

        @arrow_udf("array<bigint>")
        def select_blocks(distances: pa.Array, min_scores: pa.Array) -> pa.Array:
            zones = zone_map_bc.value
            pairs = zip(as_matrix(distances, pivot_count), min_scores.to_pylist())
            block_ids = [
                (
                    zones.likeliest_block(d)
                    if score is None
                    else zones.blocks_reaching(d, score)
                )
                for d, score in pairs
            ]
            return pa.array(block_ids, pa.list_(pa.int64()))

        def find_matches(df: DataFrame) -> DataFrame:
            probes = materialize(
                df.withColumn("block", explode(select_blocks("distances", "to_beat"))),
                "visits",
            )
            return self._searched(blocks, probes, k, skip_own_id, queries_per_block)

        valid = _get_valid_vectors(queries, id_column, vector).withColumn(
            "vector", F.slice("vector", 1, dim)
        )
        prepared = _with_distances(valid, self.pivots)
        first_pass = materialize(
            find_matches(prepared.withColumn("to_beat", lit(None).cast("bigint"))),
            "first-matches",
        )
        kth_score = when(F.count("*") == k, F.min("score")).alias("to_beat")
        thresholds = first_pass.groupBy(col("query_id").alias("id")).agg(kth_score)
        with_thresholds = prepared.join(thresholds, "id", "left").withColumn(
            "to_beat", coalesce("to_beat", lit(_SCORE_LIMITS.min))
        )
        ranked = top_n_per_group(
            first_pass.union(find_matches(with_thresholds)),
            ["query_id"],
            [desc("score"), asc("vec_id")],
            k,
        )
        return ranked.select(
            "query_id", col("line_no").alias("rank"), "vec_id", "score"
        )

    def _searched(
        self,
        blocks: DataFrame,
        probes: DataFrame,
        k: int,
        skip_own_id: bool,
        batch_size: int,
    ) -> DataFrame:
        """Return the top matches per (query, block) probe. A block is replicated once per ``batch_size`` probes."""
        pivot_count, dim = self.pivots.shape

        def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            matches = {name: [] for name in _MATCH_SCHEMA.names}
            if len(queries):
                distances = as_matrix(candidates["distances"], pivot_count).T
                block = CandidateBlock(
                    candidates["id"].to_numpy(),
                    as_matrix(candidates["vector"], dim),
                    distances,
                )
                points = as_matrix(queries["vector"], dim)
                pivot_dists = as_matrix(queries["distances"], pivot_count)
                min_scores = queries["to_beat"].fill_null(_SCORE_LIMITS.min).to_pylist()
                for query_id, query, dists, min_score in zip(
                    queries["id"].to_pylist(), points, pivot_dists, min_scores
                ):
                    ids, scores = block.best(
                        query,
                        dists,
                        ~(skip_own_id & (block.ids == query_id)),
                        k,
                        min_score,
                    )
                    for name, values in zip(
                        matches, ([query_id] * len(ids), ids, scores)
                    ):
                        matches[name] += values
            return pa.table(matches, _MATCH_SCHEMA)

        salt_counts = LookupTable.measured(
            probes.groupBy("block").agg(ceil(F.count("*") / batch_size).alias("parts")),
            ["block"],
        )
        salt = pmod(xxhash64("id"), "parts")
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        salted_probes = (
            salt_counts.attach(probes, "id", "inner")
            .withColumn("part", salt)
            .drop("parts")
        )
        replicas = (
            salt_counts.attach(blocks, "id", "inner")
            .withColumn("part", all_salts)
            .drop("parts", "cell", "place")
        )
        cogrouped = salted_probes.groupBy("block", "part").cogroup(
            replicas.groupBy("block", "part")
        )
        return cogrouped.applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score bigint"
        )
