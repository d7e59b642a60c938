"""Near-duplicate detection using SimHash fingerprints and a grid range join on per-segment popcounts.

The popcounts of a fingerprint's segments map it to a point. Flipping one bit changes one coordinate by one,
so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.

For a radius ``r``, points are assigned to ``r + 1`` grids with cells ``r + 1`` wide, each offset by one more
unit along every axis. A unit step crosses a cell boundary in exactly one grid, so points within the radius
share a cell in at least one grid and neighbouring cells need not be searched. Within a cell, pairs that pass
the Manhattan bound are verified by exact Hamming distance. Oversized cells are subdivided first, using grids
over shorter segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from feedgate.llm.columns import (
    restore_input_columns,
    null_to_empty,
    encode_utf8,
    with_working_columns,
)
from feedgate.llm.sieve import MAX_FILTER_WORDS, BloomFilter
from feedgate.operators.components import connected_components, union_components
from feedgate.operators.skew import (
    PartialAggregate,
    LookupTable,
    left_join_salted,
    top_n_per_group,
    with_group_aggregates,
)
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
# Maximum fingerprints compared pairwise in one cell. Larger cells are subdivided; nothing is dropped.
CELL_SIZE = 4096

_SEGMENT_BITS = 4
_BIT_COUNT_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BIT_COUNT_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _BIT_COUNT_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _assign_grid_cells(points: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Emit each ``fingerprint`` once per grid, assigned to a new ``cell`` nested within its current one."""
    segment_bits = max(1, _SEGMENT_BITS >> depth)
    cell_width = max_distance + 1
    # Random per-axis offsets spread the boundaries that split a dense cluster evenly across the grids.
    offsets = np.random.default_rng(depth).permutation(64 // segment_bits) % cell_width
    coordinates = [
        bit_count(
            shiftrightunsigned("fingerprint", segment_bits * segment).bitwiseAND(
                (1 << segment_bits) - 1
            )
        )
        + int(offset)
        for segment, offset in enumerate(offsets)
    ]
    cell = xxhash64(
        "cell",
        "grid",
        *(floor((coordinate + col("grid")) / cell_width) for coordinate in coordinates),
    )
    exploded = points.withColumn("grid", explode(sequence(lit(0), lit(max_distance))))
    return exploded.select(cell.alias("cell"), "fingerprint")


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Build cells of at most ``cell_size`` ``members`` so that every pair within ``max_distance`` shares a cell."""
    points = fingerprints.select(lit(0).alias("cell"), "fingerprint")
    within_limit_dfs = []
    for depth in count():
        assigned = _assign_grid_cells(points, depth, max_distance)
        oversized_cells = LookupTable.measured(
            assigned.groupBy("cell").count().filter(col("count") > cell_size), ["cell"]
        )
        if not oversized_cells.size_bytes:
            break
        flagged = oversized_cells.attach(assigned, spread_by="fingerprint")
        within_limit_dfs.append(flagged.filter(col("count").isNull()).drop("count"))
        points = materialize(
            flagged.filter(col("count").isNotNull()).drop("count"), "crowded"
        )
    cells = reduce(DataFrame.union, within_limit_dfs, assigned).groupBy("cell")
    return cells.agg(sort_array(collect_list("fingerprint")).alias("members")).filter(
        size("members") > 1
    )


def unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary, so Hamming distance between encodings equals Manhattan distance."""
    unary = np.zeros_like(fingerprints)
    segment_mask = (1 << _SEGMENT_BITS) - 1
    for shift in range(0, 64, _SEGMENT_BITS):
        unary |= (
            (np.uint64(1) << np.bitwise_count(fingerprints >> shift & segment_mask)) - 1
        ) << shift
    return unary


def _find_cell_edges(cells: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Link each member to the first member of its component within the cell, so edges never outnumber members."""
    sizes = pc.list_value_length(cells).to_numpy()
    largest_first = np.argsort(-sizes)
    sizes = sizes[largest_first]
    members = cells.take(largest_first).flatten().to_numpy()
    cell_ids = np.repeat(np.arange(len(sizes)), sizes)
    cell_ends = np.cumsum(sizes)
    bits = members.view(np.uint64)
    roots = np.arange(len(members))
    points = unary_counts(bits)
    for offset in range(1, sizes.max(initial=0)):
        end = cell_ends[np.count_nonzero(sizes > offset) - 1]
        matches = np.flatnonzero(
            np.bitwise_count(points[: end - offset] ^ points[offset:end])
            <= max_distance
        )
        matches = matches[
            (cell_ids[matches] == cell_ids[matches + offset])
            & (np.bitwise_count(bits[matches] ^ bits[matches + offset]) <= max_distance)
        ]
        roots = union_components(roots, np.stack([matches, matches + offset]))
    is_non_root = roots != np.arange(len(members))
    return pa.record_batch(
        {"one": members[is_non_root], "other": members[roots[is_non_root]]}
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``component`` label of each distinct ``fingerprint`` that has a neighbour within ``max_distance``."""
    if not 0 <= max_distance < 16 or cell_size < 4 << max_distance:
        raise ValueError(
            "the distance must be from 0 to 15, and a cell must hold at least 4 * 2 ** distance points"
        )
    prepare_workers(fingerprints.sparkSession)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_cell_edges(batch["members"], max_distance) for batch in batches)

    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = _partition_into_cells(distinct, max_distance, cell_size).mapInArrow(
        find_edges, "one bigint, other bigint"
    )
    return connected_components(edges).toDF("fingerprint", "component")


class NearCopies:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are never truncated. Fingerprints are deduplicated before the search, so exact duplicates add no
    candidate pairs. Null and blank texts have fingerprint 0 and are matched like any other. Rows with duplicate
    ids are fingerprinted independently. A null id labels a group only if the group has no non-null id.
    Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        max_distance: int = MAX_HAMMING_DISTANCE,
        id_column: str = "doc_id",
        text: Column | str = "text",
        cell_size: int = CELL_SIZE,
    ):
        if shingle_words < 1:
            raise ValueError("a shingle has at least one word")
        prepare_workers(docs.sparkSession)

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    compute_simhash(doc_text, shingle_words)
                    for doc_text in texts.to_pylist()
                ],
                pa.int64(),
            )

        row_key = struct(
            isnull(id_column).alias("unnamed"),
            col(id_column).alias("id"),
            xxhash64(text).alias("of"),
        )
        self._docs = docs
        self._rows = with_working_columns(docs, row=row_key)
        fingerprints = materialize(
            docs.select(row_key, simhash(encode_utf8(text))).toDF("row", "fingerprint"),
            "fingerprints",
        )
        components = fingerprint_components(fingerprints, max_distance, cell_size)
        labelled = left_join_salted(
            fingerprints, components, ["fingerprint"], spread_by="row"
        )
        self._labelled = labelled.withColumn(
            "component", coalesce("component", "fingerprint")
        )

    def _members(self) -> DataFrame:
        return with_group_aggregates(
            self._labelled,
            ["component"],
            "row",
            first=PartialAggregate.min("row"),
            group_size=PartialAggregate.count(),
        )

    def groups(self) -> DataFrame:
        """Return each input row's ``doc_id`` and signed ``fingerprint``, with its group's minimum id and size."""
        selected = self._members().select(
            "row.id", "fingerprint", "first.id", "group_size"
        )
        return selected.toDF("doc_id", "fingerprint", "component_id", "group_size")

    def survivors(self, filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the smallest id and returning only the input columns.

        A Bloom filter sized by ``filter_words`` keeps most unique texts out of the shuffle. It never affects the result.
        """
        members = materialize(self._members(), "members")
        candidates, singletons = BloomFilter(
            members.filter(col("group_size") > 1), "row", filter_words
        ).split(self._rows)
        # Flat, non-null keys let the join and the row deduplication share a single shuffle of the texts.
        join_keys = {
            "id": null_to_empty(col("row.id").cast("string")),
            "of": col("row.of"),
        }
        canonical_keys = (
            members.filter(col("row") == col("first"))
            .withColumns(join_keys)
            .select(*join_keys)
            .distinct()
        )
        canonical_rows = candidates.withColumns(join_keys).join(
            canonical_keys.hint("shuffle_hash"), list(join_keys)
        )
        deduplicated = top_n_per_group(canonical_rows, list(join_keys), [col("id")], 1)
        return restore_input_columns(deduplicated, self._docs).union(
            restore_input_columns(singletons, self._docs)
        )
