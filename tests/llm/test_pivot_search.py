"""Test that search with pivot-based pruning returns the same results as brute-force search."""

import numpy as np
import pytest

from feedgate.llm.pivot_search import CandidateBlock, PivotIndex
from feedgate.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.brute_force import exact_top_k
from tests.llm.builders import with_clashing_columns


def make_vectors_df(spark, rows):
    records = ({"vec_id": vec_id, "vector": vector} for vec_id, vector in rows)
    return with_clashing_columns(
        create_local_df(spark, records, "vec_id bigint, vector array<bigint>")
    )


def make_clustered_vectors(count, spread):
    rng = np.random.default_rng(4)
    centres = rng.integers(-100, 100, (12, 16))
    return centres[rng.integers(12, size=count)] + rng.integers(
        -spread, spread + 1, (count, 16)
    )


@pytest.mark.parametrize("spread", [0, 2, 100])
def test_small_blocks_give_exact_results_regardless_of_ties(spark, spread):
    rows = list(enumerate(make_clustered_vectors(900, spread).tolist()))
    index = PivotIndex.build(make_vectors_df(spark, rows), pivot_sample=50)
    result_df = index.search(
        make_vectors_df(spark, rows[::30]),
        5,
        skip_own_id=True,
        values_per_block=5000,
        queries_per_block=8,
    )
    assert_same_rows(result_df, exact_top_k(rows[::30], rows, 5, skip_own_id=True))


def test_prunes_most_candidates_for_clustered_vectors():
    class CandidateBlockSpy(CandidateBlock):
        scored = 0

        def scores(self, indices, query):
            self.scored += len(indices)
            return super().scores(indices, query)

    points = make_clustered_vectors(6000, 2)
    distances = np.linalg.norm(points - points[:32, None], axis=2).astype(np.float32)
    block = CandidateBlockSpy(np.arange(len(points)), points, distances)
    for row in range(100, 120):
        ids, _ = block.best(
            points[row], distances[:, row], np.ones(len(points), bool), 10
        )
        assert ids == np.argsort(-(points @ points[row]), kind="stable")[:10].tolist()
    assert block.scored < 0.3 * 20 * len(points)


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    rows = list(enumerate(make_clustered_vectors(2400, 2).tolist()))
    original_search = PivotIndex._searched
    probe_counts = []

    def search_spy(index, blocks, routed_queries_df, *args):
        probe_counts.append(routed_queries_df.count())
        return original_search(index, blocks, routed_queries_df, *args)

    monkeypatch.setattr(PivotIndex, "_searched", search_spy)
    monkeypatch.setattr("feedgate.llm.pivot_search.MAX_ZONES", 20)
    result_df = PivotIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows[::60]), 10, values_per_block=16 * 40
    )
    assert_same_rows(result_df, exact_top_k(rows[::60], rows, 10))
    assert probe_counts[0] == 40 and sum(probe_counts) < 0.25 * 40 * 60


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, 0, 2])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [9, 9, 9]),
        (5, None),
        (6, [1, None]),
        (None, [7, 7, 7]),
    ]
    queries = [(9, [1, 1, 1, 8])]
    result_df = PivotIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows + queries), k=20
    )
    assert_same_rows(result_df, exact_top_k(valid_rows + queries, valid_rows, 20))


def test_scores_are_exact_beyond_double_precision_and_saturate_on_int64_overflow(spark):
    index = PivotIndex.build(
        make_vectors_df(
            spark,
            [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**62, 0]), (4, [-(2**62), 0])],
        )
    )
    expected = [(3, 2**63 - 1), (2, 2**61 + 1), (1, 2**61), (4, -(2**63))]
    assert (
        index.search(make_vectors_df(spark, [(0, [2**30, 1])]), k=4)
        .orderBy("rank")["vec_id", "score"]
        .collect()
        == expected
    )


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        PivotIndex.build(empty_df).search(vectors_df, k=1).isEmpty()
        and PivotIndex.build(vectors_df).search(empty_df, k=1).isEmpty()
    )
