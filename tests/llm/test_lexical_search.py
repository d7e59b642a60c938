"""Test that sketches give upper bounds on BM25 scores and prune most documents without changing the results."""

import random

import numpy as np
import pytest

from feedgate.llm.lexical_search import (
    SKETCH_WIDTH,
    Bm25,
    TopK,
    LexicalSearch,
    QueryBlock,
    SketchedDocuments,
)
from feedgate.llm.term_index import Postings, TermIndex
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def make_sketched_docs_and_queries(spark, width):
    rng = random.Random(width)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(2000)]
    index = TermIndex.of_texts(documents(spark, texts))
    block = QueryBlock.prepare(
        [generate_text(rng, 12).encode() for _ in range(20)], index, width
    )
    postings = Postings.of([text.encode() for text in texts])
    return SketchedDocuments(postings, block, Bm25()), list(map(block.query, range(20)))


@pytest.mark.parametrize("width", [1, 7, SKETCH_WIDTH])
def test_scores_do_not_exceed_upper_bounds(spark, width):
    batch, queries = make_sketched_docs_and_queries(spark, width)
    assert all(
        (batch.scores(np.arange(2000), *query) <= batch.bounds(*query)).all()
        for query in queries
    )


def test_few_documents_are_scored_exactly(spark):
    batch, queries = make_sketched_docs_and_queries(spark, SKETCH_WIDTH)
    assert all(
        10 <= TopK(10).challenge(batch, np.arange(2000), *query) <= 40
        for query in queries
    )


@pytest.mark.parametrize(
    ("k", "width", "block_bytes", "scoring"),
    [
        (3, 5, 10**6, (8, 75)),
        (1, 4096, 500, (12, 0)),
        (500, 64, 10**6, (0, 100)),
        (4, 1 << 21, 10**6, (8, 75)),
    ],
)
def test_top_k_matches_brute_force_across_edge_cases_ties_and_block_sizes(
    spark, k, width, block_bytes, scoring
):
    rng = random.Random(k)
    texts = (
        [generate_text(rng, rng.randrange(60)) for _ in range(80)]
        + ["ka lo mi"] * 50
        + EDGE_CASE_TEXTS
    )
    docs = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, "ka ka"),
        (777, "lo lo"),
        (777, "lo lo"),
    ]
    queries = [
        *enumerate([*texts[:6], *EDGE_CASE_TEXTS]),
        (50, "KA, ka; Lo"),
        (50, "KA, ka; Lo"),
        (50, "mi"),
        (None, "lo"),
    ]
    docs_df, queries_df = (
        with_clashing_columns(make_documents_df(spark, rows)).repartition(3)
        for rows in (docs, queries)
    )
    search = LexicalSearch(
        TermIndex.of_texts(docs_df), Bm25(*scoring), sketch_width=width
    )
    result_df = search.top_k(queries_df, k, "doc_id", block_bytes=block_bytes)
    assert_same_rows(result_df, brute_force.bm25_top_k(docs, queries, k, *scoring))


@pytest.mark.parametrize("texts", [[], [None, "", "?!"], ["ka"] * 3000])
def test_returns_no_rows_when_corpus_has_no_terms_or_term_is_in_every_document(
    spark, texts
):
    search = LexicalSearch(TermIndex.of_texts(documents(spark, texts)))
    assert search.top_k(documents(spark, ["ka"]), id_column="doc_id").isEmpty()


def test_separately_saved_index_segments_are_searched_as_one_corpus(spark, folder):
    rng = random.Random(2)
    docs = [
        *enumerate(
            [
                *(generate_text(rng, rng.randrange(60)) for _ in range(80)),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (None, "ka"),
        (3, "ka"),
    ]
    segments = {"old": docs[:50], "empty": [], "new": docs[50:]}
    queries = docs[::7]
    for name, segment in segments.items():
        saved_index = TermIndex.of_texts(
            make_documents_df(spark, segment).coalesce(2)
        ).save(folder / name)
    search = LexicalSearch(TermIndex.load(*(folder / name for name in segments)))
    assert_same_rows(
        search.top_k(make_documents_df(spark, queries), 5, "doc_id"),
        brute_force.bm25_top_k(docs, queries, 5),
    )
    with pytest.raises(FileExistsError):
        saved_index.save(folder / "old")
