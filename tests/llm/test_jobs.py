"""Test every corpus job on edge-case rows, the sample data and empty tables."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter
from itertools import cycle
from statistics import fmean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedgate.llm import jobs, statements
from feedgate.llm.__main__ import main
from feedgate.llm.language import NgramProfiler
from feedgate.llm.tables import CORPUS_SCHEMAS
from feedgate.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import write_corpus
from tests.model.checking import group_by


def assert_result(result_df, schema, expected):
    assert [" ".join(column) for column in result_df.dtypes] == schema.split(", ")
    assert_same_rows(result_df, expected)


def texts(corpus):
    return [
        (doc_id, text or "")
        for doc_id, text in brute_force.table(corpus, "documents", "doc_id", "text")
    ]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name", [name for name in jobs.JOBS if hasattr(statements, name.upper())]
)
def test_job_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as conn:
        for table in CORPUS_SCHEMAS:
            conn.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(statements, name.upper()))
        types = (
            str(dtype).lower().replace("varchar", "string").replace("integer", "int")
            for dtype in expected.types
        )
        schema = ", ".join(map(" ".join, zip(expected.columns, types)))
        assert_result(getattr(jobs, name)(spark, corpus), schema, expected.fetchall())


def test_nearest_vectors_match_brute_force_top_k(spark, corpus):
    embeddings = brute_force.table(corpus, "embeddings", "vec_id", "embedding")
    valid = (
        (n, vec)
        for n, vec in embeddings
        if vec is not None and None not in vec and all(map(math.isfinite, vec))
    )
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid
    ]
    expected = brute_force.exact_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20, skip_own_id=True
    )
    assert_same_rows(jobs.nearest_vectors(spark, corpus), expected)


def test_url_verdicts_use_longest_matching_rule(spark, corpus):
    def build_expected_row(page_id, url):
        host, path = next(iter(re.findall("://([^/?#]*)([^?#]*)", url or "")), ("", ""))
        host = brute_force.lowercase_ascii(host)
        matches = []
        for verdict, rule in map(str.split, jobs.URL_RULES):
            domain, _, path_prefix = rule.partition("/")
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
                matches.append((rule, verdict))
        return (
            page_id,
            host,
            path,
            *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
        )

    pages = brute_force.table(corpus, "pages", "page_id", "url")
    assert_same_rows(
        jobs.url_verdicts(spark, corpus), [build_expected_row(*page) for page in pages]
    )


def test_exact_duplicates_match_group_by_text(spark, corpus):
    expected = []
    for content, group in group_by(
        texts(corpus), lambda doc: "".join(brute_force.words(doc[1]))
    ).items():
        kept_id, digest = min(group, key=lambda doc: (-len(doc[1]), doc[0]))[
            0
        ], hashlib.sha256(content.encode())
        expected += [
            (doc_id, kept_id, len(group), doc_id == kept_id, digest.hexdigest())
            for doc_id, _ in group
        ]
    assert_same_rows(jobs.exact_copies(spark, corpus), expected)


def test_bpe_matches_reference_encoder_and_round_trips(spark, corpus):
    def build_expected_row(doc_id, text):
        ids = brute_force.merging_encoder().encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_result(
        jobs.bpe_round_trip(spark, corpus),
        schema,
        [build_expected_row(*doc) for doc in texts(corpus)],
    )


def test_token_counts_match_library_on_full_texts(spark, corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    sizes = [
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts(corpus)
    ]
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    assert_result(
        jobs.document_token_counts(spark, corpus),
        schema,
        [(*row, row[2] > 1024) for row in sizes],
    )


def test_near_duplicate_groups_match_pairwise_comparison(spark, corpus):
    component_ids = brute_force.find_near_duplicate_components(texts(corpus))
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}", component_ids[doc_id])
        for doc_id, text in texts(corpus)
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert_result(jobs.near_copy_groups(spark, corpus), schema, expected)


def test_similar_documents_match_pairwise_comparison(spark, corpus):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, class_id bigint"
    assert_result(
        jobs.similar_documents(spark, corpus),
        schema,
        brute_force.find_jaccard_components(texts(corpus), 4, 85),
    )


def test_benchmark_like_sample_matches_full_sort(spark, corpus):
    target_texts = [text for (text,) in brute_force.table(corpus, "benchmark", "text")]
    expected = brute_force.importance_sample(
        texts(corpus), target_texts, percent=5, min_words=20
    )
    schema = (
        "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint"
    )
    assert_result(jobs.benchmark_like_sample(spark, corpus), schema, expected)


def test_benchmark_matches_equal_brute_force_bm25_top_k(spark, corpus):
    expected = brute_force.bm25_top_k(
        texts(corpus), brute_force.table(corpus, "benchmark", "item_id", "text"), 10
    )
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    assert_result(jobs.benchmark_matches(spark, corpus), schema, expected)


def test_each_source_is_sampled_to_within_one_document_of_target(spark, corpus):
    docs = brute_force.table(corpus, "documents", "doc_id", "source", "text")
    sizes = brute_force.count_words_by_source(doc[1:] for doc in docs)
    targets = brute_force.compute_mix_targets(sizes, dict(zip(sizes, cycle([1, 2, 3]))))
    result_df = jobs.mixed_sources(spark, corpus)
    expected = [
        (doc_id, len(brute_force.words(text)), sizes[source])
        for doc_id, source, text in docs
    ]
    assert_result(
        result_df.select(result_df.columns[:3]),
        "doc_id bigint, size bigint, source_size bigint",
        expected,
    )
    assert result_df.dtypes[3:5] == [("target", "double"), ("taken", "bigint")]
    rows = result_df.collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_every_document_gets_a_quality_score(spark, corpus):
    result_df = jobs.quality_scores(spark, corpus)
    scores = dict(result_df.select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    expected = [
        (n, assign_fold(n, 5) == 0, scores[n], scores[n] >= 0.3)
        for n, _ in texts(corpus)
    ]
    assert_result(
        result_df,
        "doc_id bigint, held_out boolean, score double, predicted int",
        expected,
    )


def test_predicts_held_out_quality_labels_for_both_classes(spark, sample_dir):
    labels = dict(brute_force.table(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in rows)
    assert (
        confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] >= 3 * confusion[0, 1]
        and confusion[0, 0]
    )
    assert fmean((row.score - labels[row.doc_id]) ** 2 for row in rows) < 0.05


def test_every_document_with_letters_gets_a_language_seen_in_training(spark, corpus):
    train_langs = {
        lang
        for n, lang in brute_force.table(corpus, "documents", "doc_id", "lang")
        if assign_fold(n, 4) != 2
    }
    result_df = jobs.document_languages(spark, corpus)
    predictions = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in texts(corpus):
        assert predictions[doc_id].lang_pred in (
            train_langs - {None} if any(map(str.isalpha, text)) else {"und"}
        )
        assert 0 <= predictions[doc_id].score <= 1
    expected = [
        (n, assign_fold(n, 4) == 2, *predictions[n][2:]) for n, _ in texts(corpus)
    ]
    assert_result(
        result_df,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
        expected,
    )


def test_predicted_language_matches_nearest_prototype(spark, odd_corpus):
    docs = brute_force.table(odd_corpus, "documents", "doc_id", "lang", "text")
    profiles = {
        doc_id: NgramProfiler().profiles([text or ""])[0].astype(float)
        for doc_id, _, text in docs
    }
    train_docs_by_lang = group_by(
        (doc for doc in docs if doc[1] and assign_fold(doc[0], 4) != 2),
        lambda doc: doc[1],
    )
    prototypes = {
        language: sum(profiles[doc[0]] for doc in group)
        for language, group in train_docs_by_lang.items()
    }
    for row in (
        jobs.document_languages(spark, odd_corpus)
        .filter("lang_pred != 'und'")
        .collect()
    ):
        unit_profile = profiles[row.doc_id] / np.linalg.norm(profiles[row.doc_id])
        cosine, language = max(
            (unit_profile @ vec / np.linalg.norm(vec), lang)
            for lang, vec in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(max(cosine, 0), abs=1e-5),
        )


def test_held_out_labels_do_not_leak_into_output(spark, odd_corpus, tmp_path):
    def mislabel(table, num_folds, held_out_fold, **overrides):
        rows = pq.read_table(f"{odd_corpus}/{table}.parquet").to_pylist()
        return [
            (
                row | overrides
                if assign_fold(row["doc_id"], num_folds) == held_out_fold
                else row
            )
            for row in rows
        ]

    docs = mislabel("documents", 4, 2, lang="other")
    labels = mislabel("labels", 5, 0, quality=0)
    mislabelled_corpus = write_corpus(tmp_path, documents=docs, labels=labels)
    for job in (jobs.quality_scores, jobs.document_languages):
        assert_same_rows(job(spark, mislabelled_corpus), job(spark, odd_corpus))


def test_predicts_held_out_languages(spark, sample_dir):
    languages = dict(brute_force.table(sample_dir, "documents", "doc_id", "lang"))
    held_out = jobs.document_languages(spark, sample_dir).filter("held_out").collect()
    assert fmean(row.lang_pred == languages[row.doc_id] for row in held_out) >= 0.97


def test_cli_writes_job_output(spark, odd_corpus, tmp_path):
    main(["url_verdicts", "--data", odd_corpus, "-o", f"{tmp_path}/verdicts"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), jobs.url_verdicts(spark, odd_corpus)
    )
