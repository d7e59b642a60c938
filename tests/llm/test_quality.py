"""Test context-based word vectors, classifier training and calibration, and that scores depend only on the text."""

import random
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest
import regex
import xxhash

from feedgate.llm.arrays import normalize_rows
from feedgate.llm.network import MlpClassifier, fit_temperature
from feedgate.llm.quality import QualityModel
from feedgate.llm.word_vectors import DIMENSIONS, WordVectors, index_vectors
from feedgate.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_mixed_quality_texts(seed, count):
    """Return synthetic texts: clean at odd indices, corrupted in one of three ways at even indices."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:9] * 60,
    ]
    texts = (generate_text(rng, rng.randrange(30, 200)) for _ in range(count))
    return [
        text if i % 2 else rng.choice(corruptions)(text) for i, text in enumerate(texts)
    ]


def make_labels_df(spark, pairs):
    return create_local_df(
        spark,
        ({"doc_id": n, "quality": label} for n, label in pairs),
        "doc_id bigint, quality int",
    )


def test_words_in_same_context_get_similar_vectors(spark):
    texts = ["the cat purrs", "the kitten purrs", "a ship sails"] * 20
    vectors = WordVectors.fit(documents(spark, texts))
    cat, kitten, ship = normalize_rows(
        vectors.pool([b"cat", b"kitten", b"ship"])[:, :DIMENSIONS]
    )
    assert cat @ kitten > cat @ ship + 0.2


def reference_hash_slots(text, num_slots):
    unspaced = (
        r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    )
    word_chars = r"\p{L}\p{M}\p{N}"
    token_pattern = rf"[{unspaced}]|(?:(?![{unspaced}])[{word_chars}])+|\n+|[^{unspaced}{word_chars}\p{{White_Space}}]+"
    return [
        xxhash.xxh3_64_intdigest(token.encode()) % num_slots
        for token in regex.findall(token_pattern, text or "")
    ]


@pytest.mark.parametrize("slots", [128, 1 << 17])
def test_word_vectors_and_pooled_features_match_brute_force(spark, slots):
    texts = [
        *make_mixed_quality_texts(3, 12),
        *EDGE_CASE_TEXTS,
        "数据质量，很重要。ภาษาไทย—«dash»",
    ]
    index = index_vectors(slots)
    contexts = np.zeros((slots, DIMENSIONS))
    for first, second in (
        pair for text in texts for pair in pairwise(reference_hash_slots(text, slots))
    ):
        contexts[second] += index[first]
        contexts[first] += np.roll(index[second], 1)
    table = normalize_rows(contexts) + normalize_rows(index)
    fitted = WordVectors.fit(documents(spark, texts), slots=slots)
    assert np.allclose(fitted.table, table, atol=1e-5)
    for text, pooled in zip(
        texts, fitted.pool([(text or "").encode() for text in texts])
    ):
        if words := reference_hash_slots(text, slots):
            mean, deduplicated = table[words].mean(axis=0), (
                set(words),
                set(pairwise(words)) or [()],
                list(groupby(words)),
            )
            stats = [
                np.log(len(words)),
                np.linalg.norm(mean),
                *(len(items) / len(words) for items in deduplicated),
            ]
            assert np.allclose(
                pooled, [*mean, *table[words].std(axis=0), *stats], atol=2e-3
            )
        else:
            assert not pooled.any()


def test_middle_of_unspaced_text_or_long_word_affects_score(spark):
    random_cjk = "".join(
        map(chr, random.Random(4).choices(range(0x4E00, 0x5A00), k=5000))
    )
    texts = [f"数据质量{middle}检查通过" for middle in (random_cjk, "哈" * 5000)] + [
        f"{'a' * 99}{c}{'a' * 99}" for c in "bc"
    ]
    model = QualityModel.fit(
        documents(spark, make_mixed_quality_texts(1, 99)),
        make_labels_df(spark, ((n, n % 2) for n in range(99))),
    )
    assert (
        len({row.score for row in model.score(documents(spark, texts)).collect()}) == 4
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 2))
    labels = (rng.logistic(size=8000) < 10 * features.prod(axis=1)).astype(float)
    probs = MlpClassifier.fit(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )
    accuracy = ((probs > 0.5) == labels[4000:]).mean()
    assert accuracy > 0.85 and np.maximum(probs, 1 - probs).mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_unseen_texts_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_mixed_quality_texts(1, 400))
    labels_df = make_labels_df(
        spark,
        [
            *((n, n % 2) for n in range(400)),
            (0, 0),
            (1, None),
            (2, 7),
            (None, 1),
            (999, 1),
        ],
    )
    unseen_df = documents(spark, make_mixed_quality_texts(2, 200))
    single_partition_df, multi_partition_df = (
        QualityModel.fit(
            docs_df.repartition(n), labels_df, max_training_rows=300
        ).score(unseen_df.repartition(n))
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert (
        fmean(
            (row.score > 0.5) == row.doc_id % 2 for row in single_partition_df.collect()
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    ("marks", "lowest", "highest"),
    [([], 0.5, 0.5), ([(1, 1)], 0.5, 1), ([(1, 0)], 0, 0.5)],
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(
    spark, marks, lowest, highest
):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [{"doc_id": n, "text": t} for t in EDGE_CASE_TEXTS for n in (1, 1, None)],
        )
    )
    scored_df = QualityModel.fit(docs_df, make_labels_df(spark, marks)).score(docs_df)
    assert scored_df.columns == [*docs_df.drop("score").columns, "score"]
    rows = scored_df.select("text", "score").collect()
    assert len(rows) == 3 * len(set(rows)) and dict(rows)[None] == dict(rows)[""]
    assert all(lowest <= score <= highest for _, score in rows)
