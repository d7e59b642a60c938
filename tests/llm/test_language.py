"""Test hyperdimensional n-gram profiles and language identification on synthetic languages."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedgate.llm.language import LanguageModel, NgramProfiler
from tests.compare import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_labelled_docs(seed, docs_per_lang, num_words):
    rng = random.Random(seed)
    return [
        {"lang": lang, "text": generate_text(rng, num_words, lang)}
        for lang in list(SYLLABLES) * docs_per_lang
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(
            spark,
            [
                *make_labelled_docs(1, 20, 60),
                *EDGE_CASE_TEXTS,
                {"lang": "lake", "text": None},
            ],
        )
    )


def test_profile_is_weighted_sum_of_rotated_letter_vector_products():
    profiler = NgramProfiler(dimensions=128)
    large_alphabet_text = "".join(
        chr(0x4E00 + code) for code in random.Random(2).choices(range(3000), k=5000)
    )
    texts = [
        text for text in [*EDGE_CASE_TEXTS[1:-1], large_alphabet_text] for _ in range(9)
    ]
    for text, profile in zip(texts[::9], profiler.profiles(texts)[::9]):
        normalized = re.sub(
            " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        )
        expected = np.zeros(128)
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            rotated = [
                np.roll(profiler.letter_vector(letter), pos)
                for pos, letter in enumerate(trigram)
            ]
            expected += round(4 * count**0.5) * np.prod(rotated, axis=0)
        assert (profile == expected).all()


def test_identifies_unseen_short_and_long_documents_from_text_only(spark, model):
    unseen = make_labelled_docs(2, 30, 4) + make_labelled_docs(3, 1, 40_000)
    docs_df = documents(
        spark, [{"text": doc["text"], "lang": "moor"} for doc in unseen]
    )
    assert_same_rows(
        model.identify(docs_df).select("doc_id", "lang_pred"),
        enumerate(doc["lang"] for doc in unseen),
    )


def test_prediction_is_not_biased_to_start_of_long_text(model):
    rng = random.Random(4)
    assert model.predict(
        [f"{generate_text(rng, 15_000)} {generate_text(rng, 45_000, 'moor')}"]
    )[0] == ["moor"]


def test_partitioning_does_not_change_prototypes(spark):
    docs_df = documents(spark, make_labelled_docs(1, 20, 60))
    single_partition, multi_partition = (
        LanguageModel.fit(docs_df.repartition(n)).prototypes for n in (1, 7)
    )
    assert (single_partition == multi_partition).all()


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    docs_df = with_clashing_columns(
        documents(
            spark, [{"doc_id": None, "text": text} for text in (None, "", "1 ½ 😀") * 2]
        )
    )
    predictions_df = model.identify(docs_df)
    assert predictions_df.columns == [
        *docs_df.drop("score").columns,
        "lang_pred",
        "score",
    ]
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)] * 6)


def test_filter_keeps_only_recognised_and_requested_languages(spark, model):
    texts = [
        *(doc["text"] for doc in make_labelled_docs(5, 1, 30)),
        "ξθφ ψωζ δγ λπξ θφψω",
        "123",
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    filtered_df = model.keep_recognised(docs_df, min_score=0.1)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id"), [(0,), (1,), (2,)])
    assert_same_rows(
        model.keep_recognised(docs_df, 0.1, wanted=["moor"]).select("doc_id"), [(1,)]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, ["some text"])
    assert_same_rows(
        LanguageModel.fit(docs_df).identify(docs_df).select("lang_pred", "score"),
        [("und", 0.0)],
    )
