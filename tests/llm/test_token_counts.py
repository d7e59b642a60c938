"""Test that chunked token counts match each tokenizer library's count for the full text."""

import json
import random
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedgate.llm.token_counts import (
    JsonEncoder,
    RankEncoder,
    TokenCounter,
    count_tokens_in_chunks,
    load_encoder,
)
from feedgate.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"ab'sl 0\n.𠮷é́数\xa0",
    "'ll",
    "   ",
    "<|endoftext|>",
    "<|",
    "</s>",
    "the",
    "=" * 70,
    "a" * 90,
]


@cache
def encoder_of(name):
    return load_encoder(name, Path(vocabulary_path(name)).read_bytes())


@cache
def library_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


class EncoderSpy:
    """Encoder wrapper that records the length of each input text."""

    def __init__(self, encoder):
        self.encoder = encoder
        self.longest_special = encoder.longest_special
        self.lengths = []

    def encode(self, text):
        self.lengths.append(len(text))
        return self.encoder.encode(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (64, 50), (300, 100)])
def test_chunk_boundaries_inside_words_characters_and_special_tokens_preserve_count(
    name, chunk, overlap
):
    rng = random.Random(chunk)
    for _ in range(40):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(300)))
        assert count_tokens_in_chunks(
            encoder_of(name), text, chunk, overlap
        ) == library_counter(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_prose_is_encoded_in_bounded_chunks(name):
    text = generate_text(random.Random(3), 5000)
    spy = EncoderSpy(encoder_of(name))
    assert count_tokens_in_chunks(spy, text, 1000, 100) == library_counter(name)(text)
    assert max(spy.lengths) < 1200 and sum(spy.lengths) < 1.2 * len(text)


@pytest.mark.parametrize("unit", ["a", "=", " ", "ab", "数", "😀"])
def test_byte_level_bpe_counts_very_long_word_in_chunks(unit):
    text = unit * 20_001
    spy = EncoderSpy(encoder_of(TOKENIZER_FILES[0]))
    assert count_tokens_in_chunks(spy, text, 1001, 255) == library_counter(
        TOKENIZER_FILES[0]
    )(text)
    assert max(spy.lengths) < 3000


def test_overlap_grows_until_it_contains_a_word_boundary():
    text = f"some words {'x' * 900} and then {'more words ' * 900}"
    spy = EncoderSpy(encoder_of(TOKENIZER_FILES[1]))
    assert count_tokens_in_chunks(spy, text, 200, 60) == library_counter(
        TOKENIZER_FILES[1]
    )(text)
    assert 900 < max(spy.lengths) < 3000


def test_rank_encoder_matches_library_across_code_points():
    assert isinstance(encoder_of(TOKENIZER_FILES[0]), RankEncoder)
    for start in range(0, 0x34000, 0x800):
        text = "".join(
            f"{chr(code)}'s\n"
            for code in range(start, start + 0x800)
            if not 0xD800 <= code < 0xE000
        )
        assert encoder_of(TOKENIZER_FILES[0]).count(text) == library_counter(
            TOKENIZER_FILES[0]
        )(text)


@pytest.mark.parametrize("edit", ["normalizer", "prefix", "merges"])
def test_falls_back_to_json_encoder_when_rank_encoder_could_differ(edit):
    config = json.loads(
        Tokenizer.from_file(vocabulary_path(TOKENIZER_FILES[0])).to_str()
    )
    config["normalizer"] = {"type": "Lowercase"} if edit == "normalizer" else None
    config["pre_tokenizer"]["add_prefix_space"] = edit == "prefix"
    if edit == "merges":
        config["model"]["merges"] = [["h", "e"], ["t", "h"], ["th", "e"]]
    assert isinstance(
        load_encoder("edited.json", json.dumps(config).encode()), JsonEncoder
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_and_duplicate_rows(spark, name):
    docs_df = with_clashing_columns(
        documents(
            spark, [{"doc_id": None, "text": text} for text in EDGE_CASE_TEXTS * 2]
        )
    )
    counts_df = docs_df.select(
        "text", TokenCounter(spark, vocabulary_path(name)).count("text")
    )
    assert_same_rows(
        counts_df,
        [(text, library_counter(name)(text or "")) for text in EDGE_CASE_TEXTS * 2],
    )
