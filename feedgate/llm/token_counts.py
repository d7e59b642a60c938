"""Exact token counts for texts of any length, computed from overlapping chunks.

A tokenizer needs a hundred bytes or more of memory per token, so long texts are encoded in chunks.
Splitting a text changes the tokens near the split. Each chunk therefore overlaps the previous one, and
their counts are spliced at a token boundary that provably also exists in the full text's encoding.

Such a boundary is the start of an *anchor*: a token that both chunks have at the same offsets, further
from both chunk edges than any special token or lookahead reaches. Each encoder flags the eligible tokens.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feedgate.llm.arrays import decode_utf8, run_start_mask
from feedgate.llm.columns import encode_utf8
from feedgate.llm.vocabularies import SPLIT_PATTERN, read_vocabulary
from feedgate.workers import prepare_workers

CHUNK_CHARACTERS = 16_384
OVERLAP_CHARACTERS = 256

# Number of characters next to a chunk edge whose pre-tokenization can be affected by it, ignoring special tokens.
LOOK_AROUND = 8


@dataclass(frozen=True)
class Tokens:
    """Token ids with their character offsets and a ``stable`` mask of the tokens eligible as anchors."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stable: np.ndarray


class Encoder(Protocol):
    """A tokenizer that does not add special tokens, truncate or pad."""

    longest_special: int

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    def encode(self, text: str) -> Tokens:
        """Return the tokens of ``text`` with their offsets."""


class JsonEncoder:
    """Encoder for any ``tokenizers`` file. Words are encoded independently, so each word's first token is stable."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.longest_special = max(
            (len(t.content) for t in tokenizer.get_added_tokens_decoder().values()),
            default=0,
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        return Tokens(
            np.array(encoding.ids),
            starts,
            ends,
            run_start_mask(np.array(encoding.word_ids)),
        )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. Pieces that start a word are stable."""

    def __init__(self, model_proto: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._begins_word = np.array([piece.startswith("▁") for piece in pieces])
        self.longest_special = max(map(len, pieces))

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def encode(self, text: str) -> Tokens:
        encoding = self._model.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        starts, ends = np.array(encoding["offsets"], np.int64).reshape(-1, 2).T
        return Tokens(ids, starts, ends, self._begins_word[ids])


class RankEncoder:
    """Encoder that runs a plain byte-level BPE ``tokenizers`` file on ``tiktoken``, which is nine times faster.

    Every token is stable: the BPE output is the only sequence in which all adjacent tokens are compatible, and
    splicing at a shared token creates no new adjacent pairs. Even a single very long word can be counted in chunks.
    """

    def __init__(self, tokens: list[bytes], special_tokens: list[str]):
        self._tokens = tokens
        self._special = special_tokens
        self._lengths = np.array(
            [len(token) for token in [*tokens, *map(str.encode, special_tokens)]]
        )
        self.longest_special = max(map(len, special_tokens), default=0)

    @classmethod
    def equal_to(cls, tokenizer: tokenizers.Tokenizer) -> RankEncoder | None:
        """Return an encoder equivalent to ``tokenizer``, or ``None`` if equivalence is not guaranteed.

        ``tiktoken`` merges any two tokens that concatenate to a third, while ``tokenizers`` merges only the listed
        pairs. They can differ only if the listed merges fail to rebuild some token from its own bytes.
        """
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            ),
            model.get("ignore_merges"),
            *(
                token[key]
                for token in added_tokens
                for key in ("single_word", "lstrip", "rstrip")
            ),
            len(added_tokens) > 1,
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        if any(unsupported_options) or tokenizer_type != ("BPE", "ByteLevel", True):
            return None
        # Byte-level files store printable bytes as themselves and the rest as consecutive code points from U+0100.
        unprintable_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        to_byte = {0x100 + i: byte for i, byte in enumerate(unprintable_bytes)}
        vocab = [
            *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
            *map("".join, model["merges"]),
        ]
        round_trips = all(
            [token.value for token in tokenizer.model.tokenize(text)] == [text]
            for text in vocab
        )
        if not round_trips or len(set(vocab)) < len(vocab):
            return None
        return cls(
            [text.translate(to_byte).encode("latin-1") for text in vocab],
            [t["content"] for t in added_tokens],
        )

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._tokens)}
        special_ranks = {
            text: rank for rank, text in enumerate(self._special, len(ranks))
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ranks,
        )

    def count(self, text: str) -> int:
        return len(self._engine.encode_to_numpy(text, allowed_special="all"))

    def encode(self, text: str) -> Tokens:
        ids = self._engine.encode_to_numpy(text, allowed_special="all")
        byte_to_char = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
        )
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        return Tokens(
            ids,
            byte_to_char[ends - lengths],
            byte_to_char[ends - 1] + 1,
            np.ones(len(ids), bool),
        )


@lru_cache(maxsize=2)
def load_encoder(name: str, content: bytes) -> Encoder:
    """Load an encoder from a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file."""
    if name.endswith(".model"):
        return SentencePieceEncoder(content)
    if not name.endswith(".json"):
        raise ValueError(f"{name} is neither a .json nor a .model file")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    return RankEncoder.equal_to(tokenizer) or JsonEncoder(tokenizer)


class _Chunk:
    """The tokens of ``text[start:end]``, with offsets relative to the full text."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int):
        tokens = encoder.encode(text[start:end])
        self.begin, self.end = start, min(end, len(text))
        self.ids = tokens.ids
        self.starts = tokens.starts + start
        self.ends = tokens.ends + start
        # Character offsets cannot distinguish tokens that split a multi-byte character.
        on_char_boundary = run_start_mask(self.starts) & (
            self.starts >= np.roll(self.ends, 1)
        )
        self._stable = tokens.stable & on_char_boundary

    def anchors(
        self, min_offset: int, max_offset: int
    ) -> dict[tuple[int, int, int], int]:
        """Map ``(start, end, id)`` to the token index for each stable token between the two offsets."""
        indices = np.flatnonzero(
            self._stable & (self.starts >= min_offset) & (self.ends <= max_offset)
        )
        keys = zip(
            *(column[indices].tolist() for column in (self.starts, self.ends, self.ids))
        )
        return dict(zip(keys, indices.tolist()))

    def token_start_before(self, offset: int) -> int:
        return int(self.starts[self.starts <= offset].max(initial=self.begin))


def count_tokens_in_chunks(
    encoder: Encoder, text: str, chunk_size: int, overlap: int
) -> int:
    """Count the tokens in ``text``, encoding about ``chunk_size`` characters at a time.

    If two chunks share no anchor, their overlap is doubled until they do or the first reaches the end of the text.
    Each chunk starts at a token boundary of the previous one, which keeps them aligned on periodic text.
    """
    if len(text) <= chunk_size:
        return encoder.count(text)
    margin = encoder.longest_special + LOOK_AROUND
    left, first_uncounted, total, current_overlap = (
        _Chunk(encoder, text, 0, chunk_size),
        0,
        0,
        overlap,
    )
    anchor = None
    while left.end < len(text):
        start = max(
            anchor[0] if anchor else 0,
            left.token_start_before(left.end - current_overlap),
        )
        right = _Chunk(encoder, text, start, left.end + chunk_size)
        left_anchors, right_anchors = (
            side.anchors(right.begin + margin, left.end - margin)
            for side in (left, right)
        )
        if shared_anchors := sorted(left_anchors.keys() & right_anchors.keys()):
            anchor = shared_anchors[len(shared_anchors) // 2]
            total += left_anchors[anchor] - first_uncounted
            left, first_uncounted, current_overlap = (
                right,
                right_anchors[anchor],
                overlap,
            )
        else:
            left, current_overlap = (
                _Chunk(encoder, text, left.begin, left.end + current_overlap),
                2 * current_overlap,
            )
            if anchor and left.anchors(*anchor[:2]).get(anchor) != first_uncounted:
                # The extended chunk lost its anchor, so the previous splice may be wrong. Restart with larger chunks.
                return count_tokens_in_chunks(
                    encoder, text, 2 * chunk_size, 2 * overlap
                )
    return total + len(left.ids) - first_uncounted


class TokenCounter:
    """Counts tokens with a ``.json`` or ``.model`` tokenizer file, without a shuffle.

    Counts match the tokenizer library's result for the full text, including any special tokens in it. No BOS or
    EOS tokens are added. Null and empty texts have zero tokens. Rows are processed independently, so duplicate
    rows, empty DataFrames and other columns need no special handling. ``chunk_size`` and ``overlap`` are in
    characters and never affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str,
        chunk_size: int = CHUNK_CHARACTERS,
        overlap: int = OVERLAP_CHARACTERS,
    ):
        if not 0 < overlap < chunk_size:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        prepare_workers(spark)
        self._encoder = spark.sparkContext.broadcast(
            load_encoder(file, read_vocabulary(spark, file))
        )
        self._sizes = chunk_size, overlap

    def count(self, text: Column | str) -> Column:
        """Return a column with the number of tokens in ``text``."""
        encoder, sizes = self._encoder, self._sizes

        @arrow_udf("bigint")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    count_tokens_in_chunks(encoder.value, doc, *sizes)
                    for doc in decode_utf8(texts)
                ],
                pa.int64(),
            )

        return token_count(encode_utf8(text))
