"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
that BPE encodes the pair's bytes as those same two tokens. The encoder therefore performs no merges: it
greedily picks the longest token compatible with the previous one, and backtracks when there is none.
"""

from __future__ import annotations

import base64
import math
import re
import struct
import unicodedata
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cached_property, lru_cache
from itertools import islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from feedgate.llm.arrays import decode_utf8, to_struct_array
from feedgate.llm.columns import encode_utf8
from feedgate.llm.vocabularies import SPLIT_PATTERN, read_vocabulary
from feedgate.workers import prepare_workers

# Per-worker limit for the short-piece and token-pair compatibility caches: about 70 MB in total.
MAX_CACHE_ENTRIES = 300_000
MAX_CACHED_LENGTH = 24
# Python strings add a large memory overhead per piece, so long texts are encoded in batches of this many pieces.
PIECE_BATCH_SIZE = 1 << 16

_DECODE_BATCH_SIZE = 64
_LATIN = re.compile("[\0-\u036f]+")


def _has_unassigned(text: str) -> bool:
    """Check whether ``text`` contains a code point that is unassigned in Python's Unicode database."""
    if text.isascii():
        return False
    chunks = (
        text[start : start + PIECE_BATCH_SIZE]
        for start in range(0, len(text), PIECE_BATCH_SIZE)
    )
    return any(
        "Cn" in map(unicodedata.category, set(_LATIN.sub("", chunk)))
        for chunk in chunks
    )


class _BoundedCache(dict):
    """Memoizes up to ``MAX_CACHE_ENTRIES`` results. Evicts the newest third when full, as frequent keys appear early."""

    def __init__(
        self, compute: Callable, should_cache: Callable[..., bool] = lambda key: True
    ):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            for _ in range(MAX_CACHE_ENTRIES // 3):
                self.popitem()
        result = self._compute(key)
        if self._worth_keeping(key):
            self[key] = result
        return result


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> tuple[int, int] | None:
    """Return the ids of the two tokens that merge into ``token``, or None if merging its bytes cannot produce it."""
    parts = list(token)
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class BpeCodec:
    """Encodes and decodes text within a Spark task. A token's id is its merge rank.

    The Aho-Corasick automaton operates on strings, so bytes are represented as Latin-1 characters.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._lengths = pc.binary_length(self._spellings).to_pylist()
        self._parts = {
            rank: parts
            for token, rank in self._ranks.items()
            if len(token) > 1 and (parts := _find_last_merge(token, self._ranks))
        }
        if any(
            part > rank and part in self._parts
            for rank, parts in self._parts.items()
            for part in parts
        ):
            raise ValueError(
                "a token must rank after the tokens that it is merged from"
            )
        self._merges = {parts: rank for rank, parts in self._parts.items()}
        self._automaton, self._next_shorter = self._index_prefixes()

    def _index_prefixes(self) -> tuple[ahocorasick.Automaton, list[int | None]]:
        """Build an automaton mapping each token prefix to its longest leading token, and a next-shorter-token lookup."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        next_shorter: list[int | None] = [None] * len(self._lengths)
        reachable_ranks = {
            token: rank
            for token, rank in self._ranks.items()
            if len(token) == 1 or rank in self._parts
        }
        for token, rank in reachable_ranks.items():
            longest = None
            for end in range(1, len(token) + 1):
                next_shorter[rank], longest = longest, reachable_ranks.get(
                    token[:end], longest
                )
                automaton.add_word(token[:end], longest)
        automaton.make_automaton()
        return automaton, next_shorter

    @cached_property
    def _longest_token(self) -> int:
        return max(map(len, self._ranks))

    @cached_property
    def _known_pairs(self) -> _BoundedCache:
        return _BoundedCache(
            lambda pair: self._compatible(*divmod(pair, len(self._lengths)))
        )

    @cached_property
    def _known_pieces(self) -> _BoundedCache:
        return _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= MAX_CACHED_LENGTH
        )

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so the merge across the boundary wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _backtrack(self, piece: str) -> list[int]:
        """Find the unique sequence of compatible tokens that encodes ``piece``.

        Only one such sequence ends at any position, so dead-end positions are never revisited.
        The automaton scans consecutive matches, and restarts after a fallback to a shorter token or when its window ends.
        """
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._known_pairs
        max_token_length = self._longest_token
        vocab_size = len(lengths)
        piece_length = len(piece)
        tokens, dead_ends, position = [], set(), 0
        while position < piece_length:
            start = position
            for match_end, token in self._automaton.iter_long(
                piece[start : start + 2 * max_token_length]
            ):
                end = position + lengths[token]
                while (
                    end in dead_ends
                    or tokens
                    and not compatible[tokens[-1] * vocab_size + token]
                ):
                    if (token := next_shorter[token]) is None:
                        dead_ends.add(position)
                        token = tokens.pop()
                        position -= lengths[token]
                    end = position + lengths[token]
                tokens.append(token)
                position = end
                if end - start != match_end + 1 or match_end >= max_token_length:
                    break
        return tokens

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        tokens = (
            [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
        )
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _slices(self, text: str) -> Iterable[list[str]]:
        """Pre-tokenize ``text`` into batches of at most ``PIECE_BATCH_SIZE`` pieces, matching against the full text.

        ``regex`` uses newer Unicode tables than ``tiktoken``. The rare text that may contain a newer letter is split
        in a single call by the slower ``tokenizers`` engine, whose tables match those of ``tiktoken``.
        """
        if _has_unassigned(text):
            matches = Split(
                Regex(self._pattern.pattern), "removed", invert=True
            ).pre_tokenize_str(text)
        elif len(text) > PIECE_BATCH_SIZE:
            matches = self._pattern.finditer(text, concurrent=False)
        else:
            return [self._pattern.findall(text, concurrent=False)]
        pieces = map(itemgetter(0), matches)
        return iter(lambda: list(islice(pieces, PIECE_BATCH_SIZE)), [])

    def _encode_text(self, text: str) -> bytes:
        encode_cached = self._known_pieces.__getitem__
        return b"".join(
            [b"".join(map(encode_cached, pieces)) for pieces in self._slices(text)]
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text to token ids packed as little-endian unsigned 32-bit integers."""
        return pa.array([self._encode_text(text) for text in texts], pa.binary())

    def _decode_rows(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values[offsets[0] : offsets[-1]]
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets - offsets[0],
            self._spellings.take(pc.if_else(in_range, flat_ids, None)),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or contains a null or unknown id."""
        batches = [
            self._decode_rows(ids.slice(start, _DECODE_BATCH_SIZE))
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        ]
        return pa.chunked_array(batches, pa.binary()).combine_chunks()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> BpeCodec:
    return BpeCodec(parse_ranks(rank_file), pattern)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    return pa.array(
        [np.frombuffer(ids, "<i4") for ids in packed.to_pylist()], pa.list_(pa.int32())
    )


class ByteBpe:
    """Shuffle-free BPE column functions for the vocabulary in a ``.tiktoken`` rank file.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. Null is treated as an
    empty string and yields no tokens. Texts are encoded in full, in time and memory linear in their length.
    Rows are processed independently, so duplicate rows, empty input and other columns need no special handling.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        prepare_workers(spark)
        self._codec = spark.sparkContext.broadcast(
            _codec(read_vocabulary(spark, rank_file), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as an array of token ids."""
        codec = self._codec

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return _unpack_token_ids(codec.value.encode(decode_utf8(texts)))

        return bpe_encode(encode_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, or to null if it is null or contains a null or unknown id."""
        codec = self._codec

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode ``text`` and decode the resulting ids in a single Python UDF call.

        Return a struct of ``packed_ids``, the little-endian unsigned 32-bit integers used in training
        shards, and the bytes ``decoded`` from them.
        """
        codec = self._codec

        @arrow_udf("struct<packed_ids: binary, decoded: binary>")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            packed = codec.value.encode(decode_utf8(texts))
            return to_struct_array(
                packed_ids=packed, decoded=codec.value.decode(_unpack_token_ids(packed))
            )

        return bpe_round_trip(encode_utf8(text))
