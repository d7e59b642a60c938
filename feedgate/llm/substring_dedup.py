"""Cross-document substring deduplication by iteratively doubling the window length.

A window of words can occur in two documents only if both of its halves do. Short windows are therefore
looked up first, and only repeated ones are extended to twice their length. Most text is pruned in the first
stage, where each window adds four bytes to the shuffle.

Documents are partitioned once into *shards* of several megabytes, and window hashes into *buckets*. In each
stage a shard sends each bucket one packed *request* with its distinct candidates, and the bucket's *response*
has one flag per candidate. This limits skew: a passage found in a third of the corpus reaches its bucket once
per shard, not once per occurrence. Every step is a pure function of its input, so failed tasks are safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from feedgate.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    hash_spans,
    stable_argsort,
)
from feedgate.llm.columns import WHITE_SPACE, encode_utf8
from feedgate.session import get_shuffle_partitions
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

WINDOW_WORDS = 13
# In a large corpus nearly all shorter windows repeat, so looking them up would prune nothing.
INITIAL_WINDOW_WORDS = 4
# A task needs about 35 times its shard's size in memory.
MIN_SHARD_BYTES = 4 << 20
MAX_SHARD_BYTES = 64 << 20

# Per-window request entries. A short key is enough to prefilter, since a false positive only adds a candidate to
# the next stage. Confirming a match takes 96 equal bits within a bucket; removal also needs the first document id.
_SCREEN_DTYPE = np.dtype([("key", "<u4")])
_MATCH_DTYPE = np.dtype([*_SCREEN_DTYPE.descr, ("check", "<u8")])
_RANK_DTYPE = np.dtype([*_MATCH_DTYPE.descr, ("first_doc", "<i8")])

_MESSAGE_SCHEMA = "shard int, bucket int, payload binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_HASH_BATCH_SIZE = 1 << 16
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_WHITE_SPACE_TABLE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))


def _encode_payloads(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize ``values`` into binary payloads, where payload ``i`` holds ``counts[i]`` values."""
    offsets = (np.concatenate([[0], np.cumsum(counts)]) * values.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, *map(pa.py_buffer, (offsets, values.tobytes()))],
    )


def _decode_payloads(messages: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(messages["payload"].to_numpy()), dtype)


def _normalize_white_space(text: bytes) -> bytes:
    normalized = text.translate(_WHITE_SPACE_TABLE).strip()
    return b" ".join(normalized.split()) if b"  " in normalized else normalized


class _Shard:
    """The words of one shard's documents, concatenated in id order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.ids = rows["id"]
        self.texts = list(map(_normalize_white_space, rows["text"].to_pylist()))
        self._joined = b" ".join([b"", *filter(None, self.texts), b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))
        text_ends = np.cumsum([len(text) + bool(text) for text in self.texts])
        self.word_counts = np.diff(np.searchsorted(self._spaces, text_ends), prepend=0)
        self.row_of_word = np.repeat(
            np.arange(len(rows), dtype=np.int32), self.word_counts
        )
        self._doc_of_row = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def doc_at(self, starts: np.ndarray) -> np.ndarray:
        return self._doc_of_row[self.row_of_word[starts]]

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``length`` words fits within its document."""
        return (
            np.arange(len(self.row_of_word)) + length
            <= np.cumsum(self.word_counts)[self.row_of_word]
        )

    def rolling_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a cheap 64-bit polynomial rolling hash of each window from its word hashes."""
        word_hashes = hash_spans(self._joined, self._spaces[:-1] + 1, self._spaces[1:])
        powers, inverses = (
            np.cumprod(np.full(len(word_hashes), base))
            for base in (HASH_MULTIPLIER, _MULTIPLIER_INVERSE)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )
        return (prefix_sums[starts + length] - prefix_sums[starts]) * inverses[starts]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return each window's 128-bit hash as two 64-bit halves."""
        digests = bytearray()
        for offset in range(0, len(starts), _HASH_BATCH_SIZE):
            batch = starts[offset : offset + _HASH_BATCH_SIZE]
            spans = map(
                slice,
                self._spaces[batch].tolist(),
                self._spaces[batch + length].tolist(),
            )
            digests += b"".join(
                map(xxhash.xxh3_128_digest, map(self._joined.__getitem__, spans))
            )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T

    def by_row(self, word_values: np.ndarray) -> list[np.ndarray]:
        return np.split(word_values, np.cumsum(self.word_counts)[:-1])


@dataclass(frozen=True)
class _LookupStage:
    """One round of window lookups. ``entry`` is the dtype sent per window, which determines match precision."""

    length: int
    buckets: int
    entry: np.dtype

    def reply(self, requests: pa.Table) -> pa.Table:
        """Replace each entry in a bucket's requests with a flag for whether it occurs in another shard.

        With ``_RANK_DTYPE``, the other occurrence must be in a document with a smaller id.
        A negative bucket carries a shard's own candidate mask and is passed through unchanged.
        """
        if requests["bucket"][0].as_py() < 0:
            return requests
        entries = _decode_payloads(requests, self.entry)
        keys = [entries[name] for name in self.entry.names[:2]]
        order = stable_argsort(*keys)
        is_group_start = run_start_mask(*(key[order] for key in keys))
        group_ids = np.cumsum(is_group_start) - 1
        is_duplicate = np.empty(len(order), bool)
        if self.entry == _RANK_DTYPE:
            first_doc = entries["first_doc"][order]
            is_duplicate[order] = (
                first_doc
                > np.minimum.reduceat(first_doc, np.flatnonzero(is_group_start))[
                    group_ids
                ]
            )
        else:
            is_duplicate[order] = np.bincount(group_ids)[group_ids] > 1
        counts = pc.binary_length(requests["payload"]).to_numpy() // self.entry.itemsize
        return requests.drop("payload").append_column(
            "payload", _encode_payloads(is_duplicate, counts)
        )


class _Candidates:
    """A shard's candidate windows for one stage, flagged by start position, grouped by hash and sorted by bucket."""

    def __init__(self, shard: _Shard, stage: _LookupStage, flags: np.ndarray):
        self._shard = shard
        self._level = stage
        self._flags = flags
        starts = np.flatnonzero(flags)
        if stage.entry == _SCREEN_DTYPE:
            hashes = shard.rolling_hashes(starts, stage.length)
            check_hashes = []
        else:
            hashes, *check_hashes = shard.hashes(starts, stage.length)
        bucket = (hashes >> 32) * stage.buckets >> 32
        keys = [bucket << 32 | hashes & 0xFFFFFFFF, *check_hashes]
        order = stable_argsort(*keys)
        is_group_start = run_start_mask(*(key[order] for key in keys))
        self._starts = starts[order]
        self._group = np.cumsum(is_group_start) - 1
        self._keys, self._first_doc = [
            key[order[is_group_start]] for key in keys
        ], shard.doc_at(self._starts[is_group_start])

    def asks(self) -> pa.Table:
        """Build one request per bucket, plus a mask message from which the next step rebuilds the same candidates."""
        entry_dtype = self._level.entry
        shard_id = self._shard.number
        entries = np.rec.fromarrays(
            [*self._keys, self._first_doc][: len(entry_dtype)], dtype=entry_dtype
        )
        buckets, counts = np.unique(self._keys[0] >> 32, return_counts=True)
        return pa.table(
            {
                "shard": np.full(1 + len(buckets), shard_id, np.int32),
                "bucket": np.insert(buckets.astype(np.int32), 0, ~shard_id),
                "payload": pa.chunked_array(
                    [
                        [np.packbits(self._flags).tobytes()],
                        _encode_payloads(entries, counts),
                    ]
                ),
            }
        )

    @classmethod
    def repeated(
        cls, shard: _Shard, stage: _LookupStage, responses: pa.Table
    ) -> np.ndarray:
        """Return a mask of the start positions of candidates matched in this shard or another."""
        responses = responses.sort_by("bucket")
        flags = np.unpackbits(
            _decode_payloads(responses[:1], np.uint8), count=len(shard.row_of_word)
        ).astype(bool)
        if flags.any():
            candidates = cls(shard, stage, flags)
            is_duplicate = _decode_payloads(responses[1:], bool).copy()
            in_later_doc = (
                shard.doc_at(candidates._starts)
                > candidates._first_doc[candidates._group]
            )
            if stage.entry != _RANK_DTYPE:
                is_duplicate[candidates._group[in_later_doc]] = True
            flags[candidates._starts] = is_duplicate[candidates._group] | in_later_doc
        return flags


def choose_shard_bytes(corpus_bytes: int) -> int:
    """Choose a shard size that keeps at least a dozen windows per message: 4 MB up to 300 GB, and 64 MB at 100 TB.

    The message count is shards times buckets, so shard size must grow with the square root of the corpus size.
    """
    return min(max(math.isqrt(50 * corpus_bytes), MIN_SHARD_BYTES), MAX_SHARD_BYTES)


class _ShardedCorpus:
    """Documents hash-partitioned into shards. Spark shuffles them once per query, however many steps read them."""

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text: Column | str,
        shard_bytes: int | None,
    ):
        prepare_workers(docs.sparkSession)
        rows = docs.select(col(id_column).cast("bigint"), encode_utf8(text)).toDF(
            "id", "text"
        )
        corpus_bytes = rows.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
        shard_bytes = shard_bytes or choose_shard_bytes(corpus_bytes)
        num_shards = max(
            math.ceil(corpus_bytes / shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self.buckets = max(
            math.ceil(num_shards / 2), get_shuffle_partitions(docs.sparkSession)
        )
        shard = pmod(xxhash64("id", octet_length("text")), lit(num_shards))
        self._shards = rows.withColumn("shard", shard.cast("int")).groupBy("shard")

    def after(
        self,
        stage: _LookupStage,
        responses: DataFrame,
        func: Callable[[_Shard, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its mask of windows that repeat at ``stage``."""

        def process_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
            shard = _Shard(rows)
            return func(shard, _Candidates.repeated(shard, stage, messages))

        return self._shards.cogroup(responses.groupBy("shard")).applyInArrow(
            process_responses, schema
        )

    def look_up_all(self, stage: _LookupStage) -> DataFrame:
        """Look up every window and return the responses."""

        def build_requests(rows: pa.Table) -> pa.Table:
            shard = _Shard(rows)
            return _Candidates(shard, stage, shard.fitting(stage.length)).asks()

        return self._replies(
            stage, self._shards.applyInArrow(build_requests, _MESSAGE_SCHEMA)
        )

    def extend(
        self, stage: _LookupStage, responses: DataFrame, next_stage: _LookupStage
    ) -> DataFrame:
        """Return the responses for ``next_stage`` windows whose prefix and suffix both repeat at ``stage``."""

        def build_requests(shard: _Shard, repeated: np.ndarray) -> pa.Table:
            both_ends_repeat = repeated & np.roll(
                repeated, stage.length - next_stage.length
            )
            return _Candidates(
                shard, next_stage, both_ends_repeat & shard.fitting(next_stage.length)
            ).asks()

        return self._replies(
            next_stage, self.after(stage, responses, build_requests, _MESSAGE_SCHEMA)
        )

    @staticmethod
    def _replies(stage: _LookupStage, requests: DataFrame) -> DataFrame:
        def build_responses(messages: pa.Table) -> pa.Table:
            return stage.reply(messages)

        return requests.groupBy("bucket").applyInArrow(build_responses, _MESSAGE_SCHEMA)


def _remove_repeated_spans(
    shard: _Shard, repeated: np.ndarray, window: int
) -> pa.Table:
    windows_started = np.cumsum(repeated)
    windows_ended = np.concatenate([np.zeros(window, np.int64), windows_started])[
        : len(windows_started)
    ]
    removal_masks = shard.by_row(windows_started > windows_ended)
    texts = list(shard.texts)
    spans = [[] for _ in removal_masks]
    for row in np.unique(shard.row_of_word[repeated]):
        texts[row] = b" ".join(
            compress(texts[row].split(), (~removal_masks[row]).tolist())
        )
        boundaries = np.flatnonzero(
            np.diff(removal_masks[row], prepend=False, append=False)
        ).tolist()
        spans[row] = list(zip(boundaries[::2], boundaries[1::2]))
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_words": shard.word_counts,
            "n_removed": [np.count_nonzero(mask) for mask in removal_masks],
            "removed_spans": pa.array(spans, _SPANS_TYPE),
            "kept_text": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text: Column | str = "text",
    first_length: int = INITIAL_WINDOW_WORDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` as half-open
    ranges of zero-based word indices, and single-spaced ``kept_text``. Other columns are ignored.
    Windows are matched against the original input, before any removal. Doubling stops at ``window``, since any
    longer repeat consists of such windows. ``first_length`` and ``shard_bytes`` never affect the result.

    Null and blank texts have no words, and texts are never truncated. Repeats within a document are kept,
    including across rows that share an id. Null ids sort last. Empty input produces no rows.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    corpus = _ShardedCorpus(docs, id_column, text, shard_bytes)
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    stages = [
        _LookupStage(
            length, corpus.buckets, _RANK_DTYPE if length == window else _SCREEN_DTYPE
        )
        for length in lengths
    ]
    responses = corpus.look_up_all(stages[0])
    for stage, next_stage in pairwise(stages):
        responses = corpus.extend(stage, responses, next_stage)
    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: bigint, end: bigint>>, kept_text binary"
    )
    deduplicated = corpus.after(
        stages[-1],
        responses,
        lambda shard, repeated: _remove_repeated_spans(shard, repeated, window),
        schema,
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _find_documents_with_repeats(shard: _Shard, repeated: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": shard.ids.take(np.unique(shard.row_of_word[repeated]))})


def find_longest_shared_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: Column | str = "text",
    first_length: int = INITIAL_WINDOW_WORDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Double the window length until no window repeats, to distinguish boilerplate from large-scale copying.

    Returns one row per ``doc_id`` that shares ``first_length`` consecutive words with another document. Its longest
    shared passage has at least ``shared_words`` words and fewer than twice as many. Nulls, blank texts and
    duplicate ids are handled as in :func:`remove_repeated_passages`.
    """
    if first_length < 1:
        raise ValueError("a window has at least one word")
    corpus = _ShardedCorpus(docs, id_column, text, shard_bytes)
    stage = _LookupStage(first_length, corpus.buckets, _MATCH_DTYPE)
    responses = corpus.look_up_all(stage)
    all_matches = None
    while True:
        responses = materialize(responses, "replies")
        matched_docs = materialize(
            corpus.after(
                stage, responses, _find_documents_with_repeats, "doc_id bigint"
            ),
            "sharing",
        )
        stage_matches = matched_docs.withColumn(
            "shared_words", lit(stage.length).cast("bigint")
        )
        all_matches = (
            stage_matches if all_matches is None else all_matches.union(stage_matches)
        )
        if matched_docs.isEmpty():
            return all_matches.groupBy("doc_id").agg(
                F.max("shared_words").alias("shared_words")
            )
        next_stage = _LookupStage(2 * stage.length, corpus.buckets, _MATCH_DTYPE)
        stage, responses = next_stage, corpus.extend(stage, responses, next_stage)
