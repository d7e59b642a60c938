"""A Bloom filter of bounded size, built and applied using only DataFrame operations.

Most documents have no duplicate, yet joining against the duplicate keys would shuffle every text. The filter rules
out most documents before the shuffle. It is only an optimization: rows that pass it still need the exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from feedgate.storage import materialize

# The filter is broadcast as at most this many rows of two longs (16 MB), regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 20

# The low bits of a key's hash select a word. The six hash bits at each of these offsets select one bit in that word.
_HASH_BIT_OFFSETS = (46, 52, 58)


class BloomFilter:
    """A Bloom filter on column ``key`` of ``wanted``, stored in ``num_words`` 64-bit words. Null is a valid key.

    At maximum size, the false positive rate is about 2% with 6 million keys and 50% with 35 million.
    """

    def __init__(self, wanted: DataFrame, key: str, num_words: int = MAX_FILTER_WORDS):
        if not 0 < num_words <= MAX_FILTER_WORDS or num_words.bit_count() != 1:
            raise ValueError(
                f"the number of words must be a power of two up to {MAX_FILTER_WORDS}"
            )
        key_hash = xxhash64(key)

        def get_bit_mask(offset: int) -> Column:
            bit_index = shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

        self._word = key_hash.bitwiseAND(num_words - 1)
        self._mask = reduce(
            lambda mask, bit: mask.bitwiseOR(bit), map(get_bit_mask, _HASH_BIT_OFFSETS)
        )
        bitmap = wanted.groupBy(self._word.alias("sieve_word")).agg(
            bit_or(self._mask).alias("sieve_bits")
        )
        self._table = materialize(bitmap, "sieve")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        probed = df.join(
            broadcast(self._table), self._word == col("sieve_word"), "left"
        )
        may_match = col("sieve_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed.filter(may_match).drop(*self._table.columns), probed.filter(
            ~may_match
        ).drop(*self._table.columns)
