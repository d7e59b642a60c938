"""Deterministic, hash-based random values.

Each draw hashes a seed, a row key and a label. Unlike ``rand``, the result does not depend on
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    floor,
    get,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    size,
    xxhash64,
)


class RandomDraw:
    """A deterministic random value per row. Use ``draw / "label"`` to derive an independent draw."""

    def __init__(self, *key_parts: Column | int | str):
        self._identity = [lit(part) for part in key_parts]

    def __truediv__(self, label: Column | int | str) -> RandomDraw:
        return RandomDraw(*self._identity, label)

    def bits(self) -> Column:
        """Return 64 random bits."""
        return xxhash64(*self._identity)

    def fraction(self) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return shiftrightunsigned(self.bits(), 24) / float(1 << 40)

    def chance(self, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction() < probability

    def integer(self, min_value: int, max_value: int) -> Column:
        """Return a uniformly distributed integer from ``min_value`` to ``max_value``, inclusive."""
        return pmod(self.bits(), lit(max_value - min_value + 1)) + min_value

    def digits(self, length: int) -> Column:
        """Return a string of ``length`` random decimal digits."""
        return lpad(self.integer(0, 10**length - 1).cast("string"), length, "0")

    def choice(self, options: Sequence[object] | Column) -> Column:
        """Sample one item uniformly from a list of literals or an array column. Returns null if it is empty."""
        items = options if isinstance(options, Column) else array(*map(lit, options))
        return get(items, floor(self.fraction() * size(items)).cast("int"))
