"""Column functions for trimming, measuring and matching strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    encode,
    lit,
    octet_length,
    sha2,
    shiftright,
    unhex,
    when,
)

# Every character up to U+0020. Spark's built-in trim removes only spaces.
_TRIM_CHARACTERS = "".join(map(chr, range(0x21)))


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return btrim(text, lit(_TRIM_CHARACTERS))


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` is non-empty after trimming. Return false for null."""
    return coalesce(trim_text(text) != "", lit(False))


def null_if_blank(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is empty after trimming."""
    return when(trim_text(text) != "", text)


def default_if_empty(text: Column, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return when(text != "", text).otherwise(default)


def has_visible_text(text: Column) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace. Return false for null."""
    return coalesce(text.rlike(r"\P{javaWhitespace}"), lit(False))


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether ``text`` would fully match ``pattern`` once trimmed, without making a trimmed copy."""
    return matches(text, rf"[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def concat_text(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. Return null if any column is null."""
    return concat(*map(lit, parts))


def fingerprint(*texts: Column) -> Column:
    """Return a SHA-256 digest to use as a compact key for long strings. Null and empty strings hash differently."""
    length_prefixed = [
        coalesce(concat_text(octet_length(text).cast("string"), ":", text), lit("-"))
        for text in texts
    ]
    return unhex(sha2(concat(*length_prefixed), 256))


def quoted_name(name: str) -> str:
    """Quote a table or column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
