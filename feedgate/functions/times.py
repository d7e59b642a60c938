"""Column functions for timestamps without a time zone.

``date_format``, ``unix_micros`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session time
zone, which shifts values near daylight saving transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    rpad,
    substring,
    timestamp_add,
    when,
)

from feedgate.functions.numbers import to_integer
from feedgate.functions.text import matches, matches_trimmed

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_event_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits. Return null if invalid."""
    return when(matches(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz"))


def to_timestamp(text: Column) -> Column:
    """Parse a date with an optional time, or an integer as epoch milliseconds. Return null for anything else."""
    millis = to_integer(text)
    is_date_string = matches_trimmed(text, f"{_DATE}(?: {_TIME})?")
    return when(is_date_string, text.try_cast("timestamp_ntz")).when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in seconds, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to ``end`` in whole milliseconds, rounded down."""
    return floor(seconds_between(start, end) * 1000).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    """Convert ``timestamp`` to Unix epoch milliseconds, interpreting it as UTC."""
    return millis_between(timestamp_literal(_EPOCH), timestamp)


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, 19)


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating rather than rounding."""
    return concat(
        format_timestamp_seconds(timestamp),
        lit("."),
        rpad(substring(timestamp.cast("string"), 21, 3), 3, "0"),
    )
