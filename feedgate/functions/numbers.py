"""Column expressions for parsing, comparing and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    get,
    instr,
    isnan,
    lit,
    printf,
    regexp_replace,
    replace,
    rpad,
    sequence,
    substring_index,
    transform,
    try_divide,
    when,
)

from feedgate.functions.evaluation import bind_value
from feedgate.functions.text import matches_trimmed, concat_text

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|Infinity)"
)


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``. Returns null for invalid or out-of-range input."""
    return when(matches_trimmed(text, INTEGER_PATTERN), text.try_cast(sql_type))


def is_number(text: Column) -> Column:
    """Return whether ``text`` is a decimal, ``NaN`` or ``Infinity``. Unlike a cast, rejects ``inf``, ``1d``, etc."""
    return matches_trimmed(text, NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it passes :func:`is_number`."""
    return when(is_number(text), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def to_finite_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite number."""
    return when(is_finite(to_number(text)), text.try_cast("double"))


def is_below(number: Column, bound: Column) -> Column:
    """Return ``number < bound`` with IEEE 754 semantics: false if either is NaN."""
    return (number < bound) & ~isnan(bound)


def format_scientific(number: Column) -> Column:
    """Format a finite double with the fewest digits that round-trip, like ``2.0E23``. Java 17 can print extra digits."""

    def format_with_precision(precision: Column) -> Column:
        return printf(concat_text("%.", precision.cast("string"), "E"), number)

    lossless_forms = F.filter(
        transform(sequence(lit(1), lit(17)), format_with_precision),
        lambda text: text.cast("double") == number,
    )
    return regexp_replace(get(lossless_forms, 0), r"E\+?(-?)0*(?=\d)", "E$1")


def format_double(number: Column) -> Column:
    """Format a double in its shortest form with at least one decimal, in scientific notation if >= 1e7 or < 0.001."""
    text = number.cast("string")
    return when(text.contains("E"), format_scientific(number)).otherwise(text)


def format_two_decimals(number: Column) -> Column:
    """Format a double to two decimal places, rounding its shortest decimal form half away from zero."""

    def expand_scientific(scientific: Column) -> Column:
        mantissa, exponent = (
            substring_index(scientific, "E", side) for side in (1, -1)
        )
        length = instr(mantissa, ".") - 1 + exponent.cast("int")
        return concat_text(rpad(replace(mantissa, lit(".")), length, "0"), ".00")

    def format_value(value: Column) -> Column:
        needs_expansion = is_finite(value) & (F.abs(value) >= 1e16)
        return when(
            needs_expansion, bind_value(format_scientific(value), expand_scientific)
        ).otherwise(format_string("%.2f", value))

    return bind_value(number, format_value)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up as ``decimal(5,2)``, or null if undefined or out of range."""
    return try_divide(
        part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    ).try_cast("decimal(5,2)")
