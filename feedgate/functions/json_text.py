"""Strict JSON parsing, and JSON serialization that can embed pre-serialized JSON."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
)

from feedgate.functions.text import concat_text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Generated randomly per process so that producers cannot forge the markers.
_END_MARKER = secrets.token_hex(16)
_NUMBER_MARKER = secrets.token_hex(16)

# Captures all strings and other tokens up to the next number, then the number itself. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'


def wrapper_schema(fields_ddl: str) -> str:
    """Return the DDL schema of the :func:`parse_json_strict` result for an object with the given fields."""
    return f"items array<struct<{fields_ddl}, end_of_text string>>, unreadable string"


def parse_json_strict(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object with schema ``fields_ddl``, for use with :func:`is_valid_json` and :func:`get_parsed_object`.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by an end marker. The input was exactly one JSON value if the
    parser reads that marker as the second item.
    """
    wrapped = concat_text('{"items":[', text, ',{"end_of_text":"', _END_MARKER, '"}]}')
    return from_json(wrapped, wrapper_schema(fields_ddl), _STRICT_JSON_OPTIONS)


def is_valid_json(parsed: Column) -> Column:
    """Return whether the input was JSON null or a single JSON object matching the schema. Never null."""
    items = parsed["items"]
    has_end_marker = get(items, 1)["end_of_text"].eqNullSafe(_END_MARKER)
    return parsed["unreadable"].isNull() & has_end_marker & (size(items) == 2)


def get_parsed_object(parsed: Column) -> Column:
    """Return the parsed struct, or null for JSON null. Only meaningful where :func:`is_valid_json` is true."""
    return get(parsed["items"], 0)


def quote_numbers(text: Column) -> Column:
    """Replace every number in valid JSON with a marker-prefixed string, so that parsing preserves it verbatim.

    Spark's reader otherwise parses numbers as doubles or longs, which loses precision and the sign of ``-0``,
    and turns overflowing values into strings.
    """
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def has_quoted_numbers(fragment: Column) -> Column:
    """Return whether a value parsed from :func:`quote_numbers` output is or contains a number."""
    return fragment.contains(_NUMBER_MARKER)


def is_quoted_number(fragment: Column) -> Column:
    """Return whether a value parsed from :func:`quote_numbers` output is itself a number."""
    return fragment.startswith(_NUMBER_MARKER)


def unquote_numbers(fragment: Column) -> Column:
    """Restore the original numeric literals in a value parsed from :func:`quote_numbers` output."""
    return regexp_replace(
        fragment, f'"{_NUMBER_MARKER}([^"]*+)"|{_NUMBER_MARKER}', "$1"
    )


def extract_first_item_json(text: Column, field_name: str) -> Column:
    """Return the first item of a valid object's array field as compact JSON, preserving numbers verbatim."""
    return unquote_numbers(
        get(
            from_json(
                quote_numbers(text), f"{field_name} array<string>", _STRICT_JSON_OPTIONS
            )[field_name],
            0,
        )
    )


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from the named fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def json_object(fields: Mapping[str, Column], embedded: Mapping[str, Column]) -> Column:
    """Build a JSON object from typed ``fields`` and pre-serialized ``embedded`` JSON fields."""
    embedded_parts = [
        part
        for name, text in embedded.items()
        for part in (f'"{name}":', coalesce(text, lit("null")), ",")
    ]
    return concat_text(
        "{", *embedded_parts, substr(to_json_with_nulls(named_struct(fields)), lit(2))
    )
