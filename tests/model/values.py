"""Parsing, formatting and type conversion helpers for strings, numbers and timestamps."""

import json
import math
import re
import unicodedata
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

TRIM_CHARS = "".join(map(chr, range(33)))
HIGH_PRECISION_CONTEXT = Context(prec=400)
COLUMN_TYPES = {
    "BIGINT": "bigint",
    "INT": "int",
    "DOUBLE": "double",
    "DECIMAL": "decimal(10,2)",
    "TIMESTAMP": "timestamp_ntz",
    "DATETIME": "timestamp_ntz",
    "BYTES": "binary",
}


def trim(text):
    return None if text is None else text.strip(TRIM_CHARS)


def is_non_blank(text):
    def is_whitespace(char):
        is_separator = (
            unicodedata.category(char).startswith("Z")
            and char not in "\u00a0\u2007\u202f"
        )
        return is_separator or char in "\t\n\x0b\f\r\x1c\x1d\x1e\x1f"

    return text is not None and not all(map(is_whitespace, text))


def units(text):
    return len(text.encode("utf-16-le")) // 2


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def compact_json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def format_double(value):
    if not math.isfinite(value):
        return json.dumps(value)
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    normalized = Decimal(repr(value)).normalize()
    digits = "".join(map(str, normalized.as_tuple().digits))
    return f"{'-' * (value < 0)}{digits[0]}.{digits[1:] or 0}E{normalized.adjusted()}"


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float):
        return format_double(value)
    if isinstance(value, bytes):
        return value.decode(errors="replace")
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return str(value) if isinstance(value, Decimal) else compact_json(value)


def number(text):
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
    return (
        float(trim(text))
        if text is not None and re.fullmatch(pattern, trim(text), re.ASCII)
        else None
    )


def finite(text):
    value = number(text)
    return value if value is not None and math.isfinite(value) else None


def integer(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or len(text) > 4000:
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def round_to_cents(value):
    return Decimal(str(value)).quantize(
        Decimal("0.01"), ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
    )


def format_two_decimals(value):
    return str(round_to_cents(value)) if math.isfinite(value) else format_double(value)


def parse_timestamp(text, time_optional=False):
    pattern = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)" + "?" * time_optional
    try:
        return (
            datetime.fromisoformat(text)
            if text and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def convert(value, column_type):
    if value is None or column_type == "string":
        return value
    if column_type == "binary":
        return value.encode()
    text = trim(value)
    if column_type in ("int", "bigint"):
        return integer(text, 32 if column_type == "int" else 64)
    if column_type == "double":
        return number(text)
    if column_type == "decimal(10,2)":
        return (
            round_to_cents(finite(text))
            if finite(text) is not None and abs(round_to_cents(finite(text))) < 10**8
            else None
        )
    if integer(text, 64) is None:
        return parse_timestamp(text, time_optional=True)
    try:
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    except OverflowError:
        return None


def is_mobile(text):
    return bool(re.fullmatch("1[3-9][0-9]{9}", text or ""))
