"""Conversions between the text that changes carry and typed columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    make_valid_utf8,
    to_json,
    upper,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedgate.functions.evaluation import case_when
from feedgate.functions.numbers import to_integer, to_number
from feedgate.functions.times import format_timestamp_seconds, to_timestamp

# The type names a schema file may declare, and the column type of each. Any other name means string.
DECLARED_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "DECIMAL": DecimalType(10, 2),
    "TIMESTAMP": TimestampNTZType(),
    "DATETIME": TimestampNTZType(),
    "BYTES": BinaryType(),
    "STRING": StringType(),
}

COLUMN_TYPES = {
    data_type.simpleString(): data_type for data_type in DECLARED_TYPES.values()
}

_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "bigint": to_integer,
    "int": lambda text: to_integer(text, "int"),
    "double": to_number,
    "decimal(10,2)": lambda text: to_number(text).try_cast("decimal(10,2)"),
    "timestamp_ntz": to_timestamp,
    "binary": lambda text: text.cast("binary"),
}


def resolve_column_type(declared: Column) -> Column:
    """The SQL name of the column type that a declared type name, in any case, stands for."""
    names = (
        lit(text)
        for name, kind in DECLARED_TYPES.items()
        for text in (name, kind.simpleString())
    )
    return coalesce(create_map(*names)[upper(declared)], lit("string"))


def convert(text: Column, column_type: str) -> Column:
    """``text`` as one of ``COLUMN_TYPES``; null if it does not convert."""
    if column_type not in _CONVERTERS:
        raise ValueError(
            f"cannot convert change values to {column_type}; use one of {', '.join(_CONVERTERS)}"
        )
    return _CONVERTERS[column_type](text)


def is_convertible(text: Column, column_type: Column) -> Column:
    """Whether ``text`` gives a non-null value of a type that is only known row by row."""
    return case_when(
        *(
            (column_type == name, convert(text, name).isNotNull())
            for name in _CONVERTERS
        )
    )


def as_text(value: Column, data_type: DataType) -> Column:
    """A typed value as the text that field rules see."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return format_timestamp_seconds(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value)
    if isinstance(data_type, BinaryType):
        return make_valid_utf8(value.cast("string"))
    return value.cast("string")
