"""Convert CDC string values to typed columns and detect schema violations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, transform, when, zip_with
from pyspark.sql.types import StructField, StructType

from feedgate.functions.convert import COLUMN_TYPES, convert, is_convertible
from feedgate.functions.json_text import named_struct
from feedgate.functions.numbers import to_finite_number
from feedgate.functions.text import is_not_blank
from feedgate.session import as_struct

PRIMARY_KEY = "primary_key"


def fields_to_schema(fields: Iterable[Row]) -> StructType:
    """Build a schema from a table's rule book ``fields``. Key columns carry ``PRIMARY_KEY`` metadata."""
    return StructType(
        [
            StructField(
                field.field_name,
                COLUMN_TYPES[field.column_type],
                field.is_nullable,
                {PRIMARY_KEY: True} if field.is_primary_key else None,
            )
            for field in fields
        ]
    )


def schema_to_fields_literal(schema: StructType) -> Column:
    """Convert a schema to an array literal in the format of a rule book's ``fields``."""

    def to_field_literal(column: StructField) -> Column:
        column_type = column.dataType.simpleString()
        attributes = {
            "field_name": column.name,
            "column_type": column_type,
            "is_nullable": column.nullable,
        }
        return named_struct({name: lit(value) for name, value in attributes.items()})

    return array(*map(to_field_literal, schema))


@cache
def typed_field(name: str, column_type: str) -> Column:
    """Convert one field of the ``after`` image to a typed column of the same name."""
    return convert(col("after")[name], column_type).alias(name)


def typed_columns(schema: StructType | str) -> list[Column]:
    """Cast the ``after`` image to ``schema``. Missing and unconvertible values are null; extra fields are dropped."""
    return [
        typed_field(column.name, column.dataType.simpleString())
        for column in as_struct(schema)
    ]


@cache
def refusals(holds_non_finite: bool = True) -> Column:
    """Return the ``after`` image's schema violations against the declared ``fields``, in column order.

    Each has ``field_name``, ``field_value`` and ``problem``: ``unconvertible`` for a value of the
    wrong type, or ``missing`` for a required column that would be null. If ``holds_non_finite``
    is false, NaN and infinities in double columns are reported as unconvertible.
    """

    def check_field(field: Column, value: Column) -> Column:
        has_value = is_not_blank(value)
        matches_type = is_convertible(value, field["column_type"])
        if not holds_non_finite:
            matches_type &= (field["column_type"] != "double") | to_finite_number(
                value
            ).isNotNull()
        is_violation = ~matches_type & (has_value | ~field["is_nullable"])
        problem = when(has_value, "unconvertible").otherwise("missing")
        violation = {
            "field_name": field["field_name"],
            "problem": problem,
            "field_value": value,
        }
        return when(is_violation, named_struct(violation))

    def get_value_to_check(field: Column) -> Column:
        """Look up the field's value, skipping nullable string columns because they accept anything."""
        needs_check = (field["column_type"] != "string") | ~field["is_nullable"]
        return when(needs_check, col("after")[field["field_name"]])

    return F.filter(
        zip_with("fields", transform("fields", get_value_to_check), check_field),
        isnotnull,
    )
