"""Decode JSON change messages into change records.

A message is ``{"data": [record, ...]}``. A record has metadata and, under ``allfields``, the row's
before and after images, which map field names to cells ``{"type": tag, "value": any}``.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_extract,
    size,
    transform,
    transform_values,
    when,
)

from feedgate.functions.evaluation import bind_value
from feedgate.functions.json_text import (
    extract_first_item_json,
    has_quoted_numbers,
    is_quoted_number,
    is_valid_json,
    named_struct,
    parse_json_strict,
    get_parsed_object,
    unquote_numbers,
    quote_numbers,
    wrapper_schema,
)
from feedgate.functions.numbers import INTEGER_PATTERN, format_double
from feedgate.functions.text import (
    has_visible_text,
    matches,
    null_if_blank,
    concat_text,
)
from feedgate.functions.times import to_event_time

OPCODES = ("I", "U", "D")

# Maps each metadata column to its JSON key in the record.
METADATA_FIELDS = {
    "database_name": "databasename",
    "table_name": "tablename",
    "opcode": "opcode",
    "data_type": "type",
    "record_timestamp": "timestamp",
    "pos": "pos",
    "key_fields": "keyfields",
}

# Producers use either spelling for the row image keys; the first takes precedence.
AFTER_IMAGE_KEYS = ("afterData", "after_data")
BEFORE_IMAGE_KEYS = ("beforeData", "before_data")

# Key columns for a source row and a field, and the sort order of a row's changes.
ROW_KEY_COLUMNS = ("table_name", "row_key")
FIELD_KEY_COLUMNS = ("table_name", "field_name")
CHANGE_ORDER = ("changed_at", "msg_id")


def _envelope_schema(cell_fields: tuple[str, ...]) -> str:
    cell_ddl = ", ".join(f"{name} string" for name in cell_fields)
    images_ddl = ", ".join(
        f"{name} map<string, struct<{cell_ddl}>>"
        for name in AFTER_IMAGE_KEYS + BEFORE_IMAGE_KEYS
    )
    metadata_ddl = ", ".join(f"`{name}` string" for name in METADATA_FIELDS.values())
    return f"data array<struct<{metadata_ddl}, allfields struct<{images_ddl}>>>"


def _get_image_cells(record: Column, image_keys: tuple[str, ...]) -> Column:
    return coalesce(*(record["allfields"][name] for name in image_keys))


def _may_be_misread(record: Column) -> Column:
    """Check whether any value looks like an array, an object, or a number that the JSON parser may have altered."""

    def has_suspect_value(image_keys: tuple[str, ...]) -> Column:
        values = map_values(_get_image_cells(record, image_keys))["value"]
        is_suspect = concat_text("\n", array_join(values, "\n")).rlike(
            r'\n(?:[\[{]|"-?Infinity|-?\d\.\d{15,}+E)'
        )
        return is_suspect | array_contains(values, "0") & col("msg_value").rlike(
            r"-0[\s,}]"
        )

    return has_suspect_value(AFTER_IMAGE_KEYS) | has_suspect_value(BEFORE_IMAGE_KEYS)


def _parse_message(cell_fields: tuple[str, ...]) -> Column:
    """Parse ``msg_value``. In the rare case that values may be misread, reparse it with its numbers quoted."""
    text = col("msg_value")
    schema = _envelope_schema(cell_fields)
    if "value" not in cell_fields:
        return parse_json_strict(text, schema)

    def attempt_parse(previous: Column, is_retry: Column) -> Column:
        needs_reparse = is_valid_json(previous) & exists(
            get_parsed_object(previous)["data"], _may_be_misread
        )
        parsed = parse_json_strict(
            when(is_retry, quote_numbers(text)).otherwise(text), schema
        )
        return when(~is_retry | needs_reparse, parsed).otherwise(previous)

    return aggregate(
        lit([False, True]),
        lit(None).cast(f"struct<{wrapper_schema(schema)}>"),
        attempt_parse,
    )


def _normalize_value(parsed_value: Column) -> Column:
    """Restore quoted numbers: integers and numbers nested in arrays or objects verbatim, others formatted as doubles."""

    def restore_number(unquoted: Column) -> Column:
        is_float = is_quoted_number(parsed_value) & ~matches(unquoted, INTEGER_PATTERN)
        return when(is_float, format_double(unquoted.try_cast("double"))).otherwise(
            unquoted
        )

    return when(
        has_quoted_numbers(parsed_value),
        bind_value(unquote_numbers(parsed_value), restore_number),
    ).otherwise(parsed_value)


@cache
def _explode_records(every_record: bool, values: bool, tags: bool) -> Column:
    """Explode each message into records. As a generator, it is evaluated once regardless of downstream filters."""

    def decode_image(cells: Column) -> Column:
        null_value = lit(None).cast("string")
        return transform_values(
            cells,
            lambda _, cell: _normalize_value(cell["value"]) if values else null_value,
        )

    def unquote_metadata(field: Column) -> Column:
        return (
            when(has_quoted_numbers(field), unquote_numbers(field)).otherwise(field)
            if values
            else field
        )

    def extract_records(parsed: Column) -> Column:
        is_valid = is_valid_json(parsed)
        data = get_parsed_object(parsed)["data"]
        has_record = is_valid & get(data, 0).isNotNull()
        error_type = when(
            is_valid & (data.isNull() | (size(data) == 0)), "parse"
        ).otherwise("system")

        def flatten_record(record: Column, record_no: Column) -> Column:
            parse_info = {
                "record_no": record_no,
                "record_count": when(has_record, size(data)),
                "malformed": when(record.isNull(), error_type),
            }
            metadata = {
                column: unquote_metadata(record[json_key])
                for column, json_key in METADATA_FIELDS.items()
            }
            images = {
                "after": decode_image(_get_image_cells(record, AFTER_IMAGE_KEYS)),
                "before": decode_image(_get_image_cells(record, BEFORE_IMAGE_KEYS)),
            }
            if tags:
                images["tags"] = map_values(_get_image_cells(record, AFTER_IMAGE_KEYS))[
                    "type"
                ]
            return named_struct(parse_info | metadata | images)

        selected_records = data if every_record else array(get(data, 0))
        return transform(
            when(has_record, selected_records).otherwise(array(lit(None))),
            flatten_record,
        )

    return inline(
        bind_value(
            _parse_message(("value",) * values + ("type",) * tags), extract_records
        )
    )


@cache
def _derived_columns() -> dict[str, Column]:
    has_source_names = has_visible_text(col("database_name")) & has_visible_text(
        col("table_name")
    )
    return {
        "metadata_ok": has_source_names
        & coalesce(col("opcode").isin(*OPCODES), lit(False)),
        "structure_ok": col("after").isNotNull(),
        "row_key": null_if_blank(col("after")[col("key_fields")]),
        "event_time": to_event_time(col("record_timestamp")),
    }


def decode(
    messages: DataFrame,
    every_record: bool = False,
    values: bool = True,
    tags: bool = False,
) -> DataFrame:
    """Parse ``msg_value`` once and add the columns of its first record. No message is dropped.

    Adds the ``METADATA_FIELDS`` columns and:

    * ``malformed``: null for a well-formed message, ``parse`` for one without records, and
      ``system`` for text that is not strict JSON matching the schema. A malformed message has no record.
    * ``metadata_ok``: the database and table names are present and the opcode is known.
    * ``structure_ok``: the after image is present.
    * ``after`` and ``before``: the row images, as maps from field name to string value.
    * ``row_key``: the value of the record's key field, or null if blank.
    * ``event_time``: the record's timestamp, or null if unparseable.
    * ``record_no`` and ``record_count``: the record's zero-based index and the number of records in the message.

    With ``every_record=True``, returns one row per record instead of only the first.
    With ``values=False``, all field values are null, which is faster for jobs that only need metadata or names.
    With ``tags=True``, adds a ``tags`` column with the type tags of the after image's cells, in field order.
    """
    return messages.select(
        "*", _explode_records(every_record, values, tags)
    ).withColumns(_derived_columns())


def decode_table(messages: DataFrame, *tables: str) -> DataFrame:
    """Decode the changes for the given tables.

    A matching message must contain the literal table name or an escape sequence, so messages are
    prefiltered with a substring search, which is far cheaper than parsing them.
    """
    is_candidate = reduce(or_, map(col("msg_value").contains, [*tables, "\\"]))
    return decode(messages.filter(is_candidate)).filter(col("table_name").isin(*tables))


def filter_well_formed(changes: DataFrame) -> DataFrame:
    """Return the decoded messages that contain a record."""
    return changes.filter(col("malformed").isNull())


def complete(changes: DataFrame) -> DataFrame:
    """Return the changes with valid metadata and an after image."""
    return changes.filter(col("metadata_ok") & col("structure_ok"))


def with_change_time(changes: DataFrame) -> DataFrame:
    """Add ``changed_at``: the event time, falling back to the arrival time if it is missing or unparseable."""
    return changes.withColumn("changed_at", coalesce("event_time", "received_at"))


def get_keyed_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with valid metadata and a row key, adding ``changed_at``."""
    return with_change_time(
        changes.filter(col("metadata_ok") & col("row_key").isNotNull())
    )


def field_names(image: Column | str) -> Column:
    """Return the distinct field names of a row image, whose JSON may contain duplicate keys."""
    return array_distinct(map_keys(image))


def field_values(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each after image into one ``field_name``/``field_value`` row per field, keeping ``extra_columns``."""
    has_duplicate_keys = size(field_names("after")) < size("after")
    is_first = array_position(map_keys("after"), col("field_name")) == col("place") + 1
    return (
        changes.select(*extra_columns, "after", has_duplicate_keys.alias("repeats"))
        .select("*", posexplode("after").alias("place", "field_name", "field_value"))
        .filter(~col("repeats") | is_first)
        .drop("after", "repeats", "place")
    )


@cache
def record_json() -> Column:
    """Return the record read by :func:`decode` as single-line JSON, or null for malformed messages.

    The record is extracted verbatim from a single-line message that contains nothing else. Only other
    messages are reparsed. Both paths preserve the digits of every number.
    """
    text = col("msg_value")
    extracted = when(
        col("record_count") == 1,
        regexp_extract(text, r'\A\{"data": ?\[([^\]\n\r]*+)\]\}\z', 1),
    )
    record = bind_value(
        extracted,
        lambda matched: when(matched != "", matched).otherwise(
            extract_first_item_json(text, "data")
        ),
    )
    return when(col("malformed").isNull(), record)
