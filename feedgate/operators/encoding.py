"""Encode table rows as change messages."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedgate.functions.draws import RandomDraw
from feedgate.functions.json_text import named_struct, to_json_with_nulls
from feedgate.functions.text import concat_text
from feedgate.functions.times import epoch_millis, timestamp_literal
from feedgate.sources.message_ids import IdRanges

# Cell type tag for each Spark data type. Other types, and all nulls, are tagged as strings.
CELL_TAGS = {
    LongType: "null:INT64",
    IntegerType: "null:INT32",
    DoubleType: "null:FLOAT64",
    DecimalType: "org.apache.kafka.connect.data.Decimal:BYTES",
    TimestampNTZType: "io.debezium.time.Timestamp:INT64",
    TimestampType: "io.debezium.time.Timestamp:INT64",
}
STRING_TAG = "null:STRING"

# The stride of ``monotonically_increasing_id`` between consecutive partitions.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class SourceTable:
    """Source table metadata for change messages. ``topic`` defaults to ``<name>-topic``."""

    name: str
    key: str
    database: str = "test"
    database_type: str = "mysql"
    topic: str | None = None


def _image(row: Column, schema: StructType) -> Column:
    def encode_cell(field: StructField) -> Column:
        value = row[field.name]
        tag = when(value.isNull(), STRING_TAG).otherwise(
            CELL_TAGS.get(type(field.dataType), STRING_TAG)
        )
        is_timestamp = isinstance(field.dataType, (TimestampNTZType, TimestampType))
        return named_struct(
            {"type": tag, "value": value.cast("string") if is_timestamp else value}
        )

    return when(
        row.isNotNull(),
        named_struct({field.name: encode_cell(field) for field in schema}),
    )


def encode_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Encode each change as a keyed message for a topic sink.

    ``changes`` must have ``opcode``, ``changed_at``, the row as the struct ``after`` and, optionally, ``before``.
    """
    opcode = col("opcode")
    changed_at = col("changed_at")
    key = concat_ws(
        ":",
        col("after")[table.key].cast("string"),
        opcode,
        epoch_millis(changed_at).cast("string"),
    )
    timestamp_text = changed_at.cast("string")
    random_draw = RandomDraw(table.name, key)
    images = {
        f"{name}Data": _image(col(name), changes.schema[name].dataType)
        for name in ("before", "after")
        if name in changes.columns
    }
    record = {
        "databasename": lit(table.database),
        "tablename": lit(table.name),
        "opcode": opcode,
        "type": lit(table.database_type),
        "timestamp": when(timestamp_text.contains("."), timestamp_text).otherwise(
            concat_text(timestamp_text, ".0")
        ),
        "pos": format_string(
            "bin.%s,%d", random_draw.digits(6), epoch_millis(changed_at)
        ),
        "keyfields": lit(table.key),
        "allfields": named_struct(images),
    }
    return changes.select(
        random_draw.bits().alias("msg_id"),
        key.alias("key"),
        to_json_with_nulls(named_struct({"data": array(named_struct(record))})).alias(
            "value"
        ),
        lit(table.topic or f"{table.name}-topic").alias("topic"),
    )


def encode_snapshot(
    rows: DataFrame, table: SourceTable, snapshot_time: datetime
) -> DataFrame:
    """Encode each row, with all its columns, as an insert message for an initial load."""
    inserts = rows.select(struct("*").alias("after"))
    return encode_changes(
        inserts.withColumns(
            {"opcode": lit("I"), "changed_at": timestamp_literal(snapshot_time)}
        ),
        table,
    )


def to_landed_messages(
    messages: DataFrame, received_at: datetime, id_ranges: IdRanges | None = None
) -> DataFrame:
    """Convert encoded messages to the landed feed schema, for validation from files rather than a broker.

    Each call reserves its own range in ``id_ranges`` (by default the session's), so IDs are unique across loads.
    """
    num_partitions = max(1, messages.rdd.getNumPartitions())
    offset = monotonically_increasing_id()
    load_key = f"load {uuid.uuid4()}"
    first_id = (id_ranges or IdRanges.of(messages.sparkSession)).reserve(
        {load_key: num_partitions * _IDS_PER_PARTITION}
    )[load_key]
    return messages.coalesce(num_partitions).select(
        (offset + first_id).alias("msg_id"),
        "topic",
        spark_partition_id().alias("partition_no"),
        offset.alias("offset_no"),
        timestamp_literal(received_at).alias("received_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
