"""Data profiling for feeds and stored tables: record counts, schema drift and field statistics."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from feedgate.functions.numbers import to_finite_number
from feedgate.functions.text import quoted_name, trim_text, utf16_length
from feedgate.operators.envelope import (
    FIELD_KEY_COLUMNS,
    complete,
    field_names,
    field_values,
)
from feedgate.sources.feeds import scale_shuffle_partitions
from feedgate.storage import materialize

_DIGEST_LENGTH = 64


def _grouping_key(text: Column) -> Column:
    """Return short text unchanged, otherwise its SHA-256 digest, which is too long to collide with short text."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def table_census(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Return record counts for every table declared in ``fields`` or observed in the feed."""
    opcodes = {"insert_count": "I", "update_count": "U", "delete_count": "D"}
    observed = (
        changes.filter("metadata_ok")
        .groupBy("table_name")
        .agg(
            count("*").alias("record_count"),
            *(
                count_if(col("opcode") == opcode).alias(name)
                for name, opcode in opcodes.items()
            ),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )
    declared = fields.groupBy("table_name").agg(
        lit(True).alias("declared"), count("*").cast("int").alias("field_count")
    )
    defaults = {"declared": False} | dict.fromkeys(
        ["field_count", "record_count", *opcodes], 0
    )
    return declared.join(observed, "table_name", "full").fillna(defaults)


def schema_drift(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Find ``undeclared`` fields and ``never_sent`` columns in declared tables that have changes in the feed."""
    # Append a null field name to each message to count the table's messages in the same pass.
    names = array_append(field_names("after"), lit(None).cast("string"))
    observed_fields = complete(changes).select(
        "table_name", explode(names).alias("field_name"), "received_at"
    )
    all_fields = observed_fields.unionByName(
        fields.select(*FIELD_KEY_COLUMNS, "field_id"), allowMissingColumns=True
    )
    field_stats = all_fields.groupBy(*FIELD_KEY_COLUMNS).agg(
        (count("field_id") > 0).alias("declared"),
        count("received_at").alias("message_count"),
        F.min("received_at").alias("first_seen_at"),
    )
    table_window = Window.partitionBy("table_name")
    drift = when(~col("declared"), "undeclared").when(
        col("message_count") == 0, "never_sent"
    )
    table_stats = {
        "table_messages": F.max("message_count").over(table_window),
        "table_declared": bool_or("declared").over(table_window),
    }
    return (
        field_stats.withColumns(table_stats)
        .filter(col("table_declared") & (col("table_messages") > 0))
        .select(
            *FIELD_KEY_COLUMNS,
            drift.alias("drift"),
            "message_count",
            "table_messages",
            "first_seen_at",
        )
        .dropna(subset=["field_name", "drift"])
    )


def field_profile(changes: DataFrame) -> DataFrame:
    """Compute exact counts, length ranges and numeric ranges for every field of every table.

    Aggregates by value before field, so a high-volume field's distinct values are spread across all tasks.
    """
    value, text = col("field_value"), col("text")
    value_stats = (
        field_values(complete(changes), "table_name")
        .select(
            *FIELD_KEY_COLUMNS,
            trim_text(value).alias("text"),
            utf16_length(value).alias("length"),
        )
        .groupBy(*FIELD_KEY_COLUMNS, text)
        .agg(
            count("*").alias("uses"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
        .withColumn("number", to_finite_number(text))
    )

    def count_values_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    is_non_blank = text != ""
    return value_stats.groupBy(*FIELD_KEY_COLUMNS).agg(
        F.sum("uses").alias("sent_count"),
        count_values_where(text.isNull()).alias("null_count"),
        count_values_where(~is_non_blank).alias("blank_count"),
        count_if(is_non_blank).alias("distinct_count"),
        F.min(when(is_non_blank, col("shortest"))).alias("min_length"),
        F.max(when(is_non_blank, col("longest"))).alias("max_length"),
        count_values_where(col("number").isNotNull()).alias("number_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def column_counts(
    tables: Iterable[DataFrame], target_col: str, columns: DataFrame
) -> DataFrame:
    """Return row, non-null and exact distinct counts for each ``target`` and ``column_name`` in ``columns``.

    Each DataFrame in ``tables`` may hold rows for multiple targets, identified by ``target_col``.
    Cells are counted first so that the number of shuffle partitions scales with the size of the tables.
    """

    def to_comparison_key(column: StructField) -> Column:
        value = col(quoted_name(column.name))
        # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
        return _grouping_key(
            (value + 0.0 if isinstance(column.dataType, DoubleType) else value).cast(
                "string"
            )
        )

    def unpivot(table: DataFrame) -> DataFrame:
        data_columns = (column for column in table.schema if column.name != target_col)
        row_map = create_map(
            *(
                expr
                for column in data_columns
                for expr in (lit(column.name), to_comparison_key(column))
            )
        )
        exploded_cells = explode(row_map).alias("column_name", "value")
        return table.select(
            col(target_col).alias("target"), exploded_cells, lit(1).alias("n")
        )

    tables = list(tables)
    zero_counts = columns.select(
        "target",
        "column_name",
        lit(None).cast("string").alias("value"),
        lit(0).alias("n"),
    )
    row_widths = reduce(
        DataFrame.union,
        (table.select(lit(len(table.columns))) for table in tables),
        zero_counts.select("n"),
    )
    cell_count = row_widths.agg(F.sum("n")).first()[0] or 0
    all_cells = reduce(DataFrame.union, map(unpivot, tables), zero_counts)
    value_counts = all_cells.groupBy("target", "column_name", "value").agg(
        F.sum("n").alias("n")
    )
    counts = value_counts.groupBy("target", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(when(col("value").isNotNull(), col("n")).otherwise(0)).alias(
            "filled_count"
        ),
        count("value").alias("distinct_count"),
    )
    with scale_shuffle_partitions(columns.sparkSession, cell_count * _DIGEST_LENGTH):
        return materialize(counts, "column-counts")
