"""Route the configurable checker's validation results to topics and tables, and format them for each sink."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import StructType

from feedgate.functions.evaluation import evaluate_once
from feedgate.functions.json_text import json_object, named_struct
from feedgate.functions.text import default_if_empty
from feedgate.functions.times import format_timestamp_seconds
from feedgate.operators.envelope import record_json
from feedgate.operators.layouts import UNROUTED_INVALID, UNROUTED_VALID
from feedgate.operators.rules import error_fields
from feedgate.operators.typed import refusals, typed_columns

# Intermediate columns used only for validation and routing. They are dropped before a batch is cached.
WORKING_COLUMNS = "rules settings fields layout long_mismatches custom_problems errors refusals before".split()

# Fallback topics for tables whose settings do not specify any.
DEFAULT_VALID_TOPIC = "mytopic-valid"
DEFAULT_INVALID_TOPIC = "mytopic-invalid"

# Stage recorded in the catch-all table for rows rejected by the database.
REFUSED_STAGE = "storage"

# Shown to data stewards on every rejected row: the source of the dispute and the failing fields.
DISPUTE_SOURCE = "数据治理"
DISPUTE_DESCRIPTION = "字段验证失败：[%s]"


def dispute_description(failed_fields: Column | str) -> Column:
    """Format the dispute description listing ``failed_fields``."""
    return format_string(DISPUTE_DESCRIPTION, failed_fields)


@cache
def _refused_fields(holds_non_finite: bool) -> Column:
    schema_errors = when(
        col("success") & col("settings.write_to_db"), refusals(holds_non_finite)
    )
    return evaluate_once(coalesce(schema_errors, array()))


@cache
def out_topic() -> Column:
    """Return the output topic for a validation result, or null if publishing is disabled for its table."""
    settings = col("settings")
    topic = when(
        col("success"), default_if_empty(settings["valid_topic"], DEFAULT_VALID_TOPIC)
    ).otherwise(default_if_empty(settings["invalid_topic"], DEFAULT_INVALID_TOPIC))
    return when(settings.isNull() | settings["write_to_topic"], topic)


@cache
def _route_columns() -> dict[str, Column]:
    table = col("table_name")
    settings = col("settings")
    success = col("success")
    has_schema_errors = size("refusals") > 0
    is_accepted = success & ~has_schema_errors
    is_unrouted = settings.isNull() | (size("fields") == 0)
    quarantine_table = when(is_unrouted, UNROUTED_INVALID).otherwise(
        concat(settings["invalid_prefix"], table)
    )
    target_table = (
        when(~settings["write_to_db"], None)
        .when(is_accepted, when(is_unrouted, UNROUTED_VALID).otherwise(table))
        .otherwise(quarantine_table)
    )
    return {
        "out_topic": out_topic(),
        "accepted": is_accepted,
        "target": target_table,
        "quarantine": quarantine_table,
        "target_layout": concat_ws(
            " ", is_accepted.cast("string"), when(~is_unrouted, col("layout"))
        ),
        "disputed_fields": when(
            has_schema_errors, error_fields(col("refusals"))
        ).otherwise(col("error_fields")),
    }


def with_routes(results: DataFrame, holds_non_finite: bool = True) -> DataFrame:
    """Add each result's ``out_topic`` and ``target`` table; either is null if that output is disabled for its table.

    A change that passes the rules but violates its declared schema is quarantined, with the offending
    columns listed in ``disputed_fields``. Changes from unknown tables go to the catch-all tables.
    ``accepted`` is true when the target is a clean table. Targets with the same schema share a ``target_layout``.
    """
    return results.withColumn(
        "refusals", _refused_fields(holds_non_finite)
    ).withColumns(_route_columns())


def reroute_refused(
    routed: DataFrame, failed_writes: DataFrame, target_column: str
) -> DataFrame:
    """Set ``target_column`` to the next fallback table for each routed result listed in ``failed_writes``.

    A clean row falls back to its quarantine table, which records the failing fields. If that write also fails, the
    row and the database error message go to the catch-all table, which has no declared schema to violate.
    """
    write_errors = failed_writes.select(
        col("id").alias("msg_id"), "refused_fields", "refusal"
    )
    was_accepted = col("accepted")
    failed_fields = col("refused_fields")
    fallback_values = {
        "accepted": lit(False),
        target_column: when(was_accepted, col("quarantine")).otherwise(
            UNROUTED_INVALID
        ),
        "target_layout": when(
            was_accepted, regexp_replace("target_layout", "^true", "false")
        ).otherwise("false"),
        "disputed_fields": failed_fields,
        "error_fields": concat_ws(
            ",", "error_fields", when(col("stage") != REFUSED_STAGE, failed_fields)
        ),
        "error_summary": concat_ws(
            "; ", "error_summary", format_string("[%s] %s", failed_fields, "refusal")
        ),
        "stage": lit(REFUSED_STAGE),
    }
    updates = {
        name: when(failed_fields.isNotNull(), value).otherwise(col(name))
        for name, value in fallback_values.items()
    }
    return (
        routed.join(write_errors, "msg_id", "left")
        .withColumns(updates)
        .drop("refused_fields", "refusal")
    )


@cache
def verdict_json() -> Column:
    """Serialize the full validation result as the JSON payload to publish."""
    success = col("success")
    is_rejected = ~success
    summary = col("error_summary")
    null_string = lit(None).cast("string")
    validation = {
        "valid": success,
        "errorSummary": summary,
        "errorFields": col("error_fields"),
        "errorDetails": when(col("stage") == "rules", summary),
    }
    payload = {
        "success": success,
        "message": col("message"),
        "recordKey": col("msg_key"),
        "recordTimestamp": col("record_timestamp"),
        "databaseName": col("database_name"),
        "tableName": col("table_name"),
        "opcode": col("opcode"),
        "rawJson": col("msg_value"),
        "validationSummary": named_struct(validation),
        "recordId": null_string,
        "dwInsertTime": when(is_rejected, format_timestamp_seconds(col("received_at"))),
        "disputeSettlementTime": null_string,
        "ruleDescription": when(is_rejected, dispute_description("error_fields")),
        "disputeTicketNo": null_string,
        "inspectionJobId": null_string,
        "source": when(is_rejected, DISPUTE_SOURCE),
        "sourceDeptId": null_string,
    }
    return json_object(payload, embedded={"record": record_json()})


def to_topic_messages(
    results: DataFrame, topic: Column, value: Column | None = None
) -> DataFrame:
    """Convert validation results to messages for ``topic``, preserving keys. Rows with a null topic are dropped."""
    value = verdict_json() if value is None else value
    messages = results.select(
        "msg_id",
        col("msg_key").alias("key"),
        value.alias("value"),
        topic.alias("topic"),
    )
    return messages.filter(col("topic").isNotNull())


@cache
def _clean_metadata_columns() -> tuple[Column, ...]:
    source_columns = {
        "record_key": "msg_key",
        "record_timestamp": "event_time",
        "opcode": "opcode",
        "raw_data": "msg_value",
        "log_timestamp": "received_at",
    }
    return tuple(col(source).alias(name) for name, source in source_columns.items())


@cache
def _dispute_metadata_columns() -> tuple[Column, ...]:
    null_string = lit(None).cast("string")
    metadata = {
        "record_id": col("msg_id"),
        "dw_insert_time": col("received_at"),
        "dispute_settlement_time": lit(None).cast("timestamp_ntz"),
        "rule_description": dispute_description("disputed_fields"),
        "dispute_ticket_no": null_string,
        "inspection_job_id": null_string,
        "source": lit(DISPUTE_SOURCE),
        "source_dept_id": null_string,
        "log_timestamp": col("received_at"),
        "raw_data": col("msg_value"),
    }
    return tuple(value.alias(name) for name, value in metadata.items())


def to_clean_rows(
    changes: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert accepted changes to clean table rows with the declared ``schema``, retaining ``extra_columns``."""
    return changes.select(
        col("msg_id").alias("id"),
        *typed_columns(schema),
        *_clean_metadata_columns(),
        *extra_columns,
    )


def to_quarantine_rows(
    changes: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert rejected changes to open disputes. Metadata comes from the message, so reruns are deterministic."""
    return changes.select(
        col("msg_id").alias("id"),
        *typed_columns(schema),
        *_dispute_metadata_columns(),
        *extra_columns,
    )


@cache
def catch_all_columns() -> tuple[Column, ...]:
    """Return the catch-all columns (key, error details and raw payload), which need no declared schema."""
    return (
        col("msg_id").alias("id"),
        col("msg_key").alias("record_key"),
        *map(col, ("table_name", "opcode", "stage", "error_fields", "error_summary")),
        col("received_at").alias("log_timestamp"),
        col("msg_value").alias("raw_data"),
    )


def to_catch_all_rows(
    results: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert validation results to catch-all table rows."""
    return results.select(*catch_all_columns(), *extra_columns)
