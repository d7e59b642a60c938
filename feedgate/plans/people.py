"""Jobs for the fixed checker, which applies the six person checks to every message."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, from_json, inline, lit, size, when

from feedgate.operators.person_profile import (
    to_audit_rows,
    validate_person_messages,
    person_verdict_json,
    with_record_json,
)
from feedgate.operators.verdicts import split_verdicts, strip_reason
from feedgate.plans.inputs import load_feed, load_messages
from feedgate.sinks.reject_log import RejectLog
from feedgate.sinks.warehouse import ParquetWarehouse
from feedgate.sources.tables import INVALID_AUDIT_SCHEMA, VALID_AUDIT_SCHEMA
from feedgate.storage import resolve_job_folder, new_output_folder
from feedgate.streaming.fixed_checker import FixedChecker


def _load_person_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_person_messages(load_messages(spark, data_dir))


def validate_person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person validation error, with its type and the invalid value."""
    errors = _load_person_verdicts(spark, data_dir).select("msg_id", inline("errors"))
    return errors.select("msg_id", "field_name", "error_type", "actual_value")


def person_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure summary, error fields and JSON error details for each failed message."""
    failed = _load_person_verdicts(spark, data_dir).filter(size("errors") > 0)
    return failed.select("msg_id", "failure_summary", "error_fields", "error_details")


def fixed_verdict_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verdict as the JSON sent to downstream consumers, along with the violated rules."""
    expected_rules = array_join("errors.expected_rule", ",")
    return with_record_json(_load_person_verdicts(spark, data_dir)).select(
        "msg_id",
        "success",
        strip_reason(col("message")).alias("message"),
        when(expected_rules != "", expected_rules).alias("expected_rules"),
        person_verdict_json().alias("verdict"),
    )


def _write_audit_table(
    rows: DataFrame, table: str, layout: str, output: str | None
) -> DataFrame:
    """Write ``rows`` partitioned by log date, as the fixed checker does, and read them back."""
    warehouse = ParquetWarehouse(
        new_output_folder(rows.sparkSession, output, "audit") / "audit"
    )
    warehouse.ensure(table, layout)
    warehouse.append(table, rows, batch_id=0)
    return warehouse.read(table)


def valid_audit_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid changes to a single audit table, with metadata, nine business columns and the raw message."""
    valid, _ = split_verdicts(_load_person_verdicts(spark, data_dir))
    return _write_audit_table(
        to_audit_rows(valid, with_reasons=False),
        "valid_data",
        VALID_AUDIT_SCHEMA,
        output,
    )


def invalid_audit_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejects, with their failure reasons and raw message, to the audit table used by the reports."""
    _, invalid = split_verdicts(_load_person_verdicts(spark, data_dir))
    return _write_audit_table(
        to_audit_rows(invalid, with_reasons=True),
        "invalid_data",
        INVALID_AUDIT_SCHEMA,
        output,
    )


def reject_log_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejects to JSON log files partitioned by day, and read the entries back."""
    reject_log = RejectLog(new_output_folder(spark, output, "reject-log"))
    reject_log.append(_load_person_verdicts(spark, data_dir), batch_id=0)
    return reject_log.read().select(
        col("msgId").alias("msg_id"),
        "log_date",
        col("recordKey").alias("record_key"),
        col("logTimestamp").alias("log_time"),
        strip_reason(col("failureSummary")).alias("failure_summary"),
        array_join("errorFields", ",").alias("error_fields"),
    )


def fixed_checker_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fixed checker on the streaming feed and list the records written to each of its five sinks."""
    folder = resolve_job_folder(spark, output, "fixed-checker")
    job = FixedChecker(
        folder, valid_topic="valid_topic", invalid_topic="invalid_topic"
    ).run(load_feed(data_dir))
    record_schema = "struct<tablename string, opcode string>"
    published = job.topics.read().select(
        "*", from_json("value", f"record {record_schema}")["record"].alias("record")
    )
    log_entries = job.reject_log.read().withColumn(
        "record", from_json("record", record_schema)
    )
    deliveries = [
        job.audit.read("valid_data").select(
            "id", lit("valid_data"), "record_key", "table_name", "opcode"
        ),
        job.audit.read("invalid_data").select(
            "id", lit("invalid_data"), "record_key", "table_name", "opcode"
        ),
        published.select("msg_id", "topic", "key", "record.*"),
        log_entries.select("msgId", lit("reject_log"), "recordKey", "record.*"),
    ]
    return reduce(DataFrame.union, deliveries).toDF(
        "msg_id", "sink", "record_key", "table_name", "opcode"
    )
