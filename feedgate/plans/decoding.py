"""Jobs that decode the raw CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline

from feedgate.operators.envelope import (
    decode_table,
    field_names,
    field_values,
    filter_well_formed,
)
from feedgate.operators.person_profile import source_ok
from feedgate.operators.typed import refusals, typed_columns
from feedgate.operators.verdicts import judge, malformed_reason, stage_text
from feedgate.plans.inputs import load_changes, load_full_rule_book, load_messages
from feedgate.sources.tables import PERSON_CHANGE_SCHEMA


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw metadata and image field counts for the first record of each well-formed message."""
    return filter_well_formed(load_changes(spark, data_dir, values=False)).select(
        "msg_id",
        col("msg_key").alias("record_key"),
        "database_name",
        "table_name",
        "opcode",
        "data_type",
        "record_timestamp",
        "event_time",
        "pos",
        "key_fields",
        "record_count",
        array_size(field_names("after")).alias("after_fields"),
        array_size(field_names("before")).alias("before_fields"),
    )


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable and empty messages as rejects with their raw payload, rather than failing the job."""
    stage = col("malformed")
    malformed_df = load_changes(spark, data_dir, values=False).filter(stage.isNotNull())
    return malformed_df.select(
        "msg_id",
        stage.alias("stage"),
        stage_text(stage, "message").alias("message"),
        stage_text(stage, "error_fields").alias("error_fields"),
        malformed_reason().alias("reason"),
        col("msg_key").alias("record_key"),
        col("msg_value").alias("raw_data"),
    )


def check_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metadata, source and structure checks that precede field rule validation."""
    changes_df = filter_well_formed(load_changes(spark, data_dir, values=False))
    return changes_df.select(
        "msg_id",
        "table_name",
        "metadata_ok",
        source_ok().alias("source_ok"),
        "structure_ok",
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every non-null after-image value as a string, for any table and without requiring a schema."""
    values_df = field_values(
        load_changes(spark, data_dir), "msg_id", "table_name"
    ).dropna(subset="field_value")
    return values_df.select("msg_id", "field_name", "table_name", "field_value")


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both valid and invalid changes to the people table as typed columns."""
    changes_df = decode_table(load_messages(spark, data_dir), "baseinfo").filter(
        "structure_ok"
    )
    return changes_df.select("msg_id", *typed_columns(PERSON_CHANGE_SCHEMA))


def schema_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type mismatches and missing required columns in changes that pass rule validation."""
    valid_df = judge(
        load_changes(spark, data_dir), load_full_rule_book(spark, data_dir)
    ).filter("success")
    violations_df = valid_df.select("msg_id", "table_name", inline(refusals()))
    return violations_df.select(
        "msg_id", "field_name", "table_name", "problem", "field_value"
    )
