"""Jobs that apply the configured validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgate.config.model import RULES_SCHEMA, CheckerConfig
from feedgate.functions.identity_numbers import identity_number_problem
from feedgate.functions.text import utf16_length
from feedgate.operators.envelope import decode_table
from feedgate.operators.rule_reports import rejects_under_all_rules
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.statistics import stage_counts
from feedgate.operators.verdicts import (
    find_rule_violations,
    validate_messages,
    validate_table,
    split_verdicts,
)
from feedgate.plans.inputs import (
    load_rule_book,
    load_changes,
    load_messages,
    load_verdicts,
)
from feedgate.session import create_local_df, persisted
from feedgate.sinks.batches import write_split, write_tables
from feedgate.sources.tables import read_table
from feedgate.storage import new_output_folder


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that passed validation and those that failed at each stage."""
    return stage_counts(load_verdicts(spark, data_dir))


def validate_multi_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each message against its table's rules and write the verdicts to valid and invalid outputs."""
    verdicts = load_verdicts(spark, data_dir).select(
        "msg_id",
        "table_name",
        "opcode",
        "stage",
        "success",
        "error_fields",
        "error_summary",
    )
    return write_split(
        verdicts,
        new_output_folder(spark, output, "verdicts"),
        "success",
        "valid",
        "invalid",
    )


def validate_every_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record in each message. By default, the checker validates only the first."""
    verdicts = validate_messages(
        load_messages(spark, data_dir),
        load_rule_book(spark, data_dir),
        every_record=True,
    )
    return verdicts.select(
        "msg_id", "record_no", "table_name", "opcode", "stage", "error_fields"
    )


def validate_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all enabled rules per field and return the rejects, flagging those the last rule alone would miss."""
    rule_book = load_rule_book(spark, data_dir, all_rules=True)
    return rejects_under_all_rules(
        validate_messages(load_messages(spark, data_dir), rule_book)
    )


def validate_typed_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the ``baseinfo`` table, writing valid rows unchanged and quarantining the rest with their errors."""
    people_df = read_table(spark, data_dir, "baseinfo")
    folder = new_output_folder(spark, output, "people")
    error_columns = ["error_count", "error_fields", "error_summary"]
    with persisted(
        validate_table(people_df, load_rule_book(spark, data_dir, "rules"), "baseinfo")
    ) as verdicts:
        valid, invalid = split_verdicts(verdicts)
        outputs = write_tables(
            folder,
            clean=valid.select("row.*"),
            quarantine=invalid.select("row.*", *error_columns),
        )
    clean_df = outputs["clean"].select(
        "idcard", lit(True).alias("valid"), lit(0).alias("error_count")
    )
    quarantined_df = outputs["quarantine"].select(
        "idcard", lit(False).alias("valid"), *error_columns
    )
    return clean_df.unionByName(quarantined_df, allowMissingColumns=True)


def recheck_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Revalidate stored rejects against the current rules and write them to released and quarantine outputs."""
    rule_book = load_rule_book(spark, data_dir).with_edits(
        read_table(spark, data_dir, "rule_edits")
    )
    df = read_table(spark, data_dir, "invalid_data").select(
        "id", "record_key", "raw_data"
    )
    verdicts = validate_messages(
        df.withColumns({"msg_id": col("id"), "msg_value": col("raw_data")}), rule_book
    )
    result_columns = ["table_name", "stage", "error_fields"]
    result_df = verdicts.select(
        *df.columns, *result_columns, "error_summary", col("success").alias("released")
    )
    written = write_split(
        result_df,
        new_output_folder(spark, output, "recheck"),
        "released",
        "released",
        "quarantine",
    )
    return written.select("id", *result_columns, "released")


def _errors_of_type(spark: SparkSession, data_dir: str, rule_type: str) -> DataFrame:
    return find_rule_violations(
        load_changes(spark, data_dir),
        load_rule_book(spark, data_dir, "rules").only(rule_type),
    )


def rule_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that, after trimming, are not among their field's allowed values."""
    return _errors_of_type(spark, data_dir, "enum").select(
        "msg_id", "field_name", "rule_id", "actual_value", "message"
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are non-numeric or outside their field's allowed range."""
    errors = _errors_of_type(spark, data_dir, "range")
    return errors.select(
        "msg_id", "field_name", "problem", "rule_id", "actual_value", "message"
    )


def rule_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that, after trimming, do not fully match their field's regex."""
    errors = _errors_of_type(spark, data_dir, "regex")
    return errors.select("msg_id", "field_name", "rule_id", "actual_value", "message")


def rule_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are too short or too long, measured untrimmed in UTF-16 code units."""
    length = utf16_length(col("actual_value")).alias("value_length")
    errors = _errors_of_type(spark, data_dir, "length")
    return errors.select(
        "msg_id", "field_name", "problem", "rule_id", length, "message"
    )


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required fields that are missing or blank."""
    return _errors_of_type(spark, data_dir, "not_null").select(
        "msg_id", "field_name", "rule_id", "problem", "message"
    )


def rule_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity numbers with an invalid format or check character, using a registered custom check."""
    rule = {
        "rule_id": 1,
        "table_name": "baseinfo",
        "field_name": "idcard",
        "rule_type": "custom",
        "enabled": True,
    }
    rules_df = create_local_df(
        spark, [rule | {"check_name": "identity_number"}], RULES_SCHEMA
    )
    rule_book = RuleBook.compile(
        spark,
        CheckerConfig(rules_df, checks={"identity_number": identity_number_problem}),
    )
    errors = find_rule_violations(
        decode_table(load_messages(spark, data_dir), "baseinfo"), rule_book
    )
    return errors.select("msg_id", "problem", "actual_value")


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one error per violated rule, using the rule's custom message template if it has one."""
    rule_book = load_rule_book(spark, data_dir, "rules", use_templates=True)
    errors = find_rule_violations(
        load_changes(spark, data_dir), rule_book, once_per_rule=True
    )
    return errors.select("msg_id", "field_name", "rule_id", "templated", "message")
