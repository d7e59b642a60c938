"""The built-in validator: six hard-coded checks on person fields, applied to every table.

It needs no configuration and produces structured errors. It is stricter than configured rules about
blank values, ages and the source database type.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    lit,
    nanvl,
    schema_of_variant,
    size,
    to_json,
    transform,
    translate,
    when,
)

from feedgate.config.model import ConfigError
from feedgate.functions.evaluation import evaluate_once, bind_value
from feedgate.functions.json_text import json_object, named_struct, to_json_with_nulls
from feedgate.functions.numbers import (
    INTEGER_PATTERN,
    is_below,
    to_number,
    format_two_decimals,
)
from feedgate.functions.text import is_not_blank, matches, concat_text, trim_text
from feedgate.functions.times import format_timestamp_millis
from feedgate.operators.envelope import AFTER_IMAGE_KEYS, decode, record_json
from feedgate.operators.rules import error_fields, error_summary
from feedgate.operators.typed import typed_columns
from feedgate.operators.verdicts import STAGES, malformed_reason
from feedgate.sources.tables import AUDITED_FIELDS

# Allowed values, formats and ranges.
SOURCE_TYPES = ("mysql", "oracle", "sqlserver")
SEXES = ("男", "女")
BLOOD_TYPES = ("A", "B", "O", "AB")
MOBILE_NUMBER = r"^1[3-9]\d{9}$"
MIN_AGE, MAX_AGE = 0, 120
MIN_CREDIT, MAX_CREDIT = 0.0, 1000.0
MIN_AREA = 0.0

# Error types, and the expected rule reported for non-numeric values.
EMPTY_ERROR = "空值错误"
ENUM_ERROR = "枚举值错误"
RANGE_ERROR = "范围错误"
TYPE_ERROR = "类型错误"
FORMAT_ERROR = "格式错误"
NUMBER_EXPECTED = "数字类型"

# Validation result messages for passed, failed and missing records.
PASSED_MESSAGE = "数据质量检查通过"
FAILED_PREFIX = "数据质量检查失败："
NO_DATA_MESSAGE = "数据解析失败：空数据或格式错误"


def _build_violation(
    error_type: str, expected_rule: str | None, message: str, *format_args: Column
) -> Column:
    return named_struct(
        {
            "error_type": lit(error_type),
            "message": format_string(message, *format_args),
            "expected_rule": lit(expected_rule).cast("string"),
        }
    )


def _check_sex(value: Column) -> Column:
    text, expected = trim_text(value), "/".join(SEXES)
    return when(
        text == "", _build_violation(EMPTY_ERROR, expected, "性别不能为空")
    ).when(
        ~text.isin(*SEXES),
        _build_violation(ENUM_ERROR, expected, "性别值'%s'不在允许范围内", text),
    )


def _is_json_number(field: str) -> Column:
    """Return whether the field's value is a JSON number. Reparses the message, so use only for ambiguous values."""
    images_schema = ", ".join(
        f"{name} struct<{field} struct<value variant>>" for name in AFTER_IMAGE_KEYS
    )
    record = get(
        from_json(
            "msg_value", f"data array<struct<allfields struct<{images_schema}>>>"
        )["data"],
        0,
    )
    field_struct = coalesce(*(record["allfields"][name] for name in AFTER_IMAGE_KEYS))[
        field
    ]
    return schema_of_variant(field_struct["value"]) != "STRING"


def _check_age(value: Column) -> Column:
    """Validate an age. JSON numbers are truncated toward zero, but JSON strings must be plain 32-bit integers."""
    number = to_number(value)
    is_integer = matches(value, INTEGER_PATTERN)
    int_value = when(is_integer, value.try_cast("int"))
    is_parseable = int_value.isNotNull() | (number.isNotNull() & _is_json_number("age"))
    truncated = nanvl(number - number % 1, number)
    display_value = coalesce(
        int_value.cast("string"),
        when(is_integer, value),
        format_string("%.0f", truncated),
    )
    return (
        when(value.isNull() | int_value.between(MIN_AGE, MAX_AGE), None)
        .when(
            ~is_parseable,
            _build_violation(TYPE_ERROR, NUMBER_EXPECTED, "年龄必须是数字"),
        )
        .when(
            truncated < MIN_AGE,
            _build_violation(
                RANGE_ERROR, f">={MIN_AGE}", f"年龄%s小于最小值{MIN_AGE}", display_value
            ),
        )
        .when(
            truncated > MAX_AGE,
            _build_violation(
                RANGE_ERROR, f"<={MAX_AGE}", f"年龄%s大于最大值{MAX_AGE}", display_value
            ),
        )
    )


def _check_telephone(text: Column) -> Column:
    is_invalid = (text != "") & ~matches(text, MOBILE_NUMBER)
    return when(
        is_invalid,
        _build_violation(
            FORMAT_ERROR, MOBILE_NUMBER, "电话号码'%s'不符合手机号格式", text
        ),
    )


def _check_bloodtype(value: Column) -> Column:
    text = trim_text(value)
    is_invalid = ~text.isin("", *BLOOD_TYPES)
    return when(
        is_invalid,
        _build_violation(
            ENUM_ERROR, "/".join(BLOOD_TYPES), "血型'%s'不在允许范围内", text
        ),
    )


def _check_creditscore(value: Column) -> Column:
    score = to_number(value)
    too_low = _build_violation(
        RANGE_ERROR,
        f">={MIN_CREDIT}",
        f"信用分%s 小于最小值{MIN_CREDIT:.2f}",
        format_two_decimals(score),
    )
    too_high = _build_violation(
        RANGE_ERROR,
        f"<={MAX_CREDIT}",
        f"信用分%s 大于最大值{MAX_CREDIT:.2f}",
        format_two_decimals(score),
    )
    return (
        when(value.isNull(), None)
        .when(
            score.isNull(),
            _build_violation(TYPE_ERROR, NUMBER_EXPECTED, "信用分必须是数字"),
        )
        .when(score < MIN_CREDIT, too_low)
        .when(is_below(lit(MAX_CREDIT), score), too_high)
    )


def _check_housingareas(value: Column) -> Column:
    area = to_number(value)
    return (
        when(value.isNull(), None)
        .when(
            area.isNull(),
            _build_violation(TYPE_ERROR, NUMBER_EXPECTED, "住房面积必须是数字"),
        )
        .when(
            area < MIN_AREA,
            _build_violation(
                RANGE_ERROR,
                f">={MIN_AREA}",
                "住房面积%s 为负数",
                format_two_decimals(area),
            ),
        )
    )


_CHECKS = {
    "sex": _check_sex,
    "age": _check_age,
    "telephone": _check_telephone,
    "bloodtype": _check_bloodtype,
    "creditscore": _check_creditscore,
    "housingareas": _check_housingareas,
}
PERSON_FIELDS = tuple(_CHECKS)


def source_ok() -> Column:
    """Return whether the built-in validator allows the change's source database type. Never null."""
    return coalesce(col("data_type").isin(*SOURCE_TYPES), lit(False))


def _build_error(violation: Column, field: str, value: Column | None = None) -> Column:
    context = {"field_name": lit(field), "actual_value": lit(value).cast("string")}
    return named_struct(
        context
        | {name: violation[name] for name in ("error_type", "message", "expected_rule")}
    )


def _check_field(field: str) -> Column:
    def check_value(value: Column) -> Column:
        return bind_value(
            _CHECKS[field](value),
            lambda violation: when(
                violation.isNotNull(), _build_error(violation, field, value)
            ),
        )

    raw_value = col("after")[field]
    return bind_value(
        trim_text(raw_value) if field == "telephone" else raw_value, check_value
    )


@cache
def _build_errors(fields: tuple[str, ...]) -> Column:
    auth_error = _build_error(
        _build_violation(STAGES["auth"].message, None, "认证未通过"), "system"
    )
    structure = STAGES["structure"]
    structure_error = _build_error(
        _build_violation(structure.message, "必需字段", structure.error_summary),
        "structure",
    )
    return evaluate_once(
        when(col("malformed").isNotNull(), None)
        .when(~(col("metadata_ok") & source_ok()), array(auth_error))
        .when(~col("structure_ok"), array(structure_error))
        .otherwise(array_compact(array(*map(_check_field, fields))))
    )


def _errors_for_json(with_rule: bool) -> Column:
    field_mapping = {
        "field": "field_name",
        "errorType": "error_type",
        "message": "message",
        "actualValue": "actual_value",
    }
    if with_rule:
        field_mapping["expectedRule"] = "expected_rule"
    return transform(
        "errors",
        lambda error: named_struct(
            {key: error[name] for key, name in field_mapping.items()}
        ),
    )


@cache
def _result_columns() -> dict[str, Column]:
    errors = col("errors")
    malformed = col("malformed")
    has_errors = size(errors) > 0
    summary = concat_text(FAILED_PREFIX, error_summary(errors))
    message = (
        when(has_errors, concat_text(summary, "; "))
        .when(malformed.isNull(), PASSED_MESSAGE)
        .when((malformed == "parse") | ~is_not_blank(col("msg_value")), NO_DATA_MESSAGE)
        .otherwise(concat_text(STAGES["system"].message, malformed_reason()))
    )
    return {
        "success": errors.isNotNull() & ~has_errors,
        "message": message,
        "failure_summary": when(has_errors, summary),
        "error_fields": when(has_errors, error_fields(errors)),
        "error_details": when(
            has_errors, to_json_with_nulls(_errors_for_json(with_rule=False))
        ),
    }


def validate_person_changes(
    changes: DataFrame, fields: Collection[str] = PERSON_FIELDS
) -> DataFrame:
    """Run the checks for ``fields`` on decoded changes. Omit a field to disable its check.

    Adds ``success``, ``message`` and ``errors``, which is null for malformed messages. Changes with
    errors also get ``failure_summary``, ``error_fields`` and ``error_details``. Null values pass.
    """
    if unknown := set(fields) - set(PERSON_FIELDS):
        raise ConfigError(f"there is no person check for {', '.join(sorted(unknown))}")
    ordered_fields = tuple(field for field in PERSON_FIELDS if field in fields)
    return changes.withColumn("errors", _build_errors(ordered_fields)).withColumns(
        _result_columns()
    )


def validate_person_messages(
    messages: DataFrame, fields: Collection[str] = PERSON_FIELDS
) -> DataFrame:
    """Decode raw messages and validate them with :func:`validate_person_changes`."""
    return validate_person_changes(decode(messages), fields)


def with_record_json(results: DataFrame) -> DataFrame:
    """Add ``record`` as a JSON string if it is missing. The published result and the log entry each embed it twice."""
    return (
        results
        if "record" in results.columns
        else results.withColumn("record", record_json())
    )


def _quality_result_json() -> Column:
    errors = col("errors")
    members = {
        "passed": col("success"),
        "errors": _errors_for_json(with_rule=True),
        "checkTime": translate(format_timestamp_millis(col("received_at")), " ", "T"),
        "recordKey": col("msg_key"),
        "errorFields": errors["field_name"],
        "errorFieldsJson": to_json(errors["field_name"]),
        "errorDetailsJson": coalesce("error_details", lit("[]")),
        "failureSummary": col("failure_summary"),
    }
    return when(
        errors.isNotNull(), json_object(members, embedded={"record": col("record")})
    )


@cache
def person_verdict_json() -> Column:
    """Serialize the full validation result as a JSON object for publishing. Requires :func:`with_record_json`."""
    field_mapping = {
        "success": "success",
        "message": "message",
        "recordKey": "msg_key",
        "rawJson": "msg_value",
    }
    members = {name: col(source) for name, source in field_mapping.items()}
    return json_object(
        members,
        embedded={"record": col("record"), "qualityResult": _quality_result_json()},
    )


@cache
def reject_log_entry() -> Column:
    """Serialize a rejected record as one JSON line for the daily log. Requires :func:`with_record_json`."""
    members = {
        "msgId": col("msg_id"),
        "recordKey": col("msg_key"),
        "logTimestamp": format_timestamp_millis(col("received_at")),
        "failureSummary": col("message"),
        "errorFields": col("errors")["field_name"],
    }
    return json_object(
        members,
        embedded={"record": col("record"), "qualityResult": _quality_result_json()},
    )


def to_audit_rows(results: DataFrame, with_reasons: bool) -> DataFrame:
    """Project validation results to the audit table schema. Unconvertible values become null; no rows are dropped."""
    return results.select(
        col("msg_id").alias("id"),
        col("msg_key").alias("record_key"),
        "record_timestamp",
        "database_name",
        "table_name",
        "opcode",
        "data_type",
        *typed_columns(AUDITED_FIELDS),
        *(("failure_summary", "error_fields", "error_details") if with_reasons else ()),
        col("received_at").alias("log_timestamp"),
        col("msg_value").alias("raw_data"),
    )
