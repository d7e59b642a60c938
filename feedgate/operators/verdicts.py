"""Validate CDC messages and regular table rows against configurable rules."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from feedgate.functions.convert import as_text
from feedgate.functions.evaluation import evaluate_once
from feedgate.functions.text import is_not_blank
from feedgate.operators.envelope import complete, decode
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.rules import error_fields, error_summary


class StageText(NamedTuple):
    """The fixed message and error details reported for a validation stage."""

    message: str
    error_fields: str | None = None
    error_summary: str | None = None


# Validation stages in evaluation order. Downstream consumers match on these strings.
STAGES = {
    "system": StageText("处理异常：", "system"),
    "parse": StageText("CDC 数据解析失败", "structure", "JSON 解析失败"),
    "auth": StageText("认证失败", "auth", "数据源认证未通过"),
    "structure": StageText("数据结构异常", "structure", "缺少 allfields 或 after_data"),
    "rules": StageText("数据质量检查失败"),
    "ok": StageText("验证通过"),
}


def stage_text(stage: Column, attribute: str) -> Column:
    """Look up the given :class:`StageText` ``attribute`` for ``stage``."""
    map_args = (
        lit(value)
        for name, texts in STAGES.items()
        for value in (name, getattr(texts, attribute))
    )
    return create_map(*map_args)[stage]


def malformed_reason() -> Column:
    """Return a human-readable reason why a decoded message has no record, or null if it has one."""
    payload = col("msg_value")
    malformed = col("malformed")
    return (
        when(malformed.isNull(), None)
        .when(malformed == "parse", "the message holds no records")
        .when(~is_not_blank(payload), "the message is empty")
        .otherwise("the message is not strict JSON in the shape of a change envelope")
    )


def strip_reason(message: Column) -> Column:
    """Strip the free-text reason appended to a verdict's message at the ``system`` stage."""
    prefix = STAGES["system"].message
    return when(message.startswith(prefix), prefix).otherwise(message)


def stage_from_message(message: Column) -> Column:
    """Map a published verdict's message back to its validation stage."""
    map_args = (
        lit(value) for name, texts in STAGES.items() for value in (texts.message, name)
    )
    return create_map(*map_args)[strip_reason(message)]


def _build_errors(rule_book: RuleBook) -> Column:
    is_skipped = coalesce("skip_validation", lit(False))
    errors = when(
        col("metadata_ok") & col("structure_ok") & ~is_skipped, rule_book.errors()
    )
    return evaluate_once(coalesce(errors, array()))


@cache
def _stage_column() -> Column:
    post_parse_stage = (
        when(~col("metadata_ok"), "auth")
        .when(~col("structure_ok"), "structure")
        .when(size("errors") > 0, "rules")
        .otherwise("ok")
    )
    return coalesce("malformed", post_parse_stage)


@cache
def _result_columns() -> dict[str, Column]:
    stage, errors = col("stage"), col("errors")
    has_rule_errors = stage == "rules"
    return {
        "success": stage == "ok",
        "message": concat_ws(
            "",
            stage_text(stage, "message"),
            when(stage == "system", malformed_reason()),
        ),
        "error_fields": when(has_rule_errors, error_fields(errors)).otherwise(
            stage_text(stage, "error_fields")
        ),
        "error_summary": when(has_rule_errors, error_summary(errors)).otherwise(
            stage_text(stage, "error_summary")
        ),
    }


def judge(changes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Validate each decoded change against the rules for its table.

    Adds ``stage`` (the first of ``STAGES`` that applies), ``success``, ``message``, the rule
    ``errors``, ``error_fields`` and ``error_summary``. Tables without rules pass. ``changes`` is
    not shuffled and may be a streaming DataFrame.
    """
    validated_df = rule_book.attach(changes).withColumn(
        "errors", _build_errors(rule_book)
    )
    return validated_df.withColumn("stage", _stage_column()).withColumns(
        _result_columns()
    )


def validate_messages(
    messages: DataFrame, rule_book: RuleBook, every_record: bool = False
) -> DataFrame:
    """Decode raw messages and validate them with :func:`judge`. Every message gets a verdict."""
    return judge(decode(messages, every_record), rule_book)


def split_verdicts(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split verdicts into valid and invalid DataFrames; each row is in exactly one."""
    return verdicts.filter("success"), verdicts.filter(~col("success"))


def filter_rule_checked(verdicts: DataFrame) -> DataFrame:
    """Return the verdicts that reached field rule validation: those at stage ``ok`` or ``rules``."""
    return complete(verdicts)


def find_rule_violations(
    changes: DataFrame, rule_book: RuleBook, once_per_rule: bool = False
) -> DataFrame:
    """Return one row per ``msg_id`` and rule error for every after image, ignoring metadata and skip settings.

    With ``once_per_rule``, a rule violated at both bounds reports only the lower-bound error.
    """
    errors = col("errors")
    images_df = rule_book.attach(changes.filter("structure_ok"))
    validated_df = images_df.withColumn("errors", evaluate_once(rule_book.errors()))
    deduped_errors = F.filter(
        errors,
        lambda error, i: ~error["rule_id"].eqNullSafe(get(errors, i - 1)["rule_id"]),
    )
    return validated_df.select(
        "msg_id", inline(deduped_errors if once_per_rule else errors)
    )


def validate_table(df: DataFrame, rule_book: RuleBook, table: str) -> DataFrame:
    """Apply the rules of ``table`` to typed rows.

    The result nests each input row in the struct ``row`` to avoid column name collisions, and adds
    ``success``, ``error_count``, ``error_fields`` and ``error_summary``.
    """
    row, errors = col("row"), col("errors")
    rule_fields = {rule.field_name for rule in rule_book.entry(table, "rules")}
    string_cols = {
        column.name: as_text(row[column.name], column.dataType)
        for column in df.schema
        if column.name in rule_fields
    }
    image = create_map(
        *(arg for name, value in string_cols.items() for arg in (lit(name), value))
    )
    images_df = df.select(struct("*").alias("row")).withColumns(
        {"table_name": lit(table), "after": image.cast("map<string, string>")}
    )
    rule_errors = evaluate_once(coalesce(rule_book.errors(), array()))
    has_errors = size(errors) > 0
    return (
        rule_book.attach(images_df, spread_by="row")
        .select(row, rule_errors.alias("errors"))
        .select(
            row,
            (~has_errors).alias("success"),
            size(errors).alias("error_count"),
            when(has_errors, error_fields(errors)).alias("error_fields"),
            when(has_errors, error_summary(errors)).alias("error_summary"),
        )
    )
