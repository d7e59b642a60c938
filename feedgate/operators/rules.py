"""Field validation rules: the failure conditions and error messages for each rule type.

Rules are stored as data. Each change is joined with an array of its table's rules, which a single
expression evaluates, so the size of the query plan is independent of the number of tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, lru_cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    flatten,
    format_string,
    isnotnull,
    lit,
    replace,
    size,
    struct,
    transform,
    try_reflect,
    when,
    zip_with,
)

from feedgate.functions.evaluation import case_when
from feedgate.functions.json_text import named_struct
from feedgate.functions.numbers import is_below, is_number, format_two_decimals
from feedgate.functions.patterns import (
    may_recurse,
    full_match_pattern,
    flatten_repeated_alternations,
)
from feedgate.functions.text import concat_text, trim_text, utf16_length
from feedgate.operators.matching import is_regex_mismatch

RULE_TYPES = ("enum", "range", "regex", "length", "not_null")

# Default message for each error code. Downstream consumers match these strings exactly.
ERROR_MESSAGES = {
    "not_allowed": "值'%s'不在允许范围内，允许值：%s",
    "not_number": "值必须是数字类型：%s",
    "below": "值%s 小于最小值%s",
    "above": "值%s 大于最大值%s",
    "no_match": "值'%s'不符合格式要求：%s",
    "short": "长度%d 小于最小长度%d",
    "long": "长度%d 大于最大长度%d",
    "missing": "不能为空",
    "blank": "不能为空",
    "custom": "值'%s'未通过检查%s：%s",
}


@cache
def has_broken_pattern() -> Column:
    """Return whether a rule table row is a regex rule whose pattern does not compile."""
    pattern = col("regex_pattern")
    compile_method = lit("java.util.regex.Pattern"), lit("compile")
    is_invalid = try_reflect(*compile_method, pattern).isNull()
    is_invalid |= try_reflect(*compile_method, full_match_pattern(pattern)).isNull()
    return when((col("rule_type") == "regex") & (pattern != ""), is_invalid).otherwise(
        False
    )


@cache
def prepared_rule() -> Column:
    """Convert a rule table row to the struct that :func:`rule_errors` evaluates. The struct sorts by ``rule_id``."""
    return struct(
        "rule_id",
        "field_name",
        "rule_type",
        array_compact("allowed_values").alias("allowed_values"),
        "min_value",
        "max_value",
        full_match_pattern(flatten_repeated_alternations(col("regex_pattern"))).alias(
            "pattern"
        ),
        ((col("rule_type") == "regex") & may_recurse(col("regex_pattern"))).alias(
            "recurses"
        ),
        "min_length",
        "max_length",
        "description",
        "message_template",
        "check_name",
    )


@cache
def applicable_rules(all_rules: bool) -> Column:
    """Filter a table's enabled ``rules`` to the one with the highest ``rule_id`` per field, regardless of type.

    With ``all_rules``, the earlier rules are retained and flagged as ``shadowed``.
    """
    rules = col("rules")

    def flag_shadowed(rule: Column) -> Column:
        field_rules = F.filter(
            rules, lambda other: other["field_name"] == rule["field_name"]
        )
        return rule.withField(
            "shadowed", rule["rule_id"] < array_max(field_rules["rule_id"])
        )

    flagged_rules = transform(rules, flag_shadowed)
    return (
        flagged_rules
        if all_rules
        else F.filter(flagged_rules, lambda rule: ~rule["shadowed"])
    )


class _FailureCondition(NamedTuple):
    """A rule failure condition: its error code, failure predicate and message format arguments."""

    problem: str
    broken: Column
    arguments: tuple[Column, ...] = ()


def _failure_conditions(
    rule: Column, value: Column, regex_mismatch: Column
) -> dict[str, list[_FailureCondition]]:
    """Return the failure conditions for each rule type. Bounds are checked independently, so both can fail."""
    trimmed = trim_text(value)
    length = utf16_length(value)
    is_numeric = is_number(value)
    number = value.try_cast("double")
    allowed_values = rule["allowed_values"]
    min_value = rule["min_value"]
    max_value = rule["max_value"]
    min_length = rule["min_length"]
    max_length = rule["max_length"]
    is_disallowed = ~array_contains(allowed_values, trimmed) & (
        size(allowed_values) > 0
    )
    custom_error = _custom_check_error(rule)
    return {
        "range": [
            _FailureCondition("not_number", ~is_numeric, (value,)),
            _FailureCondition(
                "below",
                is_below(number, min_value) & is_numeric,
                (format_two_decimals(number), format_two_decimals(min_value)),
            ),
            _FailureCondition(
                "above",
                is_below(max_value, number) & is_numeric,
                (format_two_decimals(number), format_two_decimals(max_value)),
            ),
        ],
        "enum": [
            _FailureCondition(
                "not_allowed", is_disallowed, (trimmed, array_join(allowed_values, ","))
            )
        ],
        "regex": [
            _FailureCondition(
                "no_match", regex_mismatch, (trimmed, rule["description"])
            )
        ],
        "length": [
            _FailureCondition("short", length < min_length, (length, min_length)),
            _FailureCondition("long", length > max_length, (length, max_length)),
        ],
        "not_null": [
            _FailureCondition("missing", value.isNull()),
            _FailureCondition("blank", trimmed == ""),
        ],
        "custom": [
            _FailureCondition(
                "custom",
                custom_error.isNotNull(),
                (trimmed, rule["check_name"], custom_error),
            )
        ],
    }


def _custom_check_error(rule: Column) -> Column:
    return col("custom_problems")[rule["check_name"]][rule["field_name"]]


def _select_by_rule_type(rule: Column, exprs_by_type: Mapping[str, Column]) -> Column:
    actual_type = rule["rule_type"]
    return case_when(
        *((actual_type == rule_type, expr) for rule_type, expr in exprs_by_type.items())
    )


def _evaluate_rule(rule: Column, value: Column, regex_mismatch: Column) -> Column:
    """Return a struct of the rule, value and findings, or null if the rule passes, which avoids any allocation."""
    conditions_by_type = _failure_conditions(rule, value, regex_mismatch)

    def build_finding(condition: _FailureCondition) -> Column:
        error_code = (
            _custom_check_error(rule)
            if condition.problem == "custom"
            else lit(condition.problem)
        )
        message = format_string(ERROR_MESSAGES[condition.problem], *condition.arguments)
        return when(
            condition.broken, named_struct({"problem": error_code, "message": message})
        )

    is_violated = _select_by_rule_type(
        rule,
        {
            rule_type: reduce(or_, (c.broken for c in conditions))
            for rule_type, conditions in conditions_by_type.items()
        },
    )
    is_applicable = (rule["rule_type"] == "not_null") | (trim_text(value) != "")
    findings = _select_by_rule_type(
        rule,
        {
            rule_type: array(*map(build_finding, conditions))
            for rule_type, conditions in conditions_by_type.items()
        },
    )
    return when(
        is_violated & is_applicable,
        named_struct({"rule": rule, "value": value, "findings": findings}),
    )


@lru_cache(maxsize=32)
def rule_errors(
    use_templates: bool, literal: tuple[str, ...], recurses: bool
) -> Column:
    """Validate the ``after`` image against ``rules`` and return all errors in rule order.

    Each error has ``rule_id``, ``shadowed``, ``field_name``, ``problem``, the untrimmed
    ``actual_value``, ``message``, and ``templated``, which is true if the message comes from a user template.
    Null and blank values fail only ``not_null`` rules. ``literal`` and ``recurses`` are passed to
    :func:`is_regex_mismatch`.
    """

    def build_errors(violation: Column) -> Column:
        rule = violation["rule"]
        value = violation["value"]
        template = (
            rule["message_template"] if use_templates else lit(None).cast("string")
        )
        templated_message = replace(
            template, lit("{value}"), coalesce(trim_text(value), lit(""))
        )
        rule_fields = {
            name: rule[name] for name in ("rule_id", "shadowed", "field_name")
        }

        def to_error_struct(finding: Column) -> Column:
            finding_fields = {"problem": finding["problem"], "actual_value": value}
            message_fields = {
                "message": coalesce(templated_message, finding["message"]),
                "templated": template.isNotNull(),
            }
            return named_struct(rule_fields | finding_fields | message_fields)

        return transform(F.filter(violation["findings"], isnotnull), to_error_struct)

    def check_rule(rule: Column, value: Column) -> Column:
        return _evaluate_rule(
            rule, value, is_regex_mismatch(rule, trim_text(value), literal, recurses)
        )

    values = transform("rules", lambda rule: col("after")[rule["field_name"]])
    violations = zip_with("rules", values, check_rule)
    return flatten(transform(F.filter(violations, isnotnull), build_errors))


def error_fields(errors: Column) -> Column:
    """Return the comma-separated field names of ``errors``, including duplicates."""
    return array_join(errors["field_name"], ",")


def error_summary(errors: Column) -> Column:
    """Format ``errors`` as semicolon-separated ``[field] message`` entries."""
    return array_join(
        transform(
            errors, lambda e: concat_text("[", e["field_name"], "] ", e["message"])
        ),
        "; ",
    )
