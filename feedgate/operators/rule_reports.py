"""Reports for maintainers of the validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_min,
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from feedgate.functions.json_text import named_struct
from feedgate.functions.text import is_not_blank, trim_text
from feedgate.operators.envelope import FIELD_KEY_COLUMNS, complete, filter_well_formed
from feedgate.operators.incidents import explode_field_failures
from feedgate.operators.person_profile import validate_person_changes
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.rules import RULE_TYPES
from feedgate.operators.skew import top_n_per_group
from feedgate.operators.verdicts import judge, filter_rule_checked


def count_rule_hits(changes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return every configured rule with its ``state`` and its counts of checked and failed values.

    The state is ``disabled``, ``shadowed`` (overridden by a later rule), ``unknown_type``, ``skipped``
    (its table skips validation) or ``active``.
    """
    is_skipped = coalesce("skip_validation", lit(False))

    def get_rule_outcome(rule: Column) -> Column:
        checked = (rule["rule_type"] == "not_null") | is_not_blank(
            col("after")[rule["field_name"]]
        )
        failed = array_contains("errors.rule_id", rule["rule_id"])
        return named_struct(
            {"rule_id": rule["rule_id"], "checked": checked, "failed": failed}
        )

    hits = (
        filter_rule_checked(judge(changes, rule_book))
        .filter(~is_skipped)
        .select(inline(transform("rules", get_rule_outcome)))
        .groupBy("rule_id")
        .agg(
            count_if("checked").alias("checked_count"),
            count_if("failed").alias("failed_count"),
        )
    )
    is_enabled = coalesce("enabled", lit(False))
    rule_type = coalesce("rule_type", lit(""))
    last_enabled_id = F.max(when(is_enabled, col("rule_id"))).over(
        Window.partitionBy(*FIELD_KEY_COLUMNS)
    )
    state = (
        when(~is_enabled, "disabled")
        .when(
            (col("rule_id") < last_enabled_id) & lit(not rule_book.config.all_rules),
            "shadowed",
        )
        .when(
            ~rule_type.isin(
                *RULE_TYPES, *(["custom"] if rule_book.custom_fields else [])
            ),
            "unknown_type",
        )
        .when(is_skipped, "skipped")
        .otherwise("active")
    )
    rules = rule_book.tables.attach(rule_book.config.rules, "rule_id").select(
        "rule_id", *FIELD_KEY_COLUMNS, state.alias("state")
    )
    counts = {
        name: zeroifnull(when(col("state") == "active", col(name)))
        for name in ("checked_count", "failed_count")
    }
    return rules.join(hits, "rule_id", "left").withColumns(counts)


def top_bad_values(results: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each field's most frequent invalid values, trimmed, with the number of databases that send them."""
    bad_value = coalesce(trim_text(col("actual_value")), lit("")).alias("bad_value")
    value_counts = (
        explode_field_failures(results, "database_name")
        .groupBy(*FIELD_KEY_COLUMNS, bad_value)
        .agg(
            F.count("*").alias("message_count"),
            count_distinct("database_name").alias("database_count"),
        )
    )
    top_values = top_n_per_group(
        value_counts,
        FIELD_KEY_COLUMNS,
        [desc("message_count"), asc("bad_value")],
        top_n,
    )
    return top_values.select(
        *FIELD_KEY_COLUMNS, "line_no", "bad_value", "message_count", "database_count"
    )


def rejects_under_all_rules(results: DataFrame) -> DataFrame:
    """Return rule rejections from an ``all_rules`` run, flagged ``newly_rejected`` if only shadowed rules failed."""
    return results.filter(col("stage") == "rules").select(
        "msg_id",
        "table_name",
        array_join(array_distinct("errors.rule_id"), ",").alias("rule_ids"),
        size("errors").alias("error_count"),
        array_min("errors.shadowed").alias("newly_rejected"),
    )


def compute_edit_impact(
    changes: DataFrame, rule_book: RuleBook, edits: DataFrame
) -> DataFrame:
    """Count, per edited table, the changes that its latest accepted edit would newly reject or newly accept.

    Each message is parsed once and validated twice.
    """
    edited_rule_book = rule_book.with_edits(edits)
    affected_changes = edited_rule_book.edits.attach(changes, "msg_id", "left_semi")
    baseline = judge(affected_changes, rule_book).select(
        *changes.columns, col("success").alias("passed_before")
    )
    rejected_before = ~col("passed_before")
    rejected_after = ~col("success")
    counts = {
        "message_count": F.count("*"),
        "rejected_before": count_if(rejected_before),
        "rejected_after": count_if(rejected_after),
        "newly_rejected": count_if(rejected_after & ~rejected_before),
        "newly_accepted": count_if(rejected_before & ~rejected_after),
    }
    impact = (
        judge(baseline, edited_rule_book)
        .groupBy("table_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    edited_tables = edited_rule_book.edits.rows.select("table_name", "edit_id")
    return edited_tables.join(impact, "table_name", "left").fillna(0, list(counts))


def find_checker_disagreements(changes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return changes accepted by only one of the two checkers, with the failing fields reported by the other."""
    fixed_results = validate_person_changes(filter_well_formed(changes)).select(
        *changes.columns,
        col("success").alias("fixed_accepts"),
        col("error_fields").alias("fixed_fields"),
    )
    return (
        judge(fixed_results, rule_book)
        .filter(col("success") != col("fixed_accepts"))
        .select(
            "msg_id",
            "table_name",
            "database_name",
            when(col("success"), "configurable")
            .otherwise("fixed")
            .alias("accepted_by"),
            coalesce("error_fields", "fixed_fields").alias("error_fields"),
        )
    )


def compute_skip_validation_impact(
    changes: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Count, per table that skips validation, the unchecked changes and how many its rules would reject."""
    unchecked = rule_book.attach(complete(changes)).filter("skip_validation")
    return unchecked.groupBy("table_name").agg(
        F.count("*").alias("unchecked_count"),
        count_if(size(rule_book.errors()) > 0).alias("would_reject_count"),
    )
