"""Validate the configuration and aggregate it into one lookup row per table for joining with changes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    exists,
    explode,
    flatten,
    lead,
    lit,
    md5,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from feedgate.config.model import (
    FIELDS_SCHEMA,
    RULES_SCHEMA,
    SETTINGS_SCHEMA,
    CheckerConfig,
    ConfigError,
)
from feedgate.functions.convert import resolve_column_type
from feedgate.functions.text import default_if_empty, trim_text
from feedgate.operators.matching import RegexPatterns, pattern_of
from feedgate.operators.rules import (
    RULE_TYPES,
    applicable_rules,
    has_broken_pattern,
    prepared_rule,
    rule_errors,
)
from feedgate.operators.skew import LookupTable, total_bytes_agg
from feedgate.session import create_empty_df
from feedgate.storage import materialize

logger = logging.getLogger(__name__)

DEFAULT_INVALID_PREFIX = "e_"


def _flag_or_false(name: str) -> Column:
    return coalesce(name, lit(False)).alias(name)


@cache
def _setting_struct() -> Column:
    flags = (
        "enabled",
        "skip_validation",
        "auto_create_table",
        "write_to_topic",
        "write_to_db",
    )
    prefix = default_if_empty(col("invalid_prefix"), DEFAULT_INVALID_PREFIX).alias(
        "invalid_prefix"
    )
    return struct(
        "setting_id",
        "topic",
        *map(_flag_or_false, flags),
        "valid_topic",
        "invalid_topic",
        prefix,
    )


@cache
def _declared_field_struct() -> Column:
    column_type = resolve_column_type(col("field_type")).alias("column_type")
    return struct(
        "field_id",
        "field_name",
        column_type,
        _flag_or_false("is_nullable"),
        _flag_or_false("is_primary_key"),
    )


def _union_config_tables(spark: SparkSession, config: CheckerConfig) -> DataFrame:
    """Union the three configuration tables so that grouping their entries by table takes a single shuffle."""

    def default_to_empty(df: DataFrame | None, schema: str) -> DataFrame:
        return create_empty_df(spark, schema) if df is None else df

    rules = default_to_empty(config.rules, RULES_SCHEMA).filter("enabled")
    if "check_name" not in rules.columns:
        rules = rules.withColumn("check_name", lit(None).cast("string"))
    settings = default_to_empty(config.settings, SETTINGS_SCHEMA).select(
        "table_name", _setting_struct().alias("setting")
    )
    fields = default_to_empty(config.fields, FIELDS_SCHEMA).select(
        "table_name", _declared_field_struct().alias("field")
    )
    return (
        rules.select(
            "table_name",
            prepared_rule().alias("rule"),
            has_broken_pattern().alias("broken"),
        )
        .unionByName(settings, allowMissingColumns=True)
        .unionByName(fields, allowMissingColumns=True)
    )


@cache
def _inspection_aggregates() -> tuple[Column, ...]:
    rule = col("rule")
    rule_type = when(rule.isNotNull(), coalesce(rule["rule_type"], lit("(none)")))
    return (
        total_bytes_agg(),
        F.min(
            when(col("broken"), struct("rule.rule_id", "table_name", "rule.field_name"))
        ),
        collect_set(rule_type),
        collect_set(
            when(rule_type == "custom", struct("rule.check_name", "rule.field_name"))
        ),
        collect_set(pattern_of(rule)),
    )


@cache
def _per_table_aggregates() -> tuple[Column, ...]:
    return (
        sort_array(collect_list("rule")).alias("rules"),
        F.min("setting").alias("settings"),
        F.min("setting")["skip_validation"].alias("skip_validation"),
        sort_array(collect_list("field")).alias("fields"),
    )


@dataclass(frozen=True)
class RuleBook:
    """Compiled validation rules, settings and declared schema for each table.

    ``tables`` has one row per table with its ``rules``, ``skip_validation``, ``settings`` (its first
    settings entry, or null), declared ``fields``, and a ``layout`` hash shared by tables with the same schema.
    ``custom_fields`` maps each custom check to the fields it applies to. ``patterns`` determines
    how regex rules are matched. ``edits`` override rules and skip flags during their validity intervals.
    """

    config: CheckerConfig
    tables: LookupTable
    custom_fields: Mapping[str, Sequence[str]]
    patterns: RegexPatterns
    edits: LookupTable | None = None

    @classmethod
    def compile(cls, spark: SparkSession, config: CheckerConfig) -> RuleBook:
        """Build a rule book, validating ``config`` and measuring its size before any message is read.

        Raises :class:`ConfigError` if an enabled rule has an invalid regex or an unregistered check.
        Rules of unknown types are ignored with a warning.
        """
        entries = _union_config_tables(spark, config)
        size_bytes, invalid_rule, rule_types, custom_rules, patterns = entries.agg(
            *_inspection_aggregates()
        ).first()
        if invalid_rule:
            raise ConfigError(
                f"rule {invalid_rule.rule_id} on {invalid_rule.table_name}.{invalid_rule.field_name} has a broken pattern"
            )
        for unknown_type in sorted(set(rule_types) - {*RULE_TYPES, "custom"}):
            logger.warning("rules of the unknown type %s check nothing", unknown_type)
        custom_fields: dict[str, list[str]] = {}
        for check_name, field_name in custom_rules:
            if check_name is None:
                logger.warning(
                    "the custom rule on %s names no check and checks nothing",
                    field_name,
                )
            elif check_name not in config.checks:
                raise ConfigError(
                    f"the check {check_name!r} on {field_name} is not registered"
                )
            else:
                custom_fields.setdefault(check_name, []).append(field_name)
        tables = entries.groupBy("table_name").agg(*_per_table_aggregates())
        schema_hash = md5(to_json(struct("fields.field_name", "fields.column_type")))
        tables = tables.withColumns(
            {"rules": applicable_rules(config.all_rules), "layout": schema_hash}
        )
        patterns = RegexPatterns().including(
            patterns, entries.select(pattern_of(col("rule")))
        )
        return cls(
            config,
            LookupTable(tables, ["table_name"], size_bytes),
            custom_fields,
            patterns,
        )

    def snapshot(self) -> RuleBook:
        """Return a materialized copy, for jobs that reuse the rule book or outlive the configuration files."""
        return replace(
            self,
            tables=replace(
                self.tables, rows=materialize(self.tables.rows, "rule-book")
            ),
        )

    def for_batch(self, batch_id: int | None) -> RuleBook:
        """Return this rule book, which is the same for every micro-batch of a streaming job."""
        return self

    def entry(self, table_name: str, column_name: str) -> list[Row]:
        """Collect the ``rules`` or ``fields`` of a single table."""
        entries = (
            self.tables.rows.filter(col("table_name") == table_name)
            .select(column_name)
            .collect()
        )
        return entries[0][column_name] if entries else []

    def only(self, rule_type: str) -> RuleBook:
        """Return a copy containing only the applicable rules of ``rule_type``."""
        rules = F.filter("rules", lambda rule: rule["rule_type"] == rule_type)
        return replace(
            self,
            tables=replace(
                self.tables, rows=self.tables.rows.withColumn("rules", rules)
            ),
        )

    def with_edits(self, edits: DataFrame, as_of_arrival: bool = False) -> RuleBook:
        """Return a copy with each edited table's rules and skip flag overridden by its latest accepted edit.

        ``edits`` holds saved edits or the output of :func:`validate_rule_edits`. With ``as_of_arrival``,
        each change uses the latest edit as of its ``received_at``, so a job that is catching up on a
        backlog produces the same results as it would have in real time.
        """
        validated_edits = (
            edits if "refusal" in edits.columns else validate_rule_edits(edits)
        )
        history_window = Window.partitionBy("table_name").orderBy("saved_at", "edit_id")
        versions = validated_edits.filter(col("refusal").isNull()).select(
            "table_name",
            "edit_id",
            applicable_rules(self.config.all_rules).alias("edited_rules"),
            col("skip_validation").alias("edited_skip"),
            "saved_at",
            lead("saved_at").over(history_window).alias("replaced_at"),
        )
        if not as_of_arrival:
            versions = versions.filter(col("replaced_at").isNull()).drop(
                "saved_at", "replaced_at"
            )
        edit_patterns = array_compact(transform("edited_rules", pattern_of))
        size_bytes, distinct_patterns = versions.agg(
            total_bytes_agg(), array_distinct(flatten(collect_set(edit_patterns)))
        ).first()
        patterns = self.patterns.including(
            distinct_patterns, versions.select(explode(edit_patterns))
        )
        return replace(
            self,
            edits=LookupTable(versions, ["table_name"], size_bytes),
            patterns=patterns,
        )

    def errors(self) -> Column:
        """Return the :func:`rule_errors` expression for changes enriched by :meth:`attach`."""
        return rule_errors(
            self.config.use_templates,
            self.patterns.literal,
            bool(self.patterns.recursive),
        )

    def attach(self, changes: DataFrame, spread_by: str = "msg_id") -> DataFrame:
        """Enrich each change with its table's configuration, the applicable ``edit_id`` and ``custom_problems``."""
        enriched = self.tables.attach(changes, spread_by)
        if self.edits is None:
            enriched = enriched.withColumn("edit_id", lit(None).cast("bigint"))
        else:
            enriched = self._edited(enriched, spread_by)
        return self.patterns.with_long_mismatches(enriched).withColumn(
            "custom_problems", self._custom_problems()
        )

    def _edited(self, changes: DataFrame, spread_by: str) -> DataFrame:
        as_of_condition = None
        if "saved_at" in self.edits.rows.columns:
            received_at = col("received_at")
            replaced_at = col("replaced_at")
            as_of_condition = (col("saved_at") <= received_at) & (
                replaced_at.isNull() | (received_at < replaced_at)
            )
        has_edit = col("edit_id").isNotNull()
        overrides = {
            "rules": when(has_edit, col("edited_rules")).otherwise(col("rules")),
            "skip_validation": when(has_edit, col("edited_skip")).otherwise(
                col("skip_validation")
            ),
        }
        joined = self.edits.attach(changes, spread_by, condition=as_of_condition)
        return joined.withColumns(overrides).drop(
            "edited_rules", "edited_skip", "saved_at", "replaced_at"
        )

    def _custom_problems(self) -> Column:
        """Map check name to field name to error. The map is built outside any lambda so that checks can be UDFs."""
        entries = []
        for name, fields in self.custom_fields.items():
            check = self.config.checks[name]
            field_errors = [
                expr
                for field in fields
                for expr in (lit(field), check(_value_for_check(name, field)))
            ]
            entries += [lit(name), create_map(*field_errors)]
        return create_map(*entries).cast("map<string, map<string, string>>")


def _value_for_check(check_name: str, field_name: str) -> Column:
    """Return the trimmed value if it is non-blank and the check applies to the field, otherwise null."""
    trimmed = trim_text(col("after")[field_name])
    has_check = exists(
        "rules",
        lambda rule: (rule["check_name"] == check_name)
        & (rule["field_name"] == field_name),
    )
    return when(has_check & (trimmed != ""), trimmed)


def validate_rule_edits(edits: DataFrame) -> DataFrame:
    """Return one row per saved edit with its enabled ``rules`` and a ``refusal`` reason (null if accepted).

    An edit is rejected as ``unreadable`` if it has no rule list, and as ``broken_pattern`` if an
    enabled pattern does not compile. A rule's index in the list is used as its ``rule_id``.
    """
    edit_columns = [
        "edit_id",
        "table_name",
        "saved_at",
        "skip_validation",
        "unreadable",
    ]
    exploded = (
        edits.withColumn("unreadable", col("rule_list").isNull())
        .select(*edit_columns, posexplode_outer("rule_list").alias("rule_id", "entry"))
        .select(
            *edit_columns,
            col("rule_id").cast("bigint"),
            "entry.*",
            lit(None).cast("string").alias("check_name"),
        )
    )
    is_active = col("enabled") & col("field_name").isNotNull()
    entries = exploded.select(
        *edit_columns,
        when(is_active, prepared_rule()).alias("rule"),
        (is_active & has_broken_pattern()).alias("broken"),
    )
    rejection_reason = when(col("unreadable"), "unreadable").when(
        bool_or("broken"), "broken_pattern"
    )
    rules = sort_array(collect_list("rule"))
    return (
        entries.groupBy(*edit_columns)
        .agg(rules.alias("rules"), rejection_reason.alias("refusal"))
        .drop("unreadable")
    )
