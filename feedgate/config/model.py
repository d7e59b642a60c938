"""Checker configuration, stored as three tables: rules, table settings and field definitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

RULE_COLUMNS_DDL = (
    "field_name string, rule_type string, enabled boolean, allowed_values array<string>, min_value double, "
    "max_value double, regex_pattern string, min_length int, max_length int, description string, "
    "message_template string"
)
RULES_SCHEMA = (
    f"rule_id bigint, table_name string, {RULE_COLUMNS_DDL}, check_name string"
)
SETTINGS_SCHEMA = (
    "setting_id bigint, table_name string, topic string, enabled boolean, skip_validation boolean, "
    "auto_create_table boolean, write_to_topic boolean, write_to_db boolean, valid_topic string, "
    "invalid_topic string, invalid_prefix string"
)
FIELDS_SCHEMA = (
    "field_id bigint, table_name string, field_name string, field_type string, is_nullable boolean, "
    "is_primary_key boolean"
)
EDITS_SCHEMA = (
    "edit_id bigint, table_name string, saved_at timestamp_ntz, skip_validation boolean, "
    f"rule_list array<struct<{RULE_COLUMNS_DDL}>>"
)

Check = Callable[[Column], Column]
"""A custom check that maps a trimmed value to an error code, or to null if the value is valid."""


class ConfigError(ValueError):
    """Raised when the configuration is missing or invalid."""


@dataclass(frozen=True)
class CheckerConfig:
    """Validation rules and output routing. All three tables are optional, and null flags are treated as false.

    ``checks`` maps names to user-defined checks for rules of type ``custom``. If a field has several
    enabled rules, only the last applies unless ``all_rules`` is set. ``use_templates`` formats each
    error with its rule's ``message_template`` instead of the default message.
    """

    rules: DataFrame | None = None
    settings: DataFrame | None = None
    fields: DataFrame | None = None
    checks: Mapping[str, Check] = field(default_factory=dict)
    all_rules: bool = False
    use_templates: bool = False
