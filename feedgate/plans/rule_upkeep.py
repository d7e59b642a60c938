"""Jobs for authoring, tuning and rolling out rules and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.config.model import CheckerConfig
from feedgate.config.yaml_files import write_config
from feedgate.operators import (
    estimates,
    learning,
    profiling,
    rule_reports,
    schema_learning,
)
from feedgate.operators.envelope import decode
from feedgate.plans.inputs import (
    load_rule_book,
    load_changes,
    load_messages,
    load_verdicts,
)
from feedgate.sources.tables import read_table
from feedgate.storage import materialize, new_output_folder


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for every table that is declared or discovered in the feed."""
    changes = load_changes(spark, data_dir, values=False)
    return profiling.table_census(changes, read_table(spark, data_dir, "table_fields"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect undeclared fields that would be dropped on load, and declared columns missing from the feed."""
    changes = load_changes(spark, data_dir, values=False)
    return profiling.schema_drift(changes, read_table(spark, data_dir, "table_fields"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every table in the feed as a basis for writing rules."""
    return profiling.field_profile(load_changes(spark, data_dir))


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for every range-checked field to assess how well its bounds fit the data."""
    return estimates.field_quantiles(
        load_changes(spark, data_dir), load_rule_book(spark, data_dir, "rules")
    )


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each configured rule is in effect, how many values it checked and how many failed."""
    return rule_reports.count_rule_hits(
        load_changes(spark, data_dir), load_rule_book(spark, data_dir)
    )


def skip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table that skips validation, count its changes and how many violate its rules."""
    return rule_reports.compute_skip_validation_impact(
        load_changes(spark, data_dir), load_rule_book(spark, data_dir)
    )


def top_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's five most frequent invalid values so that owners can fix sources or relax rules."""
    return rule_reports.top_bad_values(load_verdicts(spark, data_dir))


def rule_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview rule edits before rollout by counting the changes per table they would newly reject or accept."""
    edits = read_table(spark, data_dir, "rule_edits")
    return rule_reports.compute_edit_impact(
        load_changes(spark, data_dir), load_rule_book(spark, data_dir), edits
    )


def checker_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes on which the fixed checker and configured rules disagree, before migrating to configured rules."""
    return rule_reports.find_checker_disagreements(
        load_changes(spark, data_dir), load_rule_book(spark, data_dir)
    )


def _write_proposed_rules(
    proposals: DataFrame, rule_type: str, output: str | None
) -> DataFrame:
    materialized = materialize(proposals, "proposals")
    config = CheckerConfig(rules=learning.as_disabled_rules(materialized, rule_type))
    write_config(
        config,
        new_output_folder(proposals.sparkSession, output, "proposed-rules"),
        stem=f"learned-{rule_type}",
    )
    return materialized


def learn_range_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propose bounds for numeric fields from their quartiles, and write them as disabled YAML rules."""
    return _write_proposed_rules(
        learning.propose_ranges(load_changes(spark, data_dir)), "range", output
    )


def learn_enum_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propose allowed values for low-cardinality fields, and write them as disabled YAML rules."""
    return _write_proposed_rules(
        learning.propose_enums(load_changes(spark, data_dir)), "enum", output
    )


def learn_regex_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propose regex patterns for code-like fields such as parcel numbers, and write them as disabled YAML rules."""
    return _write_proposed_rules(
        learning.propose_patterns(load_changes(spark, data_dir)), "regex", output
    )


def learn_table_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each table's types, required columns and key from its changes, and write them as proposed schema files."""
    changes = decode(load_messages(spark, data_dir), tags=True)
    proposals = materialize(schema_learning.propose_schemas(changes), "proposals")
    config = CheckerConfig(fields=schema_learning.as_declared_fields(proposals))
    write_config(
        config, new_output_folder(spark, output, "proposed-schemas"), stem="learned"
    )
    return proposals
