"""Loaders that read the built-in jobs' inputs from a data folder."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgate.config.model import CheckerConfig
from feedgate.operators.envelope import decode
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.verdicts import judge
from feedgate.sources.feeds import FileFeed, ensure_parallelism
from feedgate.sources.tables import read_table, table_path

_CONFIG_TABLES = {
    "rules": "validation_rules",
    "settings": "table_settings",
    "fields": "table_fields",
}


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed feed as a batch DataFrame, ready for parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "cdc_messages"))


def load_feed(data_dir: str) -> FileFeed:
    """Return the landed feed as a streaming source."""
    return FileFeed(table_path(data_dir, "cdc_messages"))


def load_changes(spark: SparkSession, data_dir: str, values: bool = True) -> DataFrame:
    """Load and decode all messages, including field values if ``values`` is true."""
    return decode(load_messages(spark, data_dir), values=values)


def load_config(
    spark: SparkSession, data_dir: str, *sections: str, **options: Any
) -> CheckerConfig:
    """Load the given config ``sections``: any of ``rules``, ``settings`` and ``fields``."""
    return CheckerConfig(
        **{
            section: read_table(spark, data_dir, _CONFIG_TABLES[section])
            for section in sections
        },
        **options,
    )


def load_rule_book(
    spark: SparkSession, data_dir: str, *sections: str, **options: Any
) -> RuleBook:
    """Compile a rule book from config ``sections``; defaults to rules and settings, which determine verdicts."""
    return RuleBook.compile(
        spark,
        load_config(spark, data_dir, *(sections or ("rules", "settings")), **options),
    )


def load_stream_rule_book(
    spark: SparkSession, data_dir: str, *sections: str
) -> RuleBook:
    """Load a rule book and materialize it once, because every micro-batch reads it."""
    return load_rule_book(spark, data_dir, *sections).snapshot()


def load_full_rule_book(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load a rule book that includes the declared schemas, for jobs that write typed rows."""
    return load_stream_rule_book(spark, data_dir, *_CONFIG_TABLES)


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its verdict from the configurable checker."""
    return judge(load_changes(spark, data_dir), load_rule_book(spark, data_dir))
