"""Validation metrics: totals, hourly data quality statistics and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    max_by,
    sqrt,
    when,
)

from feedgate.functions.numbers import percentage
from feedgate.operators.person_profile import PERSON_FIELDS
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.skew import LookupTable

UNKNOWN_TABLE = "unknown"

HOURLY_KEYS = ("stat_date", "stat_hour", "table_name")
ERROR_COUNT_COLUMNS = {field: f"{field}_error_count" for field in PERSON_FIELDS}
_COUNT_COLUMNS = (
    "total_count",
    "valid_count",
    "invalid_count",
    *ERROR_COUNT_COLUMNS.values(),
)
HOURLY_SCHEMA = (
    "id bigint, stat_date date, stat_hour int, table_name string, total_count bigint, valid_count bigint, "
    "invalid_count bigint, invalid_rate decimal(5,2), sex_error_count bigint, age_error_count bigint, "
    "telephone_error_count bigint, bloodtype_error_count bigint, creditscore_error_count bigint, "
    "housingareas_error_count bigint, created_time timestamp_ntz, updated_time timestamp_ntz"
)


def status_counts(verdicts: DataFrame) -> DataFrame:
    """Return the ``message_count`` for each ``status`` present (valid or invalid)."""
    status = when(col("success"), "valid").otherwise("invalid")
    return verdicts.groupBy(status.alias("status")).agg(
        count("*").alias("message_count")
    )


def stage_counts(verdicts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``message_count`` grouped by ``group_cols`` and ``stage``."""
    return verdicts.groupBy(*group_cols, "stage").agg(count("*").alias("message_count"))


def message_count_aggregates() -> tuple[Column, ...]:
    """Return the aggregates that count processed, valid and invalid messages."""
    return (
        count("*").alias("processed_count"),
        count_if("success").alias("valid_count"),
        count_if(~col("success")).alias("invalid_count"),
    )


def run_totals(verdicts: DataFrame, *group_cols: str) -> DataFrame:
    """Return processed, valid and invalid counts and the latest arrival time, optionally by ``group_cols``."""
    return verdicts.groupBy(*group_cols).agg(
        *message_count_aggregates(), F.max("received_at").alias("last_received_at")
    )


def source_topics(rule_book: RuleBook) -> DataFrame:
    """Return each ``topic`` read by an enabled table, with its ``table_count`` and lowest ``setting_id``."""
    settings_df = rule_book.tables.rows.select("settings.*").filter(
        col("enabled") & col("topic").isNotNull()
    )
    return settings_df.groupBy("topic").agg(
        count("*").alias("table_count"), F.min("setting_id").alias("setting_id")
    )


def source_topic_names(rule_book: RuleBook) -> list[str]:
    """Return the topics to subscribe to, ordered by ``setting_id``."""
    return [
        row.topic
        for row in sorted(
            source_topics(rule_book).collect(), key=lambda row: row.setting_id
        )
    ]


def hourly_stats(verdicts: DataFrame) -> DataFrame:
    """Compute totals, reject rate and error counts for each person field, by table and arrival hour.

    The result has ``HOURLY_SCHEMA``. ``id`` is null, as it is only set on rows loaded from a stored table.
    """
    received_at = col("received_at")
    total = count("*")
    invalid = count_if(~col("success"))
    group_cols = (
        received_at.cast("date"),
        hour(received_at),
        coalesce("table_name", lit(UNKNOWN_TABLE)),
    )
    failed_fields = col("errors.field_name")
    stats = verdicts.groupBy(
        *(column.alias(name) for column, name in zip(group_cols, HOURLY_KEYS))
    ).agg(
        total.alias("total_count"),
        (total - invalid).alias("valid_count"),
        invalid.alias("invalid_count"),
        percentage(invalid, total).alias("invalid_rate"),
        *(
            count_if(array_contains(failed_fields, field)).alias(name)
            for field, name in ERROR_COUNT_COLUMNS.items()
        ),
        F.min(received_at).alias("created_time"),
        F.max(received_at).alias("updated_time"),
    )
    return stats.select(lit(None).cast("bigint").alias("id"), "*")


def cast_counts_to_long(stored_stats: DataFrame) -> DataFrame:
    """Cast the counts in stored hourly statistics to ``bigint`` to avoid overflow when adding to them."""
    return stored_stats.withColumns(
        {name: col(name).cast("bigint") for name in _COUNT_COLUMNS}
    )


def merge_hourly_stats(stats: DataFrame) -> DataFrame:
    """Merge rows for the same hour and table by summing their counts. Single-row groups are unchanged."""
    rate = percentage(F.sum("invalid_count"), F.sum("total_count"))
    stored_id = F.max("id")
    created_time = when(stored_id.isNull(), F.min("created_time")).otherwise(
        max_by("created_time", "id")
    )
    return stats.groupBy(*HOURLY_KEYS).agg(
        stored_id.alias("id"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        when(count("*") > 1, rate)
        .otherwise(F.max("invalid_rate"))
        .alias("invalid_rate"),
        created_time.alias("created_time"),
        F.max("updated_time").alias("updated_time"),
    )


def compute_baseline_rates(stored_stats: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each table's reject rate before ``cutoff_date`` as ``usual_rate``, if strictly between 0 and 1."""
    history_df = stored_stats.filter(col("stat_date") < cutoff_date).dropna(
        subset=["total_count", "invalid_count"]
    )
    total = F.sum("total_count")
    rate = col("usual_rate")
    rates_df = history_df.groupBy("table_name").agg(
        when(total > 0, F.sum("invalid_count") / total).alias("usual_rate")
    )
    return rates_df.filter((rate > 0) & (rate < 1))


def score_rate_anomalies(
    stats: DataFrame, baseline_rates: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Flag anomalous hours by the binomial z-score of their reject count against the table's baseline rate."""
    joined_df = LookupTable.measured(baseline_rates, ["table_name"]).attach(
        stats, "created_time", "inner"
    )
    expected = col("total_count") * col("usual_rate")
    rate = col("usual_rate")
    z_score = (col("invalid_count") - expected) / sqrt(expected * (1 - rate))
    return joined_df.select(
        *HOURLY_KEYS,
        "total_count",
        "invalid_count",
        rate,
        z_score.alias("score"),
        (z_score > threshold).alias("anomaly"),
    )
