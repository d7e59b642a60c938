"""Sessionize rule failures into bursts and match rejects to the changes that repair them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    floor,
    inline,
    struct,
    transform,
    when,
)

from feedgate.functions.times import epoch_millis
from feedgate.operators.envelope import FIELD_KEY_COLUMNS, ROW_KEY_COLUMNS
from feedgate.operators.skew import with_next_event

BURSTS_SCHEMA = "table_name string, field_name string, first_at timestamp_ntz, last_at timestamp_ntz, reject_count bigint"
REPAIRS_SCHEMA = (
    "msg_id bigint, table_name string, row_key string, received_at timestamp_ntz, repaired_at timestamp_ntz, "
    "repair_msg_id bigint"
)


def explode_field_failures(verdicts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per message and field that failed a rule, with its ``actual_value`` and ``extra_columns``."""
    failures = transform(
        "errors", lambda error: struct(error["field_name"], error["actual_value"])
    )
    exploded_failures = inline(array_distinct(failures)).alias(
        "field_name", "actual_value"
    )
    return verdicts.select("table_name", exploded_failures, *extra_columns)


def preaggregate_bursts(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate failures into time buckets of length ``gap``, leaving at most one row per field and bucket.

    Failures in the same bucket are less than ``gap`` apart, so they always belong to the same burst.
    """
    bucket = floor(
        epoch_millis(col("received_at")) / (gap // timedelta(milliseconds=1))
    )
    buckets = failures.groupBy(*FIELD_KEY_COLUMNS, bucket.alias("slot")).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("reject_count"),
    )
    return buckets.drop("slot")


def unite_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each field's bursts that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*FIELD_KEY_COLUMNS).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("after_pause", col("first_at") > max_previous_end + gap)
        .withColumn("burst_no", count_if("after_pause").over(window))
        .groupBy(*FIELD_KEY_COLUMNS, "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reject_count").alias("reject_count"),
        )
        .drop("burst_no")
    )


def match_repairs(
    rejects: DataFrame, valid_changes: DataFrame, horizon: timedelta
) -> DataFrame:
    """Match each reject to the first valid change of its row received strictly later and within ``horizon``, if any."""

    def to_events(changes: DataFrame) -> DataFrame:
        return changes.select(
            *ROW_KEY_COLUMNS, col("received_at").alias("at"), col("msg_id").alias("id")
        )

    repair = when(col("next_event.at") <= col("at") + horizon, col("next_event"))
    return with_next_event(
        to_events(rejects), to_events(valid_changes), ROW_KEY_COLUMNS
    ).select(
        col("id").alias("msg_id"),
        *ROW_KEY_COLUMNS,
        col("at").alias("received_at"),
        repair["at"].alias("repaired_at"),
        repair["id"].alias("repair_msg_id"),
    )


def earliest_repairs(repairs: DataFrame) -> DataFrame:
    """Deduplicate to one row per reject, keeping its earliest repair."""
    reject_keys = ["msg_id", *ROW_KEY_COLUMNS, "received_at"]
    repair = when(
        col("repaired_at").isNotNull(), struct("repaired_at", "repair_msg_id")
    )
    return (
        repairs.groupBy(*reject_keys)
        .agg(F.min(repair).alias("repair"))
        .select(*reject_keys, "repair.*")
    )
