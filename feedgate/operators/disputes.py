"""Dispute resolution and backlog reporting for data stewards. Each quarantine table row is a dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from feedgate.functions.text import is_not_blank
from feedgate.functions.times import seconds_between
from feedgate.operators.skew import with_next_event
from feedgate.operators.typed import typed_field
from feedgate.storage import materialize


def resolve_disputes(
    disputes: DataFrame, verdicts: DataFrame, join_key: str
) -> DataFrame:
    """Settle each open dispute with the first valid change for its ``join_key`` received after it was opened.

    ``verdicts`` must come from the quarantine's source table. Returns all disputes with their original
    columns, a ``state`` of ``open``, ``settled_now`` or ``settled_before``, and ``settled_by``.
    """
    valid_changes = verdicts.filter(
        col("success") & is_not_blank(col("after")[join_key])
    ).select(
        typed_field(join_key, disputes.schema[join_key].dataType.simpleString()),
        col("received_at").alias("at"),
        col("msg_id").alias("id"),
    )
    is_open = col("dispute_settlement_time").isNull()
    settlement = col("next_event")
    open_disputes = disputes.filter(is_open & col(join_key).isNotNull()).select(
        join_key, col("dw_insert_time").alias("at"), "id"
    )
    settled = with_next_event(
        open_disputes, materialize(valid_changes, "valid-changes"), [join_key]
    ).filter(settlement.isNotNull())
    settlement_columns = {
        "state": when(~is_open, "settled_before")
        .when(settlement.isNull(), "open")
        .otherwise("settled_now"),
        "settled_by": settlement["id"],
        "dispute_settlement_time": coalesce(
            "dispute_settlement_time", settlement["at"]
        ),
    }
    return (
        disputes.join(settled.select("id", settlement), "id", "left")
        .withColumns(settlement_columns)
        .drop("next_event")
    )


def summarize_backlog(disputes: DataFrame) -> DataFrame:
    """Compute total, open and unticketed dispute counts and mean time to settle, per department and rule."""
    opened_at = col("dw_insert_time")
    settled_at = col("dispute_settlement_time")
    is_open = settled_at.isNull()
    mean_seconds = try_divide(
        F.sum(seconds_between(opened_at, settled_at)).cast("double"), count(settled_at)
    )
    return disputes.groupBy("source_dept_id", "rule_description").agg(
        count("*").alias("dispute_count"),
        count_if(is_open).alias("open_count"),
        count_if(is_open & col("dispute_ticket_no").isNull()).alias("unticketed_count"),
        F.min(when(is_open, opened_at)).alias("oldest_open_at"),
        (mean_seconds / 3600).alias("mean_hours_to_settle"),
    )
