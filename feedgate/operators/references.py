"""Point-in-time referential integrity checks across tables, which field-level rules cannot express."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from feedgate.functions.convert import as_text
from feedgate.functions.text import is_not_blank, quoted_name
from feedgate.operators.envelope import CHANGE_ORDER, with_change_time
from feedgate.operators.skew import PartialAggregate, with_running_aggregates
from feedgate.operators.verdicts import filter_rule_checked
from feedgate.storage import materialize


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``field`` in ``table`` to ``parent_field`` in ``parent_table``."""

    table: str
    field: str
    parent_table: str
    parent_field: str


def audit_references(
    results: DataFrame, reference: Reference, parent_snapshot: DataFrame
) -> DataFrame:
    """Return the parent row's state in the clean data for each accepted insert or update of the child table.

    ``parent_snapshot`` is the parent table before any changes. Keys are compared exactly, and only parent changes
    that come earlier in change order are considered, regardless of arrival time. The output has ``msg_id``,
    ``parent_key``, and:

    * ``state``: ``unset`` for a null or blank key, otherwise ``present``, ``deleted`` or ``unknown``.
    * ``parent_msg_id``: the parent's latest accepted change, if any.
    * ``held_back``: whether the parent's latest change was rejected by the rules, leaving the clean row stale.

    Instead of being joined, child and parent events are unioned into one timeline that is split into even partitions.
    This avoids skew: a hot parent key costs no more than the same number of events spread over many keys.
    """
    changes = with_change_time(filter_rule_checked(results))
    table = col("table_name")
    is_accepted = col("success")
    is_child_upsert = (table == reference.table) & is_accepted & (col("opcode") != "D")
    roles = (
        when(
            condition,
            struct(
                lit(is_parent).alias("is_parent"),
                col("after")[field].alias("parent_key"),
            ),
        )
        for is_parent, condition, field in (
            (False, is_child_upsert, reference.field),
            (True, table == reference.parent_table, reference.parent_field),
        )
    )
    events = changes.select(
        *CHANGE_ORDER, "opcode", "success", inline(array_compact(array(*roles)))
    )
    key_field = parent_snapshot.schema[reference.parent_field]
    snapshot_key = as_text(col(quoted_name(key_field.name)), key_field.dataType)
    snapshot_events = parent_snapshot.select(
        snapshot_key.alias("parent_key"), lit(True).alias("is_parent")
    )
    key = col("parent_key")
    is_parent = col("is_parent")
    timeline = events.unionByName(snapshot_events, allowMissingColumns=True).filter(
        ~is_parent | is_not_blank(key)
    )
    change = struct(*CHANGE_ORDER, "opcode", "success")
    # Snapshot rows have a null timestamp, so they sort before every change. In a self-referencing table, a change's
    # child event sorts before its parent event.
    running_aggregates = {
        "stored": PartialAggregate.max(
            when(is_parent & coalesce(is_accepted, lit(True)), change)
        ),
        "last": PartialAggregate.max(when(is_parent, change)),
    }
    with_parent_state = with_running_aggregates(
        materialize(timeline, "timeline"),
        ["parent_key"],
        [*CHANGE_ORDER, "is_parent"],
        running_aggregates,
    )
    state = (
        when(~is_not_blank(key), "unset")
        .when(col("stored").isNull(), "unknown")
        .when(col("stored.opcode") == "D", "deleted")
        .otherwise("present")
    )
    return with_parent_state.filter(~is_parent).select(
        "msg_id",
        key,
        state.alias("state"),
        col("stored.msg_id").alias("parent_msg_id"),
        col("last.success").eqNullSafe(False).alias("held_back"),
    )
