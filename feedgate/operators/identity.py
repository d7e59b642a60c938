"""Entity resolution: group the keys and rows that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, to_json, when

from feedgate.functions.text import is_not_blank, matches, trim_text
from feedgate.operators.components import EDGES_PER_TASK, connected_components
from feedgate.operators.envelope import CHANGE_ORDER, ROW_KEY_COLUMNS, get_keyed_changes
from feedgate.operators.person_profile import MOBILE_NUMBER
from feedgate.operators.skew import PartialAggregate, with_group_aggregates
from feedgate.storage import materialize


def find_rekeyed_groups(
    changes: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group all the keys a source row has had, following key-changing updates transitively.

    Each key is returned with its group's smallest key, size and current key (set by the latest rekey).
    """
    old_key = col("before")[col("key_fields")]
    key_updates = get_keyed_changes(changes).filter(
        (col("opcode") == "U") & is_not_blank(old_key) & (old_key != col("row_key"))
    )
    rekeys = materialize(
        key_updates.select(*ROW_KEY_COLUMNS, old_key.alias("old_key"), *CHANGE_ORDER),
        "rekeys",
    )
    old_node, node = (
        to_json(array("table_name", key)) for key in ("old_key", "row_key")
    )
    components = connected_components(
        rekeys.select(old_node.alias("one"), node.alias("other")), edges_per_task
    )
    old_keys = rekeys.select("table_name", col("old_key").alias("row_key"))
    new_keys = rekeys.select(
        *ROW_KEY_COLUMNS, struct(*CHANGE_ORDER, "row_key").alias("taken")
    )
    all_keys = (
        new_keys.unionByName(old_keys, allowMissingColumns=True)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.max("taken").alias("taken"))
    )
    members = materialize(
        all_keys.withColumn("node", node).join(components, "node"), "members"
    )
    groups = with_group_aggregates(
        members,
        ["component"],
        "node",
        group_key=PartialAggregate.min("row_key"),
        group_size=PartialAggregate.count(),
        last=PartialAggregate.max("taken"),
    )
    return groups.select(
        *ROW_KEY_COLUMNS,
        "group_key",
        "group_size",
        col("last.row_key").alias("current_key"),
    )


def find_duplicate_people(
    people: DataFrame, max_rows_per_phone: int = 5, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group people linked, directly or transitively, by a shared person ID or mobile number.

    A mobile number on more than ``max_rows_per_phone`` rows is ignored as a placeholder. Rows that
    share a value are each linked to the one with the smallest ``idcard``, rather than pairwise.
    """
    telephone = trim_text(col("telephone"))
    match_keys = people.select(
        "idcard",
        col("personid").cast("string"),
        when(matches(telephone, MOBILE_NUMBER), telephone).alias("telephone"),
    ).unpivot("idcard", ["personid", "telephone"], "kind", "mark")
    with_key_stats = with_group_aggregates(
        match_keys.dropna(subset="mark"),
        ["kind", "mark"],
        "idcard",
        sharers=PartialAggregate.count(),
        first=PartialAggregate.min("idcard"),
    )
    is_usable_key = (col("kind") == "personid") | (col("sharers") <= max_rows_per_phone)
    edges = (
        with_key_stats.filter(is_usable_key & (col("idcard") != col("first")))
        .select("idcard", "first")
        .toDF("one", "other")
    )
    groups = with_group_aggregates(
        connected_components(edges, edges_per_task),
        ["component"],
        "node",
        group_size=PartialAggregate.count(),
    )
    return groups.select(
        col("node").alias("idcard"),
        col("component").alias("group_idcard"),
        "group_size",
    )
