"""Operators that split hot keys across tasks return the same results as their single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    spark_partition_id,
    when,
    zeroifnull,
)

from feedgate.operators.components import connected_components
from feedgate.operators.identity import find_duplicate_people, find_rekeyed_groups
from feedgate.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    PartialAggregate,
    with_group_aggregates,
    with_running_aggregates,
)
from feedgate.plans.catalog import JOBS
from feedgate.plans.inputs import load_changes
from feedgate.session import create_local_df, session_settings
from feedgate.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.model.analysis_jobs import components
from tests.test_jobs import MODELS


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths: many partitions and no broadcast joins."""
    large_input_settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, large_input_settings):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows share one key and a tenth have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 40).when(row_id % 10 != 1, row_id % 83)
    return spark.range(3000).select(
        "id", key.alias("key"), when(row_id % 7 != 0, F.hash("id") % 100).alias("value")
    )


def test_running_aggregates_match_window_functions(as_if_large, lopsided):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = lopsided.select(
        "*",
        zeroifnull(
            F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lag("id").over(window),
        lead("id").over(window),
    )
    preceding_aggs = {
        "total": PartialAggregate.sum("value"),
        "previous": PartialAggregate.max("id"),
    }
    assert_same_rows(
        with_running_aggregates(
            lopsided,
            ["key"],
            ["id"],
            preceding_aggs,
            {"next": PartialAggregate.min("id")},
        ),
        expected_df,
    )


def test_group_aggregates_match_window_functions(as_if_large, lopsided):
    window = Window.partitionBy("key")
    result_df = with_group_aggregates(
        lopsided,
        ["key"],
        "id",
        size=PartialAggregate.count(),
        least=PartialAggregate.min("value"),
    )
    expected_df = lopsided.select(
        "id", count("*").over(window), F.min("value").over(window)
    )
    assert_same_rows(result_df.select("id", "size", "least"), expected_df)


@pytest.mark.parametrize("operator", ["running", "totals"])
def test_hot_key_is_spread_across_partitions(as_if_large, lopsided, operator):
    if operator == "running":
        result_df = with_running_aggregates(
            lopsided, ["key"], ["id"], {"size": PartialAggregate.count()}
        )
    else:
        result_df = with_group_aggregates(
            lopsided, ["key"], "id", size=PartialAggregate.count()
        )
    partition_ids = [
        row.task
        for row in result_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 40
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_connected_components_handles_long_chains_cycles_and_hubs_across_partitions(
    spark,
):
    rng = random.Random(3)
    nodes = [f"{number:04}" for number in rng.sample(range(10_000), 900)]
    chain = nodes[:300]
    cycle = nodes[300:350]
    leaves = nodes[350:700]
    remaining_nodes = nodes[700:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *(("hub", leaf) for leaf in leaves),
    ]
    edges += (
        [tuple(rng.choices(remaining_nodes, k=2)) for _ in range(120)]
        + edges[:20]
        + [("𠮷", "￮"), ("self", "self")]
    )
    edges_df = create_local_df(
        spark,
        ({"one": src, "other": dst} for src, dst in edges),
        "one string, other string",
    )
    expected = [(node, min(component)) for node, component in components(edges).items()]
    assert_same_rows(connected_components(edges_df, edges_per_task=60), expected)


@pytest.mark.parametrize(
    "name",
    [
        "validate_multi_table",
        "validate_typed_table",
        "rule_edit_impact",
        "stream_running_counts",
        "row_version_history",
        "change_sequence_audit",
        "stale_clean_rows",
        "settle_disputes",
        "stream_reject_repairs",
        "learn_range_rules",
        "rekeyed_row_groups",
        "duplicate_person_groups",
    ],
)
def test_jobs_match_reference_model_on_large_input_code_paths(
    spark, as_if_large, odd_world, name
):
    assert_same_rows(JOBS[name](spark, odd_world.data_dir), MODELS[name](odd_world))


def test_graph_jobs_match_reference_model_with_many_partitions(spark, odd_world):
    changes_df = load_changes(spark, odd_world.data_dir)
    people_df = read_table(spark, odd_world.data_dir, "baseinfo")
    assert_same_rows(
        find_rekeyed_groups(changes_df, edges_per_task=6),
        MODELS["rekeyed_row_groups"](odd_world),
    )
    assert_same_rows(
        find_duplicate_people(people_df, edges_per_task=12),
        MODELS["duplicate_person_groups"](odd_world),
    )
