"""Physical plan properties that do not affect results but determine the cost on a large feed."""

import pytest
from pyspark.sql.functions import col

from feedgate.operators.verdicts import validate_messages
from feedgate.plans.catalog import JOBS
from feedgate.plans.inputs import load_rule_book, load_messages
from feedgate.session import session_settings
from tests.builders import book, rule


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def many_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        yield


def test_validation_parses_once_in_jvm_without_shuffling_messages(
    spark, sample_dir, plan_of, many_splits
):
    verdicts_df = validate_messages(
        load_messages(spark, sample_dir), load_rule_book(spark, sample_dir).snapshot()
    )
    predicate = (
        (col("topic") == "mixed-topic")
        & (col("stage") == "rules")
        & (col("opcode") == "U")
    )
    plan = plan_of(
        verdicts_df.filter(predicate).select("msg_id", "row_key", "error_summary")
    )
    assert (plan.count("from_json("), plan.count("zip_with(")) == (1, 1)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert "EqualTo(topic,mixed-topic)" in plan
    assert "ReadSchema: struct<msg_id:bigint,topic:string,msg_value:string>" in plan


def test_plan_size_does_not_grow_with_table_count(spark, sample_dir, plan_of):
    def get_plan_size(num_tables):
        rules = book(
            spark,
            [
                rule("code", "regex", f"t{n}", regex_pattern=f"x{n}")
                for n in range(num_tables)
            ],
        ).snapshot()
        return len(plan_of(validate_messages(load_messages(spark, sample_dir), rules)))

    assert get_plan_size(2000) < 1.1 * get_plan_size(2)


@pytest.mark.parametrize(
    "name",
    [
        "extract_fields",
        "schema_drift",
        "field_profile",
        "latest_state",
        "rule_edit_impact",
        "approx_distinct_rows",
    ],
)
def test_jobs_parse_the_feed_once(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("name", ["top_bad_values", "reject_review_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    lines = plan_of(JOBS[name](spark, sample_dir)).splitlines()
    assert any("row_number()" in line and line.endswith("Partial") for line in lines)


def test_dashboard_prunes_raw_messages_and_avoids_full_sort_of_rejects(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["monitor_dashboard_job"](spark, sample_dir))
    assert "raw_data" not in plan
    assert plan.count(") TakeOrderedAndProject") == 3
