"""Compare every job that has an exact result with the brute-force reference model or its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from feedgate.operators.changelog import build_version_history
from feedgate.operators.disputes import resolve_disputes
from feedgate.operators.reports import deduplicate_rejects
from feedgate.plans import sql
from feedgate.plans.catalog import JOBS
from feedgate.plans.inputs import load_rule_book, load_messages, load_verdicts
from feedgate.sources.tables import read_table
from feedgate.streaming.mirror import TableMirror
from tests.compare import (
    assert_same_rows,
    format_schema,
    load_expected_schemas,
    collect_rows,
)
from tests.model import analysis_jobs, verdict_jobs

MODELS = {
    name: model
    for name, model in (vars(verdict_jobs) | vars(analysis_jobs)).items()
    if name in JOBS
}

EXPECTED_SCHEMAS = load_expected_schemas(Path(__file__).with_name("job_columns.txt"))

STATEMENTS = {
    "changed_fields": "changed_fields",
    "check_envelope": "check_envelope",
    "checker_fleet_job": "checker_fleet_job",
    "compact_rejects": "compact_rejects",
    "decode_envelope": "decode_envelope",
    "dispute_backlog": "dispute_backlog",
    "extract_fields": "extract_fields",
    "invalid_by_day": "invalid_by_day",
    "invalid_by_error_type": "invalid_by_error_type",
    "invalid_by_first_error": "invalid_by_first_error",
    "invalid_by_opcode": "invalid_by_opcode",
    "invalid_by_summary": "invalid_by_summary",
    "invalid_total": "invalid_total",
    "latest_state": "latest_state",
    "message_templates": "message_templates",
    "monitor_dashboard_job": "dashboard",
    "offset_gap_audit": "offset_gaps",
    "recent_invalid": "recent_invalid",
    "recent_quality_stats": "recent_quality_stats",
    "referential_integrity_audit": "buyers_at_order_time",
    "results_sql": "person_rejects_and_disputes",
    "route_by_opcode": "route_by_opcode",
    "row_version_history": "row_version_history",
    "rule_enum": "rule_enum",
    "rule_length": "rule_length",
    "rule_not_null": "rule_not_null",
    "rule_range": "rule_range",
    "rule_regex": "rule_regex",
    "run_totals": "run_totals",
    "settle_disputes": "settle_disputes",
    "stage_summary": "stage_summary",
    "stream_reject_alerts": "stream_reject_alerts",
    "stream_reject_bursts": "stream_reject_bursts",
    "stream_reject_repairs": "stream_reject_repairs",
    "stream_running_counts": "stream_running_counts",
    "table_census": "table_census",
    "top_bad_values": "top_bad_values",
    "top_invalid_tables": "top_invalid_tables",
    "validate_multi_table": "validate_multi_table",
}

# Columns whose exact values are unspecified. Other tests cover them.
OPEN_COLUMNS = {
    "reject_malformed": ["reason"],
    "topic_sinks": ["out_value"],
    "fixed_verdict_json": ["verdict"],
    "stream_drop_resends": ["msg_id"],
}


@pytest.fixture(scope="module")
def results(request, spark, world):
    """Map each job the selected tests need to a future of its rows. Small jobs mostly wait, so run them in parallel."""

    def run_job(name):
        result_df = JOBS[name](spark, world.data_dir)
        assert format_schema(result_df) == EXPECTED_SCHEMAS[name]
        return collect_rows(result_df.drop(*OPEN_COLUMNS.get(name, ())))

    job_names = (
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_reference_model(results, world, name):
    assert_same_rows(results[name].result(), MODELS[name](world))


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - MODELS.keys() - STATEMENTS.keys())
)
def test_job_without_exact_result_has_expected_schema(spark, empty_dir, name):
    assert format_schema(JOBS[name](spark, empty_dir)) == EXPECTED_SCHEMAS[name]


def test_deduplicate_rejects_is_idempotent(spark, odd_dir):
    deduplicated_df = deduplicate_rejects(read_table(spark, odd_dir, "invalid_data"))
    assert_same_rows(deduplicate_rejects(deduplicated_df), deduplicated_df)


def test_resolve_disputes_is_idempotent_and_only_updates_settlement_time(
    spark, odd_dir
):
    disputes_df = read_table(spark, odd_dir, "e_baseinfo")
    verdicts_df = load_verdicts(spark, odd_dir)
    resolved_df = resolve_disputes(disputes_df, verdicts_df, "idcard").select(
        disputes_df.columns
    )
    assert_same_rows(
        resolve_disputes(resolved_df, verdicts_df, "idcard").select(
            disputes_df.columns
        ),
        resolved_df,
    )
    assert_same_rows(
        resolved_df.drop("dispute_settlement_time"),
        disputes_df.drop("dispute_settlement_time"),
    )


def test_mirror_merge_is_idempotent(spark, odd_world, folder):
    data_dir = odd_world.data_dir
    people_df = read_table(spark, data_dir, "baseinfo")
    mirror = TableMirror(
        folder, load_rule_book(spark, data_dir), "baseinfo", "idcard", people_df
    )
    for batch_id in range(2):
        mirror.process(load_messages(spark, data_dir), batch_id)
    assert_same_rows(mirror.result(), analysis_jobs.snapshot_merge(odd_world))


def test_version_field_values_match_after_images(spark, odd_world):
    after_images = {c.msg_id: c.after for c in odd_world.changes}
    versions = build_version_history(load_verdicts(spark, odd_world.data_dir)).collect()
    assert versions and all(
        version.field_values == after_images[version.msg_id] for version in versions
    )
