"""Jobs that report on stored rejects, statistics and disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.operators import disputes, reports
from feedgate.operators.envelope import decode_table
from feedgate.operators.verdicts import judge
from feedgate.plans.inputs import load_rule_book, load_messages
from feedgate.sources.results import ResultTables
from feedgate.sources.tables import read_table
from feedgate.storage import new_output_folder, write_table

PERSON_REJECTS_QUESTION = """
    SELECT idcard,
           count(rejected_at) AS reject_count,
           max(rejected_at) AS last_rejected_at,
           count(is_open) AS dispute_count,
           count(CASE WHEN is_open THEN 1 END) AS open_count
    FROM (SELECT idcard, log_timestamp AS rejected_at, NULL AS is_open FROM invalid_data
          UNION ALL
          SELECT idcard, NULL, dispute_settlement_time IS NULL FROM e_baseinfo)
    WHERE idcard IS NOT NULL
    GROUP BY idcard
"""


def _load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invalid_data")


def monitor_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard: total, opcodes, top tables, error types, latest statistics and latest rejects."""
    return reports.dashboard(
        _load_rejects(spark, data_dir), read_table(spark, data_dir, "quality_stats")
    )


def results_sql(
    spark: SparkSession, data_dir: str, sql: str = PERSON_REJECTS_QUESTION
) -> DataFrame:
    """Run ``sql`` against the stored result tables; the default counts rejects and open disputes per person."""
    return ResultTables.in_folder(spark, data_dir).sql(sql)


def invalid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored rejects."""
    return reports.invalid_total(_load_rejects(spark, data_dir))


def invalid_by_opcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rejects by opcode, highest count first."""
    return reports.invalid_by(_load_rejects(spark, data_dir), "opcode")


def top_invalid_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tables with the most stored rejects."""
    return reports.invalid_by(_load_rejects(spark, data_dir), "table_name", limit=5)


def invalid_by_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rejects for each of six error types; a reject counts toward every type it matches."""
    return reports.invalid_by_error_type(_load_rejects(spark, data_dir))


def invalid_by_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rejects by error type, assigning each to exactly one so that the counts sum to the total."""
    return reports.invalid_by_first_error(_load_rejects(spark, data_dir))


def invalid_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rejects by day, newest first."""
    return reports.invalid_by_day(_load_rejects(spark, data_dir))


def invalid_by_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each failure summary in the daily reject logs, and the files that contain it."""
    return reports.invalid_by_summary(read_table(spark, data_dir, "reject_log"))


def recent_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent stored rejects."""
    return reports.recent_invalid(_load_rejects(spark, data_dir))


def recent_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the stored hourly statistics."""
    return reports.recent_quality_stats(read_table(spark, data_dir, "quality_stats"))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of 20 rejects per failure type so that data stewards also review rare failures."""
    return reports.sample_by_failure(_load_rejects(spark, data_dir))


def compact_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored rejects to a new table, removing duplicates caused by replays."""
    deduplicated = reports.deduplicate_rejects(_load_rejects(spark, data_dir))
    compacted = write_table(
        deduplicated, new_output_folder(spark, output, "compacted-rejects")
    )
    return compacted.select(
        "id",
        "record_key",
        "table_name",
        "log_timestamp",
        "copy_count",
        "last_logged_at",
    )


def settle_disputes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the people quarantine table, resolving open disputes for anyone with a later valid change."""
    verdicts = judge(
        decode_table(load_messages(spark, data_dir), "baseinfo"),
        load_rule_book(spark, data_dir),
    )
    resolved = disputes.resolve_disputes(
        read_table(spark, data_dir, "e_baseinfo"), verdicts, "idcard"
    )
    updated = write_table(resolved, new_output_folder(spark, output, "disputes"))
    return updated.select(
        "id", "idcard", "state", "dispute_settlement_time", "settled_by"
    )


def dispute_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quarantine backlog and dispute resolution time by department and reason."""
    return disputes.summarize_backlog(read_table(spark, data_dir, "e_baseinfo"))
