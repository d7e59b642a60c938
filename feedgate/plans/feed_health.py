"""Jobs that compute feed health metrics: totals, rates, incidents and latency."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgate.functions.times import timestamp_literal
from feedgate.operators import changelog, estimates, statistics
from feedgate.operators.risk import RiskModel, train_risk_model
from feedgate.operators.verdicts import filter_rule_checked
from feedgate.plans.inputs import (
    load_changes,
    load_feed,
    load_stream_rule_book,
    load_verdicts,
)
from feedgate.sources.tables import read_table
from feedgate.storage import resolve_job_folder, new_output_folder
from feedgate.streaming.counts import Fleet, HourlyStats, RunningCounts
from feedgate.streaming.incidents import RejectAlerts, RejectBursts, RejectRepairs
from feedgate.streaming.resends import MessageDeduplicator


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, valid and invalid messages per topic in the landed feed, including topics no task reads."""
    return statistics.run_totals(load_verdicts(spark, data_dir), "topic")


def stream_running_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the entire stream and return the cumulative counts of valid and invalid messages."""
    job = RunningCounts(
        resolve_job_folder(spark, output, "running-counts"),
        load_stream_rule_book(spark, data_dir),
    )
    return job.run(load_feed(data_dir)).result()


def checker_fleet_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a validation task for every configured topic and return each task's totals from the status table."""
    job = Fleet(
        resolve_job_folder(spark, output, "fleet"),
        load_stream_rule_book(spark, data_dir),
    )
    return job.run(load_feed(data_dir)).result()


def _load_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.hourly_stats(load_verdicts(spark, data_dir))


def quality_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, reject rate and error counts for each person field, by table and arrival hour."""
    return _load_hourly_stats(spark, data_dir).drop(
        "id", "created_time", "updated_time"
    )


def quality_stats_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert statistics from the streaming feed into a copy of the stored hourly statistics."""
    existing_stats = read_table(spark, data_dir, "quality_stats")
    job = HourlyStats(
        resolve_job_folder(spark, output, "hourly-stats"),
        load_stream_rule_book(spark, data_dir),
        existing_stats,
    )
    return job.run(load_feed(data_dir)).result().drop("id")


def reject_rate_anomalies(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 3, 3)
) -> DataFrame:
    """Score hourly reject rates against each table's baseline, computed from historical statistics."""
    baseline_rates = statistics.compute_baseline_rates(
        read_table(spark, data_dir, "quality_stats"), learn_before
    )
    return statistics.score_rate_anomalies(
        _load_hourly_stats(spark, data_dir), baseline_rates
    )


def reject_risk_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2025, 3, 8),
    output: str | None = None,
) -> DataFrame:
    """Train a model of reject risk by source on verdicts before ``learn_before``, save it and score the rest."""
    verdicts = filter_rule_checked(load_verdicts(spark, data_dir))
    folder = new_output_folder(spark, output, "risk-model")
    is_training_row = col("received_at") < timestamp_literal(learn_before)
    train_risk_model(verdicts.filter(is_training_row), folder)
    scored = RiskModel.load(folder).score(verdicts.filter(~is_training_row))
    return scored.select("msg_id", (~col("success")).alias("rejected"), "risk")


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rejects per topic over six-hour windows that slide hourly, and flag high reject rates."""
    job = RejectAlerts(
        resolve_job_folder(spark, output, "alerts"),
        load_stream_rule_book(spark, data_dir),
    )
    return job.run(load_feed(data_dir)).result()


def stream_reject_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each field's rule failures into bursts so that a bad release is reported as a single incident."""
    job = RejectBursts(
        resolve_job_folder(spark, output, "bursts"),
        load_stream_rule_book(spark, data_dir),
    )
    return job.run(load_feed(data_dir)).result()


def stream_reject_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each reject to the valid change that repaired its row within a day, and report the time to repair."""
    job = RejectRepairs(
        resolve_job_folder(spark, output, "repairs"),
        load_stream_rule_book(spark, data_dir),
    )
    return job.run(load_feed(data_dir)).result()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate messages resent by producers so that each change is emitted once."""
    job = MessageDeduplicator(resolve_job_folder(spark, output, "resends")).run(
        load_feed(data_dir)
    )
    return job.result().select("topic", "msg_key", "msg_value", "msg_id")


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in each topic partition to check that the landed feed is complete."""
    return changelog.offset_gaps(read_table(spark, data_dir, "cdc_messages"))


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of changed and rejected source rows, per table and day and overall."""
    return estimates.distinct_rows(load_verdicts(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per source database: exact counts and maximum, approximate percentiles."""
    return estimates.arrival_lag(load_changes(spark, data_dir, values=False))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: source rows that each account for roughly 0.5% or more of all changes."""
    return estimates.find_hot_keys(load_changes(spark, data_dir))
