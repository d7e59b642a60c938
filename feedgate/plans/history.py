"""Jobs that track the change history of source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.operators import changelog, identity
from feedgate.operators.envelope import decode_table
from feedgate.operators.references import Reference, audit_references
from feedgate.operators.verdicts import judge
from feedgate.plans.inputs import (
    load_rule_book,
    load_changes,
    load_feed,
    load_messages,
    load_stream_rule_book,
    load_verdicts,
)
from feedgate.sources.tables import read_table
from feedgate.storage import resolve_job_folder, new_output_folder, write_table
from feedgate.streaming.mirror import TableMirror

ORDER_BUYER = Reference(
    "orderinfo", "userid", parent_table="baseinfo", parent_field="idcard"
)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest field values of all non-deleted rows, across every table in the changelog."""
    return changelog.latest_state(load_changes(spark, data_dir))


def snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge valid changes into a copy of the people table in a single batch, quarantining rejects."""
    people = read_table(spark, data_dir, "baseinfo")
    mirror = TableMirror(
        new_output_folder(spark, output, "people"),
        load_rule_book(spark, data_dir),
        "baseinfo",
        "idcard",
        people,
    )
    mirror.process(load_messages(spark, data_dir), batch_id=0)
    mirror.compact()
    return mirror.result()


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream into a copy of the orders table, handling late and out-of-order changes."""
    orders = read_table(spark, data_dir, "orderinfo").distinct()
    folder = resolve_job_folder(spark, output, "orders")
    mirror = TableMirror(
        folder, load_stream_rule_book(spark, data_dir), "orderinfo", "orderid", orders
    )
    return mirror.run(load_feed(data_dir)).result()


def row_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every accepted version of each source row with its values, and return the validity intervals."""
    history = changelog.build_version_history(load_verdicts(spark, data_dir))
    return write_table(history, new_output_folder(spark, output, "row-history")).drop(
        "field_values"
    )


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values."""
    return changelog.changed_fields(load_changes(spark, data_dir))


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signs of lost or out-of-order changes: duplicate inserts, changes after deletes, before-image mismatches."""
    return changelog.find_sequence_anomalies(load_changes(spark, data_dir))


def stale_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose latest change was rejected, leaving the clean copy stale or missing."""
    return changelog.find_stale_rows(load_verdicts(spark, data_dir))


def rekeyed_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current and previous keys of a row by tracing its key updates."""
    return identity.find_rekeyed_groups(load_changes(spark, data_dir))


def duplicate_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate person records, which row-level rules cannot detect."""
    return identity.find_duplicate_people(read_table(spark, data_dir, "baseinfo"))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted order's buyer existed in the clean people data when the order changed."""
    changes = decode_table(
        load_messages(spark, data_dir), ORDER_BUYER.table, ORDER_BUYER.parent_table
    )
    people = read_table(spark, data_dir, ORDER_BUYER.parent_table)
    audited = audit_references(
        judge(changes, load_rule_book(spark, data_dir)), ORDER_BUYER, people
    )
    orders = audited.toDF(
        "msg_id", "userid", "buyer_state", "buyer_msg_id", "held_back"
    )
    return orders.replace("unset", "no_buyer", "buyer_state")
