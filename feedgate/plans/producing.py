"""Jobs that produce input for the checker: initial loads and synthetic test data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, map_values, size

from feedgate.functions.convert import convert
from feedgate.functions.times import timestamp_literal, seconds_between
from feedgate.operators import synthetic
from feedgate.operators.encoding import SourceTable, encode_changes, encode_snapshot
from feedgate.operators.envelope import decode
from feedgate.operators.person_profile import SEXES
from feedgate.operators.synthetic import ColumnSpec, Fault, OperationMix
from feedgate.plans.inputs import load_config
from feedgate.sinks.topics import FolderTopicSink
from feedgate.sources.tables import read_table
from feedgate.storage import (
    SharedPath,
    resolve_job_folder,
    new_output_folder,
    write_table,
)
from feedgate.streaming.rehearsal import (
    FaultPlan,
    FaultInjectionRun,
    build_fault_report,
)

FEED_START = datetime(2025, 3, 3)
SEED = 20250303

PERSON_SPECS = (
    ColumnSpec("personid", "sequence", "bigint"),
    ColumnSpec("idcard", "idcard"),
    ColumnSpec("name", "name"),
    ColumnSpec("sex", "random_select", values=SEXES),
    ColumnSpec("age", "random_int", "int", lowest=18, highest=80),
    ColumnSpec("birthdate", "birthdate", "timestamp_ntz"),
    ColumnSpec("telephone", "phone"),
    ColumnSpec("regdatetime", "recent_timestamp", "timestamp_ntz", days_back=365),
    ColumnSpec("updatetime", "current_timestamp", "timestamp_ntz"),
    ColumnSpec("citizen", "constant", "decimal(10,2)", value=1),
    ColumnSpec("creditscore", "random_double", "double", lowest=300, highest=700),
    ColumnSpec("photo", "empty", "binary"),
    ColumnSpec("token", "uuid"),
)

# Known invalid values for each validated person field.
PERSON_FAULTS = (
    Fault("sex", ("M", "F", "未知", "X", "", "male", "female", "1", "0")),
    Fault("age", (-5, 150, 200)),
    Fault("telephone", ("138123", "138abc12345", "12345678901")),
    Fault("bloodtype", ("A 型", "B 型", "C", "Rh", "", "Unknown")),
    Fault("creditscore", (-100, 1500)),
    Fault("housingareas", (-100,)),
)

# Order fields that a generated update may change, with their candidate values.
ORDER_UPDATES = {
    "quantity": range(1, 11),
    "status": ("pending", "paid", "shipped", "completed", "cancelled"),
}


def publish_tables_job(
    spark: SparkSession,
    data_dir: str,
    taken_at: datetime = FEED_START,
    output: str | None = None,
) -> DataFrame:
    """Publish people and orders as insert messages, one topic per table, and return the decoded messages."""
    people = encode_snapshot(
        read_table(spark, data_dir, "baseinfo"),
        SourceTable("baseinfo", "idcard"),
        taken_at,
    )
    orders = encode_snapshot(
        read_table(spark, data_dir, "orderinfo").distinct(),
        SourceTable("orderinfo", "orderid"),
        taken_at,
    )
    topics = FolderTopicSink(new_output_folder(spark, output, "initial-load"))
    topics.append(people.union(orders), batch_id=0)
    return decode(topics.read().withColumnRenamed("value", "msg_value")).select(
        "table_name",
        col("after")[col("key_fields")].alias("row_key"),
        col("topic").alias("out_topic"),
        col("key").alias("out_key"),
        col("msg_value").alias("out_value"),
        size("after").alias("cell_count"),
        size(array_compact(map_values("after"))).alias("filled_count"),
    )


def generate_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a synthetic people table with the real table's row count, for tests that must not use real data."""
    row_count = read_table(spark, data_dir, "baseinfo").count()
    return synthetic.generate_table(spark, row_count, PERSON_SPECS, seed, FEED_START)


def inject_faults(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Inject known invalid values into a few rows of the people table to test whether a rule set detects them."""
    corrupted = synthetic.inject_faults(
        read_table(spark, data_dir, "baseinfo"), "idcard", PERSON_FAULTS, seed
    )
    return corrupted.select(
        "idcard", "picked", "faults", *(fault.field for fault in PERSON_FAULTS)
    )


def fault_rehearsal_job(
    spark: SparkSession,
    data_dir: str,
    plan: FaultPlan = FaultPlan(PERSON_FAULTS, SEED),
    output: str | None = None,
) -> DataFrame:
    """Stream person records with injected faults through the checker and report which faults it detected.

    The result is written to ``report/rows`` in the job's folder, and per-field totals to ``report/fields``.
    """
    folder = resolve_job_folder(spark, output, "rehearsal")
    config = load_config(spark, data_dir, "rules", "settings")
    people = read_table(spark, data_dir, "baseinfo")
    outcomes = (
        FaultInjectionRun(
            folder, config, SourceTable("baseinfo", "idcard"), people, plan, FEED_START
        )
        .run()
        .outcomes()
    )

    def write_report(staging_dir: SharedPath) -> None:
        write_table(
            build_fault_report(
                write_table(outcomes, staging_dir / "rows"), plan.faults
            ),
            staging_dir / "fields",
        )

    (folder / "report").publish(write_report)
    return spark.read.schema(outcomes.schema).parquet(str(folder / "report" / "rows"))


def derive_changelog(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a consistent changelog of inserts, updates and deletes from the orders table."""
    orders = (
        read_table(spark, data_dir, "orderinfo")
        .select("orderid", *ORDER_UPDATES)
        .distinct()
    )
    return synthetic.derive_changelog(orders, "orderid", ORDER_UPDATES, seed).select(
        "after.orderid",
        "seq_no",
        "opcode",
        *(f"after.{field}" for field in ORDER_UPDATES),
        *(col("before")[field].alias(f"before_{field}") for field in ORDER_UPDATES),
    )


def publish_changelog_job(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable = SourceTable("orderinfo", "orderid"),
    updates: Mapping[str, Sequence[object]] = ORDER_UPDATES,
    stamped: str | None = "updatetime",
    mix: OperationMix = OperationMix(),
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Publish a table's derived inserts, updates and deletes with before images, and return the decoded messages.

    ``updates`` maps each updatable field to its candidate values. ``stamped`` names the column set to the update time.
    """
    rows = read_table(spark, data_dir, table.name).distinct()
    changes = synthetic.derive_changelog(rows, table.key, updates, seed, mix)
    topics = FolderTopicSink(new_output_folder(spark, output, "changelog"))
    topics.append(
        encode_changes(
            synthetic.with_change_times(changes, FEED_START, stamped), table
        ),
        batch_id=0,
    )
    column_types = dict(rows.dtypes)
    return decode(topics.read().withColumnRenamed("value", "msg_value")).select(
        convert(col("row_key"), column_types[table.key]).alias(table.key),
        (seconds_between(timestamp_literal(FEED_START), col("event_time")) + 1)
        .cast("int")
        .alias("seq_no"),
        "opcode",
        col("event_time").alias("changed_at"),
        *(
            convert(col("after")[field], column_types[field]).alias(field)
            for field in updates
        ),
        *(
            convert(col("before")[field], column_types[field]).alias(f"before_{field}")
            for field in updates
        ),
        col("topic").alias("out_topic"),
        col("key").alias("out_key"),
        col("msg_value").alias("out_value"),
    )
