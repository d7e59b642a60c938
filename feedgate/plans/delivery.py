"""Jobs that write the configurable checker's results to topics, tables and databases."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    lit,
    when,
)

from feedgate.config.connections import Connections, read_connections
from feedgate.operators.layouts import (
    QUARANTINE_COLUMNS,
    StoredTable,
    get_stored_tables,
)
from feedgate.operators.profiling import column_counts
from feedgate.operators.reports import invalid_total
from feedgate.operators.routing import out_topic, to_topic_messages
from feedgate.operators.statistics import source_topic_names
from feedgate.operators.verdicts import stage_from_message, strip_reason
from feedgate.plans.inputs import (
    load_rule_book,
    load_feed,
    load_full_rule_book,
    load_stream_rule_book,
    load_verdicts,
)
from feedgate.session import as_struct, create_empty_df
from feedgate.sinks.jdbc import embedded_database
from feedgate.sinks.topics import FolderTopicSink
from feedgate.sinks.warehouse import TARGET_COLUMN, ParquetWarehouse
from feedgate.sources.feeds import KafkaFeed
from feedgate.sources.tables import (
    ORDERS_SCHEMA,
    PERSON_CHANGE_SCHEMA,
    read_table,
    table_path,
)
from feedgate.storage import SharedPath, resolve_job_folder, new_output_folder
from feedgate.streaming.backfill import Backfill
from feedgate.streaming.checker import Checker, Outputs, create_tables
from feedgate.streaming.inventory import filled_fields, stored_rows
from feedgate.streaming.refresh import WatchedEdits
from feedgate.streaming.single_table import SingleTableChecker, TableLoader

DELETE_TOPIC = "mytopic-delete"
CONNECTIONS_SETTING = "spark.feedgate.connectionFile"


def list_deliveries(checker: Checker) -> DataFrame:
    """Return the ``msg_id``, ``sink`` and ``target`` of every row in a checker's default output folders."""
    outputs = checker.outputs
    table_rows = outputs.clean.read_across("id bigint").union(
        outputs.quarantine.read_across("id bigint")
    )
    published = outputs.topics.read().select(
        "msg_id", lit("topic").alias("sink"), col("topic").alias("target")
    )
    return published.union(table_rows.select("id", lit("table"), "target"))


def reconcile_outputs(checker: Checker) -> DataFrame:
    """Join each task's totals from the status table with the actual counts in its topics, tables and dashboard."""
    outputs = checker.outputs
    is_valid = from_json("value", "success boolean")["success"]
    deliveries = (
        outputs.topics.read()
        .select(
            "msg_id",
            when(is_valid, "published_valid")
            .otherwise("published_invalid")
            .alias("place"),
        )
        .union(outputs.clean.read_across("id bigint").select("id", lit("clean_count")))
        .union(
            outputs.quarantine.read_across("id bigint").select(
                "id", lit("quarantine_count")
            )
        )
    )
    pivot_values = [
        "published_valid",
        "published_invalid",
        "clean_count",
        "quarantine_count",
    ]
    message_tasks = checker.verdicts.entries().select(
        "msg_id", col("topic").alias("task_id")
    )
    sink_counts = (
        deliveries.join(message_tasks, "msg_id")
        .groupBy("task_id")
        .pivot("place", pivot_values)
        .count()
    )
    dashboard_counts = invalid_total(checker.verdicts.rejects(), "topic").toDF(
        "task_id", "dashboard_rejects"
    )
    status = checker.task_status().drop("table_count", "last_received_at")
    return (
        status.join(sink_counts, "task_id", "left")
        .join(dashboard_counts, "task_id", "left")
        .fillna(0)
    )


def configurable_checker_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main streaming job on the feed and list the topics and tables each message was written to."""
    checker = Checker(
        resolve_job_folder(spark, output, "checker"),
        load_full_rule_book(spark, data_dir),
    ).run(load_feed(data_dir))
    return list_deliveries(checker).join(
        checker.verdicts.read().select("msg_id", "table_name", "stage"), "msg_id"
    )


def monitored_checker_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, write and count in one stream with live rule updates, then reconcile task totals with the outputs."""
    folder = resolve_job_folder(spark, output, "monitored-checker")
    edit_log = SharedPath(spark, table_path(data_dir, "rule_edits"))
    config = WatchedEdits(
        load_rule_book(spark, data_dir, "rules", "settings", "fields"),
        edit_log,
        folder / "edits",
    )
    feed = replace(load_feed(data_dir), topics=source_topic_names(config.book))
    return reconcile_outputs(Checker(folder, config).run(feed))


def rule_backfill_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the output tables with the latest rule edits and list each row's previous and current target.

    The feed is first written to ``output``. Any earlier run there is resumed so that the output is complete.
    """
    folder = resolve_job_folder(spark, output, "backfill")
    rule_book = load_full_rule_book(spark, data_dir)
    outputs = Outputs.under(folder)
    outputs = (
        outputs if outputs.topics.folder.exists() else replace(outputs, topics=None)
    )
    Checker(folder, rule_book, outputs).run(load_feed(data_dir))
    decisions = Backfill(
        folder, rule_book.with_edits(read_table(spark, data_dir, "rule_edits"))
    ).run()
    previous_target = coalesce("previous_target", "target").alias("previous_target")
    rows = (
        stored_rows(outputs)
        .withColumnRenamed("id", "msg_id")
        .join(decisions, "msg_id", "left")
    )
    return rows.select(
        "msg_id",
        "edit_id",
        previous_target,
        "target",
        "filled_fields",
        "rule_description",
    )


def single_table_checker_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate only the people table's changes in the multi-table feed, while still reporting malformed messages."""
    rule_book = load_stream_rule_book(spark, data_dir, "rules")
    job = SingleTableChecker(
        resolve_job_folder(spark, output, "single-table"),
        rule_book,
        "baseinfo",
        PERSON_CHANGE_SCHEMA,
    )
    job.run(load_feed(data_dir))
    invalid = job.invalid.read().select(
        "id", lit("invalid"), "table_name", "stage", "error_fields"
    )
    valid = job.valid.read().select(
        "id", *map(lit, ("valid", job.table.name, "ok", None))
    )
    return invalid.union(valid).toDF(
        "msg_id", "target", "table_name", "stage", "error_fields"
    )


def unchecked_table_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append order changes to a typed table without applying field rules, quarantining schema mismatches."""
    loader = TableLoader(
        resolve_job_folder(spark, output, "order-load"), "orderinfo", ORDERS_SCHEMA
    ).run(load_feed(data_dir))
    loaded = loader.warehouse.read(loader.table)
    return loaded.select(
        col("id").alias("msg_id"), "opcode", *as_struct(ORDERS_SCHEMA).names
    )


def _read_published_messages(topics: FolderTopicSink, verdict_schema: str) -> DataFrame:
    """Read the messages of all topics, parsing the JSON fields in ``verdict_schema`` into a ``verdict`` struct."""
    messages = topics.read().withColumn(
        "verdict", from_json("value", verdict_schema, {"mode": "FAILFAST"})
    )
    return messages.withColumnsRenamed(
        {name: f"out_{name}" for name in ("topic", "key", "value")}
    )


def topic_sinks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every verdict as JSON to its table's valid or invalid topic, preserving the message key."""
    topics = FolderTopicSink(new_output_folder(spark, output, "topics"))
    topics.append(
        to_topic_messages(load_verdicts(spark, data_dir), out_topic()), batch_id=0
    )
    verdict_schema = "message string, ruleDescription string, validationSummary struct<errorDetails string>"
    return _read_published_messages(topics, verdict_schema).select(
        "msg_id",
        "out_topic",
        "out_key",
        "out_value",
        strip_reason(col("verdict.message")).alias("message"),
        col("verdict.ruleDescription").alias("rule_description"),
        col("verdict.validationSummary.errorDetails").alias("error_details"),
    )


def route_by_opcode(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str = "opcode = 'D'",
    topic: str = DELETE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Publish verdicts matching ``condition`` to a dedicated topic; defaults to all deletes, valid or not.

    A streaming checker does the same alongside its other outputs through ``Outputs.branches``.
    """
    matching_verdicts = load_verdicts(spark, data_dir).filter(condition)
    topics = FolderTopicSink(new_output_folder(spark, output, "topics"))
    topics.append(to_topic_messages(matching_verdicts, lit(topic)), batch_id=0)
    return _read_published_messages(
        topics, "tableName string, message string, success boolean"
    ).select(
        "msg_id",
        "out_topic",
        "out_key",
        col("verdict.tableName").alias("table_name"),
        stage_from_message(col("verdict.message")).alias("stage"),
        "verdict.success",
    )


def auto_create_tables(
    spark: SparkSession,
    data_dir: str,
    business_only: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Create any missing clean and quarantine tables required by the settings, and describe all tables.

    With ``business_only``, create a single table per source table instead, with only its declared columns and key.
    """
    rule_book = load_rule_book(spark, data_dir, "settings", "fields")
    warehouse = ParquetWarehouse(resolve_job_folder(spark, output, "tables"))
    if business_only:
        for table in get_stored_tables(rule_book):
            if table.auto_create:
                warehouse.ensure(table.name, table.business_layout)
    else:
        create_tables(rule_book, Outputs(clean=warehouse, quarantine=warehouse))
    return warehouse.describe()


def _run_table_sinks(
    spark: SparkSession, data_dir: str, output: str | None, clean: bool
) -> tuple[Outputs, list[StoredTable]]:
    """Run the checker with table sinks only: the quarantine sink, plus the clean sink if ``clean`` is true."""
    folder = resolve_job_folder(spark, output, "tables")
    rule_book = load_full_rule_book(spark, data_dir)
    outputs = Outputs(
        clean=ParquetWarehouse(folder / "clean") if clean else None,
        quarantine=ParquetWarehouse(folder / "quarantine"),
    )
    Checker(folder, rule_book, outputs).run(load_feed(data_dir))
    return outputs, [
        table for table in get_stored_tables(rule_book) if table.is_written
    ]


def valid_table_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid changes to a typed table per source table and return per-column counts."""
    outputs, tables = _run_table_sinks(spark, data_dir, output, clean=True)
    for table in tables:
        outputs.clean.ensure(table.name, table.clean_layout)
    table_names = [table.name for table in tables]
    return column_counts(
        outputs.clean.read_by_layout(table_names),
        TARGET_COLUMN,
        outputs.clean.describe(table_names),
    )


def quarantine_table_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append rejects to a quarantine table per source table and list the disputes with populated field counts."""
    outputs, tables = _run_table_sinks(spark, data_dir, output, clean=False)
    table_names = sorted(
        {table.quarantine_name for table in tables}.intersection(
            outputs.quarantine.names()
        )
    )
    metadata_columns = as_struct(QUARANTINE_COLUMNS).names
    quarantine_dfs = outputs.quarantine.read_by_layout(table_names)
    dispute_dfs = (
        df.select("id", TARGET_COLUMN, filled_fields(df), *metadata_columns)
        for df in quarantine_dfs
    )
    empty_df = create_empty_df(
        spark, f"id bigint, target string, filled_fields int, {QUARANTINE_COLUMNS}"
    )
    return reduce(DataFrame.union, dispute_dfs, empty_df)


def _embedded_connections(spark: SparkSession) -> Connections:
    if connection_file := spark.conf.get(CONNECTIONS_SETTING, None):
        return read_connections(SharedPath(spark, connection_file))
    return Connections(
        clean=embedded_database(spark), quarantine=embedded_database(spark)
    )


def broker_to_database_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the checker on a Kafka feed, writing clean and quarantined rows to separate databases.

    ``spark.feedgate.connectionFile`` sets the connection file. If no broker is configured, the landed
    feed is read instead. Without the file, a single-process session uses two embedded databases visible
    only to that process. The result has row and distinct ID counts per table to expose duplicates.
    """
    connections = _embedded_connections(spark)
    rule_book = load_full_rule_book(spark, data_dir)
    folder = resolve_job_folder(spark, output, "database-checker")
    outputs = Outputs.under(folder, connections)
    feed = (
        KafkaFeed(connections.broker, topics=source_topic_names(rule_book))
        if connections.broker
        else load_feed(data_dir)
    )
    Checker(folder, rule_book, outputs).run(feed)
    table_dfs = (
        warehouse.read(name).select(lit(database), lit(name), "id")
        for database, warehouse in (
            ("clean", outputs.clean),
            ("quarantine", outputs.quarantine),
        )
        for name in warehouse.names()
    )
    rows = reduce(
        DataFrame.union,
        table_dfs,
        create_empty_df(spark, "database string, target string, id bigint"),
    )
    return rows.groupBy("database", "target").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("message_count"),
        F.min("id").alias("first_msg_id"),
        F.max("id").alias("last_msg_id"),
    )
