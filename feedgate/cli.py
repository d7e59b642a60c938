"""Check change feeds against data-quality rules, and report on the results."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedgate.config.connections import Connections, read_connections
from feedgate.config.model import CheckerConfig, ConfigError
from feedgate.config.yaml_files import CONNECTION_FILE, ConfigFiles
from feedgate.functions.identity_numbers import identity_number_problem
from feedgate.operators.encoding import SourceTable, to_landed_messages, encode_snapshot
from feedgate.operators.person_profile import PERSON_FIELDS
from feedgate.operators.reports import (
    DETAIL_KEYWORDS,
    FIELD_KEYWORDS,
    dashboard_sections,
)
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.statistics import source_topic_names
from feedgate.plans.catalog import JOBS
from feedgate.session import build_session, create_empty_df
from feedgate.sinks.jdbc import JdbcWarehouse
from feedgate.sinks.topics import KafkaTopicSink
from feedgate.sinks.warehouse import ParquetWarehouse, filter_by_log_date, with_log_date
from feedgate.sources.feeds import START_POSITIONS, Feed, FileFeed, KafkaFeed
from feedgate.sources.results import ResultTable, ResultTables
from feedgate.sources.tables import TABLE_SCHEMAS
from feedgate.storage import SharedPath, new_output_folder, write_table
from feedgate.streaming.backfill import Backfill
from feedgate.streaming.checker import (
    Checker,
    Outputs,
    checker_ledger,
    configured_checker,
)
from feedgate.streaming.cluster import CheckerCluster
from feedgate.streaming.compaction import Compaction, LogCompaction, PeriodicCompaction
from feedgate.streaming.counts import (
    BatchTotals,
    Fleet,
    HourlyStats,
    RunningCounts,
    hourly_table,
)
from feedgate.streaming.fixed_checker import FixedChecker
from feedgate.streaming.incidents import RejectAlerts, RejectBursts, RejectRepairs
from feedgate.streaming.publisher import TablePublisher, utc_now
from feedgate.streaming.rehearsal import (
    FaultPlan,
    FaultInjectionRun,
    build_fault_report,
)

BUILT_IN_CHECKS = {"identity_number": identity_number_problem}

MONITOR_CLASSES = {
    "totals": RunningCounts,
    "tasks": Fleet,
    "hourly": HourlyStats,
    "alerts": RejectAlerts,
    "bursts": RejectBursts,
    "repairs": RejectRepairs,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _path(spark: SparkSession, location: str | None) -> SharedPath | None:
    return SharedPath(spark, location) if location else None


def _load_connections(spark: SparkSession, args: argparse.Namespace) -> Connections:
    """From ``--connections``, or else from the configuration folder's own connection file."""
    if args.connections:
        return read_connections(SharedPath(spark, args.connections), dict(args.alias))
    folder = _path(spark, getattr(args, "config_dir", None))
    if folder and (folder / CONNECTION_FILE).exists():
        return read_connections(folder / CONNECTION_FILE, dict(args.alias))
    return Connections()


def _create_feed(args: argparse.Namespace, connections: Connections) -> Feed:
    subscription = {
        "topics": [args.topic] if args.topic else None,
        "start": args.start or Feed.start,
    }
    if args.feed:
        return FileFeed(
            args.feed, options={"recursiveFileLookup": "true"}, **subscription
        )
    if connections.broker:
        return KafkaFeed(connections.broker, **subscription)
    raise ConfigError("give --feed, or a connection file that names a broker")


def _rule_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "checks": BUILT_IN_CHECKS,
        "all_rules": args.all_rules,
        "use_templates": args.templates,
    }


def _load_config(spark: SparkSession, args: argparse.Namespace) -> CheckerConfig:
    """The configuration folder as it is now."""
    files = ConfigFiles(SharedPath(spark, args.config_dir), aliases=dict(args.alias))
    return replace(files.load(), **_rule_options(args))


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.show, truncate=False)


def _make_batch_callback(
    folder: SharedPath, args: argparse.Namespace
) -> Callable[[BatchTotals], None]:
    steps = [print] if args.follow else []
    if args.compact_every is not None:
        logs = (
            []
            if args.compact_logs is None
            else [LogCompaction(folder, args.compact_logs)]
        )
        steps.append(PeriodicCompaction(args.compact_every, Compaction(folder), *logs))
    elif args.compact_logs is not None:
        raise ConfigError("--compact-logs needs --compact-every")

    def on_batch(totals: BatchTotals) -> None:
        for step in steps:
            step(totals)

    return on_batch


def _run_stream(
    job: Checker | FixedChecker, feed: Feed, args: argparse.Namespace
) -> None:
    job.on_batch = _make_batch_callback(SharedPath(job.spark, args.output), args)
    job.start(feed, args.follow).awaitTermination()
    _show(job.counts.read(), args)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a feed against the rules in YAML files and deliver every change."""
    places = (
        _path(spark, location)
        for location in (args.config_dir, args.schema, args.rules)
    )
    files = ConfigFiles(*places, aliases=dict(args.alias))
    connections = _load_connections(spark, args)
    folder = SharedPath(spark, args.output)
    feed = _create_feed(args, connections)
    outputs = Outputs.under(folder, connections)
    if args.member:
        cluster = CheckerCluster(folder, connections)
        folder = cluster.member_folder(args.member)
        feed = cluster.share(feed)
        outputs = cluster.outputs(args.member)
    outputs = replace(
        outputs, branches={topic: expr(condition) for topic, condition in args.branch}
    )
    checker, feed = configured_checker(
        files, feed, folder, args.topic, outputs, args.start, **_rule_options(args)
    )
    _run_stream(checker, replace(feed, partitions=args.partitions), args)


def check_people(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the six built-in person checks to a feed."""
    connections = _load_connections(spark, args)
    folder = SharedPath(spark, args.output)
    fields = [field for field in PERSON_FIELDS if field not in args.skip]
    topics = KafkaTopicSink(connections.broker) if connections.broker else None
    audit = (
        JdbcWarehouse(spark, connections.quarantine) if connections.quarantine else None
    )
    _run_stream(
        FixedChecker(folder, fields, topics, audit),
        _create_feed(args, connections),
        args,
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep counts, statistics or incidents of a feed current, under the YAML rules as they are at its start."""
    book = RuleBook.compile(spark, _load_config(spark, args)).snapshot()
    feed = _create_feed(args, _load_connections(spark, args))
    job = MONITOR_CLASSES[args.monitor](
        SharedPath(spark, args.output) / args.monitor, book
    )
    job.start(
        replace(feed, topics=feed.topics or source_topic_names(book)), args.follow
    ).awaitTermination()
    _show(job.result(), args)


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.load(args.table, args.format, header=True, inferSchema=True)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table as insert messages, once or as files are added to it."""
    rows = _read_source(spark, args)
    table = SourceTable(args.name, args.key, args.database, topic=args.topic)
    broker = _load_connections(spark, args).broker
    now = utc_now()
    if not args.output and (args.follow or not broker):
        raise ConfigError(
            "give --output"
            if args.follow
            else "give --output, or a connection file that names a broker"
        )
    if args.follow:
        publisher = TablePublisher(
            SharedPath(spark, args.output), table, broker and KafkaTopicSink(broker)
        )
        growing = spark.readStream.load(
            args.table, args.format, rows.schema, header=True
        )
        publisher.start(growing, args.follow).awaitTermination()
    elif args.output:
        to_landed_messages(encode_snapshot(rows, table, now), now).write.parquet(
            args.output, mode="append"
        )
    else:
        KafkaTopicSink(broker).append(encode_snapshot(rows, table, now), batch_id=0)


def rehearse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a table with injected faults through the checker, and count per field what the rules caught."""
    plan = FaultPlan.read(SharedPath(spark, args.faults))
    table = SourceTable(args.name, args.key)
    folder = SharedPath(spark, args.output)
    rows = _read_source(spark, args)
    outcomes = (
        FaultInjectionRun(
            folder, _load_config(spark, args), table, rows, plan, utc_now()
        )
        .run()
        .outcomes()
    )
    _show(build_fault_report(outcomes, plan.faults), args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the batches in a checker's Parquet tables into a few files per day. The checker may keep running."""
    folder = SharedPath(spark, args.data)
    merged = Compaction(folder).run()
    print(f"merged {merged.batches} batch folders into {merged.days} days of tables")
    if args.compact_logs is not None:
        print(
            f"merged {LogCompaction(folder, args.compact_logs).run()} batch folders of topics and reject logs"
        )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge a checker's stored rows again under the YAML rules as they are now, and move those that changed."""
    book = RuleBook.compile(spark, _load_config(spark, args)).snapshot()
    print(
        f"judged {Backfill(SharedPath(spark, args.data), book).run().count()} stored rows again"
    )


def _load_result_tables(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    """The tables of a data folder, with all that the other commands wrote there or to the databases."""
    folder = SharedPath(spark, args.data)
    outputs = Outputs.under(folder, _load_connections(spark, args))
    audit = ParquetWarehouse(folder / "audit")
    results = ResultTables.in_folder(
        spark, args.data, outputs.clean, outputs.quarantine, audit
    )
    if (folder / "hourly").exists():
        results.tables["quality_stats"] = ResultTable(
            hourly_table(folder / "hourly").read
        )
    return results


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the dashboard of either checker's rejects, and of any hourly statistics."""
    folder = SharedPath(spark, args.data)
    stored = _load_result_tables(spark, args).tables
    ledger = checker_ledger(folder)
    audit = ParquetWarehouse(folder / "audit")
    if ledger.folder.exists():
        rejects = ledger.rejects(args.since)
        keywords = FIELD_KEYWORDS
    elif "invalid_data" in audit.names():
        rejects = audit.read("invalid_data", args.since)
        keywords = DETAIL_KEYWORDS
    elif "invalid_data" in stored:
        rejects = filter_by_log_date(
            with_log_date(stored["invalid_data"].read()), args.since
        )
        keywords = DETAIL_KEYWORDS
    else:
        raise ConfigError(
            f"{args.data} holds neither a checker's verdicts nor the table invalid_data"
        )
    has_stats = "quality_stats" in stored
    stats = (
        stored["quality_stats"].read()
        if has_stats
        else create_empty_df(spark, TABLE_SCHEMAS["quality_stats"])
    )
    sections = dashboard_sections(rejects, stats, keywords)
    if unknown := set(args.section) - sections.keys():
        raise ConfigError(
            f"there is no section {unknown.pop()}; choose from {', '.join(sections)}"
        )
    for name in args.section or sections:
        _show(sections[name].orderBy("line_no"), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the stored result tables, or list them."""
    results = _load_result_tables(spark, args)
    if args.text:
        _show(results.sql(args.text), args)
    else:
        print("\n".join(results.names()))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder."""
    job = JOBS[args.job]
    if not args.output:
        _show(job(spark, args.data), args)
    elif "output" in inspect.signature(job).parameters:
        _show(job(spark, args.data, output=args.output), args)
    else:
        _show(
            write_table(
                job(spark, args.data), new_output_folder(spark, args.output, args.job)
            ),
            args,
        )


def _format_job_list() -> str:
    return "jobs:\n" + "\n".join(
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, **options: object) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, **options
        )
        own.set_defaults(command=command)
        return own

    configured, fixed, watcher, publisher = map(
        add, (check, check_people, watch, publish)
    )
    rehearser, compactor, corrector, board, query = map(
        add, (rehearse, compact, backfill, dashboard, sql)
    )
    runner = add(
        run,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )

    configured.add_argument(
        "-c", "--config-dir", help="folder with app-config.yaml, schemas/ and rules/"
    )
    configured.add_argument(
        "-s", "--schema", help="schema file or folder to use instead"
    )
    configured.add_argument("-r", "--rules", help="rule file or folder to use instead")
    configured.add_argument(
        "--member",
        help="this checker's name among several that share the output folder",
    )
    configured.add_argument(
        "--partitions",
        nargs="+",
        type=int,
        help="read only these partitions of each topic",
    )
    configured.add_argument(
        "--branch",
        nargs=2,
        action="append",
        default=[],
        metavar=("TOPIC", "CONDITION"),
        help="also publish the verdicts that meet a SQL condition to this topic",
    )
    watcher.add_argument(
        "monitor",
        choices=MONITOR_CLASSES,
        help="what to keep, in a subfolder of this name",
    )
    fixed.add_argument(
        "--skip",
        nargs="+",
        default=(),
        choices=PERSON_FIELDS,
        help="checks to switch off",
    )
    publisher.add_argument(
        "-o",
        "--output",
        help="land the messages in this folder instead of sending them",
    )
    publisher.add_argument(
        "--database", default=SourceTable.database, help="its database's name"
    )
    publisher.add_argument("-t", "--topic", help="default: NAME-topic")
    rehearser.add_argument(
        "--faults",
        required=True,
        help="YAML file with the seed and each field's bad values",
    )
    rehearser.add_argument(
        "-o", "--output", required=True, help="folder for the feed and the verdicts"
    )
    board.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="read only rejects from this day on",
    )
    board.add_argument(
        "--section", nargs="+", default=(), help="show only these sections"
    )
    query.add_argument(
        "text", nargs="?", help="Spark SQL; leave out to list the tables"
    )
    runner.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    runner.add_argument(
        "-o",
        "--output",
        help="folder for the job's outputs, or for its result if it writes none",
    )

    for own in (publisher, rehearser):
        own.add_argument("table", help="the table's file or folder")
        own.add_argument(
            "--format",
            default="parquet",
            help="a format that Spark reads; CSV needs a header",
        )
        own.add_argument(
            "--name", required=True, help="the table's name in the messages"
        )
        own.add_argument("--key", required=True, help="its key column")
    for own in (watcher, rehearser, corrector):
        own.add_argument(
            "-c",
            "--config-dir",
            required=True,
            help="the checker's configuration folder",
        )
    for own in (configured, watcher, rehearser, corrector):
        own.add_argument(
            "--all-rules",
            action="store_true",
            help="apply every enabled rule on a field",
        )
        own.add_argument(
            "--templates",
            action="store_true",
            help="word errors with the rules' own messages",
        )
    for own in (configured, fixed):
        own.add_argument(
            "--compact-every",
            type=int,
            metavar="BATCHES",
            help="merge the tables' batches this often",
        )
    for own in (configured, fixed, compactor):
        own.add_argument(
            "--compact-logs",
            nargs="?",
            type=int,
            const=0,
            metavar="KEEP",
            help="also merge topic folders and the reject log, but for so many of their newest batches",
        )
    for own in (configured, fixed, watcher, publisher):
        own.add_argument(
            "--follow",
            nargs="?",
            const="1 second",
            metavar="INTERVAL",
            help="keep running",
        )
    for own in (configured, fixed, watcher):
        own.add_argument(
            "--feed", help="landed Parquet messages to read instead of a broker"
        )
        own.add_argument("-t", "--topic", help="read only this topic")
        own.add_argument(
            "--start",
            choices=START_POSITIONS,
            help="where a new job begins; by default the earliest",
        )
        own.add_argument(
            "-o",
            "--output",
            required=True,
            help="folder for outputs and saved progress",
        )
    for own in (configured, fixed, watcher, publisher, board, query):
        own.add_argument(
            "--connections", help="YAML file that names the broker and the databases"
        )
    for own in (
        configured,
        fixed,
        watcher,
        publisher,
        rehearser,
        corrector,
        board,
        query,
    ):
        own.add_argument(
            "--alias",
            nargs=2,
            action="append",
            default=[],
            metavar=("YOURS", "OURS"),
            help="read a table setting or a section of the connection file under another name",
        )
    for own in (compactor, corrector, board, query, runner):
        own.add_argument("--data", required=True, help="folder of Parquet tables")
    for own in (configured, fixed, watcher, rehearser, board, query, runner):
        own.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ConfigError, FileExistsError) as error:
        print(f"feedgate: {error}", file=sys.stderr)
        return 2
    return 0
