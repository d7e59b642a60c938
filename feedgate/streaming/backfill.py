"""Backfill a checker's output tables after its rules are edited."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from feedgate.config.model import ConfigError
from feedgate.functions.text import quoted_name
from feedgate.operators.layouts import CATCH_ALLS, UNROUTED_INVALID, get_stored_tables
from feedgate.operators.routing import WORKING_COLUMNS, dispute_description, with_routes
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.verdicts import validate_messages
from feedgate.session import run_concurrently
from feedgate.sinks.batches import BATCH_COLUMN
from feedgate.sinks.rewrites import Rewrite, RewriteManager
from feedgate.sinks.warehouse import (
    FILE_COLUMN,
    MOVED_BATCH,
    TARGET_COLUMN,
    batch_id_from_path,
    with_log_date,
)
from feedgate.sources.feeds import scale_shuffle_partitions, measure_total_bytes
from feedgate.storage import SharedPath, materialize, temporary_copies
from feedgate.streaming.checker import Outputs, Target, checker_ledger, table_targets
from feedgate.streaming.cluster import CheckerCluster
from feedgate.streaming.job import has_uncommitted_batch

DECISIONS_SCHEMA = "msg_id bigint, edit_id bigint, previous_target string"

_STORED_COLUMNS = "id bigint, raw_data string, log_timestamp timestamp_ntz, rule_description string, error_summary string"


class Backfill:
    """Revalidates stored rows and moves each to the table that ``rule_book`` now routes it to.

    If the rule book has edits, only rows of the edited tables are revalidated; otherwise all rows are. ``folder``
    belongs to a checker or checker cluster with Parquet outputs. A row that remains in quarantine gets updated
    rejection reasons and retains the values entered by data stewards. Nothing is republished, and the ledger and
    totals still reflect the original verdicts.

    Only files containing a changed row are rewritten, each within its original batch, so a replay of that batch
    is still detected. Payload size is measured before joins to scale the number of shuffle partitions.
    An interrupted run is completed by the next run.
    """

    def __init__(self, folder: SharedPath, rule_book: RuleBook):
        self.folder = folder
        self.book = rule_book
        self.spark = folder.spark
        self.outputs = Outputs.under(folder)
        self.rewrites = RewriteManager(folder)

    def run(self) -> DataFrame:
        """Resume an interrupted backfill or run a new one. Return one ``DECISIONS_SCHEMA`` row per revalidated row.

        Raises :class:`ConfigError` if a batch is uncommitted, because the backfill would miss its unwritten rows.
        """
        rewrite_folder = self.rewrites.finish_interrupted()
        if not (rewrite_folder and (rewrite_folder / "decisions").exists()):
            for checker_folder in (
                self.folder,
                *CheckerCluster(self.folder).member_folders(),
            ):
                if has_uncommitted_batch(checker_folder):
                    raise ConfigError(
                        f"the checker in {checker_folder} is within a batch; let it finish that first"
                    )
            rewrite_folder = self.rewrites.run(self._prepare)
        return self.spark.read.schema(DECISIONS_SCHEMA).parquet(
            str(rewrite_folder / "decisions")
        )

    def _concerned_targets(self) -> set[str]:
        tables = get_stored_tables(self.book)
        if self.book.edits:
            edited_tables = {
                row.table_name
                for row in self.book.edits.rows.select("table_name")
                .distinct()
                .collect()
            }
            tables = [table for table in tables if table.name in edited_tables]
        return {
            *CATCH_ALLS,
            *(name for table in tables for name in (table.name, table.quarantine_name)),
        }

    def _judged_again(self) -> DataFrame:
        """Revalidate stored rows, returning their source files, new routes and whether route or reasons ``changed``."""
        affected_targets = self._concerned_targets()
        warehouses = (self.outputs.clean, self.outputs.quarantine)
        stored_dfs = (
            warehouse.read_files(
                affected_targets.intersection(warehouse.names()), _STORED_COLUMNS
            )
            for warehouse in warehouses
        )
        column_mapping = {
            "id": "msg_id",
            "raw_data": "msg_value",
            "log_timestamp": "received_at",
            "rule_description": "previous_description",
            "error_summary": "previous_summary",
            TARGET_COLUMN: "previous_target",
        }
        routed_df = with_routes(
            validate_messages(
                reduce(DataFrame.union, stored_dfs).withColumnsRenamed(column_mapping),
                self.book,
            )
        )
        reasons_changed = (
            when(col("accepted"), False)
            .when(
                col("target") == UNROUTED_INVALID,
                ~col("error_summary").eqNullSafe(col("previous_summary")),
            )
            .otherwise(
                ~dispute_description("disputed_fields").eqNullSafe(
                    col("previous_description")
                )
            )
        )
        revalidated_df = routed_df.dropna(
            subset=["target", "edit_id"] if self.book.edits else ["target"]
        )
        is_changed = (col("target") != col("previous_target")) | reasons_changed
        null_if_unchanged = {
            name: when(col("changed"), col(name))
            for name in ("msg_value", "after", FILE_COLUMN)
        }
        return (
            revalidated_df.withColumn("changed", is_changed)
            .withColumns(null_if_unchanged)
            .drop(*WORKING_COLUMNS)
        )

    def _prepare(self, rewrite: Rewrite) -> None:
        with temporary_copies():
            revalidated_df = materialize(self._judged_again(), "judged-again")
            revalidated_df.select("msg_id", "edit_id", "previous_target").write.parquet(
                str(rewrite.folder / "decisions")
            )
            keys_df = checker_ledger(self.folder).entries().select("msg_id", "msg_key")
            changes_df = (
                revalidated_df.filter("changed")
                .join(keys_df, "msg_id", "left")
                .withColumnRenamed("target", TARGET_COLUMN)
            )
            with scale_shuffle_partitions(
                self.spark,
                measure_total_bytes(revalidated_df.filter("changed"))
                + measure_total_bytes(keys_df),
            ):
                changes_df, files_by_table = materialize(
                    changes_df, "changes"
                ), defaultdict(set)
            for source, file, destination in (
                changes_df.select("previous_target", FILE_COLUMN, TARGET_COLUMN)
                .distinct()
                .collect()
            ):
                files_by_table[source].add(file)
                files_by_table.setdefault(destination, set())
            targets, writes, total_bytes = table_targets(self.book, self.outputs), [], 0
            for warehouse in (self.outputs.clean, self.outputs.quarantine):
                table_names = [
                    name
                    for name in files_by_table
                    if targets[name].warehouse is warehouse
                ]
                for name in table_names:
                    warehouse.ensure(name, targets[name].layout)
                    rewrite.retire(warehouse.location(name), files_by_table[name])
                payloads_df = warehouse.read_parts(
                    {name: files_by_table[name] for name in table_names},
                    "record_key string, raw_data string",
                )
                total_bytes += measure_total_bytes(
                    payloads_df.withColumnsRenamed(
                        {"record_key": "msg_key", "raw_data": "msg_value"}
                    )
                )
                for table_group in warehouse.by_layout(table_names):
                    corrected_df = _apply_corrections(
                        {name: files_by_table[name] for name in table_group},
                        targets[table_group[0]],
                        changes_df,
                    )
                    writes.append(partial(rewrite.add, warehouse, corrected_df))
            with scale_shuffle_partitions(self.spark, total_bytes):
                run_concurrently(self.spark, writes)


def _apply_corrections(
    files_by_table: dict[str, set[str]], target: Target, changes_df: DataFrame
) -> DataFrame:
    """Apply changes to files of tables sharing a schema: drop outgoing rows, update reasons and add incoming rows."""
    table_names = list(files_by_table)
    stored_df = target.warehouse.read_parts(
        files_by_table, target.warehouse.layout(table_names[0]), with_file=True
    )
    stored_df = stored_df.withColumn(BATCH_COLUMN, batch_id_from_path()).drop(
        FILE_COLUMN
    )
    stays_quarantined = (col(TARGET_COLUMN) == col("previous_target")) & ~col(
        TARGET_COLUMN
    ).isin(*CATCH_ALLS)
    source_changes_df = changes_df.filter(col("previous_target").isin(table_names))
    updates_df = source_changes_df.select(
        "msg_id",
        when(stays_quarantined, dispute_description("disputed_fields")).alias("reason"),
    )
    columns = {name: stored_df[quoted_name(name)] for name in stored_df.columns}
    if "rule_description" in columns:
        columns["rule_description"] = coalesce(
            updates_df.reason, columns["rule_description"]
        )
    joined_df = stored_df.join(updates_df, columns["id"] == updates_df.msg_id, "left")
    retained_df = (
        joined_df.filter(updates_df.msg_id.isNull() | updates_df.reason.isNotNull())
        .select(*columns.values())
        .toDF(*columns)
    )
    incoming_df = target.shape(
        changes_df.filter(col(TARGET_COLUMN).isin(table_names) & ~stays_quarantined),
        keep=[TARGET_COLUMN],
    )
    incoming_df = with_log_date(incoming_df).withColumn(BATCH_COLUMN, lit(MOVED_BATCH))
    return retained_df.unionByName(incoming_df, allowMissingColumns=True)
