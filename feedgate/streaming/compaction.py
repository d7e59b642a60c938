"""Compact a long-running checker's output batches into a few files per log date or topic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from feedgate.config.model import ConfigError
from feedgate.functions.text import quoted_name
from feedgate.operators.skew import LookupTable
from feedgate.session import create_local_df, run_concurrently
from feedgate.sinks.batches import BATCH_COLUMN
from feedgate.sinks.logs import PARTITION_COLUMN, BatchLog
from feedgate.sinks.reject_log import RejectLog
from feedgate.sinks.rewrites import Rewrite, RewriteManager
from feedgate.sinks.topics import FolderTopicSink
from feedgate.sinks.warehouse import (
    FULL_BATCH,
    LOG_DATE_COLUMN,
    MERGED_BATCH,
    TARGET_COLUMN,
    ParquetWarehouse,
    partition_path,
)
from feedgate.storage import SharedPath
from feedgate.streaming.cluster import CheckerCluster
from feedgate.streaming.counts import BatchTotals

# A file is full at this many raw payload bytes (about a tenth of that size in Parquet) or this many rows.
FILE_BYTES = 1 << 30
FILE_ROWS = 20_000_000
# One task reads and writes a whole file, so a file of poorly compressible data is full at this on-disk size.
FILE_STORED_BYTES = 320 << 20

# Subfolders where the checkers and the loader store their tables.
WAREHOUSES = ("clean", "quarantine", "verdicts", "audit", "tables")

_FILE_PLAN = f"{BATCH_COLUMN} bigint, first_task bigint, files bigint"


@dataclass(frozen=True)
class CompactionResult:
    """The number of batch folders merged and (table, log date) partitions written by a compaction."""

    batches: int = 0
    days: int = 0


class Compaction:
    """Compacts the batches of all tables under a job's ``folder``. Safe to use while the job is running.

    Each log date partition with new rows is rewritten from those rows and its one partially filled file. Full files
    and other dates are untouched, so the cost scales with the data added since the last run. All column values
    are preserved. Each table records the highest compacted batch ID per writer, so replaying a batch
    adds no duplicates. An interrupted run is completed by the next run.
    """

    def __init__(
        self,
        folder: SharedPath,
        file_bytes: int = FILE_BYTES,
        warehouses: Sequence[str] = WAREHOUSES,
    ):
        self.spark = folder.spark
        self.file_bytes = file_bytes
        self.rewrites = RewriteManager(folder)
        self.warehouses = [ParquetWarehouse(folder / name) for name in warehouses]

    def run(self) -> CompactionResult:
        """Compact all pending batches. Nothing is written if there are none."""
        self.rewrites.finish_interrupted()
        merges, partition_counts, batch_count = [], [], 0
        for warehouse in self.warehouses:
            pending_batches = warehouse.loose_batches()
            warehouse.remember(pending_batches)
            batch_count += sum(map(len, pending_batches.values()))
            for table_group in warehouse.by_layout(pending_batches):
                merges.append(
                    partial(
                        self._merge,
                        warehouse,
                        {name: pending_batches[name] for name in table_group},
                    )
                )

        def prepare(rewrite: Rewrite) -> None:
            partition_counts.extend(
                run_concurrently(
                    self.spark, (partial(merge, rewrite) for merge in merges)
                )
            )

        if merges:
            self.rewrites.run(prepare)
        return CompactionResult(batch_count, sum(partition_counts))

    def _merge(
        self,
        warehouse: ParquetWarehouse,
        batches: dict[str, list[int]],
        rewrite: Rewrite,
    ) -> int:
        """Stage compacted files for tables sharing a schema and return the number of (table, log date) partitions."""
        source_paths = {
            name: list(map(partition_path, batch_ids))
            for name, batch_ids in batches.items()
        }
        for name, log_date in (
            warehouse.read_parts(source_paths, "raw_data string")
            .select(TARGET_COLUMN, LOG_DATE_COLUMN)
            .distinct()
            .collect()
        ):
            if (
                warehouse.location(name) / partition_path(MERGED_BATCH, log_date)
            ).exists():
                source_paths[name].append(partition_path(MERGED_BATCH, log_date))
        for name, paths in source_paths.items():
            rewrite.retire(warehouse.location(name), paths)
        payloads_df = warehouse.read_parts(source_paths, "raw_data string")
        estimates = _estimate_file_counts(
            payloads_df, [TARGET_COLUMN, LOG_DATE_COLUMN], "raw_data", self.file_bytes
        )
        if estimates:
            source_df = warehouse.read_parts(
                source_paths, warehouse.layout(estimates[0][TARGET_COLUMN])
            )
            rewrite.add(
                warehouse,
                _repartition_for_files(
                    source_df, estimates, [TARGET_COLUMN, BATCH_COLUMN, LOG_DATE_COLUMN]
                ),
            )
        return len(estimates)


class LogCompaction:
    """Compacts the reject log and topic folders under ``folder``, including the topic folders of cluster members.

    Each topic and each reject log date is compacted like a table's date partition in :class:`Compaction`. Incremental
    consumers still need recent batch folders, so the latest ``keep_batches`` batches of each log are left uncompacted.
    """

    def __init__(
        self, folder: SharedPath, keep_batches: int = 0, file_bytes: int = FILE_BYTES
    ):
        if keep_batches < 0:
            raise ConfigError("the number of batches to keep cannot be negative")
        self.folder = folder
        self.keep_batches = keep_batches
        self.file_bytes = file_bytes
        self.rewrites = RewriteManager(folder)

    def _logs(self) -> list[BatchLog]:
        job_folders = self.folder, *CheckerCluster(self.folder).member_folders()
        return [
            RejectLog(self.folder / "reject_log").lines,
            *(FolderTopicSink(folder / "topics") for folder in job_folders),
        ]

    def run(self) -> int:
        """Compact the eligible batches and return their count. Nothing is written if there are none."""
        self.rewrites.finish_interrupted()
        batches_by_log = {
            log: batches
            for log in self._logs()
            if (batches := log.loose_batches()[: -self.keep_batches or None])
        }

        def prepare(rewrite: Rewrite) -> None:
            run_concurrently(
                self.folder.spark,
                (
                    partial(self._merge, *item, rewrite)
                    for item in batches_by_log.items()
                ),
            )

        if batches_by_log:
            self.rewrites.run(prepare)
        return sum(map(len, batches_by_log.values()))

    def _merge(self, log: BatchLog, batches: list[int], rewrite: Rewrite) -> None:
        log.remember(batches[-1])
        source_paths, merged_path = list(map(partition_path, batches)), partition_path(
            MERGED_BATCH
        )
        affected_partitions = {
            partition
            for (partition,) in log.read_parts(source_paths)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }
        source_paths += [
            f"{merged_path}/{partition.name}"
            for partition in (log.folder / merged_path).children()
            if partition.name in affected_partitions
        ]
        rewrite.retire(log.folder, source_paths)
        if affected_partitions:
            source_df = log.read_parts(source_paths).drop(PARTITION_COLUMN)
            estimates = _estimate_file_counts(
                source_df, [log.key], "value", self.file_bytes
            )
            rewrite.add_to_log(
                log,
                _repartition_for_files(source_df, estimates, [BATCH_COLUMN, log.key]),
            )


class PeriodicCompaction:
    """A checker ``on_batch`` callback that runs ``compactions`` every ``batch_interval`` batches, without a scheduler.

    Compactions run before the batch is committed to the checkpoint. After a crash, the batch is replayed idempotently
    and completes them. If several checkers share a folder, only one may compact it.
    """

    def __init__(self, batch_interval: int, *compactions: Compaction | LogCompaction):
        if batch_interval < 1:
            raise ConfigError(
                "there must be at least one batch between two compactions"
            )
        self.every = batch_interval
        self.compactions = compactions

    def __call__(self, totals: BatchTotals) -> None:
        if (totals.batch_id + 1) % self.every == 0:
            for compaction in self.compactions:
                compaction.run()


def _estimate_file_counts(
    rows: DataFrame, keys: list[str], text: str, file_bytes: int
) -> list[Row]:
    """Group stored ``rows`` by ``keys`` and return each group's estimated fractional file count as ``fill``."""
    file_stats_df = rows.groupBy(
        *keys, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        zeroifnull(F.sum(octet_length(text))).alias("text_bytes"),
        count("*").alias("row_count"),
    )
    text_bytes = F.sum("text_bytes")
    stored_bytes = least(F.sum("file_size"), text_bytes)
    file_count = greatest(
        text_bytes / file_bytes,
        stored_bytes / FILE_STORED_BYTES,
        F.sum("row_count") / FILE_ROWS,
    )
    return file_stats_df.groupBy(*keys).agg(file_count.alias("fill")).collect()


def _repartition_for_files(
    rows: DataFrame, groups: list[Row], partition_columns: list[str]
) -> DataFrame:
    """Repartition each group's rows evenly across ``fill`` output files, rounded down to a minimum of one.

    Each full file gets its own task. Partial files share one task per full file's worth of data, plus one per core.
    ``partition_columns`` contains the grouping keys and ``BATCH_COLUMN``, which this function adds.
    """
    spark = rows.sparkSession
    keys = [name for name in partition_columns if name != BATCH_COLUMN]
    partial_fills = [group.fill for group in groups if group.fill < 1]
    shared_tasks = min(
        len(partial_fills),
        int(sum(partial_fills)) + spark.sparkContext.defaultParallelism,
    )
    plan, task_count = [], shared_tasks
    for index, group in enumerate(sorted(groups, key=lambda group: group.fill)):
        full_files = int(group.fill)
        batch_id, first_task, file_count = (
            (FULL_BATCH, task_count, full_files)
            if full_files
            else (MERGED_BATCH, index % shared_tasks, 1)
        )
        plan.append(
            {key: group[key] for key in keys}
            | {BATCH_COLUMN: batch_id, "first_task": first_task, "files": file_count}
        )
        task_count += full_files
    data_columns = rows.drop(*keys).columns
    packed_df = rows.select(*keys, struct(*map(quoted_name, data_columns)).alias("row"))
    packed_df = packed_df.withColumn("lot", xxhash64(col("row")[data_columns[0]]))
    plan_df = create_local_df(
        spark, plan, f"{rows.select(keys).schema.toDDL()}, {_FILE_PLAN}"
    )
    lookup = LookupTable(plan_df, keys, len(repr(plan).encode()))
    partition_id = col("first_task") + pmod("lot", "files")
    repartitioned_df = lookup.attach(packed_df, spread_by="lot").repartitionById(
        task_count, partition_id.cast("int")
    )
    # Sorting by ID improves compression and lets ID lookups skip most row groups.
    return repartitioned_df.sortWithinPartitions(
        *partition_columns, col("row")[data_columns[0]]
    ).select("row.*", *partition_columns)
