"""Streaming jobs that maintain running totals for a feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from feedgate.operators import statistics
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.verdicts import validate_messages
from feedgate.session import create_empty_df
from feedgate.sinks.batches import BatchTable
from feedgate.sinks.upserts import UpsertTable
from feedgate.sources.feeds import Feed
from feedgate.storage import SharedPath
from feedgate.streaming.job import ForeachBatchJob, CountingJob, FeedJob

COUNTS_SCHEMA = "status string, message_count bigint"
_COUNT_COLUMNS = ("processed_count", "valid_count", "invalid_count")
_TOTALS_SCHEMA = "processed_count bigint, valid_count bigint, invalid_count bigint, last_received_at timestamp_ntz"
TASK_STATUS_SCHEMA = f"task_id string, table_count bigint, {_TOTALS_SCHEMA}"
POSITIONS_SCHEMA = (
    "topic string, partition_no int, message_count bigint, first_offset bigint, last_offset bigint, "
    "null_keys bigint, value_bytes bigint"
)


def _sum_totals() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_received_at").alias("last_received_at"),
    ]


def task_status(tasks_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return one ``TASK_STATUS_SCHEMA`` row per task with its topic's totals, or zeros if the task is idle."""
    count_columns = (zeroifnull(name).alias(name) for name in _COUNT_COLUMNS)
    return tasks_df.join(totals_df, "topic", "left").select(
        col("topic").alias("task_id"), "table_count", *count_columns, "last_received_at"
    )


@dataclass(frozen=True)
class BatchTotals:
    """Message counts reported for one batch. A batch that is replayed after a crash is reported again."""

    batch_id: int
    processed_count: int
    valid_count: int
    invalid_count: int

    @classmethod
    def observed(
        cls, verdicts_df: DataFrame, batch_id: int, write: Callable[[DataFrame], bool]
    ) -> BatchTotals:
        """Observe counts during ``write``, or aggregate them separately if it returns False (write skipped)."""
        aggregates = statistics.message_count_aggregates()
        observation = Observation()
        metrics = (
            observation.get
            if write(verdicts_df.observe(observation, *aggregates))
            else None
        )
        return cls(
            batch_id, **(metrics or verdicts_df.agg(*aggregates).first().asDict())
        )


class BatchCounts:
    """Per-topic totals for a job that validates inside ``foreachBatch``, where Spark keeps no streaming state."""

    def __init__(self, folder: SharedPath):
        self._table = UpsertTable(folder, f"topic string, {_TOTALS_SCHEMA}", self._sum)

    @staticmethod
    def _sum(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("topic").agg(*_sum_totals())

    def add(self, verdicts_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals unless it has already been counted."""
        self._table.upsert(statistics.run_totals(verdicts_df, "topic"), batch_id)

    def by_topic(self) -> DataFrame:
        """Return the cumulative totals for each ``topic`` with at least one message."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return the cumulative ``message_count`` for each ``status``, omitting zero counts."""
        totals_df = self.by_topic().agg(
            *(F.sum(f"{status}_count").alias(status) for status in ("valid", "invalid"))
        )
        return totals_df.unpivot([], None, "status", "message_count").filter(
            col("message_count") > 0
        )


class RunningCounts(CountingJob):
    """Maintains cumulative valid and invalid message counts, appending them to ``counts`` after every batch.

    Per-batch totals are reported in the query progress as the observed metrics ``totals``.
    """

    output_mode = "complete"

    def __init__(self, folder: SharedPath, rule_book: RuleBook):
        super().__init__(folder)
        self.book = rule_book
        self.counts = BatchTable(folder / "counts", COUNTS_SCHEMA)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        verdicts_df = validate_messages(messages_df, self.book).select("success")
        return statistics.status_counts(
            verdicts_df.observe("totals", *statistics.message_count_aggregates())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self.counts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest totals."""
        return self.counts.read_latest()


class Fleet(ForeachBatchJob):
    """Runs one validation task per topic with an enabled table and records each task's totals in a status table.

    All tasks share one streaming query, so adding tables requires no extra processes and a high-volume topic is
    distributed across the cluster. This job only counts; a checker maintains the same totals while writing its outputs.
    """

    def __init__(self, folder: SharedPath, rule_book: RuleBook):
        super().__init__(folder)
        self.book = rule_book
        self._status = UpsertTable(folder / "status", TASK_STATUS_SCHEMA, self._sum)
        tasks = statistics.source_topics(rule_book).toArrow().sort_by("setting_id")
        self._topics = tasks["topic"].to_pylist()
        self._tasks = self.spark.createDataFrame(tasks)

    @staticmethod
    def _sum(status_df: DataFrame) -> DataFrame:
        return status_df.groupBy("task_id").agg(
            F.max("table_count").alias("table_count"), *_sum_totals()
        )

    def start(self, feed: Feed, interval: str | None = "1 second") -> StreamingQuery:
        """Start the query on the tasks' topics only. On the first start, initialize every task as idle."""
        self._status.load(
            task_status(
                self._tasks,
                create_empty_df(self.spark, f"topic string, {_TOTALS_SCHEMA}"),
            )
        )
        return super().start(replace(feed, topics=self._topics), interval)

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        totals_df = statistics.run_totals(
            validate_messages(messages_df, self.book), "topic"
        )
        self._status.upsert(task_status(self._tasks, totals_df), batch_id)

    def result(self) -> DataFrame:
        """Return the latest totals for each task, including idle tasks."""
        return self._status.read()


def hourly_table(folder: SharedPath) -> UpsertTable:
    """Return the statistics table that an :class:`HourlyStats` job maintains under ``folder``."""
    return UpsertTable(
        folder / "quality_stats",
        statistics.HOURLY_SCHEMA,
        statistics.merge_hourly_stats,
    )


class HourlyStats(ForeachBatchJob):
    """Maintains hourly data quality statistics in ``table``. Late messages always count toward their original hour."""

    def __init__(
        self, folder: SharedPath, rule_book: RuleBook, stored: DataFrame | None = None
    ):
        super().__init__(folder)
        self.book = rule_book
        self.table = hourly_table(folder)
        if stored is not None:
            self.table.load(statistics.cast_counts_to_long(stored))

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            statistics.hourly_stats(validate_messages(messages_df, self.book)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the statistics as of the latest batch."""
        return self.table.read()


class PartitionOffsets(FeedJob):
    """Records in ``table`` the offset range and volume that a subscription has consumed from each topic partition."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.table = UpsertTable(folder / "positions", POSITIONS_SCHEMA, self._merge)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            "topic",
            "partition_no",
            lit(1).alias("message_count"),
            col("offset_no").alias("first_offset"),
            col("offset_no").alias("last_offset"),
            col("msg_key").isNull().cast("int").alias("null_keys"),
            zeroifnull(octet_length("msg_value")).alias("value_bytes"),
        )

    @staticmethod
    def _merge(offsets_df: DataFrame) -> DataFrame:
        return offsets_df.groupBy("topic", "partition_no").agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("null_keys").alias("null_keys"),
            F.sum("value_bytes").alias("value_bytes"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)
