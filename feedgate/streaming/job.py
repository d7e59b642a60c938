"""Base classes for streaming jobs: output folders, checkpointing and query startup."""

from __future__ import annotations

import math
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgate.config.model import ConfigError
from feedgate.session import session_settings
from feedgate.sinks.warehouse import Warehouse
from feedgate.sinks.writers import WriterIdentity
from feedgate.sources.feeds import Feed, repartition_by_size, ensure_parallelism
from feedgate.storage import SharedPath

_OWNER_FILE = ".owner"
_MSG_ID_SOURCE_FILE = ".id-source"

# Cached batches are mostly long, unique strings, which do not compress and produce large cache blocks.
TEXT_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}

# A query copies the session config at startup, so jobs with config overrides must start one at a time.
_START_LOCK = threading.Lock()


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of ``interval`` on ``writer``, or an ``availableNow`` trigger if it is None."""
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )


def has_uncommitted_batch(folder: SharedPath) -> bool:
    """Return whether the job in ``folder`` has started a batch that is not yet committed to its checkpoint."""
    started_ids, committed_ids = (
        {int(f.name) for f in (folder / "progress" / log).children()}
        for log in ("offsets", "commits")
    )
    return max(started_ids, default=-1) > max(committed_ids, default=-1)


class FeedJob(ABC):
    """A job that consumes a feed in micro-batches and stores its checkpoint and outputs under ``folder``.

    A batch is committed only after it is written, so it is replayed after a crash and its writes
    must be idempotent. A new job on the same folder resumes from the checkpoint.
    No job uses a watermark, so late messages are never dropped.
    """

    output_mode = "append"

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.spark = folder.spark
        self._first_batches: dict[Warehouse, int] = {}

    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Apply the transformations that are planned once, on the streaming DataFrame."""
        return messages_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`transform`."""

    def stream_settings(self) -> dict[str, str]:
        """Return Spark SQL config overrides that apply only to this job's query."""
        return {}

    def given_outputs(self) -> Iterable[object]:
        """Return the caller-supplied sinks, which may be located outside ``folder``."""
        return ()

    def start(self, feed: Feed, interval: str | None = "1 second") -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is None, process the available messages and stop."""
        messages_df = feed.stream(self.spark)
        if feed.has_unwanted_backlog and not (self.folder / _OWNER_FILE).exists():
            self._skip_backlog(messages_df)
        self._claim_outputs(feed)
        return self._launch(
            self.transform(messages_df).writeStream.foreachBatch(self.write_batch),
            interval,
        )

    def run(self, feed: Feed) -> Self:
        """Process all currently available messages, blocking until the query finishes."""
        self.start(feed, interval=None).awaitTermination()
        return self

    def batch_in(self, warehouse: Warehouse, batch_id: int) -> int:
        """Map this job's ``batch_id`` to a batch ID that is unique across all writers of ``warehouse``."""
        return self._first_batches.get(warehouse, 0) + batch_id

    def _claim_outputs(self, feed: Feed) -> None:
        """Bind the outputs and the message ID source to this job's checkpoint, or fail before any data is written.

        A folder sink skips batch IDs it has already written. A second job, or one that lost its checkpoint, restarts
        from zero, so its rows would be silently dropped. Jobs can share a warehouse if their IDs cannot collide.
        """
        job_id_file = self.folder / "progress" / _OWNER_FILE
        id_source_file = self.folder / "progress" / _MSG_ID_SOURCE_FILE
        job_id_file.publish_bytes(uuid.uuid4().hex.encode())
        job_id = job_id_file.read_bytes()
        id_source = feed.id_source(self.spark)
        if (
            id_source_file.exists()
            and (previous_source := id_source_file.read_bytes().decode()) != id_source
        ):
            raise ConfigError(
                f"the job in {self.folder} took its ids from {previous_source}, not from {id_source}"
            )
        warehouses = list(
            dict.fromkeys(
                output for output in self.given_outputs() if hasattr(output, "writers")
            )
        )
        exclusive_outputs = (
            output
            for output in self.given_outputs()
            if hasattr(output, "folder") and output not in warehouses
        )
        for folder in (self.folder, *(output.folder for output in exclusive_outputs)):
            owner_file = folder / _OWNER_FILE
            owner_file.publish_bytes(job_id)
            if owner_file.read_bytes() != job_id:
                raise ConfigError(
                    f"{folder} holds the output of another job, or of one whose progress is gone"
                )
        subscription = (
            None if selection is None else sorted(selection)
            for selection in (feed.topics, feed.partitions)
        )
        first_batch_ids = WriterIdentity(
            job_id.decode(), id_source, *subscription
        ).enrol([warehouse.writers for warehouse in warehouses])
        self._first_batches = dict(zip(warehouses, first_batch_ids))
        id_source_file.publish_bytes(id_source.encode())

    def _skip_backlog(self, messages_df: DataFrame) -> None:
        """Mark existing files as processed. The filter uses only file metadata, so no file is opened."""
        empty_df = messages_df.filter(col("_metadata.file_size") < 0)
        self._launch(
            self.transform(empty_df).writeStream.format("noop"), None
        ).awaitTermination()

    def _launch(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        writer = with_trigger(writer, interval)
        with _START_LOCK, session_settings(self.spark, self.stream_settings()):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=str(self.folder / "progress"),
            )


class ForeachBatchJob(FeedJob):
    """A job that plans each micro-batch separately, so it can write to multiple sinks and pick up config changes."""

    @abstractmethod
    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        """Process one batch of raw messages. Can also be called directly on a static DataFrame."""

    def stream_settings(self) -> dict[str, str]:
        return dict(TEXT_CACHE_SETTINGS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(ensure_parallelism(batch_df), batch_id)


class CachingJob(ForeachBatchJob):
    """A job that caches each batch's payloads. Cached partitions are stored and read whole, so their size is capped."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(repartition_by_size(batch_df), batch_id)


class StatefulJob(FeedJob):
    """A single-sink job whose :meth:`transform` keeps state in Spark's state store."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write the batch idempotently. Return True if this call wrote it, or False if it was already written."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, batch_id):
            # The batch must be evaluated to update the state store, even if its output already exists.
            batch_df.write.format("noop").mode("append").save()


class CountingJob(StatefulJob):
    """A stateful job that counts a fixed set of keys. Map tasks pre-aggregate, so it needs few state partitions."""

    CORES_PER_STATE_PARTITION = 32

    def stream_settings(self) -> dict[str, str]:
        partition_count = math.ceil(
            self.spark.sparkContext.defaultParallelism / self.CORES_PER_STATE_PARTITION
        )
        return {"spark.sql.shuffle.partitions": str(partition_count)}
