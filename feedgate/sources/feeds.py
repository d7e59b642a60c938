"""Streaming sources of keyed CDC messages, from landed Parquet files or from Kafka."""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    timestamp_add,
    unix_micros,
    zeroifnull,
)

from feedgate.config.connections import Broker
from feedgate.config.model import ConfigError
from feedgate.session import session_settings, get_shuffle_partitions
from feedgate.sources.message_ids import IdRanges
from feedgate.storage import SharedPath

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, partition_no int, offset_no bigint, received_at timestamp_ntz, "
    "msg_key string, msg_value string"
)

START_POSITIONS = ("earliest", "latest")

# Split a backlog into micro-batches of about this much input per core, so that each batch fits in the cache.
FILE_BYTES_PER_CORE = 64 << 20
KAFKA_MESSAGES_PER_CORE = 250_000

# Maximum number of tasks per input partition when increasing parallelism.
MAX_SPREAD = 3

# Maximum uncompressed bytes per task in a batch, and the per-message overhead on top of its key and value.
TASK_BYTES = 128 << 20
MESSAGE_OVERHEAD_BYTES = 256
# Skew tolerance: a task may hold this multiple of the per-core average, or any size too small to be worth splitting.
MAX_IMBALANCE = 1.5
SMALL_TASK_BYTES = 8 << 20


def _expected_cores(spark: SparkSession) -> int:
    """Estimate the core count. Dynamic allocation starts small, so it uses the shuffle partition count as a minimum."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(cores, get_shuffle_partitions(spark)) if dynamic_allocation else cores


@dataclass(frozen=True, kw_only=True)
class Feed(ABC):
    """A source of rows with ``MESSAGE_SCHEMA``.

    ``start`` only applies to a job's first run; later runs resume from the checkpoint. ``options`` are passed
    to the Spark source unchanged and override the defaults. ``partitions`` restricts every topic to the job's
    assigned partitions. Messages without an ID get one from ``ids``, which defaults to the session's ID table.
    """

    topics: Sequence[str] | None = None
    partitions: Sequence[int] | None = None
    ids: IdRanges | None = None
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.start not in START_POSITIONS:
            raise ConfigError(
                f"the start position must be earliest or latest, not {self.start!r}"
            )

    @property
    def has_unwanted_backlog(self) -> bool:
        """Whether a new job must explicitly skip the data already in the source."""
        return False

    def id_source(self, spark: SparkSession) -> str:
        """Return the namespace in which this feed's IDs are unique."""
        return (self.ids or IdRanges.of(spark)).identity()

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FileFeed(Feed):
    """Messages in a single Parquet file or a landing folder that receives new files. Reads all topics by default."""

    path: str | SharedPath

    @property
    def has_unwanted_backlog(self) -> bool:
        return self.start == "latest"

    def id_source(self, spark: SparkSession) -> str:
        return f"the feed in {SharedPath(spark, self.path).uri()}"

    def stream(self, spark: SparkSession) -> DataFrame:
        # By default Spark ignores files whose modification time is more than a week older than the newest file's.
        options = {"maxFileAge": "36500d", **self.options}
        if "maxFilesPerTrigger" not in options:
            options.setdefault(
                "maxBytesPerTrigger", FILE_BYTES_PER_CORE * _expected_cores(spark)
            )
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self._pattern(spark))
        )
        for column, allowed in (
            ("topic", self.topics),
            ("partition_no", self.partitions),
        ):
            messages = (
                messages
                if allowed is None
                else messages.filter(col(column).isin(list(allowed)))
            )
        return messages

    def _pattern(self, spark: SparkSession) -> str:
        path = SharedPath(spark, self.path)
        if path.is_folder() or not path.exists():
            return str(path)
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        return str(path).removesuffix(path.name) + "{" + path.name + "}"


@dataclass(frozen=True)
class RecordFeed(FileFeed):
    """Broker records landed as Parquet. As with Kafka, ``msg_id`` is derived from the topic, partition and offset."""

    def id_source(self, spark: SparkSession) -> str:
        return Feed.id_source(self, spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        if self.topics is None:
            raise ConfigError("a feed of broker records needs its topics named")
        return (
            super()
            .stream(spark)
            .withColumn(
                "msg_id", (self.ids or IdRanges.of(spark)).id_of_position(self.topics)
            )
        )


@dataclass(frozen=True)
class KafkaFeed(Feed):
    """Messages from Kafka topics. Requires the ``spark-sql-kafka`` package."""

    broker: Broker

    def source_options(self, cores: int) -> dict[str, str]:
        """Build the options for Spark's Kafka source. A hot partition is split across all ``cores``."""
        if not self.topics:
            raise ConfigError("a Kafka feed needs at least one topic")
        subscription = {"subscribe": ",".join(self.topics)}
        if self.partitions is not None:
            subscription = {
                "assign": json.dumps(dict.fromkeys(self.topics, list(self.partitions)))
            }
        return {
            **self.broker.options(),
            **subscription,
            "startingOffsets": self.start,
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(KAFKA_MESSAGES_PER_CORE * cores),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.source_options(_expected_cores(spark))
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load(),
            self.topics,
            self.ids,
        )


def from_kafka_records(
    records: DataFrame, topics: Sequence[str], ids: IdRanges | None = None
) -> DataFrame:
    """Convert Kafka source rows to messages, using ``ids`` to derive each ID from the topic, partition and offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return records.withColumnsRenamed(
        {"partition": "partition_no", "offset": "offset_no"}
    ).select(
        (ids or IdRanges.of(records.sparkSession))
        .id_of_position(topics)
        .alias("msg_id"),
        "topic",
        "partition_no",
        "offset_no",
        timestamp_add("MICROSECOND", unix_micros("timestamp"), epoch).alias(
            "received_at"
        ),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("msg_value"),
    )


def ensure_parallelism(messages: DataFrame) -> DataFrame:
    """Repartition messages that have too few partitions to keep the cluster busy.

    Parsing costs far more than reading, and a Parquet row group cannot be split. Input that has
    enough partitions, as any large input does, is not shuffled.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = messages.rdd.getNumPartitions()
    if not 0 < num_partitions <= cores // 2:
        return messages
    return messages.repartition(min(cores, num_partitions * MAX_SPREAD), "msg_id")


def message_bytes(messages: DataFrame) -> Column:
    """Estimate each message's uncompressed size. Keys count too: they are cached and stored, and can be any length."""
    lengths = (
        zeroifnull(octet_length(name))
        for name in ("msg_key", "msg_value")
        if name in messages.columns
    )
    return sum(lengths, lit(MESSAGE_OVERHEAD_BYTES))


def measure_total_bytes(messages: DataFrame) -> int:
    """Return the total uncompressed size of ``messages``. Triggers one scan."""
    return messages.agg(F.sum(message_bytes(messages))).first()[0] or 0


def required_task_count(total_bytes: int) -> int:
    """Return the task count that fills each task to half of ``TASK_BYTES``, leaving headroom for skew."""
    return math.ceil(2 * total_bytes / TASK_BYTES)


def scale_shuffle_partitions(
    spark: SparkSession, total_bytes: int
) -> AbstractContextManager[None]:
    """Increase the shuffle partition count within the context, as needed for ``total_bytes`` of data.

    Unlike an explicit repartition, this still allows map-side aggregation and broadcast joins.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), required_task_count(total_bytes)
    )
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def repartition_by_size(messages: DataFrame) -> DataFrame:
    """Like :func:`ensure_parallelism`, but also limit partitions to ``TASK_BYTES``. Triggers one scan.

    Sources are split by compressed size or by offsets, and a row group or an offset range can hold gigabytes of
    text. Partitions are therefore measured, and if one is too large, the data is repartitioned to half the limit.
    Skew that would leave other cores idle also triggers a repartition: splits that contain no row group are empty.
    """
    sizes = [
        size
        for _, size in messages.groupBy(spark_partition_id())
        .agg(F.sum(message_bytes(messages)))
        .collect()
    ]
    cores = messages.sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(sizes)
    if max(sizes, default=0) <= min(
        TASK_BYTES, max(SMALL_TASK_BYTES, MAX_IMBALANCE * total_bytes / cores)
    ):
        return ensure_parallelism(messages)
    min_tasks = required_task_count(total_bytes)
    max_useful_tasks = math.ceil(2 * total_bytes / SMALL_TASK_BYTES)
    core_aligned_tasks = cores * math.ceil(min_tasks / cores)
    return messages.repartition(
        max(min_tasks, min(max_useful_tasks, core_aligned_tasks)), "msg_id"
    )
