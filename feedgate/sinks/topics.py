"""Sinks for keyed messages: Kafka topics and a file-based alternative."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, struct

from feedgate.config.connections import Broker
from feedgate.sinks.batches import BatchTable
from feedgate.sinks.logs import BatchLog
from feedgate.storage import SharedPath

_MESSAGE_COLUMNS = "msg_id bigint, key string, value string"
TOPIC_SCHEMA = f"{_MESSAGE_COLUMNS}, topic string"


class TopicSink(Protocol):
    """Interface for publishing messages to topics."""

    def append(self, messages: DataFrame, batch_id: int) -> bool:
        """Publish each ``TOPIC_SCHEMA`` row to its topic in one pass. Return whether ``messages`` was evaluated."""


class FolderTopicSink(BatchLog):
    """A file-based sink with exactly-once delivery, partitioned by batch and then by topic."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder, _MESSAGE_COLUMNS, key="topic")

    def read(self) -> DataFrame:
        """Read all messages. Filters on ``topic`` benefit from partition pruning."""
        return BatchTable(self.folder, TOPIC_SCHEMA).read()

    def census(self) -> DataFrame:
        """Return each topic's ``message_count``, message ID range and ``file_count``, which shows when to compact."""
        return (
            self.read()
            .groupBy("topic")
            .agg(
                count("*").alias("message_count"),
                F.min("msg_id").alias("first_msg_id"),
                F.max("msg_id").alias("last_msg_id"),
                count_distinct("_metadata.file_path").alias("file_count"),
            )
        )


class KafkaTopicSink:
    """A Kafka sink with at-least-once delivery. Consumers can deduplicate on the ``msg_id`` header."""

    def __init__(self, broker: Broker):
        self.broker = broker

    def append(self, messages: DataFrame, batch_id: int) -> bool:
        options = {"kafka.acks": "all", **self.broker.options()}
        to_kafka_records(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()
        return True


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    header = struct(
        lit("msg_id").alias("key"),
        col("msg_id").cast("string").cast("binary").alias("value"),
    )
    return messages.select("key", "value", "topic", array(header).alias("headers"))
