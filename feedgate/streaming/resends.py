"""Deduplicate producer resends in a streaming feed.

Spark's streaming deduplication has no map-side aggregation: it shuffles every payload, and a heavily duplicated
message skews a single task. A streaming count does aggregate map-side, so the stream only counts digests, and each
micro-batch is deduplicated using those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from feedgate.functions.text import fingerprint
from feedgate.operators.skew import LookupTable
from feedgate.sinks.batches import BatchTable
from feedgate.sources.feeds import MESSAGE_SCHEMA
from feedgate.storage import SharedPath, materialize, temporary_copies
from feedgate.streaming.job import FeedJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_batch(messages: DataFrame, duplicates: LookupTable) -> DataFrame:
    """Return the message with the lowest id for each ``digest`` not seen in an earlier batch.

    ``duplicates`` maps each digest seen more than once to its running count, ``copies_ever``, including this batch.
    All other messages are unique and skip the aggregation. A duplicated digest is new if all its occurrences are in
    this batch.
    """
    columns = [name for name in messages.columns if name != "digest"]
    joined_df = duplicates.attach(messages, spread_by="msg_id")
    is_unique = col("copies_ever").isNull()
    first_seen_df = (
        joined_df.filter(~is_unique)
        .groupBy("digest", "copies_ever")
        .agg(
            count("*").alias("copies_now"),
            min_by(struct(*columns), "msg_id").alias("first"),
        )
        .filter(col("copies_now") == col("copies_ever"))
    )
    return (
        joined_df.filter(is_unique)
        .select(*columns)
        .unionByName(first_seen_df.select("first.*"))
    )


class MessageDeduplicator(FeedJob):
    """Writes one message per topic, key and value to ``cleaned``, regardless of how late duplicates arrive.

    The state is a digest and a count per distinct message. It never expires, so it is kept in RocksDB rather than
    on the heap. Each batch looks up only its own digests, and reads its messages twice: to count and to deduplicate.
    """

    output_mode = "update"

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.cleaned = BatchTable(folder / "cleaned", MESSAGE_SCHEMA)

    def stream_settings(self) -> dict[str, str]:
        return {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def transform(self, messages: DataFrame) -> DataFrame:
        """Add a ``digest`` to each message, then union with one ``copies_ever`` count row per duplicated digest."""
        hashed_df = messages.withColumn(
            "digest", fingerprint(col("topic"), col("msg_key"), col("msg_value"))
        )
        counts_df = hashed_df.groupBy("digest").agg(count("*").alias("copies_ever"))
        return hashed_df.unionByName(
            counts_df.filter(col("copies_ever") > 1), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append it to ``cleaned``.

        The counts are computed even if the batch's output already exists, since only that updates the state store.
        The batch is materialized as splittable files, because caching would hold each input partition as one block.
        """
        is_count_row = col("copies_ever").isNotNull()
        with temporary_copies():
            batch = materialize(batch, "counted-batch")
            duplicates = LookupTable.measured(
                batch.filter(is_count_row).select("digest", "copies_ever"), ["digest"]
            )
            self.cleaned.append(
                deduplicate_batch(
                    batch.filter(~is_count_row).drop("copies_ever"), duplicates
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the deduplicated messages."""
        return self.cleaned.read()
