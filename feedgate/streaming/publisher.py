"""Publish an append-only table as a stream of change messages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgate.operators.encoding import SourceTable, to_landed_messages, encode_snapshot
from feedgate.sinks.batches import BatchTable
from feedgate.sinks.topics import TopicSink
from feedgate.sources.feeds import MESSAGE_SCHEMA, FileFeed
from feedgate.sources.message_ids import IdRanges
from feedgate.storage import SharedPath
from feedgate.streaming.job import with_trigger


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


class TablePublisher:
    """Publishes each row of a stream as a keyed insert message for ``table``, timestamped by ``clock``.

    Messages are written to ``topics`` if given. Otherwise they are written exactly once to a file feed under
    ``folder`` that a checker can consume. A new publisher on the same folder resumes from the last checkpoint.
    """

    def __init__(
        self,
        folder: SharedPath,
        table: SourceTable,
        topics: TopicSink | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.folder = folder
        self.table = table
        self.topics = topics
        self.clock = clock
        self.landed = BatchTable(folder / "feed", MESSAGE_SCHEMA)

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 second"
    ) -> StreamingQuery:
        """Start publishing ``stream_df`` every ``interval``. If it is None, process the available data and stop."""
        writer = with_trigger(
            stream_df.writeStream.foreachBatch(self._publish), interval
        )
        return writer.start(checkpointLocation=str(self.folder / "progress"))

    def feed(self, **options: str) -> FileFeed:
        """Return a feed of the landed messages, passing any extra ``options`` to Spark's file source."""
        return FileFeed(
            self.landed.folder.make_folder(),
            options={"recursiveFileLookup": "true", **options},
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        now = self.clock()
        messages = encode_snapshot(batch_df, self.table, now)
        if self.topics:
            self.topics.append(messages, batch_id)
        else:
            self.landed.append(
                to_landed_messages(messages, now, IdRanges(self.folder / "ids")),
                batch_id,
            )
