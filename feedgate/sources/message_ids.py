"""Message IDs that are unique across a deployment's jobs and loads, and that encode each message's origin."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    when,
)

from feedgate.config.model import ConfigError
from feedgate.functions.json_text import named_struct
from feedgate.session import runs_in_one_process
from feedgate.storage import FolderAppendOnlyLog, SharedPath

ID_RANGES_SETTING = "spark.feedgate.idRanges"
ID_SPACE_SIZE = 1 << 63

# A broker message's ID is its topic's base ID plus its partition and offset, packed with these bit widths.
_PARTITION_BITS, _OFFSET_BITS = 11, 40
_TOPIC_BITS = _PARTITION_BITS + _OFFSET_BITS


def _typed_literal(value: object, sql_type: str) -> Column:
    return from_json(lit(json.dumps(value)), sql_type)


class IdRanges:
    """A durable table that allocates a separate ID range to every topic and every landed load.

    It is append-only, so a source keeps its IDs as others are added or removed. IDs from different tables may
    collide, so each table has an :meth:`identity` that checkpoints and sinks record and validate.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._sizes = FolderAppendOnlyLog(folder)

    @classmethod
    def of(cls, spark: SparkSession) -> IdRanges:
        """Return the table configured by ``spark.feedgate.idRanges``, defaulting to one in Spark's warehouse folder.

        On a cluster, a default on local disk raises :class:`ConfigError`: the job may restart on another machine.
        """
        if configured_path := spark.conf.get(ID_RANGES_SETTING, None):
            return cls(SharedPath(spark, configured_path))
        default = (
            SharedPath(spark, spark.conf.get("spark.sql.warehouse.dir"))
            / "feedgate-id-ranges"
        )
        if default.uri().startswith("file:") and not runs_in_one_process(spark):
            raise ConfigError(
                f"set {ID_RANGES_SETTING} to a folder that all machines share; {default} is local"
            )
        return cls(default)

    def identity(self) -> str:
        """Return this table's unique identifier, which does not change if the table is moved."""
        identity_log = FolderAppendOnlyLog(self.folder / ".identity")
        identity_log.try_to_add(0, uuid.uuid4().hex)
        return f"id table {identity_log.entries()[0]}"

    def _ranges(self) -> tuple[dict[str, range], int]:
        """Return each source's ID range and the number of log entries read."""
        entries = self._sizes.entries()
        ranges = {}
        next_id = 0
        for name, size in (item for entry in entries for item in entry.items()):
            ranges[name], next_id = range(next_id, next_id + size), next_id + size
        return ranges, len(entries)

    def reserve(self, sizes: Mapping[str, int]) -> dict[str, int]:
        """Allocate ranges for new sources and return every base ID. Raise :class:`ConfigError` if IDs run out."""
        while True:
            ranges, entry_count = self._ranges()
            unallocated = {
                name: size for name, size in sizes.items() if name not in ranges
            }
            if not unallocated:
                return {name: ranges[name].start for name in sizes}
            if (
                max((ids.stop for ids in ranges.values()), default=0)
                + sum(unallocated.values())
                > ID_SPACE_SIZE
            ):
                raise ConfigError(
                    f"{self.folder} has no message ids left for {next(iter(unallocated))}"
                )
            self._sizes.try_to_add(entry_count, unallocated)

    def id_of_position(self, topics: Sequence[str]) -> Column:
        """Encode ``topic``, ``partition_no`` and ``offset_no`` as a message ID that increases with the offset."""
        bases = self.reserve(dict.fromkeys(topics, 1 << _TOPIC_BITS))
        partition = col("partition_no").cast("bigint")
        offset = col("offset_no")
        in_range = partition.between(0, (1 << _PARTITION_BITS) - 1) & offset.between(
            0, (1 << _OFFSET_BITS) - 1
        )
        packed = (
            _typed_literal(bases, "map<string, bigint>")[col("topic")]
            + shiftleft(partition, _OFFSET_BITS)
            + offset
        )
        return when(in_range, packed).otherwise(
            raise_error("a broker position does not fit a message id")
        )

    def position_of_id(self, message_id: Column) -> Column:
        """Invert :meth:`id_of_position` for all currently registered topics. Other IDs decode to null."""
        ranges, _ = self._ranges()
        bases = {
            name: ids.start
            for name, ids in ranges.items()
            if ids.stop - ids.start == 1 << _TOPIC_BITS
        }
        by_block = {
            base_id >> _TOPIC_BITS: {"topic": name, "first": base_id}
            for name, base_id in bases.items()
        }
        lookup = _typed_literal(
            by_block, "map<string, struct<topic string, first bigint>>"
        )
        # A topic's range is one block long, so it starts in either the ID's block or the previous one.
        current, previous = (
            lookup[(shiftright(message_id, _TOPIC_BITS) - lag).cast("string")]
            for lag in (0, 1)
        )
        source = when(current["first"] <= message_id, current).otherwise(previous)
        packed = message_id - source["first"]
        position = {
            "topic": source["topic"],
            "partition_no": shiftright(packed, _OFFSET_BITS).cast("int"),
            "offset_no": packed % (1 << _OFFSET_BITS),
        }
        return when(packed < 1 << _TOPIC_BITS, named_struct(position))
