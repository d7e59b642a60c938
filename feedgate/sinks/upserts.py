"""Batch upserts into a keyed Parquet table."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedgate.storage import PublishedPath, SharedPath

SMALL_TABLE_BYTES = 256 << 20
MAX_DELTA_SHARE = 0.25
MAX_DELTAS = 500
READER_GRACE_PERIOD = timedelta(minutes=15)


class UpsertTable:
    """A keyed table that upserts each batch using ``merge``.

    ``merge`` takes rows with duplicate keys and returns one row per key, with the same columns.
    It must be associative, so that the result does not depend on batch boundaries.

    Each batch atomically adds a directory and never modifies an existing one, so a failed or replayed
    batch leaves the table unchanged. Small tables are copy-on-write: each batch writes a full snapshot
    (``whole``). Large tables are merge-on-read: each batch writes only its own rows as a ``delta``, and
    the table is compacted once the deltas reach a count limit or a fraction of the snapshot size. This
    keeps the cost of a batch proportional to its size.

    Directories written and then superseded by this run are deleted after ``reader_grace``, so readers have
    that long to finish regardless of how many batches arrive. Only one writer at a time is supported.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        small_table_bytes: int = SMALL_TABLE_BYTES,
        reader_grace: timedelta = READER_GRACE_PERIOD,
    ):
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.small_table_bytes = small_table_bytes
        self.reader_grace = reader_grace
        self._written: list[PublishedPath] = []
        self._superseded: deque[tuple[float, PublishedPath]] = deque()

    def load(self, df: DataFrame) -> None:
        """Write ``df``, which must have one row per key, as the initial snapshot. No-op if the table already exists."""
        if not self._current():
            self._write(df, 0, "whole")

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch unless it is already committed. Return whether ``df`` was written."""
        active_paths = self._current()
        version = batch_id + 1
        if active_paths and _parse_version(active_paths[-1]) >= version:
            return False
        if not active_paths or active_paths[0].size_bytes() <= self.small_table_bytes:
            self._replace(self._scan(active_paths).unionByName(df), version)
            return True
        self._write(self.merge(df), version, "delta")
        snapshot_size, *delta_sizes = (path.size_bytes() for path in self._current())
        if (
            len(delta_sizes) >= MAX_DELTAS
            or sum(delta_sizes) >= MAX_DELTA_SHARE * snapshot_size
        ):
            self.compact()
        return True

    def compact(self) -> None:
        """Merge any deltas into a new snapshot."""
        active_paths = self._current()
        if len(active_paths) > 1:
            self._replace(self._scan(active_paths), _parse_version(active_paths[-1]))

    def read(self) -> DataFrame:
        """Read the table as of its latest batch."""
        active_paths = self._listed()
        return (
            self.merge(self._scan(active_paths))
            if len(active_paths) > 1
            else self._scan(active_paths)
        )

    def _current(self) -> list[SharedPath]:
        """Return the same paths as :meth:`_listed`, skipping the listing once this writer has written a snapshot."""
        if self._written and self._written[0].path.name.endswith("whole"):
            return [entry.path for entry in self._written]
        return self._listed()

    def _listed(self) -> list[SharedPath]:
        """List the latest snapshot and subsequent deltas. A version's snapshot sorts after its delta by name."""
        paths = self.folder.children()
        return paths[
            max(
                (
                    index
                    for index, path in enumerate(paths)
                    if path.name.endswith("whole")
                ),
                default=0,
            ) :
        ]

    def _scan(self, paths: list[SharedPath]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(*map(str, paths))

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        published = (self.folder / f"{version:012}-{kind}").publish(
            lambda staging_dir: df.write.parquet(str(staging_dir))
        )
        if published:
            self._written.append(published)

    def _replace(self, df: DataFrame, version: int) -> None:
        num_stale = len(self._written)
        self._write(self.merge(df), version, "whole")
        now = time.monotonic()
        while self._superseded and self._superseded[0][0] <= now:
            self._superseded.popleft()[1].withdraw()
        self._superseded.extend(
            (now + self.reader_grace.total_seconds(), entry)
            for entry in self._written[:num_stale]
        )
        del self._written[:num_stale]


def _parse_version(path: SharedPath) -> int:
    return int(path.name.partition("-")[0])
