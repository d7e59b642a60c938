"""Atomic Parquet writes for append-only batch tables and one-off results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from feedgate.session import run_concurrently
from feedgate.storage import PublishedPath, SharedPath

BATCH_COLUMN = "feed_batch"
MERGE_FACTOR = 16


def batch_folder(table: SharedPath, batch_id: int) -> SharedPath:
    """Return the partition path for a batch of ``table``."""
    return table / f"{BATCH_COLUMN}={batch_id}"


class BatchTable:
    """A plain Parquet table with one atomically written partition per batch."""

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch unless it is already committed. Return whether ``rows`` were written."""
        published = batch_folder(self.folder, batch_id).publish(
            lambda staging_dir: rows.write.parquet(
                str(staging_dir), partitionBy=self.partition_by or None
            )
        )
        return published is not None

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        folder = (
            self.folder.make_folder()
            if batch_id is None
            else batch_folder(self.folder, batch_id)
        )
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(str(folder))
            .drop(BATCH_COLUMN)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(max(batch_numbers(self.folder), default=None))


def batch_numbers(table: SharedPath) -> list[int]:
    """List the batch IDs that have a partition in ``table``."""
    return [
        int(child.name.removeprefix(f"{BATCH_COLUMN}=")) for child in table.children()
    ]


@contextmanager
def written_by_value(
    rows: DataFrame, folder: SharedPath, *columns: str, file_format: str = "parquet"
) -> Iterator[dict[str, SharedPath]]:
    """Write ``rows``, partitioned by ``columns``, to a staging directory in ``folder`` in a single Spark job.

    Yield a mapping from each value of the first column to its partition path. Partitions that the caller does
    not move elsewhere are deleted on exit.
    """
    with folder.drafting() as staging_dir:
        rows.write.save(str(staging_dir), file_format, partitionBy=list(columns))
        yield {
            unquote(path.name.partition("=")[2]): path
            for path in staging_dir.children()
            if "=" in path.name
        }


class _BatchRange(NamedTuple):
    """A directory holding one day's rows for batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int = 0

    @classmethod
    def named(cls, name: str) -> _BatchRange:
        return cls(*map(int, name.split("-")))

    @property
    def name(self) -> str:
        return f"{self.first:012}-{self.last:012}-{self.level}"


def _list_active_ranges(day_dir: SharedPath) -> list[_BatchRange]:
    """List the batch ranges in ``day_dir`` in order, excluding those superseded by compaction."""
    active_ranges: list[_BatchRange] = []
    ranges = (_BatchRange.named(child.name) for child in day_dir.children())
    for batch_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
        if not active_ranges or batch_range.first > active_ranges[-1].last:
            active_ranges.append(batch_range)
    return active_ranges


class DailyTable:
    """A single job's Parquet log, partitioned by ``day`` and then by batch so reads list only the requested days.

    Compaction is tiered: every ``merged_at_once`` directories at one level of a day are merged into one at the
    next. Both the directory count per day and write amplification therefore grow logarithmically with the number
    of batches. A compacted directory supersedes its inputs as soon as it is published. Inputs written by this run
    are then deleted, so finish reading before appending.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        merged_at_once: int = MERGE_FACTOR,
    ):
        if merged_at_once < 2:
            raise ValueError("a merge takes at least two folders")
        self.folder = folder
        self.schema = schema
        self.merged_at_once = merged_at_once
        self._written: dict[str, PublishedPath] = {}

    def _day(self, day: object) -> SharedPath:
        return self.folder / f"day={day}"

    def append(self, rows: DataFrame, time_col: str, batch_id: int) -> None:
        """Append a batch, partitioned by the date of ``time_col``. Batches must be in order; replays are skipped."""
        new_range = _BatchRange(batch_id, batch_id)
        with written_by_value(
            rows.withColumn("day", col(time_col).cast("date")), self.folder, "day"
        ) as partitions:
            for day_dir, partition in zip(
                map(self._day, partitions), partitions.values()
            ):
                ranges = _list_active_ranges(day_dir)
                if not ranges or ranges[-1].last < batch_id:
                    partition.move_to(day_dir / new_range.name)
                    self._written[str(day_dir / new_range.name)] = PublishedPath(
                        day_dir / new_range.name
                    )
                    ranges.append(new_range)
                while (
                    len(ranges) >= self.merged_at_once
                    and ranges[-self.merged_at_once].level == ranges[-1].level
                ):
                    ranges[-self.merged_at_once :] = [
                        self._merge(day_dir, ranges[-self.merged_at_once :])
                    ]

    def read(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows from ``start_date`` to ``end_date``, inclusive."""
        day_dirs = (
            self._day(start_date + timedelta(days=i))
            for i in range((end_date - start_date).days + 1)
        )
        return self._scan(
            [
                day_dir / r.name
                for day_dir in day_dirs
                for r in _list_active_ranges(day_dir)
            ]
        )

    def _scan(self, paths: Sequence[SharedPath]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *map(str, paths), recursiveFileLookup=True
        )

    def _merge(self, day_dir: SharedPath, ranges: Sequence[_BatchRange]) -> _BatchRange:
        merged = _BatchRange(ranges[0].first, ranges[-1].last, ranges[0].level + 1)
        paths = [day_dir / r.name for r in ranges]
        df = self._scan(paths).hint("rebalance")
        if published := (day_dir / merged.name).publish(
            lambda staging_dir: df.write.parquet(str(staging_dir))
        ):
            self._written[str(published.path)] = published
        for superseded_path in self._written.keys() & map(str, paths):
            self._written.pop(superseded_path).withdraw()
        return merged


def write_split(
    rows: DataFrame,
    folder: SharedPath,
    flag_col: str,
    true_output: str,
    false_output: str,
) -> DataFrame:
    """Route each row to one of two ``output=<name>`` partitions based on ``flag_col``, then read both back.

    Both outputs are written in a single pass, so ``rows`` need no caching, and are committed together atomically.
    """
    routed_df = rows.withColumn(
        "output", when(col(flag_col), true_output).otherwise(false_output)
    )
    folder.publish(
        lambda staging_dir: routed_df.write.partitionBy("output").parquet(
            str(staging_dir)
        )
    )
    return (
        folder.spark.read.schema(routed_df.schema).parquet(str(folder)).drop("output")
    )


def write_tables(folder: SharedPath, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to subdirectories, commit them together atomically and read them back."""
    spark = folder.spark

    def write(staging_dir: SharedPath) -> None:
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, str(staging_dir / name))
                for name, df in tables.items()
            ),
        )

    folder.publish(write)
    return {
        name: spark.read.schema(df.schema).parquet(str(folder / name))
        for name, df in tables.items()
    }
