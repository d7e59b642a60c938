"""Single-writer, append-only logs that support compaction, used for file-based topics and the reject log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    split_part,
    substring_index,
    url_decode,
)

from feedgate.sinks.batches import batch_folder, batch_numbers
from feedgate.storage import FolderAppendOnlyLog, SharedPath

# Column holding the name of a row's partition directory, ``<key>=<value>``.
PARTITION_COLUMN = "feed_part"


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


class BatchLog:
    """A log partitioned by batch and then by the ``key`` column. ``schema_ddl`` must include a string ``value``.

    Each batch is written atomically. Replayed batches are skipped, even after they have been compacted.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema_ddl: str,
        key: str,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.columns = schema_ddl
        self.key = key
        self.file_format = file_format
        self._merged = FolderAppendOnlyLog(folder / ".merged")

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch unless it is already committed. Return whether ``df`` was written."""
        batch_dir = batch_folder(self.folder, batch_id)
        writer = df.write.format(self.file_format).partitionBy(self.key)
        # Compaction advances the high-water mark before removing a directory, so check the directory first.
        if batch_dir.exists() or batch_id <= self._high_water_mark():
            return False
        return (
            batch_dir.publish(lambda staging_dir: writer.save(str(staging_dir)))
            is not None
        )

    def _high_water_mark(self) -> int:
        return next(iter(self._merged.entries(start=-1)), -1)

    def loose_batches(self) -> list[int]:
        """List the IDs of uncompacted batches, oldest first."""
        return sorted(
            batch_id for batch_id in batch_numbers(self.folder) if batch_id >= 0
        )

    def remember(self, batch_id: int) -> None:
        """Advance the high-water mark so batches through ``batch_id`` are still skipped once their files are gone."""
        while self._high_water_mark() < batch_id:
            self._merged.try_to_add(len(self._merged.folder.children()), batch_id)

    def read_parts(self, paths: Iterable[str]) -> DataFrame:
        """Read the given log directories, deriving ``PARTITION_COLUMN`` and the ``key`` column from the file paths."""
        reader = self.folder.spark.read.format(self.file_format).schema(self.columns)
        df = reader.load(
            [str(self.folder / path) for path in paths], recursiveFileLookup=True
        )
        # Partition values are percent-encoded twice: once in the directory name and again in the file URI.
        dir_name = _percent_decode(
            split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        )
        return df.withColumns(
            {
                PARTITION_COLUMN: dir_name,
                self.key: _percent_decode(substring_index(dir_name, "=", -1)),
            }
        )
