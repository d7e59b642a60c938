"""Warehouses that store typed tables by name."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, LongType, StructField, StructType

from feedgate.config.model import ConfigError
from feedgate.session import as_struct, create_local_df, run_concurrently
from feedgate.sinks.batches import (
    BATCH_COLUMN,
    BatchTable,
    batch_folder,
    batch_numbers,
    written_by_value,
)
from feedgate.sinks.writers import BATCHES_PER_WRITER
from feedgate.storage import FolderAppendOnlyLog, AppendOnlyLog, SharedPath

DESCRIPTION_SCHEMA = "target string, column_no int, column_name string, column_type string, required boolean"

# Holds each row's target table in a multi-table write. The name is reserved: no declared column may use it.
TARGET_COLUMN = "feed_target"
# Partitions the rows within a batch by the date of their ``log_timestamp``.
LOG_DATE_COLUMN = "feed_log_date"
# Holds each row's file path, relative to the table location.
FILE_COLUMN = "feed_file"

# Reserved batch IDs that streams never use. They hold schema versions (as empty files), each day's partially filled
# compacted file, the full-size files, and rows backfilled from other tables.
_LAYOUT_BATCH = -1
MERGED_BATCH = -2
FULL_BATCH = -3
MOVED_BATCH = -4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_COLUMNS = [
    StructField(BATCH_COLUMN, LongType()),
    StructField(LOG_DATE_COLUMN, DateType()),
]
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

_UNSAFE_PATH_CHARS = re.compile(r"[^\w.\-\x80-\U0010ffff]")


class Warehouse(Protocol):
    """The storage interface the checker uses for valid or quarantined rows."""

    holds_non_finite: bool
    """Whether double columns support NaN and infinity."""

    may_refuse: bool
    """Whether a table can reject a row that matches its declared schema."""

    writers: AppendOnlyLog
    """The jobs registered to write to this warehouse."""

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create the table if it does not exist, or add missing columns. Existing rows are preserved."""

    def append(self, name: str, df: DataFrame, batch_id: int) -> object:
        """Append one batch idempotently. Each writer's batch IDs must increase."""

    def append_all(
        self, names: Sequence[str], df: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        """Like :meth:`append`, for tables that share a schema. Rows are routed by the extra ``TARGET_COLUMN``.

        Rejected rows do not raise an error: they are skipped and returned with the rejection reasons.
        """

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    def names(self) -> list[str]:
        """List the names of the existing tables."""


def find_added_columns(
    name: str, existing: StructType, desired: StructType
) -> list[StructField]:
    """Return the columns missing from ``existing``, nullable because older rows lack them. Raise on a type change."""
    types = {column.name: column.dataType for column in existing}
    for column in desired:
        if types.get(column.name, column.dataType) != column.dataType:
            raise ConfigError(
                f"{name}.{column.name} is stored as {types[column.name].simpleString()}"
            )
    return [
        StructField(column.name, column.dataType)
        for column in desired
        if column.name not in types
    ]


def with_log_date(df: DataFrame) -> DataFrame:
    """Add ``LOG_DATE_COLUMN`` if it is missing. It is null when there is no ``log_timestamp`` column."""
    logged_at = col("log_timestamp") if "log_timestamp" in df.columns else lit(None)
    return (
        df
        if LOG_DATE_COLUMN in df.columns
        else df.withColumn(LOG_DATE_COLUMN, logged_at.cast("date"))
    )


def filter_by_log_date(
    df: DataFrame, since: date | None, until: date | None = None
) -> DataFrame:
    """Filter on ``LOG_DATE_COLUMN``. Both bounds are inclusive and optional."""
    df = (
        df
        if since is None
        else df.where(col(LOG_DATE_COLUMN) >= lit(str(since)).cast("date"))
    )
    return (
        df
        if until is None
        else df.where(col(LOG_DATE_COLUMN) <= lit(str(until)).cast("date"))
    )


def partition_path(batch_id: int, *day: date | None) -> str:
    """Return the table-relative path of a batch partition, or of one log date within it."""
    return "/".join(
        [
            f"{BATCH_COLUMN}={batch_id}",
            *(f"{LOG_DATE_COLUMN}={value or _NULL_PARTITION}" for value in day),
        ]
    )


def _partition_value(path: Column, segment_index: int) -> Column:
    return substring_index(
        substring_index(substring_index(path, "/", segment_index), "/", 1), "=", -1
    )


def batch_id_from_path() -> Column:
    """Extract the batch ID from the path in ``FILE_COLUMN``."""
    return _partition_value(col(FILE_COLUMN), -3).cast("bigint")


class ParquetWarehouse:
    """Plain Parquet tables in ``target=<name>`` folders, partitioned by batch and then by log date."""

    holds_non_finite = True
    may_refuse = False

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.spark = folder.spark
        self.writers = FolderAppendOnlyLog(folder / ".writers")
        self._merged = FolderAppendOnlyLog(folder / ".merged")

    def location(self, name: str) -> SharedPath:
        return self.folder / (
            "target="
            + _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
        )

    def names(self) -> list[str]:
        return [
            unquote(child.name.removeprefix("target="))
            for child in self.folder.children()
        ]

    def _layout_files(self, name: str) -> list[SharedPath]:
        return (self.location(name) / partition_path(_LAYOUT_BATCH, None)).children()

    def version(self, name: str) -> int:
        """Return the table's schema version, or 0 if the table does not exist."""
        return len(self._layout_files(name))

    def layout(self, name: str) -> StructType:
        """Return the table's current schema, including nullability and key metadata."""
        files = self._layout_files(name)
        if not files:
            raise LookupError(f"there is no table {name} in {self.folder}")
        footer = pq.read_schema(pa.BufferReader(files[-1].read_bytes())).metadata
        return StructType.fromJson(json.loads(footer[_SPARK_SCHEMA_KEY]))

    def ensure(self, name: str, schema: StructType | str) -> None:
        schema = as_struct(schema)
        version = self.version(name)
        if version:
            existing_schema = self.layout(name)
            added_columns = find_added_columns(name, existing_schema, schema)
            if not added_columns:
                return
            schema = StructType(existing_schema.fields + added_columns)
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(
            buffer,
            to_arrow_schema(schema).with_metadata({_SPARK_SCHEMA_KEY: schema.json()}),
        ).close()
        file = (
            self.location(name)
            / partition_path(_LAYOUT_BATCH, None)
            / f"layout-{version + 1:05}.parquet"
        )
        file.publish_bytes(buffer.getvalue().to_pybytes())

    def _high_water_marks(self) -> dict[str, dict[str, int]]:
        return next(iter(self._merged.entries(start=-1)), {})

    def _lacking(self, names: Iterable[str], batch_id: int) -> list[str]:
        """Return the tables this batch has not been written to.

        A high-water mark is recorded before its batch folder is removed, so read the marks after checking folders.
        """
        missing = [
            name
            for name in names
            if not batch_folder(self.location(name), batch_id).exists()
        ]
        marks = self._high_water_marks()
        writer_id = str(batch_id // BATCHES_PER_WRITER)
        return [
            name
            for name in missing
            if batch_id > marks.get(name, {}).get(writer_id, -1)
        ]

    def append(self, name: str, df: DataFrame, batch_id: int) -> bool:
        """Append one batch unless the table already has it. Return whether ``df`` was written."""
        table = BatchTable(self.location(name), df.schema, [LOG_DATE_COLUMN])
        return bool(self._lacking([name], batch_id)) and table.append(
            with_log_date(df), batch_id
        )

    def append_all(
        self, names: Sequence[str], df: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        if len(names) == 1:
            self.append(names[0], df.drop(TARGET_COLUMN), batch_id)
            return []
        with written_by_value(
            with_log_date(df), self.folder, TARGET_COLUMN, LOG_DATE_COLUMN
        ) as staged:
            targets = {
                name: batch_folder(self.location(name), batch_id)
                for name in self._lacking(staged, batch_id)
            }
            run_concurrently(
                self.spark,
                (
                    partial(staged[name].move_to, target)
                    for name, target in targets.items()
                ),
            )
        return []

    def loose_batches(self) -> dict[str, list[int]]:
        """Return the uncompacted batch IDs for each table that has any."""
        names = self.names()
        listings = run_concurrently(
            self.spark, (partial(batch_numbers, self.location(name)) for name in names)
        )
        uncompacted = (
            sorted(set(batch_ids) - {_LAYOUT_BATCH, MERGED_BATCH, FULL_BATCH})
            for batch_ids in listings
        )
        return {
            name: batch_ids for name, batch_ids in zip(names, uncompacted) if batch_ids
        }

    def remember(self, batches_by_table: Mapping[str, Iterable[int]]) -> None:
        """Advance each table's per-writer high-water marks so replays are skipped after batch folders are removed."""
        marks = self._high_water_marks()
        for name, batch_ids in batches_by_table.items():
            for batch_id in (batch_id for batch_id in batch_ids if batch_id >= 0):
                table_marks = marks.setdefault(name, {})
                writer_id = str(batch_id // BATCHES_PER_WRITER)
                table_marks[writer_id] = max(batch_id, table_marks.get(writer_id, 0))
        if marks != self._high_water_marks():
            self._merged.try_to_add(len(self._merged.folder.children()), marks)
            self.remember(batches_by_table)

    def columns_on_disk(self, name: str) -> StructType:
        """Return the table's schema with the partition columns appended."""
        return StructType(self.layout(name).fields + _PARTITION_COLUMNS)

    def read(
        self, name: str, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read a table, optionally only log dates from ``since`` to ``until``. Other date partitions are pruned."""
        df = BatchTable(self.location(name), self.columns_on_disk(name)).read()
        return filter_by_log_date(df, since, until).drop(LOG_DATE_COLUMN)

    def read_across(
        self, schema_ddl: str, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read the columns in ``schema_ddl`` from all tables in one scan, adding the table name as ``target``."""
        reader = self.spark.read.schema(
            f"{schema_ddl}, target string, {LOG_DATE_COLUMN} date"
        )
        df = reader.parquet(str(self.folder.make_folder()))
        return filter_by_log_date(df, since, until).drop(BATCH_COLUMN, LOG_DATE_COLUMN)

    def read_parts(
        self,
        paths: Mapping[str, Iterable[str]],
        schema: StructType | str,
        with_file: bool = False,
    ) -> DataFrame:
        """Read selected files or folders per table in one scan, adding ``TARGET_COLUMN`` and ``LOG_DATE_COLUMN``."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(
            *(
                str(self.location(name) / path)
                for name, subpaths in paths.items()
                for path in subpaths
            )
        )
        file = substring_index("_metadata.file_path", "/", -3)
        # Decode twice: the table name is percent-encoded in the folder name and again in the URI.
        name = url_decode(url_decode(_partition_value(col("_metadata.file_path"), -4)))
        path_columns = {
            TARGET_COLUMN: name,
            LOG_DATE_COLUMN: _partition_value(file, -2).try_cast("date"),
        }
        return df.withColumns(
            path_columns | {FILE_COLUMN: file} if with_file else path_columns
        )

    def read_files(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read the named tables in one scan, adding ``TARGET_COLUMN``, ``LOG_DATE_COLUMN`` and ``FILE_COLUMN``."""
        return self.read_parts(dict.fromkeys(names, [""]), schema, with_file=True)

    def read_all(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema`` from the named tables in one scan, adding ``TARGET_COLUMN``."""
        return self.read_files(names, schema).drop(LOG_DATE_COLUMN, FILE_COLUMN)

    def by_layout(self, names: Iterable[str]) -> list[list[str]]:
        """Group the names of tables that have the same column names and types."""
        groups = defaultdict(list)
        for name in names:
            groups[
                tuple((column.name, column.dataType) for column in self.layout(name))
            ].append(name)
        return list(groups.values())

    def read_by_layout(self, names: Iterable[str]) -> list[DataFrame]:
        """Read all columns of the named tables with one scan per schema, adding ``TARGET_COLUMN``."""
        return [
            self.read_all(group, self.layout(group[0]))
            for group in self.by_layout(names)
        ]

    def describe(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return one metadata row per column of each table."""
        rows = (
            {
                "target": name,
                "column_no": position,
                "column_name": column.name,
                "column_type": column.dataType.simpleString(),
                "required": not column.nullable,
            }
            for name in (self.names() if names is None else names)
            for position, column in enumerate(self.layout(name), 1)
        )
        return create_local_df(self.spark, rows, DESCRIPTION_SCHEMA)
