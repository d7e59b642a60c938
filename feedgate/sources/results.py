"""Expose stored result tables to SQL by name through Spark's session catalog."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgate.functions.text import quoted_name
from feedgate.session import as_struct, run_concurrently
from feedgate.sinks.warehouse import ParquetWarehouse, Warehouse
from feedgate.sources.tables import TABLE_SCHEMAS, read_table, table_path
from feedgate.storage import SharedPath, new_work_folder

RESULT_TABLES = ("valid_data", "invalid_data", "e_baseinfo", "quality_stats")

# Table names that the catalog accepts without normalizing them.
_CATALOG_NAME_PATTERN = re.compile(r"[a-z0-9_]+")

# The current database and temporary views are session-wide state, so resolve one statement at a time.
_RESOLVE_LOCK = threading.Lock()


@dataclass(frozen=True)
class ResultTable:
    """A table loaded lazily through ``read``. Plain Parquet tables also have a ``location`` and ``columns``."""

    read: Callable[[], DataFrame]
    location: SharedPath | None = None
    columns: Callable[[], StructType] | None = None

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse, name: str) -> ResultTable:
        if not isinstance(warehouse, ParquetWarehouse):
            return cls(partial(warehouse.read, name))
        return cls(
            partial(warehouse.read, name),
            warehouse.location(name),
            partial(warehouse.columns_on_disk, name),
        )


class ResultTables:
    """Named tables available to user SQL. A table's files are not listed or opened until a statement references it.

    Parquet tables become external tables in ``database``, which defaults to a new one. They expose their partition
    columns, so filtering on ``feed_log_date`` prunes partitions. With a metastore they outlive the session, and
    dropping them deletes no files. Database-backed tables, whose credentials must stay out of the catalog, and
    tables whose names the catalog rejects become temporary views for the duration of a statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, ResultTable],
        database: str | None = None,
    ):
        self.spark = spark
        self.tables = dict(tables)
        self.database = database or f"feedgate_{uuid.uuid4().hex}"

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        *warehouses: Warehouse,
        database: str | None = None,
    ) -> ResultTables:
        """Discover the ``RESULT_TABLES`` present in ``data_dir`` and all tables in ``warehouses``."""
        folder_tables = {
            name: ResultTable(
                partial(read_table, spark, data_dir, name),
                path,
                partial(as_struct, TABLE_SCHEMAS[name]),
            )
            for name in RESULT_TABLES
            if (path := SharedPath(spark, table_path(data_dir, name))).exists()
        }
        warehouse_tables = {
            name: ResultTable.in_warehouse(wh, name)
            for wh in warehouses
            for name in wh.names()
        }
        return cls(spark, folder_tables | warehouse_tables, database)

    def names(self) -> list[str]:
        return sorted(self.tables)

    def register(self, names: Iterable[str] | None = None) -> None:
        """Register the Parquet tables, or only those in ``names``, in the catalog so any SQL query can use them."""
        dummy_uri = new_work_folder(self.spark, "catalog").uri()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [quoted_name(self.database), dummy_uri],
        )
        eligible_names = filter(
            self._fits_catalog, self.tables if names is None else names
        )
        run_concurrently(
            self.spark, (partial(self._create, name) for name in eligible_names)
        )

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run Spark SQL with ``database`` as the current database. ``parameters`` bind markers such as ``:day``."""
        catalog = self.spark.catalog
        referenced = self._named_in(" ".join([text, *map(str, parameters.values())]))
        self.register(referenced)
        with _RESOLVE_LOCK, ExitStack() as cleanup:
            for name in filterfalse(self._fits_catalog, referenced):
                self.tables[name].read().createOrReplaceTempView(quoted_name(name))
                cleanup.callback(catalog.dropTempView, name)
            cleanup.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
            catalog.setCurrentDatabase(quoted_name(self.database))
            return self.spark.sql(text, args=parameters)

    def _named_in(self, statement: str) -> list[str]:
        """Return the table names that appear as whole words, ignoring case. ``SHOW TABLE[S]`` matches all tables."""
        if re.search(r"\bSHOW\s+TABLE", statement, re.IGNORECASE):
            return self.names()
        normalized = statement.replace("``", "`").lower()
        candidates = (name for name in self.tables if name.lower() in normalized)
        return [
            name
            for name in candidates
            if re.search(rf"(?<!\w){re.escape(name.lower())}(?!\w)", normalized)
        ]

    def _fits_catalog(self, name: str) -> bool:
        return bool(
            self.tables[name].location and _CATALOG_NAME_PATTERN.fullmatch(name)
        )

    def _create(self, name: str) -> None:
        table = self.tables[name]
        qualified_name = f"{quoted_name(self.database)}.{quoted_name(name)}"
        schema_ddl = table.columns().toNullable().toDDL()
        statement = f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_ddl}) USING parquet LOCATION ?"
        self.spark.sql(statement, [table.location.uri()])
