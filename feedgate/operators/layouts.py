"""Schemas of stored tables, derived from the declared source schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql.functions import col, size
from pyspark.sql.types import StructField, StructType

from feedgate.config.model import ConfigError
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.typed import PRIMARY_KEY, fields_to_schema
from feedgate.sinks.batches import BATCH_COLUMN
from feedgate.sinks.warehouse import FILE_COLUMN, LOG_DATE_COLUMN, TARGET_COLUMN
from feedgate.sources.tables import DISPUTE_COLUMNS

ID_COLUMN = "id bigint not null"
CLEAN_COLUMNS = "record_key string, record_timestamp timestamp_ntz, opcode string, raw_data string, log_timestamp timestamp_ntz"
QUARANTINE_COLUMNS = f"{DISPUTE_COLUMNS}, raw_data string"

# Catch-all tables for changes whose source table is unreadable, undeclared or has no settings.
UNROUTED_VALID, UNROUTED_INVALID = CATCH_ALLS = "unrouted_valid", "unrouted_invalid"
CATCH_ALL_SCHEMA = (
    f"{ID_COLUMN}, record_key string, table_name string, opcode string, stage string, error_fields string, "
    "error_summary string, log_timestamp timestamp_ntz, raw_data string"
)


def _require_unique_names(names: Iterable[str], description: str) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ConfigError(f"{description} clash: {', '.join(duplicates)}")


@cache
def _parse_ddl_fields(columns: str) -> list[StructField]:
    return StructType.fromDDL(columns).fields


@dataclass(frozen=True)
class StoredTable:
    """A source table with its declared ``columns`` and the name of its quarantine table."""

    name: str
    columns: StructType
    quarantine_name: str
    auto_create: bool = True
    is_written: bool = True

    @cached_property
    def clean_layout(self) -> StructType:
        """Clean table schema, with one row per accepted change. Keys can repeat, so no primary key is recorded."""
        return self._layout(
            [StructField(c.name, c.dataType, c.nullable) for c in self.columns],
            CLEAN_COLUMNS,
        )

    @cached_property
    def quarantine_layout(self) -> StructType:
        """Quarantine table schema, with one row per reject. Any field may be missing, so only ``id`` is non-nullable."""
        return self._layout(
            [StructField(c.name, c.dataType) for c in self.columns], QUARANTINE_COLUMNS
        )

    @cached_property
    def business_layout(self) -> StructType:
        """Schema of the declared columns only, with the primary key recorded and non-nullable."""
        _require_unique_names(
            (name.lower() for name in self.columns.names), f"columns of {self.name}"
        )
        return StructType(
            [
                StructField(
                    c.name,
                    c.dataType,
                    c.nullable and PRIMARY_KEY not in c.metadata,
                    c.metadata,
                )
                for c in self.columns
            ]
        )

    def _layout(self, declared_fields: list[StructField], extra_ddl: str) -> StructType:
        schema = StructType(
            [
                *_parse_ddl_fields(ID_COLUMN),
                *declared_fields,
                *_parse_ddl_fields(extra_ddl),
            ]
        )
        column_names = [
            *schema.names,
            TARGET_COLUMN,
            BATCH_COLUMN,
            LOG_DATE_COLUMN,
            FILE_COLUMN,
        ]
        _require_unique_names(
            (name.lower() for name in column_names), f"columns of {self.name}"
        )
        return schema


def get_stored_tables(rulebook: RuleBook) -> list[StoredTable]:
    """Return the declared tables that are written or auto-created. Raise :class:`ConfigError` on name collisions."""
    is_stored = (col("settings.write_to_db") | col("settings.auto_create_table")) & (
        size("fields") > 0
    )
    entries = (
        rulebook.tables.rows.filter(is_stored)
        .select("table_name", "fields", "settings")
        .collect()
    )
    tables = [
        StoredTable(
            name,
            fields_to_schema(fields),
            settings.invalid_prefix + name,
            settings.auto_create_table,
            settings.write_to_db,
        )
        for name, fields, settings in sorted(
            entries, key=lambda entry: entry.table_name
        )
    ]
    schemas = [(t.name, t.clean_layout) for t in tables] + [
        (t.quarantine_name, t.quarantine_layout) for t in tables
    ]
    _require_unique_names([*(name for name, _ in schemas), *CATCH_ALLS], "table names")
    return tables


def get_declared_schema(rulebook: RuleBook, table: str) -> StructType:
    """Return the declared schema of ``table``. Raise :class:`ConfigError` if it is not declared."""
    fields = rulebook.entry(table, "fields")
    if not fields:
        raise ConfigError(f"the table {table} is not declared")
    return fields_to_schema(fields)
