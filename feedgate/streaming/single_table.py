"""Streaming jobs that extract a single table's changes from a multi-table feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import IntegerType, StructField, StructType

from feedgate.operators.envelope import decode, decode_table
from feedgate.operators.layouts import CATCH_ALL_SCHEMA, StoredTable
from feedgate.operators.routing import (
    WORKING_COLUMNS,
    to_catch_all_rows,
    to_clean_rows,
    to_quarantine_rows,
)
from feedgate.operators.rulebook import DEFAULT_INVALID_PREFIX, RuleBook
from feedgate.operators.rules import error_fields
from feedgate.operators.typed import schema_to_fields_literal, refusals
from feedgate.operators.verdicts import STAGES, judge, split_verdicts
from feedgate.session import as_struct, persisted, run_concurrently
from feedgate.sinks.batches import BatchTable
from feedgate.sinks.warehouse import ParquetWarehouse
from feedgate.storage import SharedPath
from feedgate.streaming.job import CachingJob


class SingleTableChecker(CachingJob):
    """Validates one table's changes, writing valid ones to ``valid`` as typed rows and rejected ones to ``invalid``.

    Other tables' changes are dropped, but a message that is malformed or has invalid metadata is always
    reported, because it may belong to this table.
    """

    def __init__(
        self,
        folder: SharedPath,
        rule_book: RuleBook,
        table: str,
        schema: StructType | str,
    ):
        super().__init__(folder)
        self.book = rule_book
        self.table = StoredTable(
            table, as_struct(schema), DEFAULT_INVALID_PREFIX + table
        )
        self.valid = BatchTable(folder / "valid", self.table.clean_layout)
        self.invalid = BatchTable(folder / "invalid", CATCH_ALL_SCHEMA)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        relevant_df = decode(messages).filter(
            ~col("metadata_ok") | (col("table_name") == self.table.name)
        )
        with persisted(
            judge(relevant_df, self.book).drop(*WORKING_COLUMNS)
        ) as results_df:
            valid_df, invalid_df = split_verdicts(results_df)
            self.valid.append(to_clean_rows(valid_df, self.table.columns), batch_id)
            self.invalid.append(to_catch_all_rows(invalid_df), batch_id)


class TableLoader(CachingJob):
    """Appends one table's changes to a typed table in ``warehouse``, without applying field rules.

    ``schema`` is the table's schema, or a function that returns the schema for a batch id. When columns
    are added, the stored schema evolves and existing rows read null for them. Every row records its
    ``schema_version``. Changes with invalid metadata or no row image are quarantined. So are those with
    an unconvertible or missing required value, unless ``strict`` is False, in which case such values become null.
    """

    def __init__(
        self,
        folder: SharedPath,
        table: str,
        schema: StructType | str | Callable[[int], StructType],
        strict: bool = True,
    ):
        super().__init__(folder)
        self.table = table
        self.quarantine_name = DEFAULT_INVALID_PREFIX + table
        self.strict = strict
        self.warehouse = ParquetWarehouse(folder / "tables")
        self._columns = schema
        if not callable(schema):
            self.prepare(as_struct(schema))

    def prepare(self, schema: StructType) -> None:
        """Create the target and quarantine tables, or evolve them to match ``schema``."""
        stored_table = StoredTable(
            self.table,
            schema if self.strict else schema.toNullable(),
            self.quarantine_name,
        )
        versioned_schema = StructType(
            [*stored_table.clean_layout, StructField("schema_version", IntegerType())]
        )
        self.warehouse.ensure(self.table, versioned_schema)
        self.warehouse.ensure(self.quarantine_name, stored_table.quarantine_layout)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        batch = decode_table(messages, self.table)
        if callable(self._columns):
            schema = self._columns(batch_id)
            self.prepare(schema)
        else:
            schema = as_struct(self._columns)
        invalid_fields = when(~col("metadata_ok"), STAGES["auth"].error_fields)
        invalid_fields = invalid_fields.when(
            ~col("structure_ok"), STAGES["structure"].error_fields
        )
        if self.strict:
            batch = batch.withColumn(
                "fields", schema_to_fields_literal(schema)
            ).withColumn("refusals", refusals())
            invalid_fields = invalid_fields.when(
                size("refusals") > 0, error_fields(col("refusals"))
            )
        with persisted(
            batch.withColumn("disputed_fields", invalid_fields).drop(*WORKING_COLUMNS)
        ) as changes:
            is_valid = col("disputed_fields").isNull()
            version = lit(self.warehouse.version(self.table))
            outputs = {
                self.table: to_clean_rows(changes.filter(is_valid), schema).withColumn(
                    "schema_version", version
                ),
                self.quarantine_name: to_quarantine_rows(
                    changes.filter(~is_valid), schema
                ),
            }
            run_concurrently(
                self.spark,
                (
                    partial(self.warehouse.append, *item, batch_id)
                    for item in outputs.items()
                ),
            )
