"""Isolate the rows that a database refuses so they do not block other rows from being written."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedgate.operators.skew import PartialAggregate, with_running_aggregates
from feedgate.sinks.batches import BatchTable, batch_folder
from feedgate.sinks.warehouse import TARGET_COLUMN
from feedgate.storage import SharedPath, materialize

REFUSALS_SCHEMA = f"id bigint, {TARGET_COLUMN} string, refused_fields string, refusal string, raw_data string"

# Placeholder for ``refused_fields`` when the database does not report the offending column.
UNKNOWN_FIELD = "storage"

# Row-level database errors: the standard SQLSTATE classes for data exceptions and constraint violations, plus
# MySQL's codes for truncation, invalid characters and CHECK violations, which have generic SQLSTATEs.
_REFUSAL_SQLSTATE_CLASSES = ("22", "23")
_REFUSAL_ERROR_CODES = (1265, 1366, 3819)
# Length and NOT NULL checks that Spark enforces before the row reaches the database.
_REFUSAL_ERROR_CONDITIONS = ("EXCEED_LIMIT_LENGTH", "NOT_NULL_ASSERT_VIOLATION")

WRITE_ERRORS = (CapturedException, Py4JJavaError)


def get_refusal_reason(error: CapturedException | Py4JJavaError) -> str | None:
    """Return the message of a row-level write error, or None for other failures (e.g. lost connection, full disk)."""
    gateway, reason = SparkContext._gateway, None
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if is_instance_of(gateway, cause, "java.sql.SQLException"):
            if (cause.getSQLState() or "").startswith(
                _REFUSAL_SQLSTATE_CLASSES
            ) or cause.getErrorCode() in _REFUSAL_ERROR_CODES:
                reason = cause.getMessage()
        elif is_instance_of(gateway, cause, "org.apache.spark.SparkThrowable"):
            if cause.getCondition() in _REFUSAL_ERROR_CONDITIONS:
                reason = cause.getMessage()
        cause = cause.getCause()
    return reason


def bisect_refusals(
    df: DataFrame, write: Callable[[DataFrame], str | None]
) -> Iterator[tuple[int, str]]:
    """Write a materialized ``df``, bisecting failed ``id`` ranges, and yield ``(id, reason)`` for each refused row.

    ``write`` must skip rows that are already stored and return the reason if the write is refused. Ranges are
    split by row count, so isolating one bad row among n takes about 2 log2 n writes.
    """
    indexed_df = materialize(
        with_running_aggregates(
            df.select("id"), [], ["id"], earlier={"place": PartialAggregate.count()}
        ),
        "places",
    )
    pending_ranges = [range(indexed_df.count())]
    while pending_ranges:
        if not (indices := pending_ranges.pop()):
            continue
        boundary_rows = indexed_df.filter(
            col("place").isin(indices[0], indices[-1])
        ).collect()
        min_id = min(row.id for row in boundary_rows)
        max_id = max(row.id for row in boundary_rows)
        if reason := write(df.filter(col("id").between(min_id, max_id))):
            if min_id == max_id:
                yield min_id, reason
            else:
                pending_ranges += [
                    indices[len(indices) // 2 :],
                    indices[: len(indices) // 2],
                ]


class RefusalLog:
    """A dead-letter log of rows refused by a database, stored with the reason and raw message to prevent data loss."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def of_step(
        self, step: str, batch_id: int, write: Callable[[], list[DataFrame]]
    ) -> DataFrame | None:
        """Run ``write``, then log and return the rows it reports as refused, or None if there are none.

        Once refusals are logged, a replay returns them without calling ``write`` again. This keeps a rerouted row
        from also being written to its original target if the database would now accept it.
        """
        table = BatchTable(self.folder / f"step={step}", REFUSALS_SCHEMA)
        if not batch_folder(table.folder, batch_id).exists():
            if not (refused_dfs := write()):
                return None
            table.append(reduce(DataFrame.union, refused_dfs), batch_id)
        return table.read(batch_id)

    def read(self) -> DataFrame:
        """Read all refusals. A row refused by several tables has one entry per table."""
        return (
            BatchTable(self.folder, REFUSALS_SCHEMA)
            .read()
            .drop("step")
            .withColumnRenamed(TARGET_COLUMN, "target")
        )
