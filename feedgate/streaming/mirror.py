"""Maintain a replica of a source table from its change data capture (CDC) events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.functions.evaluation import evaluate_once
from feedgate.functions.text import is_not_blank, quoted_name
from feedgate.operators.envelope import decode_table, with_change_time
from feedgate.operators.layouts import CATCH_ALL_SCHEMA
from feedgate.operators.routing import catch_all_columns
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.typed import typed_columns, typed_field
from feedgate.operators.verdicts import judge
from feedgate.session import as_struct
from feedgate.sinks.batches import BatchTable
from feedgate.sinks.upserts import UpsertTable
from feedgate.storage import SharedPath
from feedgate.streaming.job import ForeachBatchJob

# These columns identify the last change applied to each row. All three are null for rows from the initial snapshot.
_VERSION_COLUMNS = (
    "last_msg_id bigint, last_changed_at timestamp_ntz, last_opcode string"
)


class TableMirror(ForeachBatchJob):
    """Applies a table's valid CDC events to a copy of ``snapshot_df``, which has one row per ``key``.

    The latest event by change time and message ID wins, regardless of arrival order. Deletes are kept as
    tombstones, so a late, older event neither overwrites a newer one nor restores a deleted row. Rejected
    events and those without a usable key are quarantined.
    """

    def __init__(
        self,
        folder: SharedPath,
        rule_book: RuleBook,
        table: str,
        key: str,
        snapshot_df: DataFrame,
    ):
        super().__init__(folder)
        self.book = rule_book
        self.table = table
        self.key = key
        self.columns = snapshot_df.schema
        version_schema = as_struct(_VERSION_COLUMNS)
        stored_schema = StructType([*self.columns, *version_schema])
        log_field_types = {
            "change": stored_schema,
            "reject": as_struct(CATCH_ALL_SCHEMA),
            "outcome": StringType(),
        }
        log_schema = StructType(
            [
                StructField(name, data_type)
                for name, data_type in log_field_types.items()
            ]
        )
        self._log = BatchTable(folder / "changes", log_schema, partition_by=["outcome"])
        self._stored = UpsertTable(folder / "table", stored_schema, self._newest)
        self._stored.load(
            snapshot_df.withColumns(
                {c.name: lit(None).cast(c.dataType) for c in version_schema}
            )
        )

    def _outcomes(self, messages_df: DataFrame) -> DataFrame:
        verdicts_df = with_change_time(
            judge(decode_table(messages_df, self.table), self.book)
        )
        typed_key = typed_field(
            self.key, self.columns[self.key].dataType.simpleString()
        )
        is_accepted = (
            col("success")
            & is_not_blank(col("after")[self.key])
            & typed_key.isNotNull()
        )
        version_columns = (
            col(name).alias(f"last_{name}")
            for name in ("msg_id", "changed_at", "opcode")
        )
        change = when(
            col("accepted"), struct(*typed_columns(self.columns), *version_columns)
        )
        reason = coalesce("error_fields", lit(self.key))
        return verdicts_df.withColumns(
            {"accepted": is_accepted, "error_fields": reason}
        ).select(
            evaluate_once(change).alias("change"),
            when(~col("accepted"), struct(*catch_all_columns())).alias("reject"),
            when(col("accepted"), "accepted").otherwise("quarantined").alias("outcome"),
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        self._log.append(self._outcomes(messages_df), batch_id)
        accepted_df = self._log.read(batch_id).filter(col("outcome") == "accepted")
        self._stored.upsert(accepted_df.select("change.*"), batch_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_record = max_by(struct("*"), struct("last_changed_at", "last_msg_id"))
        return (
            df.groupBy(quoted_name(self.key))
            .agg(latest_record.alias("newest"))
            .select("newest.*")
        )

    def compact(self) -> None:
        """Rewrite the full table with pending changes applied, so they no longer need to be merged on read."""
        self._stored.compact()

    def result(self) -> DataFrame:
        """Return the non-deleted rows, each with the ``last_msg_id`` of its latest change."""
        active_df = self._stored.read().filter(~col("last_opcode").eqNullSafe("D"))
        return active_df.drop("last_changed_at", "last_opcode")

    def quarantined(self) -> DataFrame:
        """Return the quarantined events with their rejection reasons and raw payloads."""
        return (
            self._log.read().filter(col("outcome") == "quarantined").select("reject.*")
        )
