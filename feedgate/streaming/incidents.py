"""Streaming jobs that monitor rejected messages for high reject rates, bursts and repairs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from feedgate.functions.times import millis_between, timestamp_literal
from feedgate.operators import incidents
from feedgate.operators.envelope import ROW_KEY_COLUMNS
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.skew import LookupTable
from feedgate.operators.verdicts import validate_messages, filter_rule_checked
from feedgate.sinks.batches import DailyTable
from feedgate.sinks.upserts import UpsertTable
from feedgate.storage import SharedPath, materialize, temporary_copies
from feedgate.streaming.job import ForeachBatchJob

_WINDOWS_SCHEMA = "topic string, window_start timestamp_ntz, window_end timestamp_ntz, total_count bigint, invalid_count bigint"
_ARRIVALS_SCHEMA = "msg_id bigint, table_name string, row_key string, received_at timestamp_ntz, success boolean"


class RejectAlerts(ForeachBatchJob):
    """Counts messages and rejects per topic over sliding windows and stores the counts in ``windows``.

    A window triggers an alert when its rejects reach both ``min_rejects`` and ``min_percent`` percent of its messages.
    Each batch's counts are upserted directly into the table, so the job is stateless and accepts arbitrarily late data.
    """

    def __init__(
        self,
        folder: SharedPath,
        rule_book: RuleBook,
        length: str = "6 hours",
        slide: str = "1 hour",
        min_rejects: int = 5,
        min_percent: int = 30,
    ):
        super().__init__(folder)
        self.book = rule_book
        self.length = length
        self.slide = slide
        self.min_rejects = min_rejects
        self.min_percent = min_percent
        self.windows = UpsertTable(folder / "windows", _WINDOWS_SCHEMA, self._added_up)

    @staticmethod
    def _added_up(windows_df: DataFrame) -> DataFrame:
        aggregates = (
            F.sum(name).alias(name) for name in ("total_count", "invalid_count")
        )
        return windows_df.groupBy("topic", "window_start", "window_end").agg(
            *aggregates
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            validate_messages(messages_df, self.book)
            .groupBy("topic", window("received_at", self.length, self.slide))
            .agg(
                count("*").alias("total_count"),
                count_if(~col("success")).alias("invalid_count"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        self.windows.upsert(counts_df.drop("window"), batch_id)

    def result(self) -> DataFrame:
        """Return every window with its current counts and an ``alert`` flag."""
        total_count = col("total_count")
        invalid_count = col("invalid_count")
        should_alert = (invalid_count >= self.min_rejects) & (
            invalid_count * 100 >= total_count * self.min_percent
        )
        return self.windows.read().withColumn("alert", should_alert)


class RejectBursts(ForeachBatchJob):
    """Sessionizes each field's failures into ``bursts``, in which consecutive failures are at most ``gap`` apart."""

    def __init__(
        self,
        folder: SharedPath,
        rule_book: RuleBook,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(folder)
        self.book, self.gap = rule_book, gap
        self.bursts = UpsertTable(
            folder / "bursts",
            incidents.BURSTS_SCHEMA,
            partial(incidents.unite_bursts, gap=gap),
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        failures_df = incidents.explode_field_failures(
            validate_messages(messages_df, self.book), "received_at"
        )
        self.bursts.upsert(
            incidents.preaggregate_bursts(failures_df, self.gap), batch_id
        )

    def result(self) -> DataFrame:
        """Return all bursts, including those still open."""
        return self.bursts.read()


class RejectRepairs(ForeachBatchJob):
    """Records in ``repairs`` each rejected change and the first valid change to the same row within ``horizon``.

    A batch can only affect rejects that share its row keys, from one horizon before its start to its end. Only those
    are rematched, using a narrow, date-partitioned arrivals log, so the cost does not grow with history.
    """

    def __init__(
        self,
        folder: SharedPath,
        rule_book: RuleBook,
        horizon: timedelta = timedelta(hours=24),
    ):
        super().__init__(folder)
        self.book, self.horizon = rule_book, horizon
        self._arrivals = DailyTable(folder / "arrivals", _ARRIVALS_SCHEMA)
        self.repairs = UpsertTable(
            folder / "repairs", incidents.REPAIRS_SCHEMA, incidents.earliest_repairs
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        changes_df = filter_rule_checked(
            validate_messages(messages_df, self.book)
        ).filter(col("row_key").isNotNull())
        with temporary_copies():
            arrivals_df = materialize(
                changes_df.select("msg_id", *ROW_KEY_COLUMNS, "received_at", "success"),
                "arrivals",
            )
            batch_start, batch_end = arrivals_df.agg(
                F.min("received_at"), F.max("received_at")
            ).first()
            if batch_start is None:
                return
            candidates_df = self._with_earlier(
                arrivals_df, batch_start - self.horizon, batch_end + self.horizon
            )
            rejects_df = candidates_df.filter(
                ~col("success") & (col("received_at") <= timestamp_literal(batch_end))
            )
            valid_df = candidates_df.filter(
                col("success") & (col("received_at") >= timestamp_literal(batch_start))
            )
            is_new_or_repaired = (
                col("received_at") >= timestamp_literal(batch_start)
            ) | col("repaired_at").isNotNull()
            self.repairs.upsert(
                incidents.match_repairs(rejects_df, valid_df, self.horizon).filter(
                    is_new_or_repaired
                ),
                batch_id,
            )
            self._arrivals.append(arrivals_df, "received_at", batch_id)

    def _with_earlier(
        self, arrivals_df: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Union ``arrivals_df`` with earlier batches' arrivals for the same row keys between ``start`` and ``end``."""
        history_df = self._arrivals.read(start.date(), end.date())
        in_range_df = history_df.filter(
            col("received_at").between(timestamp_literal(start), timestamp_literal(end))
        )
        if in_range_df.isEmpty():
            return arrivals_df
        key_lookup = LookupTable.measured(
            arrivals_df.select(*ROW_KEY_COLUMNS).distinct(), ROW_KEY_COLUMNS
        )
        return arrivals_df.unionByName(
            materialize(
                key_lookup.matching(in_range_df, spread_by="msg_id"), "earlier-arrivals"
            )
        )

    def result(self) -> DataFrame:
        """Return every reject with its ``repair_msg_id`` and ``wait_ms``, both null until it is repaired."""
        wait_ms = millis_between(col("received_at"), col("repaired_at"))
        return self.repairs.read().select(
            "msg_id", *ROW_KEY_COLUMNS, "repair_msg_id", wait_ms.alias("wait_ms")
        )
