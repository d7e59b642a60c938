"""Streaming job that validates person records against a fixed rule set."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedgate.operators.person_profile import (
    PERSON_FIELDS,
    to_audit_rows,
    validate_person_messages,
    person_verdict_json,
    with_record_json,
)
from feedgate.operators.routing import (
    DEFAULT_INVALID_TOPIC,
    DEFAULT_VALID_TOPIC,
    to_topic_messages,
)
from feedgate.operators.verdicts import split_verdicts
from feedgate.session import persisted, run_concurrently
from feedgate.sinks.refusals import RefusalLog
from feedgate.sinks.reject_log import RejectLog
from feedgate.sinks.topics import FolderTopicSink, TopicSink
from feedgate.sinks.warehouse import TARGET_COLUMN, ParquetWarehouse, Warehouse
from feedgate.sources.tables import INVALID_AUDIT_SCHEMA, VALID_AUDIT_SCHEMA
from feedgate.storage import SharedPath
from feedgate.streaming.counts import BatchCounts, BatchTotals
from feedgate.streaming.job import CachingJob

logger = logging.getLogger(__name__)


class FixedChecker(CachingJob):
    """Validates the given person ``fields`` and writes to two audit tables, a reject log and two topics.

    The ``valid_data`` and ``invalid_data`` tables are stored in ``audit``, which may be a database. Rows it rejects
    go to the ``refusals`` dead-letter log. ``on_batch`` is called with each batch's totals after the batch is written.
    """

    def __init__(
        self,
        folder: SharedPath,
        fields: Collection[str] = PERSON_FIELDS,
        topics: TopicSink | None = None,
        audit: Warehouse | None = None,
        valid_topic: str = DEFAULT_VALID_TOPIC,
        invalid_topic: str = DEFAULT_INVALID_TOPIC,
        on_batch: Callable[[BatchTotals], None] = logger.info,
    ):
        super().__init__(folder)
        self.fields = fields
        self.on_batch = on_batch
        self.topics = topics or FolderTopicSink(folder / "topics")
        self.valid_topic = valid_topic
        self.invalid_topic = invalid_topic
        self.reject_log = RejectLog(folder / "reject_log")
        self.counts = BatchCounts(folder / "counts")
        self.refusals = RefusalLog(folder / "refusals")
        self.audit = audit or ParquetWarehouse(folder / "audit")
        self.audit.ensure("valid_data", VALID_AUDIT_SCHEMA)
        self.audit.ensure("invalid_data", INVALID_AUDIT_SCHEMA)

    def given_outputs(self) -> Iterable[object]:
        return self.topics, self.audit

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        validated_df = with_record_json(
            validate_person_messages(messages_df, self.fields)
        )
        with persisted(
            validated_df.drop("before", "row_key", "event_time")
        ) as verdicts_df:
            self.counts.add(verdicts_df, batch_id)
            valid_df, invalid_df = split_verdicts(verdicts_df)
            writes = [
                partial(
                    BatchTotals.observed,
                    verdicts_df,
                    batch_id,
                    partial(self._publish, batch_id=batch_id),
                ),
                partial(
                    self._store,
                    "valid_data",
                    to_audit_rows(valid_df, with_reasons=False),
                    batch_id,
                ),
                partial(
                    self._store,
                    "invalid_data",
                    to_audit_rows(invalid_df, with_reasons=True),
                    batch_id,
                ),
                partial(self.reject_log.append, invalid_df, batch_id),
            ]
            totals, *_ = run_concurrently(self.spark, writes)
        self.on_batch(totals)

    def _publish(self, verdicts_df: DataFrame, batch_id: int) -> bool:
        topic = when(col("success"), self.valid_topic).otherwise(self.invalid_topic)
        return self.topics.append(
            to_topic_messages(verdicts_df, topic, person_verdict_json()), batch_id
        )

    def _store(self, table: str, audit_df: DataFrame, batch_id: int) -> None:
        routed_df = audit_df.withColumn(TARGET_COLUMN, lit(table))
        warehouse_batch_id = self.batch_in(self.audit, batch_id)
        self.refusals.of_step(
            table,
            batch_id,
            partial(self.audit.append_all, [table], routed_df, warehouse_batch_id),
        )
