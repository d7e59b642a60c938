"""Test a rule set by injecting known faults into a streaming feed and reporting which ones the checker detects."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    count_if,
    from_json,
    inline,
    lit,
    split,
    struct,
    when,
)

from feedgate.config.documents import as_text, as_texts, parse_document, read_text
from feedgate.config.model import CheckerConfig, ConfigError
from feedgate.functions.convert import convert
from feedgate.functions.text import quoted_name
from feedgate.operators.encoding import SourceTable, encode_snapshot
from feedgate.operators.envelope import decode
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.synthetic import Fault, inject_faults
from feedgate.operators.typed import typed_field
from feedgate.operators.verdicts import validate_messages, stage_from_message
from feedgate.sinks.topics import FolderTopicSink
from feedgate.storage import SharedPath
from feedgate.streaming.checker import Checker, Outputs
from feedgate.streaming.publisher import TablePublisher


@dataclass(frozen=True)
class FaultPlan:
    """Fault injection settings: a ``row_share`` fraction of rows is sampled, and each fault may then apply to them."""

    faults: Sequence[Fault]
    seed: int = 0
    row_share: float = 0.1

    @classmethod
    def read(cls, path: SharedPath) -> FaultPlan:
        """Load a plan from YAML with ``seed``, ``bad_data_probability``, and ``fields`` with their ``bad_values``."""

        def parse_fault(field: dict) -> Fault:
            probability = float(field.get("bad_probability") or Fault.probability)
            return Fault(
                as_text(field["name"]), as_texts(field["bad_values"]), probability
            )

        document = parse_document(path, read_text(path))
        try:
            faults = [
                parse_fault(field)
                for field in document["fields"]
                if field.get("bad_values")
            ]
            sample_fraction = float(
                document.get("bad_data_probability") or cls.row_share
            )
            return cls(faults, int(document.get("seed") or cls.seed), sample_fraction)
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise ConfigError(f"{path} is unreadable: {error!r}") from error


def _listed(col_name: str) -> Column:
    return array_remove(split(coalesce(col_name, lit("")), ","), "")


class FaultInjectionRun:
    """Injects faults into ``rows`` according to ``plan``, publishes all rows as a stream, and validates that stream.

    The checker is not told which rows were corrupted. It publishes every result to the default valid or invalid
    topic, ignoring the output settings in ``config``, and writes no tables. The key of ``table`` must be unique in
    ``rows`` and must not be a fault target. All state is stored under ``folder``, so an interrupted run can be retried.
    """

    def __init__(
        self,
        folder: SharedPath,
        config: CheckerConfig,
        table: SourceTable,
        rows: DataFrame,
        plan: FaultPlan,
        snapshot_time: datetime,
    ):
        if unknown_fields := {fault.field for fault in plan.faults} - (
            set(rows.columns) - {table.key}
        ):
            raise ConfigError(
                f"{table.name} has no column {min(unknown_fields)} beside its key"
            )
        self.folder = folder
        self.table = table
        self.rows = rows
        self.plan = plan
        self.taken_at = snapshot_time
        self.topics = FolderTopicSink(folder / "checker" / "topics")
        null_topic = lit(None).cast("string")
        overrides = {
            "write_to_topic": lit(True),
            "valid_topic": null_topic,
            "invalid_topic": null_topic,
        }
        settings = (
            None if config.settings is None else config.settings.withColumns(overrides)
        )
        self.book = RuleBook.compile(
            folder.spark, replace(config, settings=settings, fields=None)
        ).snapshot()
        self._corrupted = inject_faults(
            rows, table.key, plan.faults, plan.seed, plan.row_share
        )

    def run(self, min_batches: int = 2) -> Self:
        """Publish and validate the rows in at least ``min_batches`` micro-batches, if there are enough rows."""
        spark = self.folder.spark
        source_dir = self.folder / "corrupted"
        writer = self._corrupted.write.option(
            "maxRecordsPerFile", math.ceil(self.rows.count() / min_batches)
        )
        source_dir.publish(lambda staging_dir: writer.parquet(str(staging_dir)))
        read_options = {
            "maxFilesPerTrigger": str(
                max(1, len(self._stored().inputFiles()) // min_batches)
            )
        }
        publisher = TablePublisher(
            self.folder / "publisher", self.table, clock=lambda: self.taken_at
        )
        stream_df = (
            spark.readStream.schema(self.rows.schema)
            .options(**read_options)
            .parquet(str(source_dir))
        )
        publisher.start(stream_df, interval=None).awaitTermination()
        Checker(self.folder / "checker", self.book, Outputs(topics=self.topics)).run(
            publisher.feed(**read_options)
        )
        return self

    def _stored(self) -> DataFrame:
        return self.folder.spark.read.schema(self._corrupted.schema).parquet(
            str(self.folder / "corrupted")
        )

    def outcomes(self) -> DataFrame:
        """Return each row's injected faults, its validation result, and the published values of the targeted fields.

        ``caught`` lists the faults reported in the result, and ``missed`` lists the rest. ``prior_error_fields`` holds
        the fields that would have failed without injection, so that pre-existing errors are not mistaken for detections.
        """
        key = col(quoted_name(self.table.key))
        dtypes = dict(self.rows.dtypes)
        sent_key = convert(col("after")[self.table.key], dtypes[self.table.key]).alias(
            "sent_key"
        )
        payload_schema = "message string, rawJson string, validationSummary struct<errorFields string>"
        published_df = self.topics.read().select(
            inline(array(from_json("value", payload_schema)))
        )
        results_df = decode(
            published_df.withColumnRenamed("rawJson", "msg_value")
        ).select(
            sent_key,
            struct(
                *(
                    typed_field(fault.field, dtypes[fault.field])
                    for fault in self.plan.faults
                )
            ).alias("sent"),
            stage_from_message(col("message")).alias("stage"),
            col("validationSummary.errorFields").alias("error_fields"),
        )
        ground_truth_df = self._stored().select(
            key.alias("sent_key"), "picked", "faults"
        )
        has_faults = col("faults") != ""
        original_df = self.rows.join(
            ground_truth_df.filter(has_faults), key == col("sent_key"), "left_semi"
        )
        encoded_df = encode_snapshot(
            original_df, self.table, self.taken_at
        ).withColumnRenamed("value", "msg_value")
        baseline_df = validate_messages(encoded_df, self.book).select(
            sent_key, col("error_fields").alias("prior")
        )
        injected_fields = _listed("faults")
        reported_fields = _listed("error_fields")
        joined_df = ground_truth_df.join(results_df, "sent_key").join(
            baseline_df, "sent_key", "left"
        )
        return joined_df.select(
            col("sent_key").alias(self.table.key),
            "picked",
            "faults",
            "sent.*",
            "stage",
            "error_fields",
            when(has_faults, col("prior"))
            .otherwise(col("error_fields"))
            .alias("prior_error_fields"),
            array_join(array_intersect(injected_fields, reported_fields), ",").alias(
                "caught"
            ),
            array_join(array_except(injected_fields, reported_fields), ",").alias(
                "missed"
            ),
        )


def build_fault_report(outcomes: DataFrame, faults: Sequence[Fault]) -> DataFrame:
    """Count the injected, caught and missed faults per targeted field, including fields that received none."""

    def count_faults(field: str) -> Column:
        metrics = {"injected": "faults", "caught": "caught", "missed": "missed"}
        counts = (
            count_if(array_contains(_listed(column), field)).alias(name)
            for name, column in metrics.items()
        )
        return struct(lit(field).alias("field_name"), *counts)

    return outcomes.agg(
        array(*(count_faults(f.field) for f in faults)).alias("fields")
    ).select(inline("fields"))
