"""The fixed checker's reject log, stored as JSON Lines and partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedgate.operators.person_profile import reject_log_entry, with_record_json
from feedgate.sinks.batches import BATCH_COLUMN
from feedgate.sinks.logs import BatchLog
from feedgate.storage import SharedPath

ENTRY_SCHEMA = (
    "msgId bigint, recordKey string, logTimestamp string, record string, qualityResult string, "
    "failureSummary string, errorFields array<string>, log_date date"
)


class RejectLog:
    """A JSON Lines log with one entry per reject, partitioned by batch and then by ``log_date`` (the arrival date)."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.lines = BatchLog(
            folder, "value string", key="log_date", file_format="text"
        )

    def append(self, verdicts: DataFrame, batch_id: int) -> None:
        """Log the rejects in the fixed checker's ``verdicts``, unless this batch is already logged."""
        entries_df = with_record_json(verdicts.filter(~col("success"))).select(
            reject_log_entry().alias("value"),
            col("received_at").cast("date").alias("log_date"),
        )
        self.lines.append(entries_df, batch_id)

    def read(self) -> DataFrame:
        """Read all entries, leaving ``record`` and ``qualityResult`` as JSON strings."""
        return (
            self.folder.spark.read.schema(ENTRY_SCHEMA)
            .json(str(self.folder.make_folder()))
            .drop(BATCH_COLUMN)
        )
