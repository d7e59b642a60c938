"""Test small-file compaction: row preservation across replays and failures, and partition pruning by date."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedgate.sinks.warehouse import TARGET_COLUMN, ParquetWarehouse, partition_path
from feedgate.sinks.writers import BATCHES_PER_WRITER
from feedgate.sources.feeds import FileFeed
from feedgate.storage import SharedPath
from feedgate.streaming.compaction import CompactionResult, Compaction
from feedgate.streaming.fixed_checker import FixedChecker
from tests.builders import (
    START,
    make_change,
    delete_last_commit,
    write_stream_file,
    message,
    write_parquet,
)
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "id bigint, `a.b` string, log_timestamp timestamp_ntz, raw_data string"
TABLE_NAMES = ["plain", "订单 40%/+"]


@pytest.fixture
def tables(folder):
    warehouse = ParquetWarehouse(folder / "clean")
    for name in TABLE_NAMES:
        warehouse.ensure(name, SCHEMA)
    return warehouse


def write_batch_file(warehouse, table_name, batch_id, day_offset, ids):
    """Write a batch file in the checker's partition layout, without the overhead of a Spark job."""
    logged_at = None if day_offset is None else START + timedelta(days=day_offset)
    partition_dir = Path(
        str(
            warehouse.location(table_name)
            / partition_path(batch_id, logged_at and logged_at.date())
        )
    )
    partition_dir.mkdir(parents=True)
    rows = (
        {"id": n, "a.b": table_name, "log_timestamp": logged_at, "raw_data": "数" * 10}
        for n in ids
    )
    write_parquet(partition_dir / "part.parquet", rows, SCHEMA)


def list_data_files(warehouse):
    return {
        file
        for file in Path(str(warehouse.folder)).rglob("*.parquet")
        if pq.read_metadata(file).num_rows
    }


def test_compacts_to_one_file_per_day_and_replay_is_idempotent(spark, folder, tables):
    for batch_id in range(200):
        write_batch_file(
            tables, TABLE_NAMES[batch_id % 2], batch_id, batch_id // 100, [batch_id]
        )
    write_batch_file(tables, TABLE_NAMES[0], BATCHES_PER_WRITER + 3, None, [999])
    original_rows = collect_rows(tables.read_all(TABLE_NAMES, SCHEMA))
    assert (
        Compaction(folder).run() == CompactionResult(batches=201, days=5)
        and len(list_data_files(tables)) == 5
    )
    replay_df = spark.range(2).withColumn(
        TARGET_COLUMN, lit(TABLE_NAMES)[col("id").cast("int")]
    )
    tables.append_all(TABLE_NAMES, replay_df, batch_id=198)
    assert not tables.append(
        TABLE_NAMES[0], replay_df.drop(TARGET_COLUMN), BATCHES_PER_WRITER + 3
    )
    assert_same_rows(tables.read_all(TABLE_NAMES, SCHEMA), original_rows)
    tables.append_all(TABLE_NAMES, replay_df, batch_id=199)
    assert tables.append(
        TABLE_NAMES[1], replay_df.drop(TARGET_COLUMN), BATCHES_PER_WRITER
    )
    assert tables.read_all(TABLE_NAMES, SCHEMA).count() == len(original_rows) + 1 + 2


def test_skips_compacted_partitions_and_full_files(folder, tables):
    compaction = Compaction(folder, file_bytes=3000)
    for batch_id, ids in enumerate([range(350), range(400, 410), range(500, 510)]):
        write_batch_file(tables, "plain", batch_id, batch_id, ids)
    compaction.run()
    files_before = list_data_files(tables)
    assert len(files_before) == 3 + 1 + 1
    assert (
        compaction.run() == CompactionResult()
        and list_data_files(tables) == files_before
    )
    write_batch_file(tables, "plain", 3, 0, [600])
    write_batch_file(tables, "plain", 3, 1, [601])
    assert compaction.run() == CompactionResult(batches=1, days=2)
    assert (
        len(list_data_files(tables)),
        len(files_before & list_data_files(tables)),
        tables.read("plain").count(),
    ) == (6, 4, 372)


def test_rerun_recovers_from_failure_at_any_rename(folder, tables, monkeypatch):
    write_batch_file(tables, "plain", 0, 0, [0])
    Compaction(folder).run()
    write_batch_file(tables, "plain", 1, 0, [1])
    write_batch_file(tables, "plain", 2, 1, [2])
    original_rename = SharedPath.rename_to
    failed_targets = set()

    def fail_once_per_target(path, target):
        if ".draft-" not in str(path) and str(target) not in failed_targets:
            failed_targets.add(str(target))
            raise ConnectionError("the file system went away")
        original_rename(path, target)

    monkeypatch.setattr(SharedPath, "rename_to", fail_once_per_target)
    for _ in range(5):
        with pytest.raises(ConnectionError):
            Compaction(folder).run()
        assert not tables.append("plain", folder.spark.range(1), batch_id=2)
    assert (
        Compaction(folder).run() == CompactionResult()
        and len(list_data_files(tables)) == 2
    )
    assert_same_rows(tables.read("plain").select("id"), [(0,), (1,), (2,)])


def test_compacts_audit_tables_and_reads_prune_date_partitions(
    folder, tmp_path, capsys
):
    for batch_id in range(2):
        payloads = {
            batch_id + 10 * age + 1440 * day: make_change(after={"age": age - 1})
            for age in (0, 1)
            for day in (0, 1)
        }
        write_stream_file(
            tmp_path / "landing",
            [message(minute, payload) for minute, payload in payloads.items()],
        )
        audit = FixedChecker(folder).run(FileFeed(tmp_path / "landing")).audit
    delete_last_commit(folder)
    assert Compaction(folder).run() == CompactionResult(batches=4, days=4)
    FixedChecker(folder).run(FileFeed(tmp_path / "landing"))
    first_day_files = [
        file
        for file in list_data_files(audit)
        if file.parent.name.endswith("2025-03-03")
    ]
    assert len(list_data_files(audit)) == 2 * len(first_day_files) == 4
    for file in first_day_files:
        file.write_bytes(b"no longer readable")
    for name, ids in (("valid_data", (1450, 1451)), ("invalid_data", (1440, 1441))):
        second_day_df = audit.read(name, since=date(2025, 3, 4), until=date(2025, 3, 4))
        assert_same_rows(second_day_df.select("id"), zip(ids))
        second_day_df.explain("formatted")
        assert "PartitionFilters: [isnotnull(feed_log_date" in capsys.readouterr().out
