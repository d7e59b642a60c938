"""Tests for table, database and topic sinks: creation, schema evolution and idempotent writes."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, timestamp_millis
from feedgate.config.model import ConfigError
from feedgate.operators.encoding import SourceTable, to_landed_messages, encode_snapshot
from feedgate.operators.layouts import get_stored_tables
from feedgate.session import create_local_df
from feedgate.sinks.batches import BatchTable, DailyTable
from feedgate.sinks.upserts import UpsertTable
from feedgate.sinks.warehouse import ParquetWarehouse
from feedgate.sources.feeds import from_kafka_records
from feedgate.sources.message_ids import ID_SPACE_SIZE, IdRanges
from feedgate.sources.results import ResultTables
from feedgate.storage import new_work_folder
from tests.builders import START, book, make_field_definition, setting
from tests.compare import assert_same_rows


def with_injected_failure(rows):
    return rows.filter(assert_true(col("id") < 0, "the disk is full").isNull())


def test_stored_column_type_change_is_rejected(folder):
    warehouse = ParquetWarehouse(folder)
    warehouse.ensure("t", "n int")
    with pytest.raises(ConfigError, match="stored as int"):
        warehouse.ensure("t", "n string")


def test_business_schema_records_primary_key(spark, folder):
    [table] = get_stored_tables(
        book(
            spark,
            [],
            [setting("t")],
            [
                make_field_definition("t", "k", key=True),
                make_field_definition("t", "v"),
            ],
        )
    )
    warehouse = ParquetWarehouse(folder)
    warehouse.ensure("t", table.business_layout)
    stored_fields = [
        (field.name, field.nullable, field.metadata) for field in warehouse.layout("t")
    ]
    assert stored_fields == [("k", False, {"primary_key": True}), ("v", True, {})]


def test_failed_write_leaves_no_partial_data(spark, folder):
    table = BatchTable(folder, "id bigint")
    with pytest.raises(Exception, match="disk is full"):
        table.append(with_injected_failure(spark.range(5)), batch_id=0)
    assert table.read().isEmpty()
    assert [table.append(spark.range(5), batch_id=0) for _ in range(2)] == [True, False]
    assert table.read().count() == 5


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_ones_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).withColumn("n", lit(1).cast("bigint"))


def test_large_upsert_table_appends_deltas_until_compaction_threshold(spark, folder):
    table = UpsertTable(folder, "id bigint, n bigint", summed, small_table_bytes=0)
    table.load(make_ones_df(spark, 20_000))
    batch_sizes = [3, 2, 15_000, 1]
    for batch_id, size in enumerate(batch_sizes):
        assert table.upsert(make_ones_df(spark, size), batch_id) and not table.upsert(
            make_ones_df(spark, size), batch_id
        )
        totals = table.read().agg(count("*"), F.sum("n")).first()
        assert totals == (20_000, 20_000 + sum(batch_sizes[: batch_id + 1]))
    version_types = [
        version_dir.name.partition("-")[2] for version_dir in folder.children()
    ]
    assert version_types == ["whole", "delta", "delta", "delta", "whole", "delta"]
    rows_before_compaction = table.read().collect()
    table.compact()
    assert_same_rows(
        spark.read.parquet(str(folder.children()[-1])), rows_before_compaction
    )
    assert_same_rows(table.read(), rows_before_compaction)


def test_upsert_table_recovers_from_failed_batch_and_deletes_only_its_own_old_versions(
    spark, folder
):
    UpsertTable(folder, "id bigint, n bigint", summed).load(make_ones_df(spark, 1))
    table = UpsertTable(
        folder, "id bigint, n bigint", summed, reader_grace=timedelta(0)
    )
    with pytest.raises(Exception, match="disk is full"):
        table.upsert(with_injected_failure(make_ones_df(spark, 1)), batch_id=0)
    assert_same_rows(table.read(), [(0, 1)])
    for batch_id in range(4):
        table.upsert(make_ones_df(spark, 1), batch_id)
    assert_same_rows(table.read(), [(0, 5)])
    assert [
        int(version_dir.name.partition("-")[0]) for version_dir in folder.children()
    ] == [0, 3, 4]


def test_upsert_table_snapshot_stays_readable_after_later_batches(spark, folder):
    table = UpsertTable(folder, "id bigint, n bigint", summed)
    table.load(make_ones_df(spark, 1))
    snapshot_df = table.read()
    for batch_id in range(4):
        table.upsert(make_ones_df(spark, 1), batch_id)
    assert (snapshot_df.first().n, table.read().first().n) == (1, 5)


def test_daily_table_prunes_partitions_outside_date_range(spark, folder):
    table = DailyTable(folder, "at timestamp_ntz")
    df = create_local_df(
        spark, ({"at": datetime(2025, 3, day)} for day in (1, 3, 5, 7)), table.schema
    )
    for batch_id in (0, 0, 1):
        table.append(df, "at", batch_id)
    in_range_df = table.read(date(2025, 3, 2), date(2025, 3, 5))
    assert (
        sorted(row.at.day for row in in_range_df.collect()) == [3, 3, 5, 5]
        and len(in_range_df.inputFiles()) == 4
    )
    assert table.read(date(2025, 4, 1), date(2025, 4, 2)).isEmpty()


def append_batches(spark, table, batch_ids):
    for batch_id in batch_ids:
        table.append(
            create_local_df(spark, [{"number": batch_id, "at": START}], table.schema),
            "at",
            batch_id,
        )
    return table.read(START.date(), START.date())


def test_daily_table_compacts_batches_by_level(spark, folder):
    table = DailyTable(folder, "number int, at timestamp_ntz", merged_at_once=3)
    stored_df = append_batches(spark, table, [*range(9), 8, 9])
    assert_same_rows(stored_df.select("number"), zip(range(10)))
    assert len(stored_df.inputFiles()) == len(folder.children()[0].children()) == 2


def test_superseded_folders_from_previous_run_are_retained_but_not_read(spark, folder):
    previous_run_table, current_run_table = (
        DailyTable(folder, "number int, at timestamp_ntz", merged_at_once=3)
        for _ in range(2)
    )
    snapshot_df = append_batches(spark, previous_run_table, [0, 1])
    stored_df = append_batches(spark, current_run_table, [1, 5])
    assert_same_rows(stored_df.select("number"), zip([0, 1, 5]))
    assert len(stored_df.inputFiles()) == 1 and snapshot_df.count() == 2


def test_failed_compaction_loses_no_data_and_is_retried_on_replay(
    spark, folder, monkeypatch
):
    table = DailyTable(folder, "number int, at timestamp_ntz", merged_at_once=2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is full"
    ):
        patch.setattr(
            table, "_scan", lambda parts: with_injected_failure(spark.range(1))
        )
        append_batches(spark, table, [0, 1])
    assert_same_rows(append_batches(spark, table, []).select("number"), zip([0, 1]))
    stored_df = append_batches(spark, table, [1])
    assert_same_rows(stored_df.select("number"), zip([0, 1]))
    assert len(stored_df.inputFiles()) == 1


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (str(new_work_folder(spark, "x")) for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_result_tables_are_listed_and_support_parameterized_sql(spark, odd_dir):
    results = ResultTables.in_folder(spark, odd_dir)
    assert results.names() == [
        "e_baseinfo",
        "invalid_data",
        "quality_stats",
        "valid_data",
    ]
    assert results.sql(
        "SELECT count(*), '{}' FROM invalid_data WHERE id <= :last", last=4
    ).first() == (4, "{}")


def test_kafka_records_convert_to_messages_with_unique_increasing_ids(spark):
    positions = [("b", 0, 0), ("b", 0, 2**40 - 1), ("b", 1, 0), ("a", 0, 0)]
    records_df = spark.createDataFrame(
        positions, "topic string, partition int, offset bigint"
    ).withColumns(
        {
            "key": lit(None).cast("binary"),
            "value": lit("数".encode()),
            "timestamp": timestamp_millis(lit(1741487400000)),
        }
    )
    rows = from_kafka_records(records_df, ["b", "a"]).collect()
    assert [row[1:] for row in rows] == [
        (*position, datetime(2025, 3, 9, 2, 30), None, "数") for position in positions
    ]
    assert (
        len({row.msg_id for row in rows}) == len(positions)
        and rows[0].msg_id < rows[1].msg_id < rows[2].msg_id
    )
    assert from_kafka_records(records_df, ["c", "a", "b"]).collect() == rows


def test_topic_id_ranges_do_not_overlap_across_jobs(folder):
    topics = [f"table{index}-topic" for index in range(3000)]
    start_ids = {}
    for job_topics in (
        topics[:1000],
        topics[500:],
        *([topic] for topic in ("plumless", "buckeroo")),
    ):
        start_ids = IdRanges(folder).reserve(dict.fromkeys(job_topics, 10)) | start_ids
    assert sorted(start_ids.values()) == list(range(0, 30_020, 10))
    assert (
        IdRanges(folder).reserve(dict.fromkeys(topics[:0:-7], 10)).items()
        <= start_ids.items()
    )
    with pytest.raises(ConfigError, match="no message ids left"):
        IdRanges(folder).reserve({"greedy": ID_SPACE_SIZE - 30_019})


def test_concurrent_jobs_reserve_distinct_ids(folder):
    with ThreadPoolExecutor(8) as pool:
        start_ids = pool.map(
            lambda name: IdRanges(folder).reserve({name: 1})[name], map(str, range(16))
        )
    assert sorted(start_ids) == list(range(16))


def test_message_ids_are_unique_across_loads(spark):
    messages_df = encode_snapshot(
        spark.range(50, numPartitions=3), SourceTable("t", "id"), START
    )
    assert (
        len(
            {
                row.msg_id
                for _ in range(2)
                for row in to_landed_messages(messages_df, START).collect()
            }
        )
        == 100
    )
