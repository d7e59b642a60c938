"""The amount of data each task holds or reads stays bounded as batch size grows."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, sha2, spark_partition_id
from feedgate.operators.profiling import column_counts
from feedgate.plans import delivery
from feedgate.session import create_local_df, session_settings, get_shuffle_partitions
from feedgate.sinks.rewrites import Rewrite
from feedgate.sinks.topics import TOPIC_SCHEMA, FolderTopicSink
from feedgate.sinks.warehouse import FILE_COLUMN, TARGET_COLUMN, ParquetWarehouse
from feedgate.sources import feeds
from feedgate.sources.feeds import FileFeed
from feedgate.sources.tables import TABLE_SCHEMAS, table_path
from feedgate.streaming import compaction
from feedgate.streaming.fixed_checker import FixedChecker
from feedgate.streaming.resends import MessageDeduplicator
from feedgate.streaming.single_table import SingleTableChecker, TableLoader
from tests.builders import (
    START,
    book,
    make_change,
    make_field_definition,
    write_stream_file,
    message,
    with_ids,
    rule,
    setting,
    write_parquet,
)
from tests.compare import assert_same_rows

IDS = [(msg_id,) for msg_id in range(600)]
TARGETS = [(msg_id, "e_t" if msg_id % 2 else "t") for (msg_id,) in IDS]
LONG_MESSAGES_PER_TASK = 30


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def write_daily_partitions(folder, records):
    """Write (day offset, raw payload) pairs to clean table ``t`` as one batch and return the warehouse."""
    warehouse = ParquetWarehouse(folder / "clean")
    schema = "id bigint, raw_data string, log_timestamp timestamp_ntz"
    rows = (
        {"id": n, "raw_data": payload, "log_timestamp": START + timedelta(day)}
        for n, (day, payload) in enumerate(records)
    )
    warehouse.ensure("t", schema)
    warehouse.append("t", create_local_df(folder.spark, rows, schema), batch_id=0)
    return warehouse


@pytest.fixture
def backlog(tmp_path, monkeypatch):
    """Return a feed with one row group, limiting each task to a tenth of its size."""
    payload = make_change("t", {"n": 1})
    write_stream_file(
        tmp_path / "landing", [message(msg_id, payload) for (msg_id,) in IDS]
    )
    monkeypatch.setattr(
        feeds, "TASK_BYTES", 60 * (len(payload) + feeds.MESSAGE_OVERHEAD_BYTES)
    )
    return FileFeed(tmp_path / "landing")


@pytest.fixture
def cached_sizes(spark, monkeypatch):
    """Record the row count of every cached partition."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_persist = dataframe_cls.persist

    def persist_spy(df):
        sizes.extend(get_partition_sizes(original_persist(df)))
        return df

    monkeypatch.setattr(dataframe_cls, "persist", persist_spy)
    return sizes


@pytest.fixture
def long_messages(spark, tmp_path, monkeypatch):
    """Create a data directory with a week of long synthetic messages. Every other one lacks a required field."""
    payloads = [
        make_change("t", {"note": "x" * 5000, field: "1"}) for field in ("n", "m")
    ]
    tables = {
        "cdc_messages": [
            message(
                n,
                payloads[n % 2],
                partition_no=n // 2 % 2,
                received_at=START + timedelta(minutes=15 * n),
            )
            for (n,) in IDS
        ],
        "table_settings": with_ids([setting("t")], "setting_id"),
        "table_fields": with_ids(
            [
                make_field_definition("t", "n", nullable=False),
                make_field_definition("t", "note"),
            ],
            "field_id",
        ),
        "validation_rules": [],
        "rule_edits": [],
    }
    for name, rows in tables.items():
        write_parquet(table_path(tmp_path, name), rows, TABLE_SCHEMAS[name])
    monkeypatch.setattr(feeds, "TASK_BYTES", LONG_MESSAGES_PER_TASK * len(payloads[0]))
    return str(tmp_path)


@pytest.fixture
def written_sizes(monkeypatch):
    """Record the row count of every partition appended to a table."""
    original_append_all = ParquetWarehouse.append_all
    sizes = []

    def append_all_spy(warehouse, table_names, df, batch_id):
        sizes.extend(get_partition_sizes(df))
        return original_append_all(warehouse, table_names, df, batch_id)

    monkeypatch.setattr(ParquetWarehouse, "append_all", append_all_spy)
    return sizes


@pytest.fixture
def narrow_shuffles(spark):
    """Simulate large tables by using two shuffle partitions and disabling AQE coalescing and auto broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def test_fixed_checker_caches_large_row_group_in_small_partitions(
    folder, backlog, cached_sizes
):
    checker = FixedChecker(folder).run(backlog)
    assert max(cached_sizes) <= 60
    assert_same_rows(checker.topics.read().select("msg_id"), IDS)


def test_deduplicator_does_not_cache_payloads(folder, backlog, cached_sizes):
    assert_same_rows(
        MessageDeduplicator(folder).run(backlog).result().select("msg_id"), IDS
    )
    assert not cached_sizes


def test_skewed_batch_is_repartitioned_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    balanced_df = (
        spark.range(4000 * num_cores, numPartitions=num_cores)
        .toDF("msg_id")
        .withColumn("msg_value", lit("x" * 10_000))
    )
    sizes = get_partition_sizes(
        feeds.repartition_by_size(balanced_df.filter("msg_id < 4000"))
    )
    assert sum(sizes) == 4000 and len(sizes) >= min(num_cores, 8)
    assert feeds.repartition_by_size(balanced_df) is balanced_df


def test_single_table_jobs_cache_large_row_group_in_small_partitions(
    spark, folder, backlog, cached_sizes
):
    checker = SingleTableChecker(folder / "checker", book(spark), "t", "n int").run(
        backlog
    )
    loader = TableLoader(folder / "loader", "t", "n int").run(backlog)
    assert max(cached_sizes) <= 60
    assert_same_rows(checker.valid.read().select("id"), IDS)
    assert_same_rows(loader.warehouse.read("t").select("id"), IDS)


def test_configurable_checker_writes_long_messages_in_bounded_tasks(
    spark, long_messages, written_sizes
):
    stored_df = delivery.configurable_checker_job(spark, long_messages).filter(
        "sink = 'table'"
    )
    assert_same_rows(stored_df.select("msg_id", "target"), TARGETS)
    assert max(written_sizes) <= LONG_MESSAGES_PER_TASK


def test_valid_table_sink_writes_long_messages_in_bounded_tasks(
    spark, long_messages, written_sizes
):
    counts_df = delivery.valid_table_sink(spark, long_messages).filter(
        "column_name IN ('id', 'note')"
    )
    assert_same_rows(
        counts_df, [("t", "id", 300, 300, 300), ("t", "note", 300, 300, 1)]
    )
    assert max(written_sizes) <= LONG_MESSAGES_PER_TASK


def test_initial_load_before_backfill_uses_bounded_tasks(
    spark, long_messages, written_sizes
):
    stored_df = delivery.rule_backfill_job(spark, long_messages)
    assert_same_rows(stored_df.select("msg_id", "target"), TARGETS)
    assert max(written_sizes) <= LONG_MESSAGES_PER_TASK


def test_quarantine_sink_writes_long_messages_in_bounded_tasks(
    spark, long_messages, written_sizes
):
    quarantined_df = delivery.quarantine_table_sink(spark, long_messages)
    assert_same_rows(quarantined_df.select("id", "target"), TARGETS[1::2])
    assert max(written_sizes) <= LONG_MESSAGES_PER_TASK


def test_distinct_count_parallelism_scales_with_data_size(
    spark, monkeypatch, narrow_shuffles
):
    monkeypatch.setattr(feeds, "TASK_BYTES", 64_000)
    table_df = spark.range(6000, numPartitions=1).select(
        lit("t").alias(TARGET_COLUMN), sha2(F.hex("id"), 256).alias("note")
    )
    columns_df = spark.sql("SELECT 't' AS target, 'note' AS column_name")
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert_same_rows(
        column_counts(iter([table_df]), TARGET_COLUMN, columns_df),
        [("t", "note", 6000, 6000, 6000)],
    )
    stage_ids = (
        stage_id
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 6
    )
    assert get_shuffle_partitions(spark) == 2


def test_incompressible_payloads_are_compacted_into_more_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(compaction, "FILE_STORED_BYTES", 190_000, raising=False)
    # Use random payloads on the first day and the same volume of highly compressible text on the second.
    random_payloads = [Random(seed).randbytes(1000).hex() for seed in range(300)]
    records = [(0, payload) for payload in random_payloads] + [(1, "x" * 2000)] * 300
    warehouse = write_daily_partitions(folder, records)
    topic_sink = FolderTopicSink(folder / "topics")
    topic_rows = (
        {"msg_id": n, "value": payload, "topic": f"day{day}"}
        for n, (day, payload) in enumerate(records)
    )
    topic_sink.append(create_local_df(spark, topic_rows, TOPIC_SCHEMA), batch_id=0)
    compaction.Compaction(folder).run()
    compaction.LogCompaction(folder).run()
    stored_df = warehouse.read_files(["t"], "id bigint, raw_data string")
    assert_same_rows(
        stored_df.groupBy(col("id") < 300).agg(count_distinct(FILE_COLUMN)),
        [(True, 3), (False, 1)],
    )
    assert_same_rows(
        stored_df.select("id", "raw_data"),
        [(n, payload) for n, (_, payload) in enumerate(records)],
    )
    assert_same_rows(
        topic_sink.census(), [("day0", 300, 0, 299, 3), ("day1", 300, 300, 599, 1)]
    )


def test_compaction_writes_full_file_in_dedicated_task(spark, folder, monkeypatch):
    low_volume_days = range(1, 2 * spark.sparkContext.defaultParallelism + 5)
    warehouse = write_daily_partitions(
        folder, [(0, "x" * 100)] * 190 + [(day, "x") for day in low_volume_days]
    )
    original_add, sizes = Rewrite.add, []

    def add_spy(rewrite, target_warehouse, df):
        sizes.extend(get_partition_sizes(df))
        original_add(rewrite, target_warehouse, df)

    monkeypatch.setattr(Rewrite, "add", add_spy)
    compaction.Compaction(folder, file_bytes=10_000).run()
    assert max(sizes) == 190
    assert_same_rows(
        warehouse.read("t").select("id"), zip(range(190 + len(low_volume_days)))
    )
