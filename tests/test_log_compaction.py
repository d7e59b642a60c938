"""Test that manual and automatic compaction of topic folders and the reject log merges files and preserves rows."""

from dataclasses import astuple
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgate.cli import main
from feedgate.session import create_local_df
from feedgate.sinks.topics import TOPIC_SCHEMA, FolderTopicSink
from feedgate.sources.feeds import FileFeed
from feedgate.streaming.compaction import LogCompaction
from feedgate.streaming.fixed_checker import FixedChecker
from tests.builders import (
    make_change,
    delete_last_commit,
    write_stream_file,
    message,
    write_parquet,
)
from tests.compare import assert_same_rows, collect_rows

TOPIC_NAMES = ["plain", "007", "订单 40%/+=a:b", "%2B", "_hidden", None]


@pytest.fixture
def topics(folder):
    return FolderTopicSink(folder / "topics")


def messages(spark, batch_id):
    rows = (
        {"msg_id": 10 * batch_id + n, "key": name, "value": name, "topic": name}
        for n, name in enumerate(TOPIC_NAMES)
    )
    return create_local_df(spark, rows, TOPIC_SCHEMA)


def write_batch_file(sink, batch_id, topic, ids):
    """Write a batch file in the checker's partition layout, without the overhead of a Spark job."""
    partition_dir = Path(str(sink.folder)) / f"feed_batch={batch_id}" / f"topic={topic}"
    partition_dir.mkdir(parents=True)
    rows = ({"msg_id": n, "value": "数" * 10} for n in ids)
    write_parquet(partition_dir / "part.parquet", rows, sink.columns)


def list_data_files(folder):
    return set(Path(str(folder)).rglob("part*"))


def test_compacts_to_one_file_per_topic_preserving_names_and_replay_is_idempotent(
    spark, folder, topics
):
    assert (
        topics.append(messages(spark, 0).limit(0), 0)
        and LogCompaction(folder).run() == 1
    )
    for batch_id in (1, 2):
        assert (
            topics.append(messages(spark, batch_id), batch_id)
            and LogCompaction(folder).run() == 1
        )
    assert not any(topics.append(messages(spark, 9), batch_id) for batch_id in range(3))
    assert_same_rows(topics.read(), messages(spark, 1).union(messages(spark, 2)))
    assert_same_rows(
        topics.census(),
        [(name, 2, 10 + n, 20 + n, 1) for n, name in enumerate(TOPIC_NAMES)],
    )


def test_skips_full_files_idle_topics_and_latest_batches(folder, topics):
    compaction = LogCompaction(folder, keep_batches=1, file_bytes=3000)
    for batch_id in range(35):
        write_batch_file(topics, batch_id, "busy", range(349 - batch_id, -1, -35))
    write_batch_file(topics, 34, "quiet", [400])
    write_batch_file(topics, 35, "busy", [500])
    assert compaction.run() == 35 and topics.loose_batches() == [35]
    files_before = list_data_files(topics.folder)
    ids_per_file = [
        pq.ParquetFile(file).read()["msg_id"].to_pylist() for file in files_before
    ]
    assert len(ids_per_file) == 3 + 1 + 1 and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert compaction.run() == 0 and list_data_files(topics.folder) == files_before
    write_batch_file(topics, 36, "busy", [600])
    assert (
        compaction.run() == 1
        and len(files_before & list_data_files(topics.folder)) == 3 + 1
    )
    assert_same_rows(topics.read().select("msg_id"), zip([*range(350), 400, 500, 600]))


def test_stream_over_uncompacted_batches_reads_each_message_exactly_once(
    spark, folder, topics
):
    output_path = str(folder / "seen")
    for batch_ids in (range(3), range(3, 5)):
        for batch_id in batch_ids:
            write_batch_file(topics, batch_id, "plain", [batch_id])
        assert LogCompaction(folder, keep_batches=3).run() == batch_ids[-1] - 2
        stream_df = spark.readStream.schema(topics.columns).parquet(
            f"{topics.folder}/feed_batch=[0-9]*/topic=plain"
        )
        writer = stream_df.writeStream.trigger(availableNow=True)
        writer.start(
            output_path, checkpointLocation=str(folder / "follower")
        ).awaitTermination()
    assert_same_rows(spark.read.parquet(output_path).select("msg_id"), zip(range(5)))


def test_checker_auto_compacts_outputs_and_recovers_from_subsequent_crash(
    folder, tmp_path
):
    landing = tmp_path / "landing"
    reports = []
    baseline = FixedChecker(folder / "plain")
    command = [
        "check-people",
        "--feed",
        str(landing),
        "-o",
        str(folder / "tidy"),
        "--compact-logs",
    ]
    assert main(command) == main([*command, "--compact-every", "0"]) == 2
    for batch_id in range(2):
        ages = {batch_id: -1, batch_id + 10: 30, batch_id + 1440: "two\r\nlines"}
        write_stream_file(
            landing,
            [
                message(minute, make_change(after={"age": age}))
                for minute, age in ages.items()
            ],
        )
        assert main([*command, "--compact-every", "2"]) == 0
    delete_last_commit(folder / "tidy")
    compacted = FixedChecker(folder / "tidy", on_batch=reports.append).run(
        FileFeed(landing)
    )
    baseline.run(FileFeed(landing))
    assert list(map(astuple, reports)) == [(1, 3, 1, 2)]
    assert [
        len(list_data_files(output.folder))
        for output in (compacted.topics, compacted.reject_log, compacted.audit)
    ] == [2, 2, 3]
    assert_same_rows(compacted.topics.read(), baseline.topics.read())
    assert_same_rows(
        compacted.audit.read("invalid_data"), baseline.audit.read("invalid_data")
    )
    assert sorted(collect_rows(compacted.reject_log.read())) == sorted(
        collect_rows(baseline.reject_log.read())
    )
