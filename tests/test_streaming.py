"""Streaming job results are unaffected by batch boundaries, message order, restarts and replays."""

import os
import random
from dataclasses import astuple, replace
from datetime import timedelta
from pathlib import Path

import pytest

from feedgate.config.model import ConfigError
from feedgate.plans.inputs import load_full_rule_book
from feedgate.sources.feeds import FileFeed
from feedgate.sources.tables import read_table
from feedgate.streaming.counts import (
    BatchTotals,
    Fleet,
    HourlyStats,
    PartitionOffsets,
    RunningCounts,
)
from feedgate.streaming.fixed_checker import FixedChecker
from feedgate.streaming.incidents import RejectAlerts, RejectBursts, RejectRepairs
from feedgate.streaming.mirror import TableMirror
from feedgate.streaming.resends import MessageDeduplicator
from feedgate.streaming.single_table import TableLoader
from tests.builders import (
    START,
    book,
    make_change,
    delete_last_commit,
    write_stream_file,
    message,
    messages,
    rule,
    setting,
)
from tests.compare import assert_same_rows
from tests.model import analysis_jobs


def keep_orders(folder, rules, table):
    return TableMirror(
        folder, rules, "orderinfo", "orderid", table("orderinfo").distinct()
    )


# Reference model name -> (job factory taking a folder, rule book and table reader; columns to ignore).
STREAMS = {
    "stream_running_counts": (
        lambda folder, rules, _: RunningCounts(folder, rules),
        [],
    ),
    "checker_fleet_job": (lambda folder, rules, _: Fleet(folder, rules), []),
    "stream_reject_alerts": (lambda folder, rules, _: RejectAlerts(folder, rules), []),
    "stream_reject_bursts": (lambda folder, rules, _: RejectBursts(folder, rules), []),
    "stream_reject_repairs": (
        lambda folder, rules, _: RejectRepairs(folder, rules),
        [],
    ),
    "quality_stats_upsert": (
        lambda folder, rules, table: HourlyStats(folder, rules, table("quality_stats")),
        ["id"],
    ),
    "stream_order_upsert": (keep_orders, []),
    "stream_drop_resends": (
        lambda folder, *_: MessageDeduplicator(folder),
        ["msg_id", "partition_no", "offset_no", "received_at"],
    ),
}


@pytest.fixture(scope="module")
def odd_book(spark, odd_dir):
    return load_full_rule_book(spark, odd_dir)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def split_into_batches(world):
    """Split messages into three batches by arrival time, assigning about a third to a random batch."""
    rng, batches = random.Random(11), ([], [], [])
    for index, row in enumerate(
        sorted(world.messages, key=lambda row: row.received_at)
    ):
        batches[
            (
                rng.randrange(3)
                if rng.random() < 1 / 3
                else 3 * index // len(world.messages)
            )
        ].append(vars(row))
    return batches


@pytest.mark.parametrize("name", STREAMS)
def test_results_match_model_after_restarts_replays_and_late_messages(
    spark, odd_world, odd_book, folder, landing, name
):
    make_job, ignored_columns = STREAMS[name]
    for batch_index, rows in enumerate(split_into_batches(odd_world)):
        write_stream_file(landing, rows)
        job = make_job(
            folder, odd_book, lambda table: read_table(spark, odd_world.data_dir, table)
        ).run(FileFeed(landing))
        if batch_index == 1:
            delete_last_commit(folder)
    assert_same_rows(
        job.result().drop(*ignored_columns), getattr(analysis_jobs, name)(odd_world)
    )


class FailingTopics:
    def append(self, messages, batch_id):
        raise ConnectionError("no broker")


def test_processed_files_are_not_reread(folder, landing):
    write_stream_file(landing, [message(1, "a")])
    PartitionOffsets(folder).run(FileFeed(landing))
    for file in landing.glob("*.parquet"):
        file.write_bytes(b"no longer readable")
    write_stream_file(landing, [message(2, None, msg_key=None), message(3, "数")])
    assert_same_rows(
        PartitionOffsets(folder).run(FileFeed(landing)).table.read(),
        [("mixed-topic", 0, 3, 1, 3, 1, 4)],
    )


@pytest.mark.parametrize(
    ("first_start", "backlog", "later_start", "expected"),
    [
        ("latest", 2, "latest", 1),
        ("latest", 2, "earliest", 1),
        ("latest", 0, "latest", 1),
        ("earliest", 2, "latest", 3),
    ],
)
def test_checkpoint_overrides_start_position(
    spark, folder, landing, first_start, backlog, later_start, expected
):
    rules = book(spark)
    for msg_id in range(backlog):
        write_stream_file(landing, [message(msg_id, "old")])
    RunningCounts(folder, rules).run(FileFeed(landing, start=first_start))
    write_stream_file(landing, [message(9, "new")])
    counts_df = (
        RunningCounts(folder, rules)
        .run(FileFeed(landing, start=later_start))
        .counts.read_latest()
    )
    assert_same_rows(counts_df, [("invalid", expected)])


def test_unknown_start_position_raises_config_error(landing):
    with pytest.raises(ConfigError):
        FileFeed(landing, start="yesterday")


def test_counts_are_emitted_after_every_batch(spark, folder, landing):
    for msg_id in range(3):
        write_stream_file(landing, [message(msg_id, make_change(after={}))])
    job = RunningCounts(folder, book(spark)).run(
        FileFeed(landing, options={"maxFilesPerTrigger": "1"})
    )
    assert_same_rows(job.counts.read(), [("valid", 1), ("valid", 2), ("valid", 3)])


def test_fixed_checker_reports_all_batches_including_empty(folder, tmp_path):
    reports = []
    for ages in ([30, -1, -1], []):
        write_stream_file(
            tmp_path / "people",
            [message(n, make_change(after={"age": age})) for n, age in enumerate(ages)],
        )
        checker = FixedChecker(folder, on_batch=reports.append).run(
            FileFeed(tmp_path / "people")
        )
    assert list(map(astuple, reports)) == [(0, 3, 1, 2), (1, 0, 0, 0)]
    assert_same_rows(checker.counts.read(), [("valid", 1), ("invalid", 2)])


def test_batch_totals_are_observed_during_write_without_rescanning(spark, tmp_path):
    write_stream_file(tmp_path, [{"success": True}], "success boolean")

    def write_and_corrupt_input(verdicts_df):
        verdicts_df.write.format("noop").mode("append").save()
        next(tmp_path.glob("*.parquet")).write_bytes(b"no longer readable")
        return True

    verdicts_df = spark.read.parquet(str(tmp_path))
    assert BatchTotals.observed(verdicts_df, 5, write_and_corrupt_input) == BatchTotals(
        5, 1, 1, 0
    )


def test_multi_topic_checker_reports_tasks_before_first_message(spark, folder, landing):
    checker = Fleet(
        folder,
        book(
            spark,
            [],
            [setting("a"), setting("b"), setting("c", topic="other", enabled=None)],
        ),
    )
    assert_same_rows(
        checker.run(FileFeed(landing)).result(), [("mixed-topic", 2, 0, 0, 0, None)]
    )


@pytest.mark.parametrize(
    ("name", "entries"), [("stream_reject_alerts", []), ("stream_drop_resends", [3])]
)
def test_state_store_keeps_only_required_rows(spark, folder, landing, name, entries):
    write_stream_file(
        landing,
        [message(msg_id, f"text {msg_id % 3}", msg_key="k") for msg_id in range(600)],
    )
    query = STREAMS[name][0](folder, book(spark), None).start(
        FileFeed(landing), interval=None
    )
    query.awaitTermination()
    assert [
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ] == entries


def test_late_failure_merges_two_bursts(spark, folder, landing):
    job = RejectBursts(folder, book(spark, [rule("age", "not_null")]))
    first, middle, last = (
        message(minute, make_change(after={})) for minute in (0, 30, 60)
    )
    write_stream_file(landing, [first, last])
    assert job.run(FileFeed(landing)).bursts.read().count() == 2
    write_stream_file(landing, [middle])
    merged_df = job.run(FileFeed(landing)).bursts.read()
    assert_same_rows(
        merged_df, [("baseinfo", "age", START, START + timedelta(hours=1), 3)]
    )


def test_late_update_does_not_restore_deleted_row(spark, folder, landing):
    def make_order_message(msg_id, key, opcode, day):
        return message(
            msg_id,
            make_change(
                "t", {"id": key}, opcode=opcode, timestamp=f"2025-03-0{day} 00:00:00"
            ),
        )

    mirror = TableMirror(folder, book(spark), "t", "id", spark.range(2))
    write_stream_file(landing, [make_order_message(1, 1, "D", day=5)])
    mirror.run(FileFeed(landing))
    write_stream_file(
        landing,
        [
            make_order_message(2, 1, "U", day=4),
            make_order_message(3, "one", "I", day=6),
            make_order_message(4, 7, "X", day=6),
        ],
    )
    assert_same_rows(mirror.run(FileFeed(landing)).result(), [(0, None)])
    assert_same_rows(
        mirror.quarantined().select("id", "error_fields"), [(3, "id"), (4, "auth")]
    )


def test_fixed_checker_resumes_without_duplicates(odd_world, folder, landing):
    for rows in split_into_batches(odd_world):
        write_stream_file(landing, rows)
        job = FixedChecker(folder).run(FileFeed(landing))
        delete_last_commit(folder)
    valid_count = sum(c.person_ok for c in odd_world.changes)
    invalid_count = len(odd_world.changes) - valid_count
    outputs = (
        job.audit.read("valid_data"),
        job.audit.read("invalid_data"),
        job.reject_log.read(),
        job.topics.read(),
    )
    assert [df.count() for df in outputs] == [
        valid_count,
        invalid_count,
        invalid_count,
        valid_count + invalid_count,
    ]
    assert_same_rows(
        job.counts.read(), [("valid", valid_count), ("invalid", invalid_count)]
    )
    assert not list(Path(str(folder)).rglob(".draft-*"))


def test_loader_quarantines_invalid_records_with_raw_payload(folder, landing):
    payloads = [
        make_change("t", {"n": 1, "size": " "}),
        make_change("t", {"n": 2, "size": "big"}),
        make_change("t", {}),
        make_change("t"),
    ]
    write_stream_file(
        landing,
        [
            message(msg_id, payload)
            for msg_id, payload in enumerate([*payloads, make_change("u", {}), "junk"])
        ],
    )
    warehouse = (
        TableLoader(folder, "t", "n int not null, size double")
        .run(FileFeed(landing))
        .warehouse
    )
    assert_same_rows(warehouse.read("t").select("id", "n", "size"), [(0, 1, None)])
    reasons = [f"字段验证失败：[{field}]" for field in ("size", "n", "structure")]
    assert_same_rows(
        warehouse.read("e_t").select("rule_description", "raw_data"),
        zip(reasons, payloads[1:]),
    )


def test_new_file_with_old_modification_time_is_read(folder, landing):
    write_stream_file(landing, [message(1, "new")])
    PartitionOffsets(folder).run(FileFeed(landing))
    existing_files = set(landing.iterdir())
    write_stream_file(landing, [message(2, "restored")])
    for file in set(landing.iterdir()) - existing_files:
        os.utime(file, (0, 0))
    assert (
        PartitionOffsets(folder)
        .run(FileFeed(landing))
        .table.read()
        .first()
        .message_count
        == 2
    )
