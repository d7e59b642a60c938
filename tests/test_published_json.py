"""Tests for the JSON read by downstream systems: verdicts, log entries and published tables."""

import base64
import re
from datetime import datetime
from pathlib import Path

from feedgate.operators.person_profile import validate_person_messages
from feedgate.plans.catalog import JOBS
from feedgate.plans.inputs import load_messages
from feedgate.sinks.reject_log import RejectLog
from tests.model import values as v
from tests.model.verdict_jobs import (
    ORDER,
    PERSON,
    STAGE_MESSAGES,
    format_person_message,
)

TYPE_TAGS = {
    "bigint": "null:INT64",
    "int": "null:INT32",
    "double": "null:FLOAT64",
    "decimal(10,2)": "org.apache.kafka.connect.data.Decimal:BYTES",
    "timestamp_ntz": "io.debezium.time.Timestamp:INT64",
}


def test_published_verdicts_contain_all_fields(spark, world):
    changes_by_id = {change.msg_id: change for change in world.changes}
    for msg_id, payload in (
        JOBS["topic_sinks"](spark, world.data_dir)
        .select("msg_id", "out_value")
        .collect()
    ):
        change, verdict = changes_by_id[msg_id], v.strict_json(payload)
        assert verdict.pop("message").startswith(STAGE_MESSAGES[change.stage])
        assert v.compact_json(verdict.pop("record")) == v.compact_json(change.record)
        summary = {
            "valid": change.ok,
            "errorSummary": change.verdict.summary,
            "errorFields": change.verdict.fields,
        }
        dispute = {
            "dwInsertTime": change.received_at.isoformat(" ", "seconds"),
            "ruleDescription": f"字段验证失败：[{change.verdict.fields}]",
            "source": "数据治理",
        }
        assert verdict == {
            "success": change.ok,
            "recordKey": change.msg_key,
            "recordTimestamp": change.timestamp,
            "databaseName": change.database,
            "tableName": change.table,
            "opcode": change.opcode,
            "rawJson": change.msg_value,
            "validationSummary": summary
            | {
                "errorDetails": (
                    change.verdict.summary if change.stage == "rules" else None
                )
            },
            **(dict.fromkeys(dispute) if change.ok else dispute),
            **dict.fromkeys(
                "recordId disputeSettlementTime disputeTicketNo inspectionJobId sourceDeptId".split()
            ),
        }


def assert_quality_result(entry, change):
    result = entry["qualityResult"]
    assert entry["recordKey"] == change.msg_key and v.compact_json(
        entry["record"]
    ) == v.compact_json(change.record)
    assert (result is None) == bool(change.malformed)
    if result:
        keys = ("field", "errorType", "message", "actualValue", "expectedRule")
        assert result["errors"] == [
            dict(zip(keys, error)) for error in change.person_errors
        ]
        assert (result["record"], result["recordKey"], result["passed"]) == (
            change.record,
            change.msg_key,
            change.person_ok,
        )
        assert (
            datetime.fromisoformat(result["checkTime"]).date()
            == change.received_at.date()
        )


def test_person_validator_verdicts_contain_all_fields(spark, world):
    verdicts_by_id = dict(
        JOBS["fixed_verdict_json"](spark, world.data_dir)
        .select("msg_id", "verdict")
        .collect()
    )
    for change in world.changes:
        verdict = v.strict_json(verdicts_by_id[change.msg_id])
        assert (verdict["success"], verdict["rawJson"]) == (
            change.person_ok,
            change.msg_value,
        )
        assert verdict["message"].startswith(format_person_message(change))
        assert_quality_result(verdict, change)


def test_reject_log_writes_one_line_per_reject_partitioned_by_date(
    spark, odd_world, folder
):
    for _ in range(2):
        RejectLog(folder).append(
            validate_person_messages(load_messages(spark, odd_world.data_dir)),
            batch_id=0,
        )
    rejects_by_id = {
        change.msg_id: change for change in odd_world.changes if not change.person_ok
    }
    for file in Path(str(folder)).rglob("part-*.txt"):
        for entry in map(v.strict_json, file.read_bytes().splitlines()):
            change = rejects_by_id.pop(entry["msgId"])
            assert file.parent.name == f"log_date={change.received_at.date()}"
            assert_quality_result(entry, change)
    assert not rejects_by_id


def test_published_tables_decode_to_source_rows(spark, world):
    rows = JOBS["publish_tables_job"](spark, world.data_dir).collect()
    published = {row[:2]: row for row in rows}
    assert len(published) == len(rows)
    for table, key, column_types in (
        ("baseinfo", "idcard", PERSON),
        ("orderinfo", "orderid", ORDER),
    ):
        for row_key, source_row in {
            str(getattr(row, key)): vars(row) for row in world.table(table)
        }.items():
            message = published.pop((table, row_key))
            [record] = v.strict_json(message.out_value)["data"]
            fields = record.pop("allfields")["afterData"]
            assert re.fullmatch(r"bin\.\d{6},\d+", record.pop("pos"))
            assert list(record.values()) == [
                "test",
                table,
                "I",
                "mysql",
                "2025-03-03 00:00:00.0",
                key,
            ]
            assert message[2:4] == (f"{table}-topic", f"{row_key}:I:1740960000000")
            assert message[5:] == (
                len(source_row),
                sum(value is not None for value in source_row.values()),
            )
            for name, value in source_row.items():
                assert fields[name]["type"] == TYPE_TAGS.get(
                    None if value is None else column_types[name], "null:STRING"
                )
                decoded = v.convert(
                    v.to_text(fields[name]["value"]), column_types[name]
                )
                assert repr(
                    base64.b64decode(decoded) if isinstance(value, bytes) else decoded
                ) == repr(value)
    assert not published
