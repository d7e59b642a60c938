"""Expected rows for the jobs that decode, validate and route messages. Each function is named after its job."""

import copy
import math
from collections import Counter
from types import SimpleNamespace

from tests.model import values as v
from tests.model.checking import (
    Change,
    join_error_fields,
    group_by,
    rule_errors,
    format_error_summary,
    verdict,
)


def _columns(text):
    return dict(
        spec.split(":") if ":" in spec else (spec, "string") for spec in text.split()
    )


PERSON = _columns(
    "personid:bigint idcard name sex age:int birthdate:timestamp_ntz birthplace address telephone "
    "regdatetime:timestamp_ntz updatetime:timestamp_ntz citizen:decimal(10,2) creditscore:double photo:binary "
    "bloodtype housingareas:decimal(10,2)"
)
ORDER = _columns(
    "orderid:bigint userid orderno productname quantity:int price:decimal(10,2) amount:decimal(10,2) "
    "orderdate:timestamp_ntz shippingaddress status createdtime:timestamp_ntz updatetime:timestamp_ntz"
)
AUDITED = _columns(
    "personid:bigint idcard name sex age:int telephone bloodtype creditscore:double housingareas:double"
)
CLEAN_TAIL = _columns(
    "record_key record_timestamp:timestamp_ntz opcode raw_data log_timestamp:timestamp_ntz"
)
QUARANTINE_TAIL = _columns(
    "record_id:bigint dw_insert_time:timestamp_ntz dispute_settlement_time:timestamp_ntz rule_description "
    "dispute_ticket_no inspection_job_id source source_dept_id log_timestamp:timestamp_ntz raw_data"
)
STAGE_MESSAGES = {
    "ok": "验证通过",
    "rules": "数据质量检查失败",
    "structure": "数据结构异常",
    "auth": "认证失败",
    "parse": "CDC 数据解析失败",
    "system": "处理异常：",
}


def decode_envelope(dataset):
    for c in dataset.changes:
        if not c.malformed:
            metadata = (
                c.database,
                c.table,
                c.opcode,
                c.kind,
                c.timestamp,
                c.event_time,
                c.pos,
                c.key_field,
            )
            sizes = (
                None if items is None else len(items)
                for items in (c.records, c.after, c.before)
            )
            yield c.msg_id, c.msg_key, *metadata, *sizes


def reject_malformed(dataset):
    for c in dataset.changes:
        if c.malformed:
            yield c.msg_id, c.stage, STAGE_MESSAGES[
                c.stage
            ], c.verdict.fields, c.msg_key, c.msg_value


def check_envelope(dataset):
    for c in dataset.changes:
        if not c.malformed:
            yield c.msg_id, c.table, c.metadata_ok, c.source_ok, c.after is not None


def extract_fields(dataset):
    for c in dataset.changes:
        yield from (
            (c.msg_id, name, c.table, value)
            for name, value in (c.after or {}).items()
            if value is not None
        )


def project_typed(dataset):
    return [
        (c.msg_id, *c.typed(PERSON))
        for c in dataset.changes
        if c.table == "baseinfo" and c.after is not None
    ]


def schema_refusals(dataset):
    return [
        (c.msg_id, name, c.table, *details)
        for c in dataset.changes
        for name, *details in dataset.refusals(c)
    ]


def stage_summary(dataset):
    return Counter(c.stage for c in dataset.changes).items()


def validate_multi_table(dataset):
    return [
        (
            c.msg_id,
            c.table,
            c.opcode,
            c.stage,
            c.ok,
            c.verdict.fields,
            c.verdict.summary,
        )
        for c in dataset.changes
    ]


def validate_every_record(dataset):
    for message, first_change in zip(dataset.messages, dataset.changes):
        for record_no in range(len(first_change.records) or 1):
            c = Change(message, record_no)
            yield c.msg_id, record_no, c.table, c.opcode, *dataset.judge(c)[:2]


def validate_all_rules(dataset):
    for c in dataset.changes:
        enabled_rules = [
            rule for rule in dataset.rules.get(c.table, ()) if rule.enabled
        ]
        if errors := verdict(
            c, enabled_rules, dataset.setting(c.table, "skip_validation")
        ).errors:
            yield c.msg_id, c.table, ",".join(
                map(str, sorted({e.rule.rule_id for e in errors}))
            ), len(errors), c.ok


def validate_typed_table(dataset):
    for row in dataset.table("baseinfo"):
        errors = rule_errors(
            dataset.rules_in_force("baseinfo"),
            {k: v.to_text(x) for k, x in vars(row).items()},
        )
        yield row.idcard, not errors, len(errors), join_error_fields(
            errors
        ), format_error_summary(errors)


def recheck_rejects(dataset):
    for row in dataset.table("invalid_data"):
        c = Change(
            SimpleNamespace(msg_id=row.id, msg_value=row.raw_data, received_at=None)
        )
        stage, fields = dataset.judge(c, dataset.latest_edit(c.table))[:2]
        yield row.id, c.table, stage, fields, stage == "ok"


def _collect_rule_errors(dataset, rule_type=None):
    for c in dataset.changes:
        if c.after is not None:
            rules = [
                rule
                for rule in dataset.rules_in_force(c.table)
                if rule_type in (None, rule.rule_type)
            ]
            yield from ((c.msg_id, error) for error in rule_errors(rules, c.after))


def rule_enum(dataset):
    return [
        (msg_id, e.field, e.rule.rule_id, e.value, e.message)
        for msg_id, e in _collect_rule_errors(dataset, "enum")
    ]


def rule_range(dataset):
    return [
        (msg_id, e.field, e.problem, e.rule.rule_id, e.value, e.message)
        for msg_id, e in _collect_rule_errors(dataset, "range")
    ]


def rule_regex(dataset):
    return [
        (msg_id, e.field, e.rule.rule_id, e.value, e.message)
        for msg_id, e in _collect_rule_errors(dataset, "regex")
    ]


def rule_length(dataset):
    return [
        (msg_id, e.field, e.problem, e.rule.rule_id, v.units(e.value), e.message)
        for msg_id, e in _collect_rule_errors(dataset, "length")
    ]


def rule_not_null(dataset):
    return [
        (msg_id, e.field, e.rule.rule_id, e.problem, e.message)
        for msg_id, e in _collect_rule_errors(dataset, "not_null")
    ]


def rule_custom(dataset):
    for c in dataset.changes:
        if c.table == "baseinfo" and (text := v.trim(c.value("idcard"))):
            if not (
                len(text) == 18
                and text.isascii()
                and text[:17].isdigit()
                and text[17] in "0123456789Xx"
            ):
                yield c.msg_id, "shape", c.value("idcard")
            elif (
                sum(
                    "0123456789X".index(char) << (17 - index)
                    for index, char in enumerate(text.upper())
                )
                % 11
                != 1
            ):
                yield c.msg_id, "check", c.value("idcard")


def message_templates(dataset):
    for (msg_id, field), failures in group_by(
        _collect_rule_errors(dataset), lambda pair: (pair[0], pair[1].field)
    ).items():
        error = failures[0][1]
        template = error.rule.message_template
        message = (
            error.message
            if template is None
            else template.replace("{value}", v.trim(error.value) or "")
        )
        yield msg_id, field, error.rule.rule_id, template is not None, message


def validate_person_profile(dataset):
    return [
        (c.msg_id, e.field, e.kind, e.value)
        for c in dataset.changes
        for e in c.person_errors
    ]


def _format_error_columns(change):
    if not (errors := change.person_errors):
        return None, None, None
    details = [
        {
            "field": e.field,
            "errorType": e.kind,
            "message": e.message,
            "actualValue": e.value,
        }
        for e in errors
    ]
    return (
        "数据质量检查失败：" + format_error_summary(errors),
        join_error_fields(errors),
        v.compact_json(details),
    )


def person_error_messages(dataset):
    return [
        (c.msg_id, *_format_error_columns(c))
        for c in dataset.changes
        if c.person_errors
    ]


def format_person_message(change):
    if not change.malformed:
        return (
            "数据质量检查通过"
            if change.person_ok
            else _format_error_columns(change)[0] + "; "
        )
    return (
        "处理异常："
        if change.malformed == "system" and v.trim(change.msg_value)
        else "数据解析失败：空数据或格式错误"
    )


def fixed_verdict_json(dataset):
    for c in dataset.changes:
        expected = ",".join(
            error.expected for error in c.person_errors if error.expected
        )
        yield c.msg_id, c.person_ok, format_person_message(c), expected or None


def _build_audit_row(c):
    return (
        c.msg_id,
        c.msg_key,
        c.timestamp,
        c.database,
        c.table,
        c.opcode,
        c.kind,
        *c.typed(AUDITED),
    )


def valid_audit_sink(dataset):
    return [
        (*_build_audit_row(c), c.received_at, c.msg_value)
        for c in dataset.changes
        if c.person_ok
    ]


def invalid_audit_sink(dataset):
    return [
        (*_build_audit_row(c), *_format_error_columns(c), c.received_at, c.msg_value)
        for c in dataset.changes
        if not c.person_ok
    ]


def reject_log_sink(dataset):
    for c in dataset.changes:
        if not c.person_ok:
            timestamp = c.received_at.isoformat(" ", "milliseconds")
            yield c.msg_id, c.received_at.date(), c.msg_key, timestamp, format_person_message(
                c
            ), join_error_fields(
                c.person_errors
            )


def fixed_checker_job(dataset):
    for c in dataset.changes:
        for sink in (
            ("valid_data", "valid_topic")
            if c.person_ok
            else ("invalid_data", "invalid_topic", "reject_log")
        ):
            yield c.msg_id, sink, c.msg_key, c.table, c.opcode


def configurable_checker_job(dataset):
    for c in dataset.changes:
        for sink, target in (("topic", dataset.topic(c)), ("table", dataset.target(c))):
            if target:
                yield c.msg_id, sink, target, c.table, c.stage


def _validate_with_edit(dataset, change, edit):
    validated = copy.copy(change)
    validated.verdict = dataset.judge(change, edit)
    validated.ok = validated.verdict.stage == "ok"
    return validated


def monitored_checker_job(dataset):
    by_topic = group_by(dataset.changes, lambda c: c.topic)
    for topic in {
        config.topic
        for config in dataset.settings.values()
        if config.enabled and config.topic is not None
    }:
        changes = [
            _validate_with_edit(dataset, c, dataset.latest_edit(c.table, c.received_at))
            for c in by_topic.get(topic, ())
        ]
        validated, published = Counter(c.ok for c in changes), Counter(
            c.ok for c in changes if dataset.topic(c)
        )
        stored = Counter(
            dataset.target(c) in (c.table, "unrouted_valid")
            for c in changes
            if dataset.target(c)
        )
        counts = (
            counter[is_valid]
            for counter in (validated, published, stored)
            for is_valid in (True, False)
        )
        yield topic, len(changes), *counts, validated[False]


def rule_backfill_job(dataset):
    for original in filter(dataset.target, dataset.changes):
        edit = dataset.latest_edit(original.table)
        c = _validate_with_edit(dataset, original, edit)
        typed_row = (
            ()
            if dataset.target(c).startswith("unrouted_")
            else c.typed(dataset.columns(c.table))
        )
        fields = c.verdict.fields or (
            typed_row and ",".join(name for name, *_ in dataset.refusals(c))
        )
        non_null_count = sum(x is not None for x in typed_row)
        description = f"字段验证失败：[{fields}]" if fields else None
        yield c.msg_id, edit and edit.edit_id, dataset.target(original), dataset.target(
            c
        ), non_null_count, description


def delivery_totals(dataset):
    for destination, rows in group_by(
        configurable_checker_job(dataset), lambda row: row[1:3]
    ).items():
        yield *destination, len(rows), len(rows), rows[0][0], rows[-1][0]


def _database_target(dataset, c):
    if dataset.target(c) == c.table and c.table in dataset.fields:
        doubles = (
            value
            for value in c.typed(dataset.columns(c.table))
            if isinstance(value, float)
        )
        return (
            c.table
            if all(map(math.isfinite, doubles))
            else dataset.quarantine_name(c.table)
        )
    return dataset.target(c)


def broker_to_database_job(dataset):
    for target, rows in group_by(
        dataset.changes, lambda c: _database_target(dataset, c)
    ).items():
        if target:
            database = (
                "clean"
                if target in (*dataset.fields, "unrouted_valid")
                else "quarantine"
            )
            yield database, target, len(rows), len(rows), rows[0].msg_id, rows[
                -1
            ].msg_id


def single_table_checker_job(dataset):
    for c in dataset.changes:
        if not c.metadata_ok or c.table == "baseinfo":
            stage, fields = verdict(c, dataset.rules_in_force(c.table), skip=False)[:2]
            yield c.msg_id, (
                "valid" if stage == "ok" else "invalid"
            ), c.table, stage, fields


def unchecked_table_load_job(dataset):
    for c in dataset.changes:
        if c.table == "orderinfo" and c.complete:
            row = c.typed(ORDER)
            if row[0] is not None and all(
                x is not None or not v.trim(c.value(name))
                for name, x in zip(ORDER, row)
            ):
                yield c.msg_id, c.opcode, *row


def topic_sinks(dataset):
    for c in dataset.changes:
        if topic := dataset.topic(c):
            description = None if c.ok else f"字段验证失败：[{c.verdict.fields}]"
            yield c.msg_id, topic, c.msg_key, STAGE_MESSAGES[
                c.stage
            ], description, format_error_summary(c.verdict.errors)


def route_by_opcode(dataset):
    return [
        (c.msg_id, "mytopic-delete", c.msg_key, c.table, c.stage, c.ok)
        for c in dataset.changes
        if c.opcode == "D"
    ]


def auto_create_tables(dataset):
    for table, fields in dataset.fields.items():
        if dataset.setting(table, "auto_create_table"):
            required = {field.field_name for field in fields if not field.is_nullable}
            table_specs = (table, CLEAN_TAIL, required), (
                dataset.quarantine_name(table),
                QUARANTINE_TAIL,
                (),
            )
            for target, audit_columns, non_nullable in table_specs:
                for ordinal, (name, dtype) in enumerate(
                    ({"id": "bigint"} | dataset.columns(table) | audit_columns).items(),
                    1,
                ):
                    yield target, ordinal, name, dtype, name == "id" or name in non_nullable


def valid_table_sink(dataset):
    by_target = group_by(dataset.changes, dataset.target)
    for table in dataset.fields:
        if dataset.setting(table, "write_to_db"):
            rows = [
                (c.msg_id, *c.typed(dataset.columns(table)))
                + (c.msg_key, c.event_time, c.opcode, c.msg_value, c.received_at)
                for c in by_target.get(table, ())
            ]
            for index, name in enumerate(["id", *dataset.columns(table), *CLEAN_TAIL]):
                non_null = [row[index] for row in rows if row[index] is not None]
                yield table, name, len(rows), len(non_null), len(
                    {x if x == x else "NaN" for x in non_null}
                )


def quarantine_table_sink(dataset):
    for c in dataset.changes:
        if c.table in dataset.fields and (
            target := dataset.target(c)
        ) == dataset.quarantine_name(c.table):
            non_null_count = sum(
                x is not None for x in c.typed(dataset.columns(c.table))
            )
            description = f"字段验证失败：[{c.verdict.fields or ','.join(name for name, *_ in dataset.refusals(c))}]"
            dispute = (
                c.received_at,
                None,
                description,
                None,
                None,
                "数据治理",
                None,
                c.received_at,
            )
            yield c.msg_id, target, non_null_count, c.msg_id, *dispute, c.msg_value
