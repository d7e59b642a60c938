"""Reference implementation of CDC message parsing, rule evaluation and the fixed and configurable validators."""

import re
from collections import defaultdict, namedtuple
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import values as v

Error = namedtuple("Error", "rule field problem value message")
Verdict = namedtuple(
    "Verdict", "stage fields summary errors", defaults=(None, None, ())
)
PersonError = namedtuple("PersonError", "field kind message value expected")

IMAGE_KEYS = ("afterData", "after_data", "beforeData", "before_data")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def _members(value):
    if value is not None and not isinstance(value, dict):
        raise ValueError("not an object")
    return value or {}


def parse_records(payload):
    """Parse a CDC payload and return (None, records), or (failure_stage, []) if it is malformed."""
    try:
        data = _members(v.strict_json(payload or "")).get("data")
        if data is None or data == []:
            return "parse", []
        if not isinstance(data, list) or data[0] is None:
            return "system", []
        for record in data:
            for name in IMAGE_KEYS:
                for cell in _members(
                    _members(_members(record).get("allfields")).get(name)
                ).values():
                    _members(cell)
    except ValueError:
        return "system", []
    return None, data


class Change:
    """A single CDC record, together with the columns of its source message."""

    def __init__(self, message, record_no=0):
        self.__dict__.update(vars(message))
        self.malformed, self.records = parse_records(self.msg_value)
        self.record = self.records[record_no] if self.records else None
        if self.record is None:
            self.malformed = self.malformed or "system"
        record = self.record or {}
        metadata_keys = (
            "databasename",
            "tablename",
            "opcode",
            "type",
            "timestamp",
            "pos",
            "keyfields",
        )
        (
            self.database,
            self.table,
            self.opcode,
            self.kind,
            self.timestamp,
            self.pos,
            self.key_field,
        ) = (v.to_text(record.get(name)) for name in metadata_keys)
        images = record.get("allfields") or {}
        self.raw_after, raw_before = self._image(images, IMAGE_KEYS[:2]), self._image(
            images, IMAGE_KEYS[2:]
        )
        self.after, self.before = (
            (
                None
                if image is None
                else {name: v.to_text(value) for name, value in image.items()}
            )
            for image in (self.raw_after, raw_before)
        )
        self.metadata_ok = (
            v.is_non_blank(self.database)
            and v.is_non_blank(self.table)
            and self.opcode in ("I", "U", "D")
        )
        self.source_ok = self.kind in ("mysql", "oracle", "sqlserver")
        self.complete = self.metadata_ok and self.after is not None
        self.key = (
            self.value(self.key_field) if v.trim(self.value(self.key_field)) else None
        )
        self.row = (self.table, self.key)
        self.event_time = v.parse_timestamp(self.timestamp)
        self.changed_at = self.event_time or self.received_at
        self.order = (self.changed_at, self.msg_id)

    @staticmethod
    def _image(images, names):
        for name in names:
            if images.get(name) is not None:
                return {
                    field: (cell or {}).get("value")
                    for field, cell in images[name].items()
                }
        return None

    def value(self, field):
        return (self.after or {}).get(field)

    def typed(self, columns):
        return tuple(
            v.convert(self.value(name), column_type)
            for name, column_type in columns.items()
        )


def get_effective_rules(rules):
    last_rule_by_field = {
        rule.field_name: rule
        for rule in rules
        if rule.enabled and rule.field_name is not None
    }
    return [rule for rule in rules if last_rule_by_field.get(rule.field_name) is rule]


def _find_violations(rule, value):
    text, rule_type = v.trim(value), rule.rule_type
    if not text:
        if rule_type == "not_null":
            yield "missing" if value is None else "blank", "不能为空"
    elif rule_type == "enum":
        allowed = [item for item in rule.allowed_values or () if item is not None]
        if allowed and text not in allowed:
            yield "not_allowed", f"值'{text}'不在允许范围内，允许值：{','.join(allowed)}"
    elif rule_type == "range" and v.number(value) is None:
        yield "not_number", f"值必须是数字类型：{value}"
    elif rule_type == "range":
        if rule.min_value is not None and v.number(value) < rule.min_value:
            yield "below", f"值{v.format_two_decimals(v.number(value))} 小于最小值{v.format_two_decimals(rule.min_value)}"
        if rule.max_value is not None and v.number(value) > rule.max_value:
            yield "above", f"值{v.format_two_decimals(v.number(value))} 大于最大值{v.format_two_decimals(rule.max_value)}"
    elif rule_type == "regex":
        if rule.regex_pattern and not re.fullmatch(rule.regex_pattern, text, re.ASCII):
            yield "no_match", f"值'{text}'不符合格式要求：{'null' if rule.description is None else rule.description}"
    elif rule_type == "length":
        if rule.min_length is not None and v.units(value) < rule.min_length:
            yield "short", f"长度{v.units(value)} 小于最小长度{rule.min_length}"
        if rule.max_length is not None and v.units(value) > rule.max_length:
            yield "long", f"长度{v.units(value)} 大于最大长度{rule.max_length}"


def rule_errors(rules, image):
    return [
        Error(rule, rule.field_name, violation, image.get(rule.field_name), message)
        for rule in rules
        for violation, message in _find_violations(rule, image.get(rule.field_name))
    ]


def join_error_fields(errors):
    return ",".join(error.field for error in errors) or None


def format_error_summary(errors):
    return "; ".join(f"[{error.field}] {error.message}" for error in errors) or None


def verdict(change, rules, skip):
    if change.malformed == "system":
        return Verdict("system", "system")
    if change.malformed:
        return Verdict("parse", "structure", "JSON 解析失败")
    if not change.metadata_ok:
        return Verdict("auth", "auth", "数据源认证未通过")
    if change.after is None:
        return Verdict("structure", "structure", "缺少 allfields 或 after_data")
    errors = [] if skip else rule_errors(rules, change.after)
    return Verdict(
        "rules" if errors else "ok",
        join_error_fields(errors),
        format_error_summary(errors),
        errors,
    )


def _check_person_field(field, value, raw_value):
    text, number = v.trim(value), v.number(value)
    if field == "age":
        is_json_number = isinstance(raw_value, (int, float)) and not isinstance(
            raw_value, bool
        )
        number = int(Decimal(value)) if is_json_number else v.integer(value, 32)
    match field:
        case "sex" if not text:
            return "空值错误", "性别不能为空", "男/女"
        case "sex" if text not in ("男", "女"):
            return "枚举值错误", f"性别值'{text}'不在允许范围内", "男/女"
        case "telephone" if text and not v.is_mobile(text):
            return "格式错误", f"电话号码'{text}'不符合手机号格式", r"^1[3-9]\d{9}$"
        case "bloodtype" if text not in ("", "A", "B", "O", "AB"):
            return "枚举值错误", f"血型'{text}'不在允许范围内", "A/B/O/AB"
        case "age" | "creditscore" | "housingareas" if number is None:
            label = {
                "age": "年龄",
                "creditscore": "信用分",
                "housingareas": "住房面积",
            }[field]
            return "类型错误", f"{label}必须是数字", "数字类型"
        case "age" if number < 0:
            return "范围错误", f"年龄{number}小于最小值0", ">=0"
        case "age" if number > 120:
            return "范围错误", f"年龄{number}大于最大值120", "<=120"
        case "creditscore" if number < 0:
            return (
                "范围错误",
                f"信用分{v.format_two_decimals(number)} 小于最小值0.00",
                ">=0.0",
            )
        case "creditscore" if number > 1000:
            return (
                "范围错误",
                f"信用分{v.format_two_decimals(number)} 大于最大值1000.00",
                "<=1000.0",
            )
        case "housingareas" if number < 0:
            return (
                "范围错误",
                f"住房面积{v.format_two_decimals(number)} 为负数",
                ">=0.0",
            )
    return None


def person_errors(change):
    if change.malformed:
        return []
    if not (change.metadata_ok and change.source_ok):
        return [PersonError("system", "认证失败", "认证未通过", None, None)]
    if change.after is None:
        return [
            PersonError(
                "structure",
                "数据结构异常",
                "缺少 allfields 或 after_data",
                None,
                "必需字段",
            )
        ]
    errors = []
    for field in (
        "sex",
        "age",
        "telephone",
        "bloodtype",
        "creditscore",
        "housingareas",
    ):
        value = change.value(field)
        if value is not None and (
            violation := _check_person_field(field, value, change.raw_after[field])
        ):
            error_type, message, expected = violation
            errors.append(
                PersonError(
                    field,
                    error_type,
                    message,
                    v.trim(value) if field == "telephone" else value,
                    expected,
                )
            )
    return errors


def is_accepted(edit):
    try:
        for rule in edit.rule_list or ():
            if (
                rule
                and rule["enabled"]
                and rule["rule_type"] == "regex"
                and rule["field_name"] is not None
            ):
                re.compile(rule["regex_pattern"] or "")
    except re.error:
        return False
    return edit.rule_list is not None


class ReferenceDataset:
    """Input tables from a data directory, with fixed and configurable validation results for every message."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.rules = group_by(
            self.table("validation_rules", "rule_id"), lambda rule: rule.table_name
        )
        self.settings = {
            row.table_name: row
            for row in reversed(self.table("table_settings", "setting_id"))
        }
        self.fields = group_by(
            self.table("table_fields", "field_id"), lambda field: field.table_name
        )
        self.messages = self.table("cdc_messages", "msg_id")
        self.changes = [Change(message) for message in self.messages]
        for change in self.changes:
            change.verdict = self.judge(change)
            change.stage, change.ok = change.verdict.stage, change.verdict.stage == "ok"
            change.person_errors = person_errors(change)
            change.person_ok = not change.malformed and not change.person_errors

    def table(self, name, order_by=None):
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in (rows.sort_by(order_by) if order_by else rows).to_pylist()
        ]

    @cached_property
    def edits(self):
        accepted = sorted(
            filter(is_accepted, self.table("rule_edits")),
            key=lambda edit: (edit.saved_at, edit.edit_id),
        )
        return group_by(accepted, lambda edit: edit.table_name)

    def latest_edit(self, table, as_of=None):
        edits = [
            edit
            for edit in self.edits.get(table, ())
            if as_of is None or edit.saved_at <= as_of
        ]
        return edits[-1] if edits else None

    def setting(self, table, name):
        return getattr(self.settings.get(table), name, None)

    def rules_in_force(self, table):
        return get_effective_rules(self.rules.get(table, ()))

    def judge(self, change, edit=None):
        if edit:
            rules = [SimpleNamespace(**rule) for rule in edit.rule_list if rule]
            return verdict(change, get_effective_rules(rules), edit.skip_validation)
        return verdict(
            change,
            self.rules_in_force(change.table),
            self.setting(change.table, "skip_validation"),
        )

    def columns(self, table):
        return {
            f.field_name: v.COLUMN_TYPES.get((f.field_type or "").upper(), "string")
            for f in self.fields[table]
        }

    def refusals(self, change):
        violations = []
        for field in self.fields.get(change.table, ()) if change.ok else ():
            value = change.value(field.field_name)
            if v.convert(value, self.columns(change.table)[field.field_name]) is None:
                if v.trim(value) or not field.is_nullable:
                    violations.append(
                        (
                            field.field_name,
                            "unconvertible" if v.trim(value) else "missing",
                            value,
                        )
                    )
        return violations

    def quarantine_name(self, table):
        return (self.setting(table, "invalid_prefix") or "e_") + table

    def topic(self, change):
        if change.table in self.settings and not self.setting(
            change.table, "write_to_topic"
        ):
            return None
        status = "valid" if change.ok else "invalid"
        return self.setting(change.table, f"{status}_topic") or f"mytopic-{status}"

    def target(self, change):
        if change.table in self.settings and not self.setting(
            change.table, "write_to_db"
        ):
            return None
        if change.table not in self.settings or change.table not in self.fields:
            return "unrouted_valid" if change.ok else "unrouted_invalid"
        return (
            change.table
            if change.ok and not self.refusals(change)
            else self.quarantine_name(change.table)
        )
