"""Expected rows for the CDC aggregation and row history jobs. Each function is named after its job."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from statistics import multimode

from tests.model import values as v
from tests.model.checking import join_error_fields, group_by, rule_errors
from tests.model.verdict_jobs import ORDER, PERSON

PERSON_FIELDS = ("sex", "age", "telephone", "bloodtype", "creditscore", "housingareas")


def get_keyed_changes(dataset):
    return [c for c in dataset.changes if c.metadata_ok and c.key is not None]


def _group_changes_by_row(changes, drop_resends=False):
    if drop_resends:
        changes = [
            duplicates[0]
            for duplicates in group_by(changes, lambda c: c.msg_value).values()
        ]
    return group_by(sorted(changes, key=lambda c: c.order), lambda c: c.row).items()


def _group_failures_by_field(dataset):
    pairs = (
        (c, field)
        for c in dataset.changes
        for field in {error.field for error in c.verdict.errors}
    )
    return {
        key: [c for c, _ in group]
        for key, group in group_by(pairs, lambda p: (p[0].table, p[1])).items()
    }


def field_values(dataset):
    cells = (
        (c.table, *cell)
        for c in dataset.changes
        if c.complete
        for cell in c.after.items()
    )
    return {
        key: [cell[2] for cell in group]
        for key, group in group_by(cells, lambda cell: cell[:2]).items()
    }


def components(edges):
    groups = {}
    for src, dst in edges:
        larger, smaller = sorted(
            (groups.setdefault(src, {src}), groups.setdefault(dst, {dst})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return groups


def run_totals(dataset):
    for topic, changes in group_by(dataset.changes, lambda c: c.topic).items():
        valid = sum(c.ok for c in changes)
        yield topic, len(changes), valid, len(changes) - valid, max(
            c.received_at for c in changes
        )


def skip_validation(dataset):
    for table, changes in group_by(
        (c for c in dataset.changes if c.complete), lambda c: c.table
    ).items():
        if dataset.setting(table, "skip_validation"):
            yield table, len(changes), sum(
                bool(rule_errors(dataset.rules_in_force(table), c.after))
                for c in changes
            )


def stream_running_counts(dataset):
    return Counter("valid" if c.ok else "invalid" for c in dataset.changes).items()


def checker_fleet_job(dataset):
    for topic, table_count in Counter(
        s.topic for s in dataset.settings.values() if s.enabled and s.topic is not None
    ).items():
        changes = [c for c in dataset.changes if c.topic == topic]
        valid = sum(c.ok for c in changes)
        yield topic, table_count, len(changes), valid, len(changes) - valid, max(
            (c.received_at for c in changes), default=None
        )


def _aggregate_hourly(dataset):
    def get_hourly_key(c):
        return (
            c.received_at.date(),
            c.received_at.hour,
            "unknown" if c.table is None else c.table,
        )

    for key, changes in group_by(dataset.changes, get_hourly_key).items():
        error_counts = [
            sum(any(e.field == field for e in c.verdict.errors) for c in changes)
            for field in PERSON_FIELDS
        ]
        valid = sum(c.ok for c in changes)
        yield key, [len(changes), valid, len(changes) - valid, *error_counts], [
            c.received_at for c in changes
        ]


def _with_rate(counts):
    rate = v.round_to_cents(Decimal(100 * counts[2]) / counts[0]) if counts[0] else None
    return (
        *counts[:3],
        rate if rate is not None and abs(rate) < 1000 else None,
        *counts[3:],
    )


def quality_stats_hourly(dataset):
    return [
        (*key, *_with_rate(counts)) for key, counts, _ in _aggregate_hourly(dataset)
    ]


def quality_stats_upsert(dataset):
    count_columns = [
        "total_count",
        "valid_count",
        "invalid_count",
        *(f"{field}_error_count" for field in PERSON_FIELDS),
    ]
    stored = {
        (row.stat_date, row.stat_hour, row.table_name): row
        for row in dataset.table("quality_stats")
    }
    for key, counts, times in _aggregate_hourly(dataset):
        existing = stored.pop(key, None)
        totals = [
            count + (getattr(existing, name, None) or 0)
            for name, count in zip(count_columns, counts)
        ]
        updated_time = max(filter(None, [*times, existing and existing.updated_time]))
        yield *key, *_with_rate(totals), (
            existing.created_time if existing else min(times)
        ), updated_time
    for key, existing in stored.items():
        counts = [getattr(existing, name) for name in count_columns]
        yield *key, *counts[:3], existing.invalid_rate, *counts[
            3:
        ], existing.created_time, existing.updated_time


def reject_rate_anomalies(dataset):
    baseline = [
        row
        for row in dataset.table("quality_stats")
        if row.stat_date < date(2025, 3, 3)
    ]
    history = group_by(
        (row for row in baseline if None not in (row.total_count, row.invalid_count)),
        lambda r: r.table_name,
    )
    for key, (n, _, k, *_), _ in _aggregate_hourly(dataset):
        total, invalid = (
            sum(getattr(r, c) for r in history.get(key[2], ()))
            for c in ("total_count", "invalid_count")
        )
        if 0 < invalid < total:
            p = invalid / total
            z_score = (k - n * p) / math.sqrt(n * p * (1 - p))
            yield *key, n, k, p, z_score, z_score > 3


def stream_reject_alerts(dataset):
    hours = (
        (c, c.received_at.replace(minute=0, second=0, microsecond=0))
        for c in dataset.changes
    )
    windowed_rows = (
        (c.topic, hour - timedelta(hours=offset), c.ok)
        for c, hour in hours
        for offset in range(6)
    )
    for (topic, start), rows in group_by(windowed_rows, lambda row: row[:2]).items():
        invalid = sum(not ok for *_, ok in rows)
        alert = invalid >= 5 and invalid * 10 >= len(rows) * 3
        yield topic, start, start + timedelta(hours=6), len(rows), invalid, alert


def stream_reject_bursts(dataset):
    for key, changes in _group_failures_by_field(dataset).items():
        sessions = []
        for time in sorted(c.received_at for c in changes):
            if not sessions or time - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(time)
        yield from (
            (*key, session[0], session[-1], len(session)) for session in sessions
        )


def stream_reject_repairs(dataset):
    for row_key, changes in _group_changes_by_row(get_keyed_changes(dataset)):
        valid = sorted((c.received_at, c.msg_id) for c in changes if c.ok)
        for c in changes:
            if not c.ok:
                delays = (
                    (msg_id, time - c.received_at)
                    for time, msg_id in valid
                    if time > c.received_at
                )
                repairs = (
                    (msg_id, delay // timedelta(milliseconds=1))
                    for msg_id, delay in delays
                    if delay <= timedelta(hours=24)
                )
                yield c.msg_id, *row_key, *next(repairs, (None, None))


def stream_drop_resends(dataset):
    return {(c.topic, c.msg_key, c.msg_value) for c in dataset.changes}


def latest_state(dataset):
    for row_key, (*_, latest) in _group_changes_by_row(get_keyed_changes(dataset)):
        for name, value in latest.after.items():
            if latest.opcode != "D" and value is not None:
                yield *row_key, name, value, latest.msg_id, latest.changed_at


def _merge_into_snapshot(dataset, table, columns):
    snapshot = {
        next(iter(vars(row).values())): (*vars(row).values(), None)
        for row in dataset.table(table)
    }
    for c in sorted(dataset.changes, key=lambda c: c.order):
        has_key = v.trim(c.value(next(iter(columns))))
        if (
            c.table == table
            and c.ok
            and has_key
            and (row := c.typed(columns))[0] is not None
        ):
            snapshot[row[0]] = None if c.opcode == "D" else (*row, c.msg_id)
    return filter(None, snapshot.values())


def snapshot_merge(dataset):
    return _merge_into_snapshot(dataset, "baseinfo", {"idcard": "string"} | PERSON)


def stream_order_upsert(dataset):
    return _merge_into_snapshot(dataset, "orderinfo", ORDER)


def row_version_history(dataset):
    for row_key, changes in _group_changes_by_row(
        [c for c in get_keyed_changes(dataset) if c.ok], drop_resends=True
    ):
        versions = [
            (c, successor)
            for c, successor in pairwise([*changes, None])
            if c.opcode != "D"
        ]
        for version, (c, successor) in enumerate(versions, 1):
            yield c.msg_id, *row_key, version, c.changed_at, successor and successor.changed_at, successor and successor.opcode


def _diff_fields(one, other):
    return [
        name for name in one.keys() | other.keys() if one.get(name) != other.get(name)
    ]


def changed_fields(dataset):
    for c in dataset.changes:
        if c.complete and c.opcode == "U" and c.before:
            yield from (
                (c.msg_id, f, c.table, c.before.get(f), c.after.get(f))
                for f in _diff_fields(c.before, c.after)
            )


def change_sequence_audit(dataset):
    for row_key, changes in _group_changes_by_row(
        get_keyed_changes(dataset), drop_resends=True
    ):
        for previous, c in pairwise(changes):
            if c.opcode == "I" and previous.opcode != "D":
                yield c.msg_id, *row_key, "double_insert", previous.msg_id
            elif c.opcode != "I" and previous.opcode == "D":
                yield c.msg_id, *row_key, "after_delete", previous.msg_id
            elif (
                c.opcode == "U" and c.before and _diff_fields(c.before, previous.after)
            ):
                yield c.msg_id, *row_key, "before_mismatch", previous.msg_id


def stale_clean_rows(dataset):
    for row_key, changes in _group_changes_by_row(get_keyed_changes(dataset)):
        rejects = []
        while changes and not changes[-1].ok:
            rejects.append(changes.pop())
        if rejects:
            last_valid_id = changes[-1].msg_id if changes else None
            yield *row_key, rejects[0].msg_id, rejects[
                0
            ].verdict.fields, last_valid_id, len(rejects), rejects[-1].changed_at


def rekeyed_row_groups(dataset):
    old_keys = (
        (c, (c.before or {}).get(c.key_field))
        for c in sorted(get_keyed_changes(dataset), key=lambda c: c.order)
    )
    edges = [
        ((c.table, old), c.row)
        for c, old in old_keys
        if c.opcode == "U" and v.trim(old) and old != c.key
    ]
    for row_key, group in components(edges).items():
        yield *row_key, min(group)[1], len(group), next(
            new for _, new in reversed(edges) if new in group
        )[1]


def duplicate_person_groups(dataset):
    people = dataset.table("baseinfo")
    by_person_id = group_by(
        (p for p in people if p.personid is not None), lambda p: p.personid
    )
    by_phone = group_by(
        (p for p in people if v.is_mobile(v.trim(p.telephone))),
        lambda p: v.trim(p.telephone),
    )
    match_groups = [
        *by_person_id.values(),
        *(members for members in by_phone.values() if len(members) <= 5),
    ]
    groups = components(
        (left.idcard, right.idcard)
        for members in match_groups
        for left, right in pairwise(members)
    )
    return [(idcard, min(group), len(group)) for idcard, group in groups.items()]


def settle_disputes(dataset):
    valid = group_by(
        (c for c in dataset.changes if c.table == "baseinfo" and c.ok),
        lambda c: c.value("idcard"),
    )
    for d in dataset.table("e_baseinfo"):
        corrections = [
            (c.received_at, c.msg_id)
            for c in valid.get(d.idcard, ())
            if c.received_at > d.dw_insert_time
        ]
        if d.dispute_settlement_time:
            yield d.id, d.idcard, "settled_before", d.dispute_settlement_time, None
        elif corrections and v.trim(d.idcard):
            yield d.id, d.idcard, "settled_now", *min(corrections)
        else:
            yield d.id, d.idcard, "open", None, None


def table_census(dataset):
    by_table = group_by(
        (c for c in dataset.changes if c.metadata_ok), lambda c: c.table
    )
    for table in by_table.keys() | dataset.fields.keys():
        opcodes = [c.opcode for c in by_table.get(table, ())]
        times = [c.received_at for c in by_table.get(table, ())]
        counts = (
            len(dataset.fields.get(table, ())),
            len(opcodes),
            *map(opcodes.count, "IUD"),
        )
        yield table, table in dataset.fields, *counts, min(times, default=None), max(
            times, default=None
        )


def schema_drift(dataset):
    changes_with_schema = (
        c for c in dataset.changes if c.complete and c.table in dataset.fields
    )
    for table, changes in group_by(changes_with_schema, lambda c: c.table).items():
        for field in {name for c in changes for name in c.after} ^ dataset.columns(
            table
        ).keys():
            times = [c.received_at for c in changes if field in c.after]
            yield table, field, "undeclared" if times else "never_sent", len(
                times
            ), len(changes), min(times, default=None)


def field_profile(dataset):
    for key, values in field_values(dataset).items():
        non_blank = [value for value in values if v.trim(value)]
        lengths = list(map(v.units, non_blank))
        numbers = [x for x in map(v.finite, non_blank) if x is not None]
        counts = (
            len(values),
            values.count(None),
            len(values) - values.count(None) - len(non_blank),
        )
        value_stats = (
            min(lengths, default=None),
            max(lengths, default=None),
            len(numbers),
        )
        numeric_range = min(numbers, default=None), max(numbers, default=None)
        yield *key, *counts, len(
            set(map(v.trim, non_blank))
        ), *value_stats, *numeric_range


def rule_hit_report(dataset):
    by_table = group_by((c for c in dataset.changes if c.complete), lambda c: c.table)
    for table, rules in dataset.rules.items():
        for rule in rules:
            states = {
                "disabled": not rule.enabled,
                "shadowed": rule not in dataset.rules_in_force(table),
                "unknown_type": rule.rule_type
                not in ("enum", "range", "regex", "length", "not_null"),
                "skipped": dataset.setting(table, "skip_validation"),
                "active": True,
            }
            state = next(name for name, applies in states.items() if applies)
            changes = by_table.get(table, ()) if state == "active" else ()
            checked = sum(
                rule.rule_type == "not_null" or bool(v.trim(c.value(rule.field_name)))
                for c in changes
            )
            failed = sum(
                any(error.rule is rule for error in c.verdict.errors) for c in changes
            )
            yield rule.rule_id, table, rule.field_name, state, checked, failed


def top_bad_values(dataset):
    for (table, field), changes in _group_failures_by_field(dataset).items():
        by_value = group_by(
            changes, lambda c, field=field: v.trim(c.value(field)) or ""
        )
        ranked = sorted(by_value.items(), key=lambda item: (-len(item[1]), item[0]))
        for rank, (value, failures) in enumerate(ranked[:5], 1):
            yield table, field, rank, value, len(failures), len(
                {c.database for c in failures}
            )


def rule_edit_impact(dataset):
    for table, (*_, edit) in dataset.edits.items():
        outcomes = [
            (not c.ok, dataset.judge(c, edit).stage != "ok")
            for c in dataset.changes
            if c.table == table
        ]
        reject_counts = (sum(outcome[run] for outcome in outcomes) for run in (0, 1))
        transition_counts = outcomes.count((False, True)), outcomes.count((True, False))
        yield table, edit.edit_id, len(outcomes), *reject_counts, *transition_counts


def checker_disagreement(dataset):
    for c in dataset.changes:
        if c.ok != c.person_ok:
            mismatch = (
                ("configurable", join_error_fields(c.person_errors))
                if c.ok
                else ("fixed", c.verdict.fields)
            )
            yield c.msg_id, c.table, c.database, *mismatch


def learn_range_rules(dataset):
    for key, values in field_values(dataset).items():
        numbers = sorted(x for x in map(v.finite, values) if x is not None)
        if len(numbers) >= 20 and len(numbers) * 10 >= 9 * sum(
            bool(v.trim(value)) for value in values
        ):
            q1, q3 = (
                numbers[math.ceil(len(numbers) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            lower_bound, upper_bound = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            yield *key, len(numbers), lower_bound, upper_bound, sum(
                x < lower_bound or x > upper_bound for x in numbers
            )


def learn_enum_rules(dataset):
    for key, values in field_values(dataset).items():
        counts = Counter(filter(None, map(v.trim, values)))
        total = counts.total()
        frequent = {
            value: count for value, count in counts.items() if count * 20 >= total
        }
        if total >= 40 and sum(frequent.values()) * 10 >= total * 9:
            yield from (
                (*key, value, count, total, total - sum(frequent.values()))
                for value, count in frequent.items()
            )


def referential_integrity_audit(dataset):
    person_changes = (
        c
        for c in dataset.changes
        if c.table == "baseinfo" and c.stage in ("ok", "rules")
    )
    histories = group_by(
        sorted(person_changes, key=lambda c: c.order), lambda c: c.value("idcard")
    )
    snapshot_keys = {person.idcard for person in dataset.table("baseinfo")}
    for order in (
        c
        for c in dataset.changes
        if c.table == "orderinfo" and c.ok and c.opcode != "D"
    ):
        buyer_id = order.value("userid")
        if not v.trim(buyer_id):
            yield order.msg_id, buyer_id, "no_buyer", None, False
            continue
        state = "present" if buyer_id in snapshot_keys else "unknown"
        last_valid_id = None
        is_stale = False
        for c in (c for c in histories.get(buyer_id, ()) if c.order < order.order):
            is_stale = not c.ok
            if c.ok:
                state = "deleted" if c.opcode == "D" else "present"
                last_valid_id = c.msg_id
        yield order.msg_id, buyer_id, state, last_valid_id, is_stale


def _infer_field_type(change, field):
    images = change.record["allfields"]
    tag = (
        v.to_text((images.get("afterData") or images["after_data"])[field].get("type"))
        or ""
    )
    if tag.endswith(("Timestamp:INT64", "Timestamp:STRING")):
        return "TIMESTAMP"
    primitive_types = {
        "null:INT64": "BIGINT",
        "null:INT32": "INT",
        "null:FLOAT64": "DOUBLE",
        "null:BYTES": "BYTES",
    }
    return (
        "DECIMAL"
        if tag.endswith("Decimal:BYTES")
        else primitive_types.get(tag, "STRING")
    )


def learn_table_schemas(dataset):
    for table, changes in group_by(
        (c for c in dataset.changes if c.complete), lambda c: c.table
    ).items():
        fields, key_counts = {field for c in changes for field in c.after}, Counter(
            c.key_field for c in changes
        )
        key = min(
            fields & key_counts.keys(),
            key=lambda field: (-key_counts[field], field),
            default=None,
        )
        for field in fields:
            non_blank = [c for c in changes if v.trim(c.value(field))]
            top_types = multimode(_infer_field_type(c, field) for c in non_blank)
            dtype, missing = top_types[0] if len(top_types) == 1 else "STRING", len(
                changes
            ) - len(non_blank)
            unconvertible = sum(
                v.convert(c.value(field), v.COLUMN_TYPES.get(dtype, "string")) is None
                for c in non_blank
            )
            yield table, field, dtype, field == key, field != key and missing > 0, missing, unconvertible
