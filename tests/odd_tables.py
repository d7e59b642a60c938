"""Edge-case test tables. All data is synthetic, including the malformed payloads."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from feedgate.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    START,
    make_change,
    make_field_definition,
    make_envelope,
    make_image,
    message,
    with_ids,
    record,
    rule,
    setting,
    write_parquet,
)

VALID_CHANGE = make_change(after={"idcard": "P1", "sex": "男"})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "null",
    "{}",
    "[]",
    "17",
    '"text"',
    '{"data":null}',
    '{"data":[]}',
    '{"data":{}}',
    '{"data":""}',
    '{"data":[null]}',
    '{"data":[1]}',
    '{"data":[{}]}',
    '{"data":[[]]}',
    '{"data":[{"allfields":""}]}',
    '{"data":[{"allfields":{"after_data":[]}}]}',
    '{"data":[{"allfields":{"beforeData":{"age":41}}}]}',
    '{"data":[{},{"allfields":{"afterData":{"age":""}}}]}',
    '{"data":[{}],"end_of_text":"","unreadable":"x"}',
    '{"data":[{}],}',
    "{} {}",
    "null x",
    VALID_CHANGE[:-1],
    VALID_CHANGE + "x",
    VALID_CHANGE + "]}",
    VALID_CHANGE + ',{"end_of_text":""}]} garbage',
    make_change(after={"idcard": "P1", "age": 999})[:-1] + "," + VALID_CHANGE[1:],
    VALID_CHANGE[:-1] + ', "more": [1]}',
    VALID_CHANGE + '],"more":[1',
    VALID_CHANGE + VALID_CHANGE,
    VALID_CHANGE + "," + VALID_CHANGE,
    f"[{VALID_CHANGE}]",
    f" \n{VALID_CHANGE}\t",
    VALID_CHANGE.replace('"', "'"),
    VALID_CHANGE.replace('"男"', "NaN"),
    VALID_CHANGE.replace('"男"', "007"),
    VALID_CHANGE.replace("男", "line\nbreak"),
    VALID_CHANGE.replace("baseinfo", "\\u0062aseinfo"),
    json.dumps(json.loads(VALID_CHANGE), indent=2),
    make_envelope(
        record(after={}),
        None,
        record(after={"age": 500}),
        record("orderinfo", opcode="X"),
    ),
    make_envelope(None, record(after={})),
    make_envelope(
        record(
            allfields={
                "afterData": None,
                "after_data": make_image({"idcard": "P2", "age": 130.5}),
            }
        )
    ),
    make_envelope(
        record(allfields={"afterData": {}, "after_data": make_image({"age": 500})})
    ),
    make_envelope(
        record(
            allfields={
                "afterData": {
                    "idcard": None,
                    "age": {},
                    "sex": {"type": 7, "value": "M"},
                }
            }
        )
    ),
    make_envelope(record(allfields=None)),
    make_change(before={"idcard": "P1"}, opcode="D"),
    *(
        make_change(after={"idcard": "P1"}, opcode=opcode)
        for opcode in ("i", "I ", "d", "", None)
    ),
    *(
        make_change(after={"idcard": "P1"}, databasename=name)
        for name in ("", "\t", "\u3000", "\u00a0", None, 5)
    ),
    *(
        make_change(table, after={"idcard": "P1"})
        for table in (" ", "", None, "BASEINFO", "unknown")
    ),
    *(
        make_change(after={"idcard": "P1"}, type=db_type)
        for db_type in ("MySQL", "postgres", None)
    ),
]

EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "\t\x00",
        "\u3000",
        "null",
        True,
        False,
        ["a", 1],
        {"x": {"y": None}},
        "x" * 70_000,
    ),
    *(0, 1, -5, 120, 121, 2**31, -(2**31), 2**63, 10**30, 13812345678),
    *(
        2.0,
        1.005,
        0.125,
        -0.001,
        -0.5,
        120.5,
        121.5,
        -1.5,
        1e-5,
        1.5e7,
        1e10,
        99999999.994,
        99999999.995,
        1e300,
    ),
    *(
        "42",
        " 42 ",
        "+42",
        "007",
        "4 2",
        "25.7",
        "1.",
        ".5",
        "1e3",
        "1e999",
        "1,250",
        "1d",
        "0x10",
        "４２",
        "3000000000",
    ),
    *("NaN", "-NaN", "nan", "Infinity", "-Infinity", "inf", "12\x7f"),
    *(
        "男",
        " 男\t",
        "男\u3000",
        "M",
        "AB",
        "ab",
        "张",
        "张 ",
        "𠮷",
        'say "%s" $1 \\ {value}',
        "13812345678\n",
        "138123",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.123456",
        "2025-03-09 02:30:00.1234567",
        " 2024-02-29 ",
        "2025-02-29",
    ),
    *(
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "0000-01-01",
        "1900-01-01",
        "2024",
        -1,
        1741487400000,
    ),
    *(
        "0001-01-01",
        "1582-10-10 00:00:00",
        253402300799999,
        253402300800000,
        -62135596800000,
        -62135596800001,
    ),
]
EVENT_TIMES = [
    None,
    "soon",
    "2025-02-30 00:00:00",
    "2025-03-04",
    " 2025-03-04 00:00:00",
    "2025-03-09 02:30:00.5",
]

RULES = [
    rule("telephone", "length", min_length=11, max_length=11),
    rule(
        "sex",
        "enum",
        allowed_values=["男", None, "女"],
        message_template="「{value}」 100% $1 \\ {value}",
    ),
    rule("age", "range", min_value=0, max_value=120, message_template=""),
    rule("telephone", "regex", regex_pattern=r"^1[3-9]\d{9}$"),
    rule("creditscore", "range", min_value=1000, max_value=0.005),
    rule("housingareas", "range", min_value=math.nan, max_value=math.inf),
    rule("name", "length", min_length=2, max_length=20),
    rule("idcard", "not_null", message_template="no {value} id"),
    rule("idcard", "regex", enabled=False, regex_pattern="([0-9"),
    rule("bloodtype", "enum", allowed_values=["A", "AB"]),
    rule("bloodtype", "ENUM", allowed_values=["O"]),
    rule("address", "enum", enabled=None, allowed_values=["nowhere"]),
    rule("birthplace", "enum", allowed_values=[None]),
    rule("citizen", "enum", allowed_values=["1", "2", "1.00"]),
    rule(
        "updatetime",
        "regex",
        regex_pattern=r"\d+|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        description="a time, 100%",
    ),
    rule("photo", "regex", regex_pattern=""),
    rule("amount", "range", "orderinfo", min_value=0),
    rule("status", "length", "orderinfo", min_length=9, max_length=2, enabled=False),
    rule("amount", "range", "payinfo", min_value=0.01),
    rule("note", "length", "payinfo", min_length=9, max_length=2),
    rule("amount", "not_null", "skipped"),
    rule("amount", None, "silent"),
]
SETTINGS = [
    setting("baseinfo", valid_topic="people-ok", invalid_topic="people/bad: 100%"),
    setting("orderinfo", topic="orders", invalid_prefix="", write_to_topic=None),
    setting("payinfo", invalid_prefix="bad_", auto_create_table=None),
    setting("payinfo", skip_validation=True, topic="ignored"),
    setting(
        "skipped", skip_validation=True, write_to_db=False, enabled=False, topic="off"
    ),
    setting("silent", topic="idle"),
    setting("undeclared", topic=None),
    setting("shop.订单 [1]/*"),
]
FIELDS = [
    make_field_definition("baseinfo", "idcard", nullable=None, key=True),
    make_field_definition("baseinfo", "age", "int"),
    make_field_definition("baseinfo", "birthdate", "Datetime"),
    make_field_definition("baseinfo", "photo", "BYTES"),
    make_field_definition("baseinfo", "never", None),
    make_field_definition("orderinfo", "orderid", "BIGINT", nullable=False, key=True),
    make_field_definition("orderinfo", "price", "DECIMAL"),
    make_field_definition("payinfo", "amount", "DOUBLE", nullable=False),
    make_field_definition("payinfo", "a.b `c`", "VARCHAR"),
    make_field_definition("skipped", "amount", "INT"),
    make_field_definition("silent", "amount", "INT"),
    make_field_definition("unlisted", "amount", "INT"),
    make_field_definition("shop.订单 [1]/*", "amount", "DOUBLE"),
]
TABLES = ("payinfo", "skipped", "undeclared", "unlisted", "newcomer", "shop.订单 [1]/*")


def _make_edit(table, day, rules, skip=None):
    return {
        "table_name": table,
        "saved_at": START + timedelta(days=day),
        "skip_validation": skip,
        "rule_list": rules,
    }


EDITS = [
    _make_edit(
        "baseinfo",
        2,
        [
            rule("age", "range", max_value=40),
            None,
            rule(None, "regex", regex_pattern="("),
        ],
    ),
    _make_edit("baseinfo", 2, None),
    _make_edit("baseinfo", 4, [rule("sex", "regex", regex_pattern="a)(b")]),
    _make_edit("payinfo", 4, [], skip=True),
    _make_edit(
        "payinfo",
        4,
        [
            rule("note", "not_null"),
            rule("amount", "not_null"),
            rule("amount", "range", max_value=5),
        ],
    ),
    _make_edit("payinfo", 2, []),
    _make_edit(
        "skipped",
        2,
        [
            rule("amount", "range", min_value=3),
            rule("x", "regex", enabled=None, regex_pattern="("),
        ],
    ),
    _make_edit("newcomer", 4, [rule("amount", "enum", allowed_values=["1"])]),
    _make_edit("absent", 4, []),
]


def _generate_value_payloads():
    fields = "personid name sex age birthdate birthplace telephone updatetime citizen creditscore photo bloodtype"
    for index, value in enumerate(EDGE_CASE_VALUES):
        yield make_change(
            after={"idcard": value}
            | dict.fromkeys([*fields.split(), "housingareas"], value)
        )
        yield make_change(
            after={"idcard": f"V{index}", "birthdate": value, "photo": value}
        )
        yield make_change(
            "orderinfo", {"orderid": value, "price": value}, key="orderid"
        )
        yield make_change(
            "orderinfo",
            {"orderid": 100 + index, "orderdate": value, "status": value},
            key="orderid",
        )
        yield make_change(
            TABLES[index % len(TABLES)],
            {"amount": value, "a.b `c`": value},
            key="amount",
        )
    for idcard in (
        "11010519491231002X",
        "11010519491231002x ",
        "110105194912310021",
        "110105194912310",
    ):
        yield make_change(after={"idcard": idcard})


def _generate_history_payloads(rng):
    """Yield CDC events for a few keys, a third for one person, with timestamp ties, duplicates and key updates."""
    for _ in range(450):
        key = "P1" if rng.random() < 0.35 else f"P{rng.randrange(30)}"
        timestamp = rng.choice(
            [*EVENT_TIMES, *(f"2025-03-0{day} 12:00:00" for day in range(1, 9))]
        )
        options = {
            "opcode": rng.choice("IUUUD"),
            "timestamp": timestamp,
            "databasename": rng.choice(("east", "west")),
        }
        before = rng.choice(
            [
                None,
                {},
                {"idcard": key, "age": 30, "sex": None},
                {"idcard": key, "age": "31"},
            ]
        )
        if rng.random() < 0.08:
            before = {"idcard": rng.choice([f"P{rng.randrange(40)}", " ", None])}
        yield make_change(
            after={"idcard": key, "age": rng.choice([30, 31, 31, 200, -1])},
            before=before,
            **options,
        )
    for _ in range(150):
        row = {
            "orderid": rng.choice([1, "1", " 2", 3, 4, 9]),
            "amount": rng.choice([1, 2, 3, 4, -1, 900]),
        }
        row |= {
            "state": rng.choice(["held", " held", "gone"]),
            "code": f"PX-{rng.randrange(10**4):04}",
        }
        options = {
            "opcode": rng.choice("IUUD"),
            "timestamp": rng.choice(EVENT_TIMES),
            "key": "orderid",
        }
        yield make_change(
            rng.choice(("orderinfo", "payinfo", "parcels", "parcels")), row, **options
        )


def _generate_messages(rng):
    payloads = [
        *EDGE_CASE_TEXTS,
        None,
        *_generate_value_payloads(),
        *_generate_history_payloads(rng),
    ]
    rng.shuffle(payloads)
    offset = 0
    for msg_id, payload in enumerate(payloads, 1):
        offset += rng.choice((1, 1, 1, 5))
        # Align arrival times to 30-minute intervals so that many tie or fall exactly on a window boundary.
        received_at = START + timedelta(minutes=30 * rng.randrange(7 * 48))
        received_at += timedelta(microseconds=rng.choice((0, 0, 0, 1, 999_999)))
        position = {
            "topic": rng.choice(("mixed-topic", "mixed-topic", "orders", "off")),
            "offset_no": offset,
        }
        yield message(
            msg_id,
            payload,
            received_at=received_at,
            msg_key=rng.choice(("k", "", None)),
            **position,
        )


def _generate_people(rng):
    for index in range(80):
        yield {
            "idcard": f"P{index}",
            "personid": (
                index // 2 if index < 40 else rng.choice([None, 500, 1000 + index])
            ),
            "telephone": (
                f" 139{(index + 1) // 2:08}"
                if index < 30
                else rng.choice([None, "13800000000", "12"])
            ),
            "name": rng.choice([None, "", "张", "𠮷"]),
            "sex": rng.choice([None, " 男", "M"]),
            "age": rng.choice([None, -1, 30]),
            "updatetime": rng.choice([None, datetime(2025, 3, 9, 2, 30, 0, 5)]),
            "citizen": rng.choice([None, Decimal("1.00"), Decimal("2.00")]),
            "creditscore": rng.choice([None, math.nan, math.inf, 1e7, 0.125]),
            "photo": rng.choice([None, b"", b"\xff"]),
        }


def _generate_rejects(rng):
    for _ in range(120):
        yield {
            "record_key": rng.choice([None, "", "k"]),
            "table_name": rng.choice([None, "baseinfo", *TABLES]),
            "opcode": rng.choice([None, "I", "I ", "u"]),
            "idcard": rng.choice([None, "", "P1", "P77"]),
            "failure_summary": rng.choice(
                [None, "[telephone] manager", "[bloodtype] x; [sex] y", "[SEX]"]
            ),
            "error_fields": rng.choice([None, "sex", "sex", "sex", "age,sex"]),
            "error_details": rng.choice([None, "性别 性别 电话", "[]"]),
            "log_timestamp": START - timedelta(hours=12 * rng.randrange(8)),
            "raw_data": rng.choice(
                [
                    *EDGE_CASE_TEXTS[:4],
                    VALID_CHANGE,
                    make_change(after={"age": 50}),
                    make_change("payinfo", {"amount": 9}),
                ]
            ),
        }


def _generate_disputes(rng):
    for record_id in range(90):
        opened = START + timedelta(minutes=30 * rng.randrange(-48, 8 * 48))
        yield {
            "idcard": rng.choice([None, "", " ", "P1", "P1", "P2", "P3 ", "P7", "P99"]),
            "record_id": record_id,
            "dw_insert_time": opened,
            "log_timestamp": opened,
            "dispute_settlement_time": rng.choice(
                [None, None, opened + timedelta(minutes=rng.randrange(-90, 9000))]
            ),
            "rule_description": rng.choice([None, "字段验证失败：[sex]"]),
            "dispute_ticket_no": rng.choice([None, "TK1"]),
            "source_dept_id": rng.choice([None, "DEPT-1", "DEPT-2"]),
        }


def _generate_stats(rng):
    for day in (1, 2, 3):
        for hour in range(24):
            for table in ("baseinfo", "orderinfo", "payinfo"):
                yield {
                    "stat_date": date(2025, 3, day),
                    "stat_hour": hour,
                    "table_name": table,
                    "total_count": rng.choice(
                        [None, 40, 2**31 - 1, -1] if day == 3 else [None, 0, 400]
                    ),
                    "invalid_count": (
                        0 if table == "payinfo" else rng.choice([None, 0, 5, 70])
                    ),
                    "invalid_rate": rng.choice([None, Decimal("12.34")]),
                    "age_error_count": rng.choice([None, 2]),
                    "created_time": rng.choice([None, datetime(2025, 4, 1)]),
                    "updated_time": rng.choice(
                        [None, datetime(2025, 1, 1), datetime(2025, 4, 1)]
                    ),
                }


def write_tables(folder, **tables):
    """Write every source table to the folder as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    entries = [
        '{"failureSummary":"a; "}',
        '{\n"failureSummary" : "\\u0061; "}',
        '{"failureSummary":"a; "',
        "{}",
    ]
    entries += [
        "null",
        '{"failureSummary":null}',
        '{"failureSummary":"b"} x',
        '[{"failureSummary":"b"}]',
        "",
    ]
    orders = [
        {"orderid": order_id, "quantity": rng.choice([None, 3]), "status": None}
        for order_id in range(1, 8)
    ]
    return write_tables(
        folder,
        cdc_messages=_generate_messages(rng),
        validation_rules=reversed(with_ids(RULES, "rule_id")),
        table_settings=reversed(with_ids(SETTINGS, "setting_id")),
        table_fields=reversed(with_ids(FIELDS, "field_id")),
        rule_edits=with_ids(EDITS, "edit_id"),
        baseinfo=_generate_people(rng),
        orderinfo=orders + orders[:3],
        invalid_data=with_ids(_generate_rejects(rng), "id"),
        e_baseinfo=with_ids(_generate_disputes(rng), "id"),
        quality_stats=with_ids(_generate_stats(rng), "id"),
        reject_log=[
            {"log_file": f"day-{rng.randrange(3)}.log", "entry_text": text}
            for text in entries * 3
        ],
    )
