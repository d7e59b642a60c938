"""Test schema inference and referential integrity with hand-written cases."""

import json

from feedgate.config.yaml_files import ConfigFiles
from feedgate.operators.layouts import get_declared_schema
from feedgate.operators.references import Reference, audit_references
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.verdicts import validate_messages
from feedgate.plans.rule_upkeep import learn_table_schemas
from feedgate.sources.feeds import MESSAGE_SCHEMA
from tests.builders import (
    book,
    make_change,
    message,
    messages,
    record,
    rule,
    write_parquet,
)
from tests.compare import assert_same_rows


def make_typed_change(key, **fields):
    image = {
        name: field and {"type": field[0], "value": field[1]}
        for name, field in fields.items()
    }
    return json.dumps({"data": [record("t", key=key, allfields={"afterData": image})]})


def test_schemas_are_inferred_by_vote_and_load_as_declared_schemas(
    spark, folder, tmp_path
):
    payloads = [
        make_typed_change(
            "unsent",
            k=("null:INT64", 1),
            n=("null:INT32", 1),
            tie=("null:INT32", 1),
            none=None,
        ),
        make_typed_change(
            "unsent",
            k=("null:INT64", 2),
            n=("null:INT32", 2),
            tie=("x.Decimal:BYTES", 1),
        ),
        make_typed_change(
            "n",
            k=("null:INT32", " "),
            n=("null:STRING", "many"),
            at=("a.ZonedTimestamp:STRING", "2025-03-03"),
        ),
        make_typed_change("k", n=("null:INT32", 3)),
    ]
    write_parquet(
        tmp_path / "cdc_messages.parquet",
        map(message, range(4), payloads),
        MESSAGE_SCHEMA,
    )
    expected = [
        ("k", "BIGINT", True, False, 2, 0),
        ("n", "INT", False, False, 0, 1),
        ("at", "TIMESTAMP", False, True, 3, 0),
        ("tie", "STRING", False, True, 2, 0),
        ("none", "STRING", False, True, 4, 0),
    ]
    assert_same_rows(
        learn_table_schemas(spark, str(tmp_path), str(folder)).drop("table_name"),
        expected,
    )
    schema = get_declared_schema(
        RuleBook.compile(spark, ConfigFiles(schemas=folder / "schemas").load()), "t"
    )
    assert (
        schema.simpleString()
        == "struct<k:bigint,at:timestamp_ntz,n:int,none:string,tie:string>"
    )
    assert [field.name for field in schema if not field.nullable] == ["k", "n"]


def test_self_referencing_foreign_key_only_considers_earlier_changes(spark):
    def staff_change(day, staff_id, manager_id, opcode="I", age=30):
        row = {"no": staff_id, "boss": manager_id, "age": age}
        return make_change(
            "staff", row, opcode=opcode, timestamp=f"2025-03-0{day} 00:00:00"
        )

    payloads = [
        staff_change(2, 5, 5),
        staff_change(6, 6, 5),
        staff_change(3, 5, 0, "U", age=-1),
        staff_change(4, 7, 5),
    ]
    payloads += [
        staff_change(5, 5, 0, "D"),
        staff_change(1, 8, " "),
        staff_change(1, 9, 0),
    ]
    verdicts_df = validate_messages(
        messages(spark, payloads),
        book(spark, [rule("age", "range", "staff", min_value=0)]),
    )
    audit_df = audit_references(
        verdicts_df,
        Reference("staff", "boss", "staff", "no"),
        spark.range(1).toDF("no"),
    )
    expected = [
        (1, "5", "unknown", None, False),
        (2, "5", "deleted", 5, False),
        (4, "5", "present", 1, True),
        (6, " ", "unset", None, False),
        (7, "0", "present", None, False),
    ]
    assert_same_rows(audit_df, expected)
