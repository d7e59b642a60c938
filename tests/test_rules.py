"""Hand-written cases for the error messages and options of the rule-based and person validators."""

import logging

import pandas as pd
import pytest
from pyspark.sql.functions import get, lit, pandas_udf, struct

from feedgate.config.model import ConfigError
from feedgate.operators.envelope import decode, record_json
from feedgate.operators.person_profile import validate_person_messages
from feedgate.operators.verdicts import (
    validate_messages,
    validate_table,
    split_verdicts,
)
from feedgate.session import create_local_df
from tests.builders import book, make_change, message, messages, rule, setting
from tests.compare import assert_same_rows

PERSON_RULES = [
    rule("sex", "enum", allowed_values=["男", "女"]),
    rule(
        "age", "range", min_value=0, max_value=120, message_template="{value} is no age"
    ),
    rule("telephone", "regex", regex_pattern="^1[3-9][0-9]{9}$", description="手机号"),
    rule("creditscore", "range", min_value=0, max_value=1000),
    rule("housingareas", "range", min_value=0),
    rule("name", "length", min_length=2, max_length=20),
]

# Field, value, expected rule-based validator message and expected person validator message.
CASES = [
    ("sex", None, None, None),
    ("sex", " 男\t", None, None),
    ("sex", "", None, "性别不能为空"),
    ("sex", "M", "值'M'不在允许范围内，允许值：男,女", "性别值'M'不在允许范围内"),
    ("age", 120, None, None),
    ("age", "42", None, None),
    ("age", -5, "值-5.00 小于最小值0.00", "年龄-5小于最小值0"),
    ("age", 120.5, "值120.50 大于最大值120.00", None),
    ("age", "25.7", None, "年龄必须是数字"),
    ("age", " 42 ", None, "年龄必须是数字"),
    ("age", "abc", "值必须是数字类型：abc", "年龄必须是数字"),
    ("telephone", 13812345678, None, None),
    (
        "telephone",
        "138123",
        "值'138123'不符合格式要求：手机号",
        "电话号码'138123'不符合手机号格式",
    ),
    ("creditscore", "NaN", None, None),
    (
        "creditscore",
        1500.0,
        "值1500.00 大于最大值1000.00",
        "信用分1500.00 大于最大值1000.00",
    ),
    ("housingareas", -100, "值-100.00 小于最小值0.00", "住房面积-100.00 为负数"),
    ("name", "张", "长度1 小于最小长度2", None),
    ("name", "张 ", None, None),
    ("name", "𠮷", None, None),
]


def collect_ordered_column(df, column):
    return [row[0] for row in df.orderBy("msg_id").select(column).collect()]


def make_change_messages(spark, *after_images):
    return messages(
        spark, [make_change(after=after_image) for after_image in after_images]
    )


def test_both_validators_return_exact_error_messages(spark):
    feed_df = make_change_messages(
        spark, *({field: value} for field, value, *_ in CASES)
    )
    first_message = get("errors.message", 0)
    assert collect_ordered_column(
        validate_messages(feed_df, book(spark, PERSON_RULES)), first_message
    ) == [case[2] for case in CASES]
    assert collect_ordered_column(validate_person_messages(feed_df), first_message) == [
        case[3] for case in CASES
    ]


def test_person_validator_lists_errors_in_field_order(spark):
    verdict = validate_person_messages(
        make_change_messages(spark, {"telephone": "138abc12345", "sex": "M"})
    ).first()
    summary = "数据质量检查失败：[sex] 性别值'M'不在允许范围内; [telephone] 电话号码'138abc12345'不符合手机号格式"
    assert (verdict.failure_summary, verdict.message) == (summary, summary + "; ")
    assert verdict.error_fields == "sex,telephone"


@pytest.mark.parametrize(
    ("fields", "expected"), [(["age", "sex"], "sex,age"), (["age"], "age"), ([], None)]
)
def test_person_checks_can_be_disabled(spark, fields, expected):
    feed_df = make_change_messages(spark, {"sex": "M", "age": -1, "bloodtype": "C"})
    assert validate_person_messages(feed_df, fields).first().error_fields == expected


def test_unknown_person_check_is_rejected(spark):
    with pytest.raises(ConfigError, match="height"):
        validate_person_messages(make_change_messages(spark, {}), ["height"])


def test_templates_override_default_messages_only_when_enabled(spark):
    verdicts_df = validate_messages(
        make_change_messages(spark, {"age": " -1 ", "name": "x"}),
        book(spark, PERSON_RULES, use_templates=True),
    )
    assert (
        verdicts_df.first().error_summary
        == "[age] -1 is no age; [name] 长度1 小于最小长度2"
    )


@pytest.mark.parametrize("pattern", ["([0-9", "a)(b", "*"])
def test_enabled_invalid_pattern_is_rejected_even_when_shadowed(spark, pattern):
    book(
        spark,
        [
            rule("code", "regex", enabled=False, regex_pattern=pattern),
            rule("x", "enum", regex_pattern=pattern),
        ],
    )
    with pytest.raises(ConfigError, match=r"rule 1 on baseinfo\.code"):
        book(
            spark,
            [rule("code", "regex", regex_pattern=pattern), rule("code", "not_null")],
        )


@pytest.mark.parametrize(
    "pattern",
    ["a|ab", "(?i)AB?", "(?x) a b?  # an optional b", r"\p{Lower}b?+", "(?m)^ab?$"],
)
def test_patterns_use_java_syntax_and_require_full_match(spark, pattern):
    feed_df = make_change_messages(
        spark, *({"code": code} for code in ("a", " ab\n", "abb", "ab\nab"))
    )
    verdicts_df = validate_messages(
        feed_df, book(spark, [rule("code", "regex", regex_pattern=pattern)])
    )
    assert collect_ordered_column(verdicts_df, "success") == [True, True, False, False]


@pytest.mark.parametrize(
    "pattern", [r"\Qa.b", r"\Qa\E\Q.b", r"\Qa.\Eb|\\Q", r"a\.b|\Q" + "\\"]
)
def test_pattern_allows_unterminated_literal_quote(spark, pattern):
    rules = book(spark, [rule("code", "regex", regex_pattern=pattern)])
    assert collect_ordered_column(
        validate_messages(
            make_change_messages(spark, {"code": "a.b"}, {"code": "axb"}), rules
        ),
        "success",
    ) == [True, False]


def test_java_only_recursive_pattern_is_rejected_with_small_jvm_stack(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "feedgate.operators.matching.has_deep_stacks", lambda spark: True
    )
    assert book(
        spark, [rule("note", "regex", regex_pattern=r"(\X|--)+")]
    ).patterns.recursive
    monkeypatch.setattr(
        "feedgate.operators.matching.has_deep_stacks", lambda spark: False
    )
    assert not book(
        spark, [rule("note", "regex", regex_pattern=r"(\X{3})?\d+")]
    ).patterns.recursive
    assert book(
        spark, [rule("note", "regex", regex_pattern="(a|bc)*")]
    ).patterns.recursive
    with pytest.raises(ConfigError, match="-Xss"):
        book(spark, [rule("note", "regex", regex_pattern=r"(\X|--)+")])


@pytest.mark.parametrize(("room", "literal"), [(128, 5), (3, 2), (1, 1), (0, 0)])
def test_verdicts_do_not_depend_on_which_patterns_are_literals(
    spark, monkeypatch, room, literal
):
    monkeypatch.setattr("feedgate.operators.matching.MAX_LITERAL_PATTERNS", room)
    chars = ["a", "a", "a", "😀", "😀", "￮", "B", "é"]
    rules = book(
        spark,
        [
            rule("code", "regex", f"t{n}", regex_pattern=f"{rule_char}+")
            for n, rule_char in enumerate(chars)
        ],
    )
    cases = [
        (f"t{n}", input_char, input_char == rule_char)
        for n, rule_char in enumerate(chars)
        for input_char in chars
    ]
    verdicts_df = validate_messages(
        messages(
            spark,
            [
                make_change(table, {"code": input_char * 2})
                for table, input_char, _ in cases
            ],
        ),
        rules,
    )
    assert len(rules.patterns.literal) == literal and collect_ordered_column(
        verdicts_df, "success"
    ) == [case[2] for case in cases]


@pytest.mark.parametrize("gap", ["", "\n  "], ids=["compact", "indented"])
def test_numbers_preserve_type_and_digits_in_nested_values_and_published_records(
    spark, gap
):
    nested = [
        '{"value":~-0}',
        "[-0]",
        "[1e999,~-1E+2]",
        '{"a":~[1.50,~"1.50",~"\\\\",~"\\" 7",~true],~"-0":~0.10}',
    ]
    expected = {raw_json: raw_json.replace("~", "") for raw_json in nested}
    expected |= {
        "1e999": "Infinity",
        "12345678901234567890.12": "1.2345678901234567E19",
        "-0": "-0",
        '"[-0]"': "[-0]",
    }
    fields = '"x":~{"value":~%s~},~"y":~{"value":~1.50},~"z":~{"value":~"7"}'
    record = '{"tablename":~"t",~"pos":~12,~"allfields":~{"afterData":~{%s}}}' % fields
    decoded_df = decode(
        messages(
            spark,
            [
                ('{"data":[%s]}' % record % raw_json).replace("~", gap)
                for raw_json in expected
            ],
        )
    )
    assert collect_ordered_column(decoded_df, "after") == [
        {"x": value, "y": "1.5", "z": "7"} for value in expected.values()
    ]
    published_df = decoded_df.where("pos = '12'").withColumn("record", record_json())
    assert collect_ordered_column(published_df, "record") == [
        (record % raw_json).replace("~", "") for raw_json in expected
    ]


def test_numbers_are_parsed_and_formatted_using_shortest_representation(spark):
    cases = {
        "-0": ("-0", None),
        "2e23": ("2.0E23", "值200000000000000000000000.00 大于最大值1.00"),
        "-1.0E23": ("-1.0E23", "值-100000000000000000000000.00 小于最小值-1.00"),
        "1.2345678901234567e20": (
            "1.2345678901234567E20",
            "值123456789012345670000.00 大于最大值1.00",
        ),
        "1e999": ("Infinity", "值Infinity 大于最大值1.00"),
        "-1e999": ("-Infinity", "值-Infinity 小于最小值-1.00"),
        '"1.9999999999999998E23"': (
            "1.9999999999999998E23",
            "值200000000000000000000000.00 大于最大值1.00",
        ),
        r'"\"Infinity\""': ('"Infinity"', '值必须是数字类型："Infinity"'),
    }
    feed_df = messages(
        spark,
        [make_change(after={"n": 7}).replace("7", raw_json) for raw_json in cases],
    )
    verdicts_df = validate_messages(
        feed_df, book(spark, [rule("n", "range", min_value=-1, max_value=1)])
    )
    assert collect_ordered_column(
        verdicts_df, struct("after.n", get("errors.message", 0))
    ) == list(cases.values())


def test_unknown_rule_type_warns_and_still_shadows_earlier_rule(spark, caplog):
    with caplog.at_level(logging.WARNING):
        rules = book(spark, [rule("age", "not_null"), rule("age", "NOT_NULL")])
    assert "NOT_NULL" in caplog.text
    assert validate_messages(make_change_messages(spark, {}), rules).first().success


def test_skip_validation_still_runs_envelope_checks(spark):
    rules = book(
        spark,
        PERSON_RULES,
        [setting("baseinfo", skip_validation=True), setting("baseinfo")],
    )
    feed_df = messages(
        spark,
        [
            make_change(after={"age": -1}),
            make_change(),
            make_change(after={}, opcode="X"),
        ],
    )
    assert collect_ordered_column(validate_messages(feed_df, rules), "stage") == [
        "ok",
        "structure",
        "auth",
    ]


def test_every_verdict_is_valid_or_invalid(spark):
    feed_df = messages(
        spark,
        [
            None,
            "{}",
            make_change(after={}),
            make_change(None, {}),
            make_change(after={"age": -1}),
        ],
    )
    valid_df, invalid_df = split_verdicts(
        validate_messages(feed_df, book(spark, PERSON_RULES))
    )
    assert (
        collect_ordered_column(valid_df, "msg_id"),
        collect_ordered_column(invalid_df, "msg_id"),
    ) == ([3], [1, 2, 4, 5])


def test_custom_check_supports_pandas_udf(spark):
    @pandas_udf("string")
    def check_palindrome(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: None if text is None or text == text[::-1] else "asymmetric"
        )

    custom_rules = [
        rule("word", "custom", check_name="palindrome"),
        rule("other", "custom", check_name="never"),
    ]
    rules = book(
        spark,
        custom_rules,
        checks={
            "palindrome": check_palindrome,
            "never": lambda value: lit("always wrong"),
        },
    )
    feed_df = messages(
        spark,
        [
            make_change(after={"word": " level ", "other": " "}),
            make_change(after={"word": "lever", "other": "x"}),
            make_change("another_table", {"word": "lever"}),
        ],
    )
    assert collect_ordered_column(
        validate_messages(feed_df, rules), "errors.problem"
    ) == [[], ["asymmetric", "always wrong"], []]


def test_unregistered_check_is_rejected(spark):
    with pytest.raises(ConfigError, match="luhn"):
        book(spark, [rule("card", "custom", check_name="luhn")])


def test_typed_table_supports_arbitrary_column_names(spark):
    df = create_local_df(
        spark,
        [{"rules": 7, "a.b": None}, {"rules": 1, "a.b": "x"}],
        "rules int, `a.b` string, row int",
    )
    rules = book(
        spark, [rule("rules", "range", "t", max_value=5), rule("a.b", "not_null", "t")]
    )
    validated_df = validate_table(df, rules, "t").select(
        "row.rules", "success", "error_fields"
    )
    assert_same_rows(validated_df, [(7, False, "rules,a.b"), (1, True, None)])
