"""Test type conversion and decoding on generated input against the brute-force reference model."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from feedgate.functions import times
from feedgate.functions.convert import COLUMN_TYPES, convert
from feedgate.functions.numbers import percentage
from feedgate.functions.text import (
    fingerprint,
    has_visible_text,
    trim_text,
    utf16_length,
)
from feedgate.operators.envelope import decode, decode_table, field_values
from feedgate.session import create_local_df, session_settings
from tests.builders import make_change, messages
from tests.compare import assert_same_rows
from tests.model import values as model
from tests.model.checking import parse_records

batch_test_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

NUMBER_LIKE = st.text("0123456789+-.eE \tdfNx", max_size=9)
TIME_LIKE = st.from_regex(
    r"[0-2][0-9]{3}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6][0-9]:[0-6]0(\.[0-9]{0,7})?)?",
    fullmatch=True,
)
DECIMALS = st.decimals(-(10**9), 10**9, places=3).map(str)


def make_texts_df(spark, texts):
    return create_local_df(spark, ({"text": text} for text in texts), "text string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@batch_test_settings
@given(
    texts=st.lists(
        NUMBER_LIKE | TIME_LIKE | DECIMALS | st.integers().map(str),
        min_size=150,
        max_size=150,
    )
)
def test_conversions_match_model(spark, ansi, texts):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        converted_columns = (
            convert(col("text"), type_name).alias(type_name)
            for type_name in COLUMN_TYPES
        )
        converted_df = make_texts_df(spark, texts).select("text", *converted_columns)
        assert_same_rows(
            converted_df,
            [(text, *(model.convert(text, t) for t in COLUMN_TYPES)) for text in texts],
        )


def test_text_functions_match_model_for_unicode_whitespace(spark):
    texts = [
        text
        for code in [*range(0x3100), 0xFEFF, 0x20BB7]
        for text in (chr(code), f"{chr(code)}a{chr(code)}")
    ]
    text_col = col("text")
    result_df = make_texts_df(spark, texts).select(
        text_col,
        trim_text(text_col),
        has_visible_text(text_col),
        utf16_length(text_col),
    )
    assert_same_rows(
        result_df,
        [(t, model.trim(t), model.is_non_blank(t), model.units(t)) for t in texts],
    )


@pytest.mark.parametrize("values", [True, False])
def test_decode_failure_stage_matches_model_for_corrupted_messages(spark, values):
    # Corrupt a synthetic message at every position by truncating it, deleting a character or inserting one.
    original = make_change(after={"age": 1.5}, before={"age": None})
    positions = range(len(original) + 1)
    payloads = [original[:pos] for pos in positions] + [
        original[:pos] + original[pos + 1 :] for pos in positions
    ]
    payloads += [
        original[:pos] + char + original[pos:]
        for pos in positions
        for char in "{}[],:\"\\ 0\n'/"
    ]
    decoded_df = decode(messages(spark, payloads), values=values).select(
        "msg_value", "malformed"
    )
    assert_same_rows(
        decoded_df, [(payload, parse_records(payload)[0]) for payload in payloads]
    )


def test_duplicate_json_key_yields_one_field(spark):
    payload = make_change(after={"age": 1, "twin": 2}).replace("twin", "age")
    [field] = field_values(decode(messages(spark, [payload]))).collect()
    assert tuple(field) in (("age", "1"), ("age", "2"))


def test_decode_table_matches_unicode_escaped_table_name(spark):
    unescaped = make_change("orders", {})
    payloads = [
        unescaped,
        unescaped.replace("orders", r"\u006frders"),
        make_change("other", {"x": "orders"}),
    ]
    assert_same_rows(
        decode_table(messages(spark, payloads), "orders").select("msg_id"), [(1,), (2,)]
    )


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    start = times.timestamp_literal(datetime(2025, 3, 9, 1, 30))
    end = times.timestamp_literal(datetime(2025, 3, 9, 2, 30, 0, 120_999))
    columns = (
        times.format_timestamp_millis(end),
        times.format_timestamp_millis(start),
        times.millis_between(start, end),
    )
    row = (
        spark.range(1)
        .select(*columns, times.millis_between(end, start), times.epoch_millis(end))
        .first()
    )
    assert row == (
        "2025-03-09 02:30:00.120",
        "2025-03-09 01:30:00.000",
        3_600_120,
        -3_600_121,
        1_741_487_400_120,
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 800, Decimal("0.13")),
        (2, 3, Decimal("66.67")),
        (2**62, 2**62, 100),
        (1, 0, None),
        (10, 1, None),
    ],
)
def test_percentage(spark, part, whole, expected):
    assert (
        spark.range(1).select(percentage(lit(part), lit(whole))).first()[0] == expected
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("-", "a"),
        ("1:a", ""),
        (None, None),
        ("", ""),
    ]
    df = create_local_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    assert df.select(fingerprint(col("a"), col("b"))).distinct().count() == len(pairs)
