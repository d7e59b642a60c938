"""Flattening or translating a regex never changes which values it matches."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_instr, regexp_like

from feedgate.functions.patterns import (
    may_recurse,
    full_match_pattern,
    flatten_repeated_alternations,
)
from feedgate.functions.portable_patterns import (
    UnportablePatternError,
    matcher,
    portable_pattern,
)
from feedgate.session import create_local_df

FLATTENABLE_PATTERNS = [
    r"(\w|\s)+",
    r"(?:a|[^ab]| )*b",
    r"(?i)(a|\|){2,3}",
    r"(.|\n)*?a",
    r"(a|b)++a?",
    r"(a|b)+\1",
    r"(a|b)+(\(|\))*",
    r"((a|b)+ )*",
    r"(\p{Lu}|😀)+",
    r"[(|]\\?(a|b)+",
    r"(?!(a|b)+$).*",
    r"(a|b)+(?x) ( a | \+ )*",
]
UNCHANGED_PATTERNS = [
    r"(a|b)",
    r"(a|ab)+",
    r"(a|)+",
    r"(a|$)+",
    r"(a|\b)+",
    r"(a|\R)+",
    r"(\(a|b)+",
    r"[(a|b)+]",
    r"[](a|b)+]",
    r"[[A](a|b)+]",
    r"\Q(a|b)+",
    r"(\c(a|b)+",
    r"(?x)(a| )+",
    r"(?ix)a #(a|b)+",
]


def test_flattened_pattern_matches_same_values(spark):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product("abA \n(|+😀", repeat=length)
    ]
    rows = (
        {"pattern": pattern, "values": values}
        for pattern in FLATTENABLE_PATTERNS + UNCHANGED_PATTERNS
    )
    cases_df = create_local_df(spark, rows, "pattern string, values array<string>")
    cases_df = cases_df.withColumn(
        "flat", flatten_repeated_alternations(col("pattern"))
    )
    anchored_df = cases_df.withColumns(
        {f"whole_{name}": full_match_pattern(col(name)) for name in ("pattern", "flat")}
    )

    def get_matching_values(name):
        return F.filter(
            "values", lambda value: regexp_like(value, col(f"whole_{name}"))
        )

    results_df = anchored_df.select(
        "pattern", "flat", get_matching_values("pattern"), get_matching_values("flat")
    )
    for pattern, flattened, original_matches, flattened_matches in results_df.collect():
        assert (flattened != pattern) == (pattern in FLATTENABLE_PATTERNS), pattern
        assert original_matches == flattened_matches, pattern


JAVA_DIALECT_PATTERNS = [
    r"\w+( \w+)*",
    r"(?U)(\w|\d\s)+",
    r"(?i)(a|é)+(?-i)a?",
    r"(?iu:É+)|(?iU)(?-u)É\W",
    r"([\p{L}&&[^a]]|[^\D1]{2})*",
    r"(\Qa\E\x61?é?\0141?\cJ?😀?)+",
    r"(?<first>.)(\k<first>|\1 )*",
    r"(?sm)(^a|.$|\s)+",
    r"(?smd)(.^|a$)+.?",
    r"a*$\s*|A\Z(?s:.)*",
    r"(?d)(.+$\n?)+",
    r"(.(?<!aA))*?(?>1|1a)?",
    "(?x)( a [ A1 ] # a comment ) \n | \\  )+",
]


LOOKBEHIND_PATTERNS = [
    r"(\b\w+\b ?)+",
    r"(?s)(.\b)+",
    r"(?s)(.\B)+.\b",
    r"(?sU)(.\b|..\B)+",
    r"(?si)\B(..\b)*.?",
    r"(.(?<!a|_1))+",
    r"(.(?<=^.|[a ]{1,2}.))+",
    r"(.(?<!\ba{1,2}))*",
]


def assert_translation_matches_java(spark, patterns, alphabet):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = ({"pattern": pattern, "values": values} for pattern in patterns)
    cases_df = create_local_df(spark, rows, "pattern string, values array<string>")
    cases_df = cases_df.withColumn(
        "pattern", full_match_pattern(flatten_repeated_alternations(col("pattern")))
    )
    matching_values = F.filter(
        "values", lambda value: regexp_instr(value, col("pattern")) > 0
    )
    for pattern, java_matches in cases_df.select("pattern", matching_values).collect():
        assert (
            list(filter(matcher(portable_pattern(spark._jvm, pattern)).match, values))
            == java_matches
        ), pattern


def test_translated_pattern_matches_same_values_as_java(spark):
    patterns = [
        pattern
        for pattern in JAVA_DIALECT_PATTERNS + FLATTENABLE_PATTERNS + UNCHANGED_PATTERNS
        if r"\R" not in pattern
    ]
    assert_translation_matches_java(spark, patterns, "aAb1٣é\u0301 \r\n(😀")


def test_word_boundaries_and_variable_length_lookbehinds_match_java(spark):
    assert_translation_matches_java(
        spark, LOOKBEHIND_PATTERNS, "a_1é数 ‿\u0301𠮷\U000e0100"
    )


@pytest.mark.parametrize("pattern", [r"(\b\w+\b ?)+\z", r"\w+( \w+(?<!no|not))*\z"])
def test_lookbehind_pattern_does_not_overflow_stack_on_long_value(spark, pattern):
    compiled = matcher(portable_pattern(spark._jvm, pattern))
    assert [
        bool(compiled.match("word " * 12_000 + suffix)) for suffix in ("end", "end!")
    ] == [True, False]


@pytest.mark.parametrize(
    "pattern",
    [r"(a|\R)+", r"(a|\b{g})+", r"\X*", r"(?i)(a)\1+", r"(?c)(é|b)+", r"(.(?<=a?+b))+"],
)
def test_fallback_matcher_rejects_unsupported_syntax(spark, pattern):
    with pytest.raises(UnportablePatternError):
        matcher(portable_pattern(spark._jvm, pattern))


def test_detects_patterns_whose_recursion_depth_grows_with_input(spark):
    deep = [
        r"(ab|c)+",
        r"(ab|c){2,}",
        r"(ab|c){1,500}",
        r"((ab|c){1,99}-){1,99}",
        r".{2,}",
        r"\R*",
        "(?x)(a|bc) +",
    ]
    shallow = [r"^1[3-9]\d{9}$", r"(ab|c)?\d+", r"(\d{1,3}\.){3}\d{1,3}", r"[^@]+@.*"]
    patterns_df = create_local_df(
        spark, ({"pattern": pattern} for pattern in deep + shallow), "pattern string"
    )
    assert [
        row.pattern for row in patterns_df.filter(may_recurse(col("pattern"))).collect()
    ] == deep
