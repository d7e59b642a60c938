"""Match values of any length against regex rules without repeatedly compiling the patterns.

Spark compiles a literal pattern once per task, but recompiles a pattern from a column whenever it differs from the
previous one. The most frequent patterns are therefore inlined in the plan as literals and looked up for each rule.

Java matches repeated groups recursively, and a stack overflow in Spark's built-in matcher kills the JVM. Long
values are therefore matched against such patterns through reflection, which catches the overflow. Only values that
actually overflow are sent to a Python UDF, which uses a stackless fallback matcher.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    octet_length,
    regexp_instr,
    transform,
    try_reflect,
    when,
)

from feedgate.config.model import ConfigError
from feedgate.functions.json_text import named_struct
from feedgate.functions.portable_patterns import (
    UnportablePatternError,
    matcher,
    portable_pattern,
)
from feedgate.functions.text import trim_text
from feedgate.session import THREAD_STACK_OPTION, has_deep_stacks
from feedgate.workers import prepare_workers

# Limits the query plan size. Patterns beyond the limit give the same results, but are recompiled more often.
MAX_LITERAL_PATTERNS = 128

# Values up to this many bytes cannot overflow the smallest common thread stack, whatever the pattern.
_MAX_SHALLOW_BYTES = 128


def pattern_of(rule: Column) -> Column:
    """Return a prepared rule's ``pattern`` and ``recurses`` flag, or null unless it is a regex rule with a pattern."""
    has_pattern = (rule["rule_type"] == "regex") & rule["pattern"].isNotNull()
    return when(
        has_pattern,
        named_struct({name: rule[name] for name in ("pattern", "recurses")}),
    )


@dataclass(frozen=True)
class RegexPatterns:
    """The sorted ``literal`` patterns, plus a fallback-matcher translation of each pattern that may recurse."""

    literal: tuple[str, ...] = ()
    recursive: Mapping[str, str | None] = field(default_factory=dict)

    def including(
        self, distinct_patterns: Sequence[Row], rule_patterns: DataFrame
    ) -> RegexPatterns:
        """Return a copy extended with ``distinct_patterns``, the distinct values of :func:`pattern_of`.

        ``rule_patterns`` holds one such value per rule. Raises :class:`ConfigError` if a pattern may recurse,
        only Java can match it, and large thread stacks are not configured.
        """
        new_patterns = {row.pattern for row in distinct_patterns} - set(self.literal)
        capacity = MAX_LITERAL_PATTERNS - len(self.literal)
        if len(new_patterns) > capacity:
            counts = rule_patterns.toDF("use").dropna().groupBy("use.pattern").count()
            shared_patterns = counts.filter(col("count") > 1).orderBy(
                desc("count"), "pattern"
            )
            new_patterns = {row.pattern for row in shared_patterns.take(capacity)}
        translations = {
            row.pattern: _translate_pattern(rule_patterns.sparkSession, row.pattern)
            for row in distinct_patterns
            if row.recurses
        }
        return RegexPatterns(
            tuple(sorted({*self.literal, *new_patterns})),
            {**self.recursive, **translations},
        )

    def with_long_mismatches(self, changes: DataFrame) -> DataFrame:
        """Add the IDs of the potentially recursive rules that long values fail, for :func:`is_regex_mismatch`."""
        if not self.recursive:
            return changes
        prepare_workers(changes.sparkSession)
        translations = dict(self.recursive)

        @arrow_udf("array<bigint>")
        def find_stackless_mismatches(overflows: pa.Array) -> pa.Array:
            failed_ids_per_row = [
                (
                    _find_failed_rule_ids(row_attempts, translations)
                    if row_attempts
                    else []
                )
                for row_attempts in overflows.to_pylist()
            ]
            return pa.array(failed_ids_per_row, pa.list_(pa.int64()))

        attempts = F.filter(transform("rules", _try_match), isnotnull)
        failed_rule_ids = F.filter(
            "long_mismatches", lambda attempt: ~attempt["matches"]
        )["rule_id"]
        overflowed = F.filter(
            "long_mismatches", lambda attempt: attempt["matches"].isNull()
        )
        with_attempts = changes.withColumn("long_mismatches", attempts)
        return with_attempts.withColumn(
            "long_mismatches",
            concat(failed_rule_ids, find_stackless_mismatches(overflowed)),
        )


def is_regex_mismatch(
    rule: Column, text: Column, literals: Sequence[str], may_recurse: bool
) -> Column:
    """Return whether the trimmed ``text`` violates a prepared regex ``rule``, or null if the rule has no pattern."""
    pattern = rule["pattern"]
    is_match = coalesce(
        _match_literal_pattern(pattern, text, literals), regexp_instr(text, pattern) > 0
    )
    if not may_recurse:
        return ~is_match
    return when(
        _may_overflow_stack(rule, text),
        array_contains("long_mismatches", rule["rule_id"]),
    ).otherwise(~is_match)


def _match_literal_pattern(
    pattern: Column, text: Column, literals: Sequence[str]
) -> Column:
    """Binary search the sorted ``literals`` for ``pattern`` and match ``text`` against it; null if it is not found."""
    if not literals:
        return lit(None)
    if len(literals) == 1:
        return when(pattern == literals[0], text.rlike(literals[0]))
    middle = len(literals) // 2
    lower, upper = (
        _match_literal_pattern(pattern, text, half)
        for half in (literals[:middle], literals[middle:])
    )
    return when(pattern < literals[middle], lower).otherwise(upper)


def _may_overflow_stack(rule: Column, text: Column) -> Column:
    return rule["recurses"] & (octet_length(text) > _MAX_SHALLOW_BYTES)


def _try_match(rule: Column) -> Column:
    """Match a long value against a pattern that may recurse. The ``matches`` field is null on stack overflow."""
    text = trim_text(col("after")[rule["field_name"]])
    pattern = rule["pattern"]
    unmatched = try_reflect(
        lit("org.apache.commons.lang3.RegExUtils"), lit("removeFirst"), text, pattern
    )
    attempt = {
        "rule_id": rule["rule_id"],
        "pattern": pattern,
        "text": text,
        "matches": unmatched == "",
    }
    return when(_may_overflow_stack(rule, text), named_struct(attempt))


def _translate_pattern(spark: SparkSession, pattern: str) -> str | None:
    try:
        return matcher(portable_pattern(spark._jvm, pattern)).pattern
    except UnportablePatternError as error:
        if has_deep_stacks(spark):
            return None
        raise ConfigError(
            f"the pattern {pattern!r} needs {THREAD_STACK_OPTION}: it repeats a group and has {error}"
        ) from None


def _find_failed_rule_ids(
    attempts: list[dict], translations: Mapping[str, str | None]
) -> list[int]:
    def matches(pattern: str, text: str) -> bool:
        if translations[pattern] is None:
            raise RuntimeError(
                f"a value of {len(text)} characters needs a larger -Xss under the pattern {pattern!r}"
            )
        return matcher(translations[pattern]).match(text) is not None

    return [
        attempt["rule_id"]
        for attempt in attempts
        if not matches(attempt["pattern"], attempt["text"])
    ]
