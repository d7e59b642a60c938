"""Prepare user-supplied Java regex patterns for full matches on values of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from feedgate.functions.text import concat_text

# Java regex syntax fragments: a non-nested character class, any single-character matcher, a repeated
# alternation of such matchers, and any token that does not change how the next token is parsed.
_CHARACTER_CLASS = r"\[\^?+(?:\\[^Qc]|[^\\\[\]])++\]"
_CHARACTER = rf"(?:{_CHARACTER_CLASS}|\\[pP]\{{[\w=]++\}}|\\[dDhHsSvVwWfnrt\W]|[^\\\[(){{|*+?^$])"
_REPEATED_ALTERNATION = rf"(\((?:\?:)?+)({_CHARACTER}(?:\|{_CHARACTER})++)\)(?=[*+{{])"
_PLAIN_TOKEN = rf"(?:{_CHARACTER_CLASS}|\\[^Qc]|(?!\(\?[a-zA-Z-]*x)[^\\\[])"


def full_match_pattern(pattern: Column) -> Column:
    """Anchor ``pattern`` to match the entire value. Return null if the pattern is null or empty.

    An unterminated quoted literal is closed, and the ignored newline terminates any trailing ``#`` comment.
    """
    has_open_quote = regexp_replace(pattern, r"(?s)\\Q.*?\\E|\\[^Q]", "").contains(
        r"\Q"
    )
    closed_pattern = when(has_open_quote, concat_text(pattern, r"\E")).otherwise(
        pattern
    )
    return when(pattern != "", concat_text(r"\A(?:", closed_pattern, "(?x)\n", r")\z"))


def may_recurse(pattern: Column) -> Column:
    """Check whether matching ``pattern`` may need stack depth proportional to the input length.

    This requires a group or other variable-width token repeated without a small upper bound, counted quantifiers
    that may be nested, or comments mode, which can hide either.
    """
    return pattern.rlike(
        r"(?s)(?:\)|\\[RX])(?:[*+]|\{[\d,]*\d{3})|\{\d+,(?:\d{4,})?\}|\)\{.*\)\{|\(\?[a-zA-Z]*x"
    )


def flatten_repeated_alternations(pattern: Column) -> Column:
    """Rewrite repeated single-character alternations, such as ``(a|[0-9])+``, to an equivalent stack-safe form.

    Java recurses once per repetition of a group with alternatives, but iterates if the group only tests them in a
    lookahead and then consumes a character. Anything after a quoted literal, a nested character class or the
    comments flag is left unchanged.
    """
    next_alternation_pattern = (
        rf"\G((?:(?!{_REPEATED_ALTERNATION}){_PLAIN_TOKEN})*+){_REPEATED_ALTERNATION}"
    )
    return regexp_replace(pattern, next_alternation_pattern, r"$1$4(?=$5)(?s:.))")
