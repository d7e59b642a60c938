"""Translate Java regex patterns for Python's ``re``, which backtracks on the heap and avoids stack overflows.

Groups, alternations and quantifiers have the same syntax in both engines. They differ in which characters a class,
escape or literal matches under the active flags. Instead of reimplementing those rules, this module queries the JVM
and emits the result as code point ranges. Patterns with variable-width lookbehinds fall back to ``regex``.
"""

from __future__ import annotations

import re
import sys
from functools import lru_cache

import regex
from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException

_QUOTED_LITERAL = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_REGEX_TOKEN = re.compile(
    r"""(?P<flags>\(\?(?P<on>[a-zA-Z]*)(?:-(?P<off>[a-zA-Z]*))?[:)])
      | (?P<group>\((?:\?(?:[=!>]|<[=!]|<\w+>))?)
      | (?P<operator>[)|*+?]|\{\d+(?:,\d*)?\})
      | (?P<unsupported>\\[RX]|\\b\{g\}|\\[1-9]\d|\{)
      | (?P<boundary>\\[bB])
      | (?P<anchor>[\^$]|\\[AGZz])
      | (?P<reference>\\[1-9]|\\k<(?P<name>\w+)>)
      | (?P<character>\\(?:[pPxN]\{.*?\}|[pPc].|x..|u[dD][89abAB]..\\u[dD][c-fC-F]..|u....|0[0-3]?[0-7][0-7]?|.)|.)""",
    re.VERBOSE | re.DOTALL,
)
# Java matches lookbehinds forwards and ``regex`` backwards, so results can differ with backreferences or atomic matching.
_DIRECTION_SENSITIVE = re.compile(r"\\[1-9]|\(\?(?:P=|>)|[*+?}]\+")
_SURROGATES = range(0xD800, 0xE000)
_LINE_TERMINATORS = r"\n\r\x85\u2028\u2029"


class UnportablePatternError(ValueError):
    """Raised when a pattern uses a feature specific to Java's regex engine."""


@lru_cache(maxsize=1)
def _all_characters(jvm: JVMView) -> JavaObject:
    return jvm.StringBuilder(
        "".join(
            chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
        )
    )


def _code_point_at(index: int) -> str:
    """Return the Unicode escape for the character at a UTF-16 index into :func:`_all_characters`."""
    code = index if index < _SURROGATES.start else index + len(_SURROGATES)
    return rf"\U{code if code < 0x10000 else 0x10000 + (code - 0x10000) // 2:08x}"


@lru_cache(maxsize=4096)
def _translate_character_class(jvm: JVMView, piece: str, flags: str) -> str | None:
    """Return a character class equivalent to ``piece`` in Java, or None if ``piece`` does not compile."""
    char_pattern = f"(?{flags}:{piece})"
    try:
        jvm.java.util.regex.Pattern.compile(char_pattern)
    except (IllegalArgumentException, Py4JJavaError):
        return None
    range_matcher = jvm.java.util.regex.Pattern.compile(
        rf"\G(?:(?!{char_pattern})(?s:.))*+({char_pattern}++)"
    ).matcher(_all_characters(jvm))
    ranges = [
        f"{_code_point_at(range_matcher.start(1))}-{_code_point_at(range_matcher.end() - 1)}"
        for _ in iter(range_matcher.find, False)
    ]
    return f"[{''.join(ranges)}]" if ranges else "(?:(?!))"


def _translate_anchor(piece: str, flags: str) -> str:
    line_end, crlf_guard = (
        (r"\n", "") if "d" in flags else (f"[{_LINE_TERMINATORS}]", r"(?!(?<=\r)\n)")
    )
    last_line_end = (
        r"(?=\n?\Z)" if "d" in flags else rf"{crlf_guard}(?=(?:\r\n|{line_end})?\Z)"
    )
    translations = {
        r"\A": r"\A",
        r"\G": r"\A",
        "^": r"\A",
        r"\z": r"\Z",
        r"\Z": last_line_end,
        "$": last_line_end,
    }
    if "m" in flags:
        translations |= {
            "^": rf"(?!\Z)(?:\A|(?<={line_end}){crlf_guard})",
            "$": rf"{crlf_guard}(?={line_end}|\Z)",
        }
    return f"(?:{translations[piece]})"


def _translate_word_boundary(jvm: JVMView, piece: str, flags: str) -> str:
    """Translate ``\\b`` or ``\\B`` to lookarounds. Combining marks count as part of the preceding letter or digit.

    Whether non-ASCII letters are word characters depends on the Java version. Java only recognizes a mark's base
    character if it is a single UTF-16 code unit.
    """
    unicode_flag = "U" if "U" in flags else ""
    has_unicode_boundaries = not unicode_flag and jvm.java.util.regex.Pattern.matches(
        r"\b.", "é"
    )
    word = _translate_character_class(
        jvm,
        r"[_\p{javaLetterOrDigit}]" if has_unicode_boundaries else r"\w",
        unicode_flag,
    )
    base_char, mark = (
        _translate_character_class(jvm, rf"[\p{{{category}}}&&[\x00-\uffff]]", "")
        for category in ("javaLetterOrDigit", "Mn")
    )
    any_mark = _translate_character_class(jvm, r"\p{Mn}", "")
    behind = f"{word}|{base_char}{mark}+"
    ahead = f"{word}|(?<={base_char}{mark}*){any_mark}"
    if piece == r"\B":
        return f"(?:(?<={behind})(?={ahead})|(?<!{behind})(?!{ahead}))"
    return f"(?:(?<={behind})(?!{ahead})|(?<!{behind})(?={ahead}))"


def _update_flags(flags: str, enabled: str, disabled: str) -> str:
    """Apply inline flag changes. ``U`` (Unicode classes) implies ``u`` (Unicode case) unless ``-u`` is explicit."""
    enabled, disabled = (letters.replace("U", "Uu") for letters in (enabled, disabled))
    active = set(flags.removesuffix("-u") + enabled).difference(disabled)
    if "c" in active:
        raise UnportablePatternError("canonical equivalence")
    return "".join(sorted(active)) + "-u" * ("U" in active and "u" not in active)


def _escape_quoted_literal(found: re.Match) -> str:
    return (
        found[0]
        if found[1] is None
        else "".join(rf"\x{{{ord(character):x}}}" for character in found[1])
    )


@lru_cache(maxsize=4096)
def portable_pattern(jvm: JVMView, java_pattern: str) -> str:
    """Translate a valid Java pattern for :func:`matcher`. The two are equivalent when matched from the input's start."""
    pattern = _QUOTED_LITERAL.sub(_escape_quoted_literal, java_pattern)
    position = 0
    flag_stack = [""]
    translated = []
    while position < len(pattern):
        flags = flag_stack[-1]
        comment = re.compile(
            r"[ \t-\r]+|#[^\n]*"
            if "d" in flags
            else rf"[ \t-\r]+|#[^{_LINE_TERMINATORS}]*"
        )
        token_match = (
            "x" in flags and comment.match(pattern, position)
        ) or _REGEX_TOKEN.match(pattern, position)
        kind = token_match.lastgroup
        token = token_match[0]
        position = token_match.end()
        if kind == "flags":
            if token.endswith(":"):
                flag_stack.append(flags)
                translated.append("(?:")
            flag_stack[-1] = _update_flags(
                flags, token_match["on"], token_match["off"] or ""
            )
        elif kind in ("group", "operator"):
            flag_stack = (
                [*flag_stack, flags]
                if kind == "group"
                else flag_stack[:-1] if token == ")" else flag_stack
            )
            translated.append(
                token.replace("<", "P<") if token[3:].endswith(">") else token
            )
        elif kind == "anchor":
            translated.append(_translate_anchor(token, flags))
        elif kind == "boundary":
            translated.append(_translate_word_boundary(jvm, token, flags))
        elif kind == "reference" and "i" not in flags:
            translated.append(
                f"(?P={token_match['name']})" if token_match["name"] else f"(?:{token})"
            )
        elif kind == "character":
            # A character class ends at the first closing bracket where Java can compile it.
            while (
                char_class := _translate_character_class(
                    jvm, pattern[token_match.start() : position], flags
                )
            ) is None:
                if token != "[":
                    raise UnportablePatternError(token)
                position = pattern.index("]", position) + 1
            translated.append(char_class)
        elif kind:
            raise UnportablePatternError(token)
    return "".join(translated)


@lru_cache(maxsize=512)
def matcher(portable: str) -> re.Pattern | regex.Pattern:
    """Compile a :func:`portable_pattern` with ``re``, which uses less memory per repetition, or fall back to ``regex``."""
    try:
        return re.compile(portable)
    except re.error as error:
        if "look-behind" not in error.msg or _DIRECTION_SENSITIVE.search(portable):
            raise UnportablePatternError(error.msg) from None
    return regex.compile(portable, regex.VERSION0)
