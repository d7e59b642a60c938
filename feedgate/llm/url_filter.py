"""URL allow and block rules, matched in a single pass by a bit-parallel wildcard automaton.

URLs are normalized to ``.host#path``, and each rule is a glob over that form. The leading dot lets one
glob match both a domain and its subdomains. Neither part can contain ``#``, so wildcards cannot span
host and path. Each glob symbol has one bit in a vector of 64-bit words, which is set while the glob
matches up to that symbol. Each input character costs one shift and two masks, regardless of the rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, regexp_extract, translate

from feedgate.llm.arrays import code_points, decode_utf8, to_struct_array
from feedgate.llm.columns import (
    restore_input_columns,
    null_to_empty,
    encode_utf8,
    with_working_columns,
)
from feedgate.workers import prepare_workers

ALLOW, BLOCK = "allow", "block"

# The masks are broadcast, so rule sets that exceed this size are rejected.
MAX_MASK_BYTES = 64 << 20
# Number of 64-bit state words processed per batch, small enough to fit in a CPU core's cache.
STATE_WORDS = 1 << 15

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on ``host`` or any subdomain whose path starts with ``path``.

    In both patterns, ``*`` matches any sequence of characters and ``?`` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if "/" in self.host or "#" in self.name:
            raise ValueError(
                f"no URL can fit the host {self.host!r} with the path {self.path!r}"
            )

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a rule such as ``block example.com/private/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host.translate(_LOWER_CASE)}#{self.path}*"


class GlobAutomaton:
    """Finds the first glob that matches an entire text, using the Shift-And algorithm."""

    def __init__(self, globs: Sequence[str]):
        # Each glob has a start bit with no incoming transition, plus one bit per symbol other than ``*``.
        start_bits = []
        final_bits = []
        loop_bits = []
        symbol_bits = {"?": []}
        bit = 0
        for glob in globs:
            start_bits.append(bit)
            for symbol in glob:
                if symbol == "*":
                    loop_bits.append(bit)
                else:
                    bit += 1
                    symbol_bits.setdefault(symbol, []).append(bit)
            final_bits.append(bit)
            bit += 1
        self._words = bit // 64 + 1
        if 8 * self._words * len(symbol_bits) > MAX_MASK_BYTES:
            raise ValueError(
                f"the masks of {len(globs)} rules would take more than {MAX_MASK_BYTES} bytes"
            )
        self._start, self._loops, self._finals = map(
            self._mask, (start_bits, loop_bits, final_bits)
        )
        self._final_bits = np.array(final_bits)
        wildcard_mask = self._mask(symbol_bits.pop("?"))
        alphabet = sorted(symbol_bits)
        self._letters = code_points("".join(alphabet))
        self._accepts = np.array(
            [
                *(self._mask(symbol_bits[char]) | wildcard_mask for char in alphabet),
                wildcard_mask,
            ]
        )

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def _run(self, texts: list[str]) -> np.ndarray:
        """Return each text's final state. ``texts`` must be sorted longest first so the active ones form a prefix."""
        codes = code_points("".join(texts))
        symbols = np.where(
            np.isin(codes, self._letters),
            np.searchsorted(self._letters, codes),
            len(self._letters),
        )
        lengths = np.array([len(text) for text in texts])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._start, (len(texts), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._loops
            state |= shifted & self._accepts[symbols[offsets[:num_active] + step]]
        return states

    def first_fit(self, texts: list[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, STATE_WORDS // self._words)
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            accepted = self._run([texts[i] for i in indices]) & self._finals
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(indices)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            matches[indices] = np.where(
                bits != 0, np.searchsorted(self._final_bits, lowest_set_bit), -1
            )
        return matches


def url_host(url: Column | str) -> Column:
    """Extract the host and any port, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url: Column | str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matched ``rule`` and ``verdict``, replacing columns with those names.

    The longest matching rule takes precedence. Ties go to block rules, then to the first by name. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` has
    an empty host and path. URLs are never truncated. Rows are evaluated independently without a shuffle,
    so duplicates are preserved and empty input produces empty output.
    """
    prepare_workers(pages.sparkSession)
    ranked = sorted(
        set(rules), key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    outcomes = np.array(
        [*((rule.name, rule.verdict) for rule in ranked), (None, default)], object
    )
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        (GlobAutomaton([rule.glob for rule in ranked]), outcomes)
    )

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rule(normalized_urls: pa.Array) -> pa.Array:
        automaton, rule_outcomes = rules_bc.value
        names, verdicts = rule_outcomes[
            automaton.first_fit(decode_utf8(normalized_urls))
        ].T
        return to_struct_array(
            rule=pa.array(names, pa.string()), verdict=pa.array(verdicts, pa.string())
        )

    parsed = with_working_columns(pages, host=url_host(url), path=url_path(url))
    evaluated = parsed.withColumn(
        "decision", match_rule(encode_utf8(concat(lit("."), "host", lit("#"), "path")))
    )
    return restore_input_columns(
        evaluated.select("*", "decision.*"), pages, "host", "path", "rule", "verdict"
    )
