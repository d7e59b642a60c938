"""Test that the glob automaton agrees with fnmatch and that the longest matching rule takes precedence."""

import random
from fnmatch import fnmatchcase

import pytest

from feedgate.llm import url_filter
from feedgate.llm.url_filter import GlobAutomaton, UrlRule, apply_url_rules
from feedgate.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.builders import with_clashing_columns

RULES = [
    "allow example.org",
    "block ads?.example.org",
    "block example.org/*/private/",
    "block *casino*",
    "allow Twin.test/",
    "block twin.test/",
]

# Synthetic URLs paired with the rule expected to apply, or None if no rule matches.
CASES = [
    ("https://example.org", "allow example.org"),
    ("https://a.b.EXAMPLE.org/private/", "allow example.org"),
    ("https://example.org/?next=/a/private/", "allow example.org"),
    ("https://example.org/a/b/private/c", "block example.org/*/private/"),
    (f"https://example.org/{'long/' * 4000}private/", "block example.org/*/private/"),
    ("https://ads𠮷.example.org/", "block ads?.example.org"),
    ("https://ads12.example.org/", "allow example.org"),
    ("ftp://bestcasino.test#top", "block *casino*"),
    ("http://twin.test/", "block twin.test/"),
    ("https://notexample.org/", None),
    ("https://example.org.test/", None),
    ("https://other.test/casino", None),
    ("https://other.test/.example.org", None),
    ("example.org/", None),
    ("", None),
    (None, None),
]


def make_pages_df(spark, urls):
    return with_clashing_columns(
        create_local_df(
            spark, ({"url": url} for url in urls), "page_id bigint, url string"
        )
    )


@pytest.mark.parametrize("glob_count", [0, 1, 7, 300])
def test_finds_first_matching_glob_across_state_word_boundaries(
    monkeypatch, glob_count
):
    monkeypatch.setattr(url_filter, "STATE_WORDS", 500)
    rng = random.Random(glob_count)
    globs = [
        "".join(rng.choices("aabb𠮷?*", k=rng.choice([0, 2, 9, 12, 70, 140])))
        for _ in range(glob_count)
    ]
    globs.sort(key=len, reverse=True)
    texts = [
        glob.replace("*", rng.choice(["", "ab"])).replace("?", "z") for glob in globs
    ]
    texts += ["".join(rng.choices("abz𠮷", k=rng.randrange(14))) for _ in range(500)]
    expected = [
        next((n for n, glob in enumerate(globs) if fnmatchcase(text, glob)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_fit(texts).tolist() == expected


def test_applies_longest_matching_rule_and_preserves_other_columns(spark):
    pages_df = make_pages_df(spark, [url for url, _ in CASES * 2])
    result_df = apply_url_rules(pages_df, map(UrlRule.parse, RULES), default="block")
    expected = [
        (url, *(line.split() if line else ("block", None))) for url, line in CASES * 2
    ]
    assert_same_rows(result_df.select("url", "verdict", "rule"), expected)
    assert result_df.columns == [
        *pages_df.drop("host").columns,
        "host",
        "path",
        "rule",
        "verdict",
    ]


def test_applies_default_verdict_without_rules(spark):
    result_df = apply_url_rules(make_pages_df(spark, ["http://A.test/B?c"]), [])
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [("a.test", "/B", None, "allow")],
    )


def test_rejects_invalid_rules_and_oversized_rule_sets(monkeypatch):
    for line in ("deny a.test/", "block a.test/#top", "block"):
        with pytest.raises(ValueError):
            UrlRule.parse(line)
    monkeypatch.setattr(url_filter, "MAX_MASK_BYTES", 100)
    with pytest.raises(ValueError, match="masks"):
        GlobAutomaton([f"host-{i}" for i in range(100)])
