"""Tests for the glob automaton, checked against regular expressions, and for rule verdicts on synthetic URLs."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm.jobs import SITE_RULES
from tablewarden.llm.url_filter import GlobAutomaton, UrlRule, apply_url_rules
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import PAGES_SCHEMA, table

PATTERNS = {
    "a": "a",
    "é": "é",
    "/": "/",
    ".": r"\.",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**.": r".*\.",
    r"\*": r"\*",
}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(PATTERNS)), max_size=6), max_size=50),
    st.lists(st.text("aé/.*x\n", max_size=8), max_size=30),
)
def test_automaton_returns_first_matching_glob(globs, texts):
    patterns = [
        re.compile("".join(map(PATTERNS.get, glob)), re.DOTALL) for glob in globs
    ]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            len(globs),
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(glob) for glob in globs]).first_match(texts).tolist()
        == expected
    )


def test_handles_thousands_of_globs_and_glob_spanning_multiple_machine_words():
    globs = [*(f"*.site{i}.test/**" for i in range(3000)), "x" * 200 + "/?"]
    texts = [
        *(f"www.site{i}.test/a/b" for i in range(0, 3000, 7)),
        "x" * 200 + "/y",
        "x" * 199 + "/y",
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == [
        *range(0, 3000, 7),
        3000,
        3001,
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = [
        ("http://shop.test.com/x?y#z", "shop.test.com", "/x", "com/", "allow"),
        (
            "https://EXAMPLE.com/en/A",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("ftp://net/es/\n*", "net", "/es/\n*", "net/es/", "block"),
        (
            "http://É.NET/fr/" + "é" * 20_000,
            "É.net",
            "/fr/" + "é" * 20_000,
            "net/fr/",
            "block",
        ),
        ("http://a.org/b.net/fr/", "a.org", "/b.net/fr/", None, "allow"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.com?to=http://b.net/fr/", "a.com", "", None, "allow"),
        *(
            (url, "", "", None, "allow")
            for url in ("example.com/en/", "://", "", None, None)
        ),
    ]
    pages = [(url, None, "own", "own") for url, *_ in cases]
    verdicts_df = apply_url_rules(
        table(spark, pages, "url string, id int, rule string, host string"), SITE_RULES
    )
    assert collect_sorted(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(cases)
    assert "id" in verdicts_df.columns


def test_custom_globs_use_first_matching_rule_or_configured_default(spark):
    rules = [
        UrlRule("one", "block", ("**.exe",)),
        UrlRule("two", "allow", ("cdn?.test/**",)),
    ]
    urls = ["http://cdn1.test/a.exe", "http://cdn1.test/a/b", "http://cdn12.test/"]
    verdicts_df = apply_url_rules(
        table(spark, enumerate(urls), PAGES_SCHEMA), rules, default="block"
    )
    expected = [(0, "one", "block"), (1, "two", "allow"), (2, None, "block")]
    assert collect_sorted(verdicts_df.select("page_id", "rule", "verdict")) == expected


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(table(spark, [], PAGES_SCHEMA), SITE_RULES).isEmpty()
    assert (
        apply_url_rules(table(spark, [(1, "http://a.test/")], PAGES_SCHEMA), [])
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), [UrlRule.for_site("deny", "test")]
        )
