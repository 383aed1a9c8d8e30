"""Tests for the glob automaton against a regex reference and URL rules on hand-written cases."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm.queries import SITE_POLICY
from cardscreen.llm.shift_and import GlobAutomaton
from cardscreen.llm.url_filter import (
    BLOCK,
    JUNK_RULES,
    evaluate_urls,
    filter_allowed_urls,
    site_rules,
)
from tests.building import make_df, collect_tuples
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES = [*site_rules(SITE_POLICY), *JUNK_RULES]

# Synthetic URLs, each followed by its expected host, path, site rule and verdict.
CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "https://A.Example.COM/en/?q=/x",
        "a.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/#",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("a?b://net/fr/\n://x", "net", "/fr/\n://x", "net/fr/", "block"),
    ("http://É.net/es/é", "É.net", "/es/é", "net/es/", "block"),
    ("http://spam-farm.example.org/", "spam-farm.example.org", "/", None, "block"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    (
        "http://a.org/" + "x/" * 5000 + "a.mp3",
        "a.org",
        "/" + "x/" * 5000 + "a.mp3",
        None,
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def reference_glob_to_regex(glob: str) -> str:
    def translate_token(token: re.Match) -> str:
        wildcards = {"*": "[^/]*", "?": "[^/]"}
        return (
            ".*"
            if token[0][:2] == "**"
            else wildcards.get(token[0], re.escape(token[0][-1]))
        )

    return re.sub(r"\*+|\\.|.", translate_token, glob)


globs = st.lists(st.sampled_from([*"aé/*?", "**", "\\*"]), max_size=7).map("".join)


@given(
    st.lists(globs, max_size=40), st.lists(st.text("aé/*😀", max_size=7), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_automaton_returns_first_matching_glob(globs, texts):
    expected = [
        next(
            (
                i
                for i, glob in enumerate(globs)
                if re.fullmatch(reference_glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_patterns_may_span_machine_words():
    globs = [f"{'ab' * n}*{n}" for n in range(100, 0, -1)]
    texts = pa.array([f"{'ab' * n}-{n}" for n in range(100, 0, -1)] + ["ab" * 100])
    assert GlobAutomaton(globs).first_match(texts).tolist() == [*range(100), -1]


def test_evaluate_urls_returns_expected_results_without_shuffle(spark):
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, enumerate(case[0] for case in CASES))
    )
    verdicts_df = evaluate_urls(pages, RULES)
    actual = collect_tuples(verdicts_df, "page_id", "host", "path", "site", "verdict")
    assert [row[1:] for row in actual] == [case[1:] for case in CASES]
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [(None, "http://a.com/"), (None, "http://a.com/"), (1, "http://a.net/fr/")]
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    assert (
        filter_allowed_urls(pages, RULES).collect()
        == pages.filter("page_id IS NULL").collect()
    )
    assert filter_allowed_urls(pages, [], default=BLOCK).isEmpty()


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_urls(make_df(spark, PAGES_SCHEMA, []), RULES).isEmpty()


def test_site_rule_requires_path():
    with pytest.raises(ValueError):
        site_rules([(BLOCK, "example.com", "")])
