"""Allow or block pages by URL, evaluating all rules in a single pass over each URL.

A URL's canonical form is a dot, its lower-cased host and its path: ``.www.example.com/en/a.html``.
The leading dot lets one glob, ``*.example.com/**``, match a domain and all of its subdomains.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from cardscreen.llm.documents import clean_text
from cardscreen.llm.shift_and import GlobAutomaton, escape_glob
from cardscreen.llm.workers import WorkerSingleton, apply_text_udf

ALLOW, BLOCK = "allow", "block"

# The automaton's bitmasks use 64 bytes per rule character on each worker.
MAX_RULE_BYTES = 1 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for canonical URLs that match a glob. ``site`` is set only for site rules."""

    verdict: str
    glob: str
    site: str | None = None


def site_rules(rules: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Convert ``(verdict, host, path)`` tuples to path-prefix rules for a host and its subdomains.

    Rules are sorted so that the longest takes precedence, with block rules winning ties.
    """
    url_rules = [
        UrlRule(verdict, f"*.{escape_glob(host.lower() + path)}**", host + path)
        for verdict, host, path in rules
    ]
    if not all("/" in rule.site for rule in url_rules):
        raise ValueError("the path of a site rule must begin with /")
    return sorted(url_rules, key=lambda rule: (-len(rule.site), rule.verdict != BLOCK))


# Blocklist for spam and gambling hosts, and for pages without natural-language content.
JUNK_RULES = tuple(
    UrlRule(BLOCK, glob)
    for glob in (
        "*casino*.*/**",
        "*-pills.*/**",
        "*.spam-*/**",
        "*link-farm*/**",
        "*.xxx/**",
        "**/wp-admin/**",
        "**/wp-login.php",
        "**/cgi-bin/**",
        "**/sitemap*.xml",
        "**/*.exe",
        "**/*.mp?",
        "**/*.zip",
    )
)


def evaluate_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Apply the first matching rule to each row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``verdict`` and the rule's ``site`` and ``glob``. If no
    rule matches, the last two are null and ``default`` applies. The host runs from the first
    ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.

    A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are not
    truncated. Duplicates are kept, extra columns are ignored, and empty input gives empty output.
    """
    host, path = _host_and_path()
    match = _match_url_rules(pages, rules, default).alias("match")
    evaluated = pages.select("page_id", host.alias("host"), path.alias("path"), match)
    return evaluated.select("page_id", "host", "path", "match.*")


def filter_allowed_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows that :func:`evaluate_urls` allows, preserving all columns."""
    return pages.filter(_match_url_rules(pages, rules, default)["verdict"] == ALLOW)


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(clean_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def _match_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str
) -> Column:
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is either {ALLOW} or {BLOCK}")
    if sum(len(rule.glob.encode()) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            "too many rules for one automaton; join with plain lists of hosts instead"
        )
    automaton = WorkerSingleton(
        pages.sparkSession, GlobAutomaton, [rule.glob for rule in rules]
    )
    rule_cols = [
        pa.array(values, pa.string()) for values in zip((default, None, None), *rules)
    ]

    def match_urls(urls: pa.StringArray) -> dict:
        rule_indices = automaton.get().first_match(urls) + 1
        return {
            name: values.take(rule_indices)
            for name, values in zip(UrlRule._fields, rule_cols)
        }

    canonical_url = concat(lit("."), *_host_and_path())
    return apply_text_udf(
        canonical_url, match_urls, "site string, verdict string, glob string"
    )
