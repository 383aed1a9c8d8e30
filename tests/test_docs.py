"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from cardscreen.queries.registry import all_queries


def test_every_query_is_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "QUERIES.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", markdown, re.M)) == sorted(
        all_queries()
    )
