"""Regex patterns and heuristics for finding candidate secrets in text."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_DDL = (
    "struct<start: long, rank: int, end: long, kind: string, fingerprint: binary,"
    " looks_live: boolean, match_start: long>"
)
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rank": pa.int32(),
        "end": pa.int64(),
        "kind": pa.string(),
        "fingerprint": pa.binary(),
        "looks_live": pa.bool_(),
        "match_start": pa.int64(),
    }
)


class SecretPattern(NamedTuple):
    """Detection rule for one kind of secret.

    Attributes:
        kind: Name of the secret type.
        regex: Must be valid in both Python and RE2. The candidate is the group named ``value`` if
            present, otherwise the whole match.
        min_length: Matches with a shorter value are dropped.
        always: If true, report matches with any verdict; otherwise only those classified as live.
    """

    kind: str
    regex: str
    min_length: int
    always: bool = False


# Generic patterns first, then the publicly documented token prefixes of common services.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
        always=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20, always=True),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24, always=True),
    SecretPattern("upper_hex", r"[0-9A-F]{32,}", 32),
    SecretPattern("bearer", r"(?i)\bbearer\x20+(?P<value>[A-Za-z0-9+/_.=~-]+)", 20),
    SecretPattern("url_login", r"://[^\s:/@]+:(?P<value>[^\s/@]+)@", 8),
    SecretPattern("web_token", r"\beyJ[\w-]{8,200}\.eyJ[\w-]+\.[\w-]+", 40),
    SecretPattern(
        "service",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]+",
        24,
    ),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|xxxx", re.I
)
_MIN_BITS_PER_CHARACTER = 2.5


def looks_live(value: str) -> bool:
    """Return whether a value has high entropy, both letters and digits, and no placeholder text."""
    probs = [count / len(value) for count in Counter(value).values()]
    has_high_entropy = -sum(p * math.log2(p) for p in probs) >= _MIN_BITS_PER_CHARACTER
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    return (
        has_high_entropy and has_letters_and_digits and not _PLACEHOLDER.search(value)
    )


def find_candidates(
    texts: pa.StringArray, patterns: Sequence[SecretPattern]
) -> pa.ListArray:
    """Return each text's leftmost non-overlapping matches per pattern as ``CANDIDATE_DDL`` structs.

    Only a ``fingerprint`` is returned, never the raw value. ``rank`` is the index in ``patterns``.
    ``start`` and ``end`` delimit the value; ``match_start`` includes any prefix, such as a keyword.
    """
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for rank, pattern in enumerate(patterns):
        compiled = re.compile(pattern.regex, re.ASCII)
        group = compiled.groupindex.get("value", 0)
        # Prefilter with RE2 in linear time, so most texts are never converted to Python strings.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.regex)):
            for match in compiled.finditer(texts[row].as_py()):
                if len(value := match[group]) >= pattern.min_length:
                    location = match.start(group), rank, match.end(group)
                    fingerprint = hashlib.sha256(value.encode()).digest()[:16]
                    attributes = pattern.kind, fingerprint, looks_live(value)
                    candidates[row].append((*location, *attributes, match.start()))
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))
