"""Detect licence notices by sentence matching, in pure Spark SQL and without a shuffle.

Each text is split into sentences. Those containing a licence keyword are normalised and mapped to
the ids of known licence sentences, then ordered rules are matched against the sequence of ids. The
approach follows German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010).
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardscreen.llm import license_rules
from cardscreen.llm.documents import clean_text
from cardscreen.llm.license_rules import CATEGORIES, SYNONYMS, LicenseRule

UNKNOWN, NONE = "unknown", "none"

# Split on a full stop (except as in "v. 2.0") or a blank line. Notices are line-wrapped, so a
# single newline does not end a sentence.
_SENTENCE_END = r"\.\s+(?!\d+\.\d)|\n[ \t\r*#/;-]*\n"
_GAP = "|"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Patterns and rules for licence detection; see :mod:`license_rules`.

    Attributes:
        sentences: Regexes over normalised text, keyed by sentence id.
        rules: Sequences of sentence ids, in evaluation order.
        cues: Lowercase pre-filter substrings. Every known sentence must contain at least one.
        max_gap: Maximum number of unmatched sentences between two sentences of one notice.
    """

    sentences: Mapping[str, str] = field(
        default_factory=lambda: license_rules.SENTENCE_PATTERNS
    )
    rules: Sequence[LicenseRule] = license_rules.RULES
    cues: Sequence[str] = license_rules.LICENSE_KEYWORDS
    max_gap: int = 3

    def __post_init__(self) -> None:
        used_ids = {
            name.rstrip("?") for rule in self.rules for name in rule.sentences.split()
        }
        if unknown_ids := used_ids - set(self.sentences):
            raise ValueError(f"rules name unknown sentences: {sorted(unknown_ids)}")


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Detect the licences declared in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``licenses`` (sorted); the strictest ``license`` and its ``category``, with
    ties going to the earlier rule; and the matched ``sentence_ids``, in order. If no rule matches,
    the category is ``unknown`` when known sentences were found and ``none`` otherwise.

    Null or empty texts have no licences, and long texts are not truncated. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    # Explode a single-element array at each step so that later steps reuse the computed value
    # instead of inlining the expression.
    sentences = docs.select(
        "doc_id", explode(array(_match_sentences(config))).alias("known")
    )
    matched = sentences.withColumn(
        "found", explode(array(_match_rules(col("known"), config)))
    )
    strictest = array_max("found")
    fallback_category = when(size("known") > 0, UNKNOWN).otherwise(NONE)
    return matched.select(
        "doc_id",
        strictest["license"].alias("license"),
        coalesce(strictest["category"], fallback_category).alias("category"),
        sort_array(array_distinct("found.license")).alias("licenses"),
        col("known.id").alias("sentence_ids"),
    )


def normalise_sentence(sentence: Column) -> Column:
    """Reduce a lowercase sentence to space-delimited words and numbers, and normalise synonyms."""
    words = regexp_replace(concat(lit(" "), sentence, lit(" ")), r"[^\p{L}\p{N}]+", " ")
    for pattern, replacement in SYNONYMS:
        words = regexp_replace(words, pattern, replacement)
    return words


def _match_sentences(config: LicenseScanConfig) -> Column:
    """Return structs of sentence ``number``, match ``position`` and pattern ``id``, in text order.

    A sentence can match several patterns, e.g. when it includes a heading that has no full stop.
    """
    keyword_pattern = "|".join(map(re.escape, config.cues))

    def normalise_candidate(sentence: Column, index: Column) -> Column:
        candidate = struct(
            index.alias("number"), normalise_sentence(sentence).alias("words")
        )
        return when(sentence.rlike(keyword_pattern), candidate)

    def match_patterns(sentence: Column) -> Column:
        results = [
            struct(
                sentence.number.alias("number"),
                regexp_instr(sentence.words, lit(f" (?:{pattern}) ")).alias("position"),
                lit(sentence_id).alias("id"),
            )
            for sentence_id, pattern in config.sentences.items()
        ]
        return sort_array(F.filter(array(*results), lambda result: result.position > 0))

    sentences = split(lower(clean_text()), _SENTENCE_END)
    return flatten(
        transform(
            array_compact(transform(sentences, normalise_candidate)), match_patterns
        )
    )


def _match_rules(sentences: Column, config: LicenseScanConfig) -> Column:
    """Return the matching rules as structs that sort from least to most restrictive."""

    def encode_sentence(sentence: Column, index: Column) -> Column:
        has_gap = (
            sentence.number - get(sentences, index - 1).number > config.max_gap + 1
        )
        return concat(
            when(has_gap, _GAP).otherwise(""), lit("<"), sentence.id, lit(">")
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc.rest, rule.pattern, _GAP)
        matched = when(remaining != acc.rest, array_append(acc.found, rule)).otherwise(
            acc.found
        )
        return struct(remaining.alias("rest"), matched.alias("found"))

    rules = array(
        *(_rule_struct(rule, index) for index, rule in enumerate(config.rules))
    )
    sequence = array_join(transform(sentences, encode_sentence), "")
    initial = struct(sequence.alias("rest"), F.slice(rules, 1, 0).alias("found"))
    active_rules = F.slice(
        rules, 1, when(size(sentences) > 0, len(config.rules)).otherwise(0)
    )
    return aggregate(active_rules, initial, apply_rule)["found"]


def _rule_struct(rule: LicenseRule, index: int) -> Column:
    pattern = re.sub(r"(\w+)(\??) ?", r"(?:<\1>)\2", rule.sentences)
    return struct(
        lit(CATEGORIES.index(rule.category)).alias("demand"),
        lit(-index).alias("precedence"),
        lit(rule.license).alias("license"),
        lit(rule.category).alias("category"),
        lit(pattern).alias("pattern"),
    )
