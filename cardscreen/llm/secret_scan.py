"""Detect credentials and distinguish leaks from examples by how widely each value occurs.

A value copied from documentation appears in many repositories across many owners. A real credential
is confined to the owner who leaked it, in any number of repositories. The scan therefore counts
distinct repositories and owners per fingerprint across the corpus, and assigns each candidate one
of these verdicts:

- ``example``: widely copied;
- ``live``: limited to a few owners and looks randomly generated;
- ``weak``: limited to a few owners but looks like a word or a placeholder.

Only fingerprints and positions are shuffled or stored, never raw values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    length,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardscreen.llm.documents import document_key, apply_findings, spread, clean_text
from cardscreen.llm.secret_patterns import (
    CANDIDATE_DDL,
    PATTERNS,
    SecretPattern,
    find_candidates,
)
from cardscreen.llm.workers import apply_text_udf
from cardscreen.operators.keyed import lookup_join
from cardscreen.storage.scratch import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanConfig:
    """Patterns to scan for and thresholds for classifying a value as an example.

    Attributes:
        patterns: The secret patterns to match.
        owner: Column that identifies a document's owner. Documents where it is null or missing
            are treated as having the same owner.
        repository: Column that identifies a repository within an owner. If unset, each of the
            owner's distinct texts counts as a repository.
        example_owners: Minimum number of distinct owners for a value to count as an example.
        example_repositories: Minimum total number of repositories. Both thresholds must be met.
    """

    patterns: tuple[SecretPattern, ...] = PATTERNS
    owner: str = "source"
    repository: str | None = None
    example_owners: int = 8
    example_repositories: int = 20


def find_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return a ``secrets`` array for each row of ``docs`` (``doc_id``, ``text``, owner column).

    Each secret has ``kind``, the value's ``start`` and ``end`` (code points, end exclusive),
    ``match_start`` (start of the full match, such as an assignment's keyword),
    ``n_repositories``, ``n_owners`` and ``verdict``. Secrets are sorted by start, then by pattern.
    Patterns marked ``always`` are reported with any verdict, the others only if live.

    A null or empty text has no secrets; long texts are not truncated. Duplicate rows are preserved
    but do not increase owner or repository counts. Other columns are ignored, and empty input gives
    empty output.
    """
    scanned = materialize(_scan_documents(docs, config))
    joined = lookup_join(
        scanned.select("key"), _collect_secrets(scanned, config), "key"
    )
    return joined.select("key.doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Replace each value reported by :func:`find_secrets` with ``MASK``, except for examples.

    Overlapping or adjacent spans are merged into one mask. No rows are dropped. If present,
    ``n_chars`` is recomputed for redacted texts. All other columns and texts, including null texts,
    are unchanged.
    """
    scanned = materialize(_scan_documents(docs, config).where(size("candidates") > 0))
    leaked = F.filter("secrets", lambda secret: secret.verdict != EXAMPLE)
    sorted_spans = sort_array(transform(leaked, lambda s: array(s.start, s.end)))
    findings = _collect_secrets(scanned, config).select(
        "key", sorted_spans.alias("spans")
    )
    findings = materialize(findings.where(size("spans") > 0))

    def redact(df: DataFrame) -> DataFrame:
        mask_udf = pandas_udf(
            lambda texts, spans: texts.combine(spans, _mask_spans), "string"
        )
        df = df.withColumn(
            "text", mask_udf(clean_text("row.text"), coalesce("spans", array()))
        )
        row = col("row").withField("text", col("text"))
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
            )
        return df.withColumn("row", when(isnull("spans"), col("row")).otherwise(row))

    return apply_findings(docs, findings, redact)


def _mask_spans(text: str, spans: list[list[int]]) -> str:
    segments, cursor = [], 0
    for start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return MASK.join([*segments, text[cursor:]])


def _scan_documents(docs: DataFrame, config: SecretScanConfig) -> DataFrame:
    matches = apply_text_udf(
        clean_text(),
        lambda texts: {"candidates": find_candidates(texts, config.patterns)},
        f"candidates array<{CANDIDATE_DDL}>",
    )
    return spread(docs).select(
        document_key().alias("key"),
        xxhash64(config.owner if config.owner in docs.columns else lit(None)).alias(
            "owner"
        ),
        xxhash64(config.repository or "text").alias("repository"),
        matches["candidates"].alias("candidates"),
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute ``n_repositories`` and ``n_owners`` for each fingerprint.

    Aggregates in stages on progressively fewer keys to handle skew. Even if one value or owner
    accounts for a third of the corpus, only its partial counts are sent to a single task.
    """
    occurrences = candidates.select("fingerprint", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("fingerprint", "owner").count()
    return per_owner.groupBy("fingerprint").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _classify_candidate(config: SecretScanConfig) -> Column:
    has_many_owners = col("n_owners") >= config.example_owners
    is_example = has_many_owners & (
        col("n_repositories") >= config.example_repositories
    )
    return when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)


def _collect_secrets(scanned: DataFrame, config: SecretScanConfig) -> DataFrame:
    """Classify candidates and collect ``secrets`` per ``key``, omitting keys that have none."""
    candidates = scanned.select("key", "owner", "repository", inline("candidates"))
    matches = candidates.drop("owner", "repository").distinct()
    classified = lookup_join(
        matches, _count_owners_and_repositories(candidates), "fingerprint"
    )
    classified = classified.withColumn("verdict", _classify_candidate(config))
    always_report = col("kind").isin([p.kind for p in config.patterns if p.always])
    secret = struct(
        "start",
        "rank",
        "end",
        "kind",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    secrets = transform(
        sort_array(collect_list(secret)), lambda s: s.dropFields("rank")
    )
    reported = classified.where(always_report | (col("verdict") == LIVE))
    return reported.groupBy("key").agg(secrets.alias("secrets"))
