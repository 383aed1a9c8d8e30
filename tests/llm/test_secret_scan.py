"""Tests for secret detection and redaction on hand-written cases. All credentials are fake."""

from collections import Counter
from hashlib import sha256

from cardscreen.llm.queries import secret_report
from cardscreen.llm.secret_scan import SecretScanConfig, find_secrets, redact_secrets
from tests.building import make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "Q7W8E9R0T1Y2U3I4"
SERVICE = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1"


def secrets_by_id(df, *fields: str) -> list[list[tuple]]:
    rows = df.orderBy("doc_id").collect()
    return [
        [tuple(secret[field] for field in fields) for secret in row.secrets]
        for row in rows
    ]


def test_spans_match_patterns_and_use_code_point_offsets(spark):
    cases = {
        f'😀 Token = "{HEX}"': [("assign", 11, 35), ("hex", 11, 35)],
        f"{HEX[:-1]} {ACCESS[:-1]} secret=12345": [],
        f"x{ACCESS}z": [("access", 1, 21)],
        "'API_KEY':abcdef apikey=a.b/c+": [("assign", 10, 16), ("assign", 24, 30)],
        f"secret:{ACCESS}": [("assign", 7, 27), ("access", 7, 27)],
        # The first match is too short, but it consumes the second keyword.
        "secret=token:abcdefgh": [],
        "to\u212aen=abcdefgh token\t=abcdefgh": [],
        f"{SERVICE} https://me:s3cr3t-Pw9@host": [
            ("service", 0, 26),
            ("url_login", 38, 48),
        ],
        "ghp_" + "x" * 30: [],
        "word " * 200_000 + HEX: [("hex", 1_000_000, 1_000_024)],
        "": [],
        None: [],
    }
    secrets_df = find_secrets(documents(spark, cases))
    assert secrets_by_id(secrets_df, "kind", "start", "end") == list(cases.values())


def test_report_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        f'😀 Token = "{HEX}"': "assign:2:35,hex:11:35",
        f"{HEX}apikey:{ACCESS}": "hex:0:25,assign:24:51,access:31:51",
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_tuples(secret_report(spark, str(tmp_path)), "spans", "base_sha256")
    assert actual == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]


def owned(spark):
    rows = [
        *((f"manual {i}: {ACCESS} {SERVICE}", f"owner {i % 10}") for i in range(30)),
        *((f"project {i}: {HEX}", "one owner") for i in range(30)),
        *(("password=a1b2c3d4e5", None) for _ in range(30)),
        ("password=changeme", "one owner"),
    ]
    doc_rows = [
        (i, text, "en", owner, len(text)) for i, (text, owner) in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, doc_rows)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    actual = secrets_by_id(
        find_secrets(owned(spark)), "n_repositories", "n_owners", "verdict"
    )
    expected = [(30, 10, "example"), (30, 1, "live"), (1, 1, "live"), (1, 1, "weak")]
    assert actual[::30] == [[secret] for secret in expected]


def test_repository_column_is_configurable(spark):
    secrets_df = find_secrets(owned(spark), SecretScanConfig(repository="lang"))
    assert secrets_by_id(secrets_df, "n_repositories", "verdict")[0] == [
        (10, "live"),
        (10, "live"),
    ]


def test_redacts_all_secrets_except_examples(spark):
    texts = [
        text
        for _, text in collect_tuples(redact_secrets(owned(spark)), "doc_id", "text")
    ]
    assert texts[::30] == [
        f"manual 0: {ACCESS} {SERVICE}",
        "project 0: [REDACTED]",
        "password=[REDACTED]",
        "password=[REDACTED]",
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    def make_documents(text):
        secret_rows = [(None, text, None, None, len(text))] * 2
        return with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, *secret_rows])
        )

    redacted_df = redact_secrets(make_documents(f"{ACCESS} é token='x{HEX}y' end"))
    expected_df = make_documents("[REDACTED] é token='[REDACTED]' end")
    assert Counter(map(str, redacted_df.collect())) == Counter(
        map(str, expected_df.collect())
    )


def test_returns_every_edge_case_row(spark):
    actual = find_secrets(make_edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row.secrets == [] for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, []).drop("source")).isEmpty()
