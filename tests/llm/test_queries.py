"""Tests for report queries against pure-Python references on a realistic corpus."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from cardscreen.llm import queries
from cardscreen.llm.vocabularies import read_vocabulary
from tests.building import collect_tuples
from tests.llm.test_decontamination import reference_tokenize
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import counted_plainly

# Secret kind -> (regex, minimum value length). The last capture group is the secret value.
BASIC_SECRETS = {
    "assign": (
        r"""(?ai)(passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return sorted(zip(*arrow_table.to_pydict().values()))


def digest(parts: list[str]) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_folder) -> dict[int, str]:
    return {
        i: text or "" for i, text in table(medium_folder, "documents", "doc_id", "text")
    }


def test_packed_piece_checksums_match_tokenizer_ids(spark, medium_folder, texts):
    tokenizer = tokenizers.Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        i: np.array([*encoding.ids, 2], "<u4") for i, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, medium_folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert max(piece.sequence_id for piece in pieces) == (n_tokens - 1) // 4096


def test_shard_manifest_includes_every_document(spark, medium_folder, texts):
    actual = collect_tuples(
        queries.shard_manifest(spark, medium_folder), "doc_id", "size", "text_crc32"
    )
    assert actual == [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()
    ]


def test_longest_matching_site_rule_takes_precedence(spark, medium_folder):
    verdicts = collect_tuples(
        queries.url_verdicts(spark, medium_folder), "page_id", "rule", "verdict"
    )
    for (_, url), (_, *actual) in zip(
        table(medium_folder, "pages", "page_id", "url"), verdicts
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url or "://").groups()
        matching_rules = [
            [site + path_prefix, verdict]
            for verdict, site, path_prefix in queries.SITE_POLICY
            if f".{host.lower()}".endswith(f".{site}") and path.startswith(path_prefix)
        ]
        assert actual == max(
            matching_rules, key=lambda rule: len(rule[0]), default=[None, actual[1]]
        )


def test_basic_secrets_match_reference_regexes(spark, medium_folder, texts):
    def find_spans(text: str) -> list[str]:
        matches = [
            (kind, *match.span())
            for kind, (pattern, min_length) in BASIC_SECRETS.items()
            for match in re.finditer(pattern, text)
            if len(match.groups()[-1]) >= min_length
        ]
        return [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]

    actual = collect_tuples(
        queries.secret_report(spark, medium_folder), "doc_id", "base_sha256"
    )
    assert actual == [(i, digest(find_spans(text))) for i, text in texts.items()]


def test_detects_every_license_notice(spark, medium_folder, texts):
    licensed_df = queries.license_report(spark, medium_folder).filter(
        "license IS NOT NULL"
    )
    notice_pattern = re.compile(r"[Ll]icensed under|Released under|All rights reserved")
    assert collect_tuples(licensed_df, "doc_id") == [
        (i,) for i, text in texts.items() if notice_pattern.search(text)
    ]


def test_contamination_report_matches_brute_force_ngram_lookup(
    spark, medium_folder, texts
):
    items_by_ngram = defaultdict(set)
    for item_id, item_text in table(medium_folder, "benchmark", "item_id", "text"):
        words = reference_tokenize(item_text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[tuple(words[start : start + 13])].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))

    def compute_contamination(words: list[bytes]) -> tuple:
        matched_positions, matched_items = set(), set()
        for start, end in (
            (s, s + n) for n in ngram_sizes for s in range(len(words) - n + 1)
        ):
            if item_ids := items_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                matched_items |= item_ids
        is_contaminated = 0 < len(words) <= 20 * len(matched_positions)
        return (
            len(words),
            len(matched_positions),
            len(matched_items),
            digest(sorted(matched_items)),
            is_contaminated,
        )

    expected = [
        (i, *compute_contamination(reference_tokenize(text)))
        for i, text in texts.items()
    ]
    assert (
        collect_tuples(queries.contamination_report(spark, medium_folder)) == expected
    )


def test_quality_counts_match_reference(spark, medium_folder, texts):
    actual = [
        row[:6] for row in collect_tuples(queries.quality_report(spark, medium_folder))
    ]
    assert actual == [(i, *counted_plainly(text)) for i, text in texts.items()]


def test_near_duplicate_clusters_match_brute_force(spark, medium_folder, texts):
    ids = list(texts)
    expected = [
        (ids[i], ids[first], n)
        for i, first, n in brute_force_clusters(list(texts.values()))
    ]
    assert (
        collect_tuples(queries.near_duplicate_classes(spark, medium_folder)) == expected
    )
