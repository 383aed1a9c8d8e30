"""Tests for quality metrics against Python references and thresholds on synthetic corrupted text."""

import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm import text_counts
from cardscreen.llm.documents import read_table
from cardscreen.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from cardscreen.llm.vocabularies import read_vocabulary
from cardscreen.llm.words import split_words
from tests.building import make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)


def counted_plainly(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


fragments = st.sampled_from(
    ["a ", "a a a ", "a\n", "é😀 ", "<#", "\n", "\r", " ", "\xa0"]
)


@given(st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5))
@settings(deadline=None, max_examples=200)
def test_text_counts_match_reference(texts):
    actual = text_counts.count(pa.array(texts), split_words(pa.array(texts)))
    assert list(zip(*actual.values())) == list(map(counted_plainly, texts))


def test_token_metrics_match_full_text_tokenization(spark):
    texts = [generate_text(0, 50), generate_text(1, 50, "ru"), "ܐܒܓ ܕܗܘ 12 ok"]
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(QualityRules().piece_vocabulary)
    )
    actual = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.script for row in actual] == ["LATIN", "CYRILLIC", "SYRIAC"]
    for text, row in zip(texts, actual):
        ids = model.encode(text)
        probabilities = [count / len(ids) for count in Counter(ids).values()]
        assert row.chars_per_token == len(text.replace(" ", "")) / len(ids)
        assert row.fallback_share == sum(model.is_byte(ids)) / len(ids)
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_base_rules_at_threshold_boundaries(spark):
    repeated = "a b c d e x a b c d e "
    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        repeated + generate_text(1, 39),
        repeated + generate_text(1, 38),
    ]
    actual = collect_tuples(
        evaluate_quality(documents(spark, texts)), "doc_id", "base_failed", "reason"
    )
    assert [failed for _, failed, _ in actual] == [True, False, False, True]
    assert [reason for _, _, reason in actual] == [
        "too_short",
        None,
        None,
        "repetitive",
    ]


def test_thresholds_are_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(0)
    clean = [
        (generate_text(seed, 150, lang), lang)
        for lang in ("en", "ru")
        for seed in range(60)
    ]
    # Deliberately corrupted synthetic texts, mapped to their expected rejection reasons.
    corrupted = {
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(35)
        ): "short_tokens",
        " ".join(
            "a" + chr(rng.randint(0x1400, 0x1600)) for _ in range(90)
        ): "byte_fallback",
        " ".join(
            f"{word} then then" for word in sorted(set(generate_text(99, 90).split()))
        ): "low_entropy",
    }
    rows = clean + [(text, "en") for text in corrupted] * 100
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    reasons = [
        reason
        for _, reason in collect_tuples(evaluate_quality(docs), "doc_id", "reason")
    ]
    assert reasons == [None] * len(clean) + list(corrupted.values()) * 100


def test_evaluates_edge_case_rows_and_preserves_passing_rows(spark):
    docs = make_edge_case_documents(spark)
    verdicts = Counter(
        (row.doc_id, row.kept) for row in evaluate_quality(docs).collect()
    )
    rejected = {(doc_id, False): 1 for doc_id in (1, 2, 3, None, 6, -8)}
    assert verdicts == {
        **rejected,
        (None, True): 1,
        (4, True): 1,
        (5, True): 3,
        (7, True): 1,
    }
    expected = docs.filter("size(split(text, ' ')) >= 10").collect()
    assert Counter(map(str, filter_by_quality(docs).collect())) == Counter(
        map(str, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []).drop("lang")).isEmpty()


def test_verdicts_agree_with_corpus_labels(spark, medium_folder):
    docs, labels = (
        read_table(spark, medium_folder, name) for name in ("documents", "labels")
    )
    labeled_df = (
        evaluate_quality(docs)
        .join(labels, "doc_id")
        .selectExpr("quality", "int(kept) AS kept")
    )
    pass_rates = dict(labeled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.95
    assert pass_rates[0] <= 0.35
