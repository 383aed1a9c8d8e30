"""Test the prefix-filtered join against a brute-force scan of every window at every position."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardscreen.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from cardscreen.llm.window_index import WindowIndex, split_normalised_words
from tests.building import make_df, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], rule: ContaminationConfig
) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(rule.window_words, len(item_words))
        max_mismatches = min(rule.max_changed, max(size - 3, 0) // 3)
        for window in (
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ):
            for start in range(len(words) - size + 1):
                if sum(a != b for a, b in zip(window, words[start:])) <= max_mismatches:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add("" if item_id is None else str(item_id))
    runs = re.finditer(
        "x+", "".join("x" if i in hit_positions else " " for i in range(len(words)))
    )
    return (
        len(words),
        len(hit_positions),
        [run.span() for run in runs],
        sorted(matched_ids),
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationConfig(window_words=5),
        ContaminationConfig(window_words=7, max_changed=1),
        ContaminationConfig(window_words=5, block_bytes=100),
        ContaminationConfig(window_words=2),
    ],
)
def test_hits_match_brute_force(spark, rule):
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "b", "é-a", "É"], k=n_words))

    items = [(i, make_random_text(rng.randint(3, 12))) for i in range(5, 15)]
    items += [
        (None, "rare"),
        (1, "two words"),
        (1, "two words"),
        (2, None),
        (3, "?"),
        (4, "rare"),
    ]
    texts = [make_random_text(rng.randint(0, 40)) for _ in range(60)]
    texts += ["RARE two", "words", "one, two_words", None]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items), rule
    )
    assert [
        (row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in result_df.orderBy("doc_id").collect()
    ] == [brute_force_contamination(text, items, rule) for text in texts]


def test_default_thresholds_are_13_words_and_5_percent_overlap(spark):
    item_words = generate_text(0, 30).split()
    ngram_12 = " ".join(item_words[5:17])
    ngram_13 = " ".join(item_words[5:18])
    texts = [ngram_12, ngram_13, ngram_13 + " x" * 247, ngram_13 + " x" * 248]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))]),
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (12, 0, False),
        (13, 13, True),
        (260, 13, True),
        (261, 13, False),
    ]


def test_window_is_indexed_only_by_rarest_shingle():
    index = WindowIndex(
        pa.array(["as we know zebras fly"]), window_words=13, max_changed=0
    )
    corpus = split_normalised_words(pa.array(["as we know"] * 9 + ["know zebras fly"]))
    index.choose_prefixes(
        np.bincount(index.shingles_in(corpus)[1], minlength=index.n_shingles)
    )
    assert index._prefix_places.tolist() == [1]


def test_uncontaminated_edge_case_rows_are_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, generate_text(2, 60))])
    )
    expected_df = docs_df.filter("doc_id IS DISTINCT FROM 4")
    assert Counter(map(str, clean_df.collect())) == Counter(
        map(str, expected_df.collect())
    )


def test_handles_empty_documents_or_items(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
