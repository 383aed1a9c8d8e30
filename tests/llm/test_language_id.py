"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out texts."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from cardscreen.llm import language_id
from cardscreen.llm.language_id import fit_language_model, identify_languages
from cardscreen.llm.lattice import Lattice, PieceTrie
from cardscreen.llm.queries import language_predictions
from tests.building import make_df, collect_tuples
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

LANGUAGES = ["de", "en", "fr", "ru"]
LABELLED_SCHEMA = "text string, lang string"
TRIE = PieceTrie([b"ab", b"aba", b"ba", b"bab", "é".encode(), b"abcd"])
WORDS = ["a", "ababab", "éabé", "abc", "babax", "abcd"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    piece_probs = np.random.default_rng(0).random((len(TRIE.pieces), 3))
    expected = [
        sum(piece_probs[s].prod(axis=0) for s in enumerate_segmentations(w.encode()))
        for w in WORDS
    ]
    assert np.allclose(
        Lattice(pa.array(WORDS), TRIE).likelihoods(piece_probs), expected, atol=0
    )


def test_expected_counts_are_weighted_over_all_segmentations():
    piece_probs = np.random.default_rng(1).random(len(TRIE.pieces))
    weights = np.arange(1, 7)
    expected = np.zeros(len(piece_probs))
    for word, weight in zip(WORDS, weights):
        segmentation_probs = {
            tuple(s): math.prod(piece_probs[s])
            for s in enumerate_segmentations(word.encode())
        }
        for piece_ids, probability in segmentation_probs.items():
            np.add.at(
                expected,
                list(piece_ids),
                weight * probability / sum(segmentation_probs.values()),
            )
    assert np.allclose(
        Lattice(pa.array(WORDS), TRIE).expected_counts(piece_probs, weights), expected
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, "xx"), ("no label", None)])
    )


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == tuple(LANGUAGES)
    assert np.allclose(model.probabilities.sum(axis=0), 1)


def test_short_unseen_texts_are_identified(spark, model):
    texts = [
        generate_text(seed, 6, LANGUAGES[seed % 4]).title() for seed in range(100, 300)
    ]
    predictions = collect_tuples(identify_languages(documents(spark, texts), model))
    assert sum(lang == LANGUAGES[doc_id % 4] for doc_id, lang, _ in predictions) >= 196


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(make_edge_case_documents(spark), model).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert Counter(undetermined) == Counter((doc_id, 0) for doc_id in (1, 2, 3, None))
    assert sum(0.25 <= row.score <= 1 for row in predictions) == 8
    assert sorted(row.lang_pred for row in predictions if row.doc_id == 5) == [
        "de",
        "en",
        "en",
    ]
    assert collect_tuples(
        identify_languages(documents(spark, ["12 + 3 😀"]), model)
    ) == [(0, "und", 0)]


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = f"{generate_text(0, 3000, 'fr')} {generate_text(0, 20_000, 'de')}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "de"


def test_training_sample_is_capped_and_deduplicated(spark):
    rows = [(f"text {i}", "en") for i in range(400)] + [("ein Text", "de")] * 400
    _, sample_df = language_id._sample_per_language(
        make_df(spark, LABELLED_SCHEMA, rows), max_texts=5
    )
    assert collect_tuples(sample_df.groupBy("language").count()) == [(0, 1), (1, 5)]


def test_handles_empty_training_set_or_documents(spark, model):
    untrained_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_tuples(
        identify_languages(documents(spark, ["text"]), untrained_model)
    ) == [(0, "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_is_at_least_95_percent(spark, small_folder):
    labelled_df = spark.read.parquet(f"{small_folder}/documents.parquet")
    held_out_df = (
        language_predictions(spark, small_folder)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.95
