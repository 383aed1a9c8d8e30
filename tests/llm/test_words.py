"""Tests for the vectorized word and ragged array helpers against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm import ragged
from cardscreen.llm.words import (
    CachedWordEncoder,
    Words,
    split_long_words,
    ngram_codes,
    split_words,
)

texts = st.lists(st.text("ab é😀\n\t\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6)


def decode_words(words: Words) -> list[list[str]]:
    return ragged.to_list_array(
        words.distinct.take(words.codes), words.offsets
    ).to_pylist()


@given(texts)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["not this one", *texts])[1:]
    assert decode_words(split_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]


@given(texts)
@settings(deadline=None)
def test_splits_long_words_losslessly_at_character_boundaries(texts):
    words = split_words(pa.array(texts))
    actual = decode_words(split_long_words(words, 8))
    assert list(map("".join, actual)) == list(map("".join, decode_words(words)))
    assert all(0 < len(word.encode()) <= 8 for text in actual for word in text)


@given(texts, st.sampled_from([1, 2, 5, 70]))
@settings(deadline=None)
def test_ngram_codes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(pa.array(texts))
    group_ids = np.arange(len(texts)) % 2
    ngrams = [
        (group_id, *text[i : i + ngram_size])
        for group_id, text in zip(group_ids, decode_words(words))
        for i in range(len(text))
    ]
    codes = ngram_codes(words, ngram_size, group_ids)
    assert len(set(ngrams)) == len(set(codes)) == len(set(zip(ngrams, codes)))


def test_encoder_reuses_cached_words_and_handles_full_cache():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return ragged.to_int_list_array([word.encode() for word in words])

    encoder = CachedWordEncoder(encode, max_bytes=40)
    for words in (
        ["a", "bc"],
        ["bc", "too long to remember", "a"],
        ["too long to remember"],
    ):
        assert encoder(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert cache_misses == ["a", "bc", "too long to remember", "too long to remember"]


def test_slices_respect_limit_except_for_single_oversized_items():
    slices = ragged.bounded_slices(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]
