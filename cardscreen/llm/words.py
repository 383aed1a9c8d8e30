"""Dictionary-encode the words in a batch of texts so expensive work runs once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardscreen.llm import ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_UTF8_CHAR_BYTES = 4
_BYTES_PER_CALL = 1 << 16

EncodeFn = Callable[[list[str]], pa.ListArray]


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def total(self, per_distinct_word: np.ndarray) -> np.ndarray:
        """Sum a per-word value over each text."""
        return ragged.segment_sums(per_distinct_word[self.codes], self.offsets)

    def expand(self, per_distinct_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to a list and return the flattened values and per-text offsets."""
        lists = per_distinct_word.take(self.codes)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[self.offsets].astype(
            np.int64
        )


class CachedWordEncoder:
    """Applies ``encode`` to distinct words and caches the results, up to ``max_bytes``.

    Frequent words appear early, so the hit rate stays high even after the cache is full.
    """

    def __init__(self, encode: EncodeFn, max_bytes: int = 24 << 20) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = ragged.to_int_list_array([])

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        # Build the lookup on the batch, which is the smaller side, and probe it with cached words.
        batch_indices = pc.index_in(self._words, words)
        cached_results = self._results.filter(batch_indices.is_valid())
        result_indices = np.full(len(words), -1)
        result_indices[batch_indices.drop_null().to_numpy()] = np.arange(
            len(cached_results)
        )
        new_words = words.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cached_results) + np.arange(
            len(new_words)
        )
        new_results = encode_in_batches(new_words, self._encode)
        self._remember(new_words, new_results)
        return pa.concat_arrays([cached_results, new_results]).take(result_indices)

    def _remember(self, words: pa.StringArray, results: pa.ListArray) -> None:
        arrays = self._words, self._results, words, results
        if sum(array.nbytes for array in arrays) <= self._max_bytes:
            self._words = pa.concat_arrays([self._words, words])
            self._results = pa.concat_arrays([self._results, results])


def encode_in_batches(texts: pa.StringArray, encode: EncodeFn) -> pa.ListArray:
    """Apply ``encode`` in small batches to limit the memory overhead of Python lists."""
    batches = [ragged.to_int_list_array([])]
    for rows in ragged.bounded_slices(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
    ):
        batches.append(encode(texts[rows].to_numpy(zero_copy_only=False).tolist()))
    return pa.concat_arrays(batches)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(lists.values).to_numpy() > 0
    encoded = lists.values.filter(is_nonempty).dictionary_encode()
    offsets = ragged.offsets_from_counts(is_nonempty)[lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_long_words(words: Words, max_bytes: int) -> Words:
    """Split words longer than ``max_bytes`` at UTF-8 character boundaries."""
    data, offsets = ragged.to_byte_buffers(words.distinct)
    lengths = np.diff(offsets)
    step = max_bytes - _MAX_UTF8_CHAR_BYTES + 1
    if lengths.max(initial=0) <= max_bytes:
        return words
    n_parts = np.where(lengths > max_bytes, -(-lengths // step), 1)
    starts = np.repeat(offsets[:-1], n_parts) + step * ragged.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts -= data[starts] & 0xC0 == 0x80
    parts = ragged.from_byte_buffers(
        data, np.append(starts, len(data)), pa.string()
    ).dictionary_encode()
    parts_by_word = ragged.to_list_array(
        parts.indices, ragged.offsets_from_counts(n_parts)
    )
    return Words(parts.dictionary, *words.expand(parts_by_word))


def ngram_hashes(values: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of size ``width`` at each position, truncated to ``remaining`` values."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.zeros_like(values)
    for offset in range(width):
        hashes += _lead_values(values, remaining, offset)
        hashes *= _HASH_MULTIPLIER
    return hashes


def ngram_codes(words: Words, width: int, scope: np.ndarray) -> np.ndarray:
    """Assign a collision-free code to each n-gram of size ``width``, truncated at its text's end.

    Two positions share a code if and only if their n-grams are equal and their texts have the same
    ``scope``, which is a small non-negative integer per text.
    """
    values = words.codes + 1
    remaining = words.remaining()
    base = len(words.distinct) + 1
    codes = np.repeat(scope.astype(np.int64), words.counts)
    for offset in range(width):
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = _dictionary_encode(codes)
        codes *= base
        codes += _lead_values(values, remaining, offset)
    return _dictionary_encode(codes)


def _lead_values(values: np.ndarray, remaining: np.ndarray, offset: int) -> np.ndarray:
    shifted = np.roll(values, -offset)
    shifted[remaining <= offset] = 0
    return shifted


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
