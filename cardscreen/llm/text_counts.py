"""Exact per-text counts of words, symbols and repetition.

- ``n_words``: words delimited by ASCII whitespace; ``word_chars``: total code points in them.
- ``n_symbols``: characters in ``#*$%&|<>``.
- ``n_dup_lines``: non-blank lines that duplicate an earlier line.
- ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardscreen.llm import ragged
from cardscreen.llm.words import Words, ngram_codes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)

_WINDOW_WORDS = 5
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))


def count(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """Compute all ``COUNT_COLUMNS`` for each text, given its already split ``words``."""
    data, offsets = ragged.to_byte_buffers(texts)
    symbol_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    codes = lines.values.dictionary_encode().indices.to_numpy()
    line_keys = np.sort(
        (ragged.parent_indices(lines.offsets.to_numpy()) << 32 | codes)[has_word]
    )
    return np.bincount(
        line_keys[1:][np.diff(line_keys) == 0] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    # An n-gram truncated at the end of a text has a unique length there, so it never repeats.
    ngrams = ngram_codes(words, _WINDOW_WORDS, scope=np.arange(len(words.counts)))
    repeat_starts = np.flatnonzero(np.bincount(ngrams)[ngrams] > 1)
    return ragged.segment_sums(
        ragged.coverage_mask(repeat_starts, _WINDOW_WORDS, len(ngrams)), words.offsets
    )
