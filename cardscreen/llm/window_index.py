"""Index the sliding windows of a block of benchmark items for a prefix-filtered join with texts."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardscreen.llm import ragged
from cardscreen.llm.words import Words, ngram_codes, ngram_hashes, split_words

SHINGLE_WORDS = 3

_CANDIDATES_PER_BATCH = 1 << 19

# Letters, digits and non-ASCII bytes are word characters; all other bytes become spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def split_normalised_words(texts: pa.StringArray) -> Words:
    """Split texts into words after lower-casing A-Z and replacing ASCII punctuation with spaces."""
    data, offsets = ragged.to_byte_buffers(texts)
    normalised = data.tobytes().translate(_NORMALISATION_TABLE)
    return split_words(ragged.from_byte_buffers(normalised, offsets, pa.string()))


class WindowIndex:
    """Index of the items' distinct windows of ``window_words`` words; a shorter item is one window.

    A window matches a text with at most ``max_changed`` word substitutions. Each one affects at
    most ``SHINGLE_WORDS`` shingles, so at least one of any ``SHINGLE_WORDS * max_changed + 1``
    shingles must match exactly. The window's prefix consists of that many of its rarest shingles.
    Windows with too few shingles allow fewer substitutions.
    """

    def __init__(
        self, items: pa.StringArray, window_words: int, max_changed: int
    ) -> None:
        words = split_normalised_words(items)
        self._vocabulary = words.distinct
        self._item_words = words.codes + 1

        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        starts = ragged.concat_ranges(words.offsets[:-1], n_windows)
        window_codes = ngram_codes(words, window_words, scope=np.zeros(len(items)))[
            starts
        ]
        _, first_indices, windows = np.unique(
            window_codes, return_index=True, return_inverse=True
        )
        self._starts = starts[first_indices]
        span_lengths = np.minimum(words.remaining(), window_words)
        self.lengths = span_lengths[self._starts]

        window_items = np.unique(
            windows << 32 | ragged.parent_indices(ragged.offsets_from_counts(n_windows))
        )
        self._items = window_items & 0xFFFFFFFF
        self._item_offsets = ragged.offsets_from_counts(np.bincount(window_items >> 32))

        widths = np.minimum(self.lengths, SHINGLE_WORDS)
        n_shingles = self.lengths - widths + 1
        hashes = ngram_hashes(self._item_words, span_lengths, SHINGLE_WORDS)
        self._shingles, unique_hashes = pd.factorize(
            hashes[ragged.concat_ranges(self._starts, n_shingles)]
        )
        self._shingle_offsets = ragged.offsets_from_counts(n_shingles)
        self._shingle_numbers = pd.Index(unique_hashes)
        self._widths = np.unique(widths)
        self._allowed = np.minimum(max_changed, (n_shingles - 1) // SHINGLE_WORDS)

    @property
    def n_shingles(self) -> int:
        """The number of distinct shingles across all windows."""
        return len(self._shingle_numbers)

    def shingles_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and IDs of all indexed shingles found in the texts."""
        word_ids = self._in_item_terms(words)
        remaining = words.remaining()
        positions = [np.empty(0, np.int64)]
        shingles = [np.empty(0, np.int64)]
        for width in self._widths:
            hashes = ngram_hashes(word_ids, np.minimum(remaining, width), SHINGLE_WORDS)
            is_candidate = remaining >= width
            for offset in range(width):
                is_candidate &= np.roll(word_ids, -offset) > 0
            shingle_ids = self._shingle_numbers.get_indexer(hashes[is_candidate])
            positions.append(np.flatnonzero(is_candidate)[shingle_ids >= 0])
            shingles.append(shingle_ids[shingle_ids >= 0])
        return np.concatenate(positions), np.concatenate(shingles)

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        """Index each window by its rarest shingles, given their corpus ``frequencies``."""
        windows = ragged.parent_indices(self._shingle_offsets)
        positions = np.arange(len(windows)) - self._shingle_offsets[windows]
        shingle_counts = np.bincount(self._shingles)[self._shingles]
        by_rarity = np.lexsort((shingle_counts, frequencies[self._shingles], windows))
        prefixes = by_rarity[positions <= SHINGLE_WORDS * self._allowed[windows]]
        prefixes = prefixes[np.argsort(self._shingles[prefixes])]
        self._prefix_windows, self._prefix_places = (
            windows[prefixes],
            positions[prefixes],
        )
        n_postings = np.bincount(self._shingles[prefixes], minlength=self.n_shingles)
        self._prefix_offsets = ragged.offsets_from_counts(n_postings)

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of matching windows, in bounded batches."""
        word_ids = self._in_item_terms(words)
        positions, shingles = self.shingles_in(words)
        n_postings = np.diff(self._prefix_offsets)[shingles]
        for chunk in ragged.bounded_slices(n_postings, _CANDIDATES_PER_BATCH):
            postings = ragged.concat_ranges(
                self._prefix_offsets[shingles[chunk]], n_postings[chunk]
            )
            hit_positions = np.repeat(positions[chunk], n_postings[chunk])
            windows = self._prefix_windows[postings]
            # Derive the window start from the shingle's offset. The window must fit in the text.
            starts = hit_positions - self._prefix_places[postings]
            text_indices = (
                np.searchsorted(words.offsets, hit_positions, side="right") - 1
            )
            in_bounds = starts >= words.offsets[text_indices]
            in_bounds &= (
                starts + self.lengths[windows] <= words.offsets[text_indices + 1]
            )
            yield self._verified(word_ids, starts[in_bounds], windows[in_bounds])

    def items_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the items containing each window, and the item count per window."""
        counts = np.diff(self._item_offsets)[windows]
        return (
            self._items[ragged.concat_ranges(self._item_offsets[windows], counts)],
            counts,
        )

    def _in_item_terms(self, words: Words) -> np.ndarray:
        """Map words to 1-based IDs in the item vocabulary, with 0 for out-of-vocabulary words."""
        text_codes = (
            pc.index_in(self._vocabulary, words.distinct).fill_null(-1).to_numpy()
        )
        vocab_ids = np.zeros(len(words.distinct), dtype=np.int32)
        vocab_ids[text_codes[text_codes >= 0]] = np.flatnonzero(text_codes >= 0) + 1
        return vocab_ids[words.codes]

    def _verified(
        self, word_ids: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[windows]
        window_starts = self._starts[windows]
        n_changed = np.zeros(len(starts), dtype=np.int64)
        for offset in range(lengths.max(initial=0)):
            expected = self._item_words.take(window_starts + offset, mode="clip")
            n_changed += (word_ids.take(starts + offset, mode="clip") != expected) & (
                offset < lengths
            )
        is_match = n_changed <= self._allowed[windows]
        return starts[is_match], windows[is_match]
