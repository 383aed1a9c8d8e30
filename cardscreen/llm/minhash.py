"""MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian locality sensitive hashing
for fast similarity search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardscreen.llm import ragged
from cardscreen.llm.words import Words, ngram_hashes, split_words

# Keep only 16 bits of each MinHash value. Collisions can add false positives, never false negatives.
VALUE_TYPE = np.dtype("<u2")
SKETCH_FIELDS = "digest binary, n_words long, signature binary"

_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity of two texts' shingle sets for them to be linked.
        shingle_words: Consecutive words per shingle. A shorter text is a single shingle.
        bands: Number of LSH bands. A pair that matches on any band becomes a candidate.
        band_values: MinHash values per band, all of which must agree for the band to match.
        step: Number of additional values compared before each Bayesian test.
        tolerance: Prune a candidate once its probability of reaching the threshold is below this.

    With the defaults, a pair exactly at the threshold is missed with probability below 1e-5, and
    one at 0.9 below 1e-10. Pairs below the threshold are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must be in (0, 1], and tolerance in [0, 1)")
        if min(self.shingle_words, self.bands, self.band_values, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_values and step must be positive"
            )

    @property
    def n_values(self) -> int:
        """Number of MinHash values in a signature."""
        return self.bands * self.band_values

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each match count from 0 to ``n_compared``.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        n, p = n_compared + 1, self.threshold
        return list(
            accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to survive pruning, keyed by the number of values compared."""
        test_sizes = [*range(self.step, self.n_values, self.step), self.n_values]
        return {
            n: sum(p < self.tolerance for p in self.posteriors(n)[:n])
            for n in test_sizes
        }


def tokenize_for_similarity(texts: pa.StringArray) -> Words:
    """Lowercase the texts and split them on whitespace."""
    return split_words(pc.utf8_lower(texts))


def shingle_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of every shingle and the per-text offsets into that array."""
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return ragged.concat_ranges(words.offsets[:-1], counts), ragged.offsets_from_counts(
        counts
    )


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle, stable across tasks, and the per-text offsets."""
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    starts, offsets = shingle_starts(words, width)
    return ngram_hashes(word_hashes, words.remaining(), width)[starts], offsets


def sketch(texts: pa.StringArray, similarity: SimilarityConfig) -> dict:
    """Compute each text's 128-bit shingle ``digest``, ``n_words`` and MinHash ``signature``."""
    words = tokenize_for_similarity(texts)
    hashes, offsets = shingle_hashes(words, similarity.shingle_words)
    shingles = (hashes >> 32).astype(np.uint32)
    signatures = np.zeros((len(texts), similarity.n_values), VALUE_TYPE)
    signatures[words.counts > 0] = _compute_minhashes(
        shingles, np.unique(offsets), similarity.n_values
    )
    byte_offsets = np.arange(len(texts) + 1) * signatures.strides[0]
    return {
        "digest": [
            xxhash.xxh3_128_digest(chunk) for chunk in np.split(hashes, offsets[1:-1])
        ],
        "n_words": words.counts,
        "signature": ragged.from_byte_buffers(
            signatures.ravel(), byte_offsets, pa.binary()
        ),
    }


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Return the minimum of each non-empty shingle list under each hash permutation."""
    factors, shifts = np.random.RandomState(0).randint(
        1 << 32, size=(2, n_values), dtype=np.uint32
    )
    minhashes = np.empty((n_values, len(offsets) - 1), np.uint32)
    for batch in ragged.bounded_slices(np.diff(offsets), _SHINGLES_IN_CACHE):
        batch_shingles = shingles[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch] - offsets[batch.start]
        permuted = np.empty_like(batch_shingles)
        for min_values, factor, shift in zip(minhashes, factors | 1, shifts):
            np.multiply(batch_shingles, factor, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=min_values[batch])
    return minhashes.T


class Signatures:
    """MinHash signatures for a batch of texts. Pairs are given as two arrays of row indices."""

    def __init__(self, column: pa.BinaryArray, similarity: SimilarityConfig) -> None:
        self._least_matches = similarity.least_matches
        self._values = (
            ragged.to_byte_buffers(column)[0].view(VALUE_TYPE).reshape(len(column), -1)
        )
        bands = self._values.reshape(len(column), similarity.bands, -1)
        weights = np.random.RandomState(0).randint(
            1 << 64, size=bands.shape[2], dtype=np.uint64
        )
        self._band_keys = np.ascontiguousarray((bands @ (weights | 1)).T)

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first matching band, or -1 if none matches."""
        first_band = np.full(len(left), -1)
        unmatched = np.arange(len(left))
        for band, keys in enumerate(self._band_keys):
            is_match = keys[left[unmatched]] == keys[right[unmatched]]
            first_band[unmatched[is_match]] = band
            unmatched = unmatched[~is_match]
            if not len(unmatched):
                break
        return first_band

    def prune(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that survive every round of Bayesian pruning."""
        matches = np.zeros(len(left), dtype=np.int64)
        start = 0
        for end, min_matches in self._least_matches.items():
            values = self._values[:, start:end]
            matches += (values[left] == values[right]).sum(axis=1)
            passed = matches >= min_matches
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
            start = end
        return left, right
