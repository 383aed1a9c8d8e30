"""Subword segmentation lattices and the forward-backward algorithm."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from cardscreen.llm import ragged


class PieceTrie:
    """Trie over a byte-level vocabulary. Includes all 256 bytes, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        prefixes = sorted(
            {p[:end] for p in self.pieces for end in range(1, len(p) + 1)}
        )
        node_ids = {b"": -1} | {prefix: index for index, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_widths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find the pieces that begin at ``starts`` and are at most ``max_widths`` bytes long.

        Yields (width, indices into ``starts``, piece ids) in order of increasing width.
        """
        rows = np.arange(len(starts))
        nodes = np.full(len(starts), -1)
        width = 0
        while len(rows):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts[rows] + width])
            width += 1
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            yield width, rows[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = max_widths[rows] > width
            rows, nodes = rows[can_extend], nodes[can_extend]


class Lattice:
    """Segmentation lattice for a batch of words, vectorised across words at each byte position."""

    def __init__(self, words: pa.StringArray, trie: PieceTrie) -> None:
        data, offsets = ragged.to_byte_buffers(words)
        # Sort by descending length so the words active at any position form a prefix of the batch.
        self._order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[self._order]
        lengths = np.diff(offsets)[self._order]
        self._reaching = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 2), side="right"
        )
        self._edges = [
            (begin, begin + width, rows, pieces)
            for begin, n in enumerate(self._reaching[1:-1])
            for width, rows, pieces in trie.matches(
                data, starts[:n] + begin, lengths[:n] - begin
            )
        ]

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's probability, summed over all its segmentations.

        ``probabilities`` has shape (n_pieces, n_models) and the result has shape
        (n_words, n_models).
        """
        sorted_likelihoods = self._at_word_ends(self._forward(probabilities))
        return sorted_likelihoods[np.argsort(self._order)]

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, with ``weights`` as word frequencies."""
        forward = self._forward(probabilities)
        scaled_weights = weights[self._order] / self._at_word_ends(forward)
        backward = [np.zeros_like(alpha) for alpha in forward]
        for beta, n_longer in zip(backward, self._reaching[1:]):
            beta[n_longer:] = scaled_weights[n_longer : len(beta)]
        counts = np.zeros(len(probabilities))
        for begin, end, rows, pieces in reversed(self._edges):
            edge_beta = probabilities[pieces] * backward[end][rows]
            backward[begin][rows] += edge_beta
            np.add.at(counts, pieces, forward[begin][rows] * edge_beta)
        return counts

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Return the probability of each word's prefix at every byte position."""
        forward = [np.zeros((n, *probabilities.shape[1:])) for n in self._reaching[:-1]]
        forward[0] += 1
        for begin, end, rows, pieces in self._edges:
            edge_alpha = forward[begin].take(rows, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[end][rows] = forward[end].take(rows, axis=0) + edge_alpha
        return forward

    def _at_word_ends(self, forward: list[np.ndarray]) -> np.ndarray:
        final_probs = [
            alpha[n_longer:] for alpha, n_longer in zip(forward, self._reaching[1:])
        ]
        return np.concatenate(final_probs[::-1])
