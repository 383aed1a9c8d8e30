"""Match many glob patterns at once with a bit-parallel automaton.

Each pattern character maps to one bit of a state vector that spans several machine words. A bit is
set while the input read so far matches its pattern up to that character. Each input character shifts
the state by one and applies that character's mask (Shift-And, from Baeza-Yates and Gonnet, "A new
approach to text searching", 1992). A star adds a self-loop to the preceding bit. There is no
backtracking, so matching takes O(text length * state words) time for any patterns and input.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cardscreen.llm import ragged

_GLOB_TOKEN = re.compile(rb"\*+|\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 16

_ANY_BYTE = np.ones(256, dtype=bool)
_NOT_SLASH = np.arange(256) != ord("/")
_UTF8_CONTINUATION = np.arange(256) & 0xC0 == 0x80


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Matches texts against a list of globs, each anchored at both ends.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**``
    matches any sequence, including ``/``. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        patterns = [_GLOB_TOKEN.findall(glob.encode()) for glob in globs]
        # Each pattern's start bit accepts no input, so matches cannot carry into the next pattern.
        bit_counts = [
            1 + sum(not token.startswith(b"*") for token in tokens)
            for tokens in patterns
        ]
        self._offsets = ragged.offsets_from_counts(np.array(bit_counts, dtype=np.int64))
        n_words = self._offsets[-1] // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), dtype=np.uint64)
        self._initial, self._final = np.zeros((2, n_words), dtype=np.uint64)
        for bit, tokens in zip(self._offsets.tolist(), patterns):
            self._add(bit, tokens)

    def _add(self, bit: int, tokens: list[bytes]) -> None:
        def set_bit(masks: np.ndarray, *characters: np.ndarray | int) -> None:
            masks[(*characters, bit // 64)] |= np.uint64(1 << bit % 64)

        set_bit(self._initial)
        for token in tokens:
            if token.startswith(b"*"):
                set_bit(self._stay, _NOT_SLASH if token == b"*" else _ANY_BYTE)
                continue
            bit += 1
            if token == b"?":
                set_bit(self._advance, _NOT_SLASH & ~_UTF8_CONTINUATION)
                set_bit(self._stay, _UTF8_CONTINUATION)
            else:
                set_bit(self._advance, token[-1])
        set_bit(self._final)

    def first_match(self, texts: pa.StringArray) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        data, offsets = ragged.to_byte_buffers(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), dtype=np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._final))
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan the texts in lockstep and return their end states. Requires descending lengths."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            characters = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[characters]
            state |= shifted & self._advance[characters]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits == 0, -1, np.searchsorted(self._offsets, lowest_bit, side="right") - 1
        )
