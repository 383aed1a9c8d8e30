"""Public tokenizer files, which are read on the driver and broadcast to the workers."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from cardscreen.llm import ragged
from cardscreen.llm.words import CachedWordEncoder, encode_in_batches, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_FILE_BYTES = 128 << 20
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 64
_SEPARATOR = " \x01 "
_SPACING_PROBE = " One  two,\nthree's\t4 5\r\n\n(six) of the é\x0b.\x0c. "


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file of up to 128 MB. Relative paths resolve against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not file.is_file():
        raise FileNotFoundError(
            f"no tokenizer file {file}: give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be sent to every worker")
    return file.read_bytes()


def parse_ranks(contents: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a mapping from token bytes to merge rank."""
    lines = map(bytes.split, contents.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TextEncoder:
    """Encodes texts as token IDs using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer drops whitespace and never merges across it, texts can be encoded word by word.
    Each distinct word is then encoded once and cached, up to the cache size limit.
    """

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids = self._ids([_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split()])
        self._separator_ids, full_text_ids, *per_word_ids = probe_ids.to_pylist()
        self._wordwise = full_text_ids == sum(per_word_ids, [])
        self._word_ids = CachedWordEncoder(self._ids_of_words, _MAX_CACHE_BYTES)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text."""
        if self._wordwise:
            words = split_words(texts)
            return words.expand(self._word_ids(words.distinct))
        ids = encode_in_batches(texts, self._ids)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _ids(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return ragged.to_int_list_array([encoding.ids for encoding in encodings])

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in joined chunks, which is much faster, then split on the separator ID."""
        chunks = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self._ids(
            [_SEPARATOR.join([*chunk, ""]) for chunk in chunks]
        ).values.to_numpy()
        splits = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(splits) != len(words):
            # Fall back if a word contains the separator or the separator is not a single token.
            return self._ids(words)
        return ragged.to_list_array(
            np.delete(ids, splits), np.append(0, splits - np.arange(len(splits)))
        )
