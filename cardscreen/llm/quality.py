"""Filter out documents whose tokenizer metrics are outliers for their language.

Public vocabularies were trained on ordinary prose. Symbols, data dumps and mojibake therefore split
into many short tokens or trigger byte fallback, and templated text repeats the same few tokens.
Metrics are computed once per text. Thresholds are derived from the whole corpus, per peer group
(language, script and length class), since short texts have higher variance and lower entropy.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    percentile,
    struct,
    try_divide,
    when,
)

from cardscreen.llm import ragged, text_counts
from cardscreen.llm.documents import document_key, apply_findings, spread, clean_text
from cardscreen.llm.vocabularies import parse_ranks, read_vocabulary
from cardscreen.llm.words import CachedWordEncoder, Words, split_long_words, split_words
from cardscreen.llm.workers import WorkerSingleton, apply_text_udf
from cardscreen.operators.keyed import lookup_join
from cardscreen.storage.scratch import materialize

TOKENIZER_METRICS = (
    "chars_per_token",
    "chars_per_byte_token",
    "fallback_share",
    "token_entropy",
)

# Scripts that the default vocabularies cover well. Prose in these rarely needs byte fallback.
WELL_COVERED_SCRIPTS = ("LATIN", "CYRILLIC", "GREEK")

# Pre-tokenization regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is slow on very long runs without whitespace, so those are tokenized in chunks.
_MAX_WORD_BYTES = 512
_IQR_PER_SIGMA = 1.349
_FERTILITY_FIELDS = (
    "script string, n_tokens long, longest_word_tokens long, "
    + ", ".join(f"{name} double" for name in TOKENIZER_METRICS)
)


@dataclass(frozen=True)
class QualityRules:
    """Vocabularies and thresholds for the quality filter.

    Attributes:
        piece_vocabulary: A SentencePiece model with byte fallback.
        byte_vocabulary: A byte-level ``.tiktoken`` file, used for a second token count.
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words in repeated 5-grams (base rule).
        sigmas: Allowed deviation from the peer group's median, in robust standard deviations.
        few_texts: Group size at which the tolerance doubles; the correction shrinks as groups grow.
        free_tokens: Number of tokens exempt from penalty for one word per text, such as a URL.
        max_ratio: Maximum characters per token, as a multiple of the median.
        free_fallback_share: Minimum tolerance above the median for the byte fallback rate.
        max_fallback_share: Hard cap on that rate for ``WELL_COVERED_SCRIPTS``, in any corpus.
    """

    piece_vocabulary: str = "piece_bpe_32k.model"
    byte_vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    min_words: int = 10
    max_repeat_percent: int = 20
    sigmas: float = 4.0
    few_texts: int = 8
    free_tokens: int = 64
    max_ratio: float = 2.5
    free_fallback_share: float = 0.1
    max_fallback_share: float = 0.3


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs`` (``doc_id``, ``text``, optional ``lang``).

    Returns ``doc_id``, the counts from :mod:`text_counts`, ``base_failed``, ``kept``, the rejection
    ``reason``, ``script``, ``n_tokens`` and the ``TOKENIZER_METRICS``.

    A null or empty text has no words and fails the base rules; long texts are not truncated. Rows
    with a null language form their own peer groups, by script. Duplicate rows are preserved, but
    texts are deduplicated when computing thresholds, so copies cannot skew them. A value exactly
    on a threshold passes. Other columns are ignored, and empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules).select("key.doc_id", "*").drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    rejected = materialize(
        _apply_quality_rules(docs, rules).filter(~col("kept")).select("key").distinct()
    )
    findings = rejected.withColumn("rejected", lit(True))
    return apply_findings(docs, findings, lambda df: df.filter(isnull("rejected")))


class FertilityMeter:
    """Computes tokenizer fertility metrics with both vocabularies, ignoring whitespace."""

    def __init__(self, piece_model: bytes, rank_file: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        bpe = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=parse_ranks(rank_file),
            special_tokens={},
        )
        self._is_byte = np.array(model.is_byte(list(range(model.vocab_size()))))

        def count_byte_tokens(words: list[str]) -> pa.ListArray:
            counts = np.array(
                [len(bpe.encode_ordinary(" " + word)) for word in words], np.int32
            )
            return ragged.to_list_array(counts, np.arange(len(words) + 1))

        self._pieces = CachedWordEncoder(
            lambda words: ragged.to_int_list_array(model.encode(words, num_threads=1))
        )
        self._byte_token_counts = CachedWordEncoder(count_byte_tokens)

    def measure(self, words: Words) -> dict:
        """Compute ``_FERTILITY_FIELDS`` for each text. All metrics are 0 if it has no words."""
        words = split_long_words(words, _MAX_WORD_BYTES)
        pieces = self._pieces(words.distinct)
        piece_offsets = pieces.offsets.to_numpy()
        fallbacks = ragged.segment_sums(
            self._is_byte[pieces.values.to_numpy()], piece_offsets
        )
        ids, offsets = words.expand(pieces)
        n_chars = words.total(pc.utf8_length(words.distinct).to_numpy())
        n_byte_tokens = words.total(
            self._byte_token_counts(words.distinct).values.to_numpy()
        )
        max_word_tokens = np.zeros(len(n_chars), dtype=piece_offsets.dtype)
        np.maximum.at(
            max_word_tokens,
            ragged.parent_indices(words.offsets),
            np.diff(piece_offsets)[words.codes],
        )
        return {
            "script": _dominant_scripts(words),
            "n_tokens": np.diff(offsets),
            "longest_word_tokens": max_word_tokens,
            "chars_per_token": n_chars / np.diff(offsets).clip(1),
            "chars_per_byte_token": n_chars / n_byte_tokens.clip(1),
            "fallback_share": words.total(fallbacks) / np.diff(offsets).clip(1),
            "token_entropy": _token_entropies(ids, offsets),
        }


def _token_entropies(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each text's token distribution, in bits."""
    keys, counts = np.unique(
        ragged.parent_indices(offsets) << 32 | ids, return_counts=True
    )
    text_indices = keys >> 32
    probs = counts / np.diff(offsets)[text_indices]
    return np.bincount(text_indices, probs * np.log2(1 / probs), len(offsets) - 1)


def _dominant_scripts(words: Words) -> np.ndarray:
    """Return each text's most common word-initial script; empty if no word starts with a letter."""
    initials = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    initial_scripts = [
        unicodedata.name(char, "").partition(" ")[0] if char.isalpha() else ""
        for char in initials.dictionary.to_pylist()
    ]
    names, script_ids = np.unique(["", *initial_scripts], return_inverse=True)
    word_scripts = script_ids[1:][initials.indices.to_numpy()][words.codes]
    bins = ragged.parent_indices(words.offsets) * len(names) + word_scripts
    script_counts = np.bincount(bins, word_scripts > 0, len(words.counts) * len(names))
    return names[script_counts.reshape(-1, len(names)).argmax(axis=1)]


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    vocabularies = map(read_vocabulary, (rules.piece_vocabulary, rules.byte_vocabulary))
    meter = WorkerSingleton(docs.sparkSession, FertilityMeter, *vocabularies)

    def measure_batch(texts: pa.StringArray) -> dict:
        words = split_words(texts)
        return text_counts.count(texts, words) | meter.get().measure(words)

    metrics = apply_text_udf(
        clean_text(), measure_batch, f"{text_counts.COUNT_FIELDS}, {_FERTILITY_FIELDS}"
    )
    language = col("lang") if "lang" in docs.columns else lit(None)
    df = spread(docs).select(
        document_key().alias("key"),
        language.cast("string").alias("lang"),
        metrics.alias("found"),
    )
    length_class = floor(log2(col("n_tokens") + 1)).alias("length_class")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return df.select("key", "lang", "found.*").withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
            "peers": struct("lang", "script", length_class),
        }
    )


def _compute_peer_quartiles(metrics: DataFrame) -> DataFrame:
    """Compute the quartiles of each metric over the distinct texts in each ``peers`` group."""
    texts = metrics.filter(~col("base_failed")).select(
        "key.text_hash", "peers", *TOKENIZER_METRICS
    )
    texts = texts.dropDuplicates(["text_hash", "peers"])
    values = texts.unpivot("peers", list(TOKENIZER_METRICS), "measure", "value")
    # Rounding bounds the size of each group's histogram, the only data gathered in a single task.
    histograms = values.groupBy(
        "peers", "measure", F.round("value", 3).alias("value")
    ).count()
    stats = histograms.groupBy("peers", "measure").agg(
        percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
        F.sum("count").alias("n_peers"),
    )
    quartile_map = map_from_entries(collect_list(struct("measure", "quartiles")))
    return stats.groupBy("peers").agg(
        F.max("n_peers").alias("n_peers"), quartile_map.alias("usual")
    )


def _reject_reason(rules: QualityRules) -> Column:
    """Return the name of the first rule that a text fails, or null if it passes all of them."""

    def median(metric: str) -> Column:
        return col("usual")[metric][1]

    def tolerance(metric: str) -> Column:
        quartiles = col("usual")[metric]
        sigma = greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, median(metric) / 100
        )
        return rules.sigmas * sigma * (1 + rules.few_texts / col("n_peers"))

    exempt_ratio = try_divide(
        least("longest_word_tokens", lit(rules.free_tokens)), "n_tokens"
    )

    def is_too_low(metric: str) -> Column:
        return col(metric) < (median(metric) - tolerance(metric)) * (1 - exempt_ratio)

    max_fallback = least(
        median("fallback_share")
        + greatest(tolerance("fallback_share"), lit(rules.free_fallback_share)),
        when(col("script").isin(*WELL_COVERED_SCRIPTS), rules.max_fallback_share),
    )
    min_entropy = median("token_entropy") - tolerance("token_entropy")
    return (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(col("fallback_share") > max_fallback, "byte_fallback")
        .when(
            is_too_low("chars_per_token") | is_too_low("chars_per_byte_token"),
            "short_tokens",
        )
        .when(
            col("chars_per_token") > rules.max_ratio * median("chars_per_token"),
            "long_tokens",
        )
        .when(col("token_entropy") < min_entropy, "low_entropy")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(_compute_quality_metrics(docs, rules))
    joined = lookup_join(
        metrics, materialize(_compute_peer_quartiles(metrics)), "peers"
    )
    return joined.withColumn("reason", _reject_reason(rules)).select(
        "key",
        *text_counts.COUNT_COLUMNS,
        "base_failed",
        isnull("reason").alias("kept"),
        "reason",
        "script",
        "n_tokens",
        *TOKENIZER_METRICS,
    )
