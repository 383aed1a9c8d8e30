"""Language identification with one unigram model per language over a fixed public vocabulary.

Each language is a probability distribution over the vocabulary's subword pieces. A text's
likelihood is marginalised over all segmentations with the forward algorithm. Pieces never cross
word boundaries, so the likelihood factorises over words and each distinct word in a batch is scored
once. The probabilities are fitted by expectation maximisation (EM); the vocabulary never changes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from cardscreen.llm.documents import spread, clean_text
from cardscreen.llm.lattice import Lattice, PieceTrie
from cardscreen.llm.vocabularies import parse_ranks, read_vocabulary
from cardscreen.llm.words import Words, split_long_words, split_words
from cardscreen.llm.workers import (
    WorkerSingleton,
    iter_text_chunks,
    apply_text_udf,
    prepare_session,
)
from cardscreen.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Longer runs without whitespace are split into several words. This bounds the number of steps in
# the forward algorithm and keeps word probabilities from underflowing a double.
_MAX_WORD_BYTES = 40
_SMOOTHING_WEIGHT = 0.01
_MAX_WORD_LANGUAGE_PAIRS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (n_pieces, n_languages)."""

    languages: tuple[str, ...]
    trie: PieceTrie
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.StringArray) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = model_words(texts)
        word_scores = np.empty((len(self.languages), len(words.distinct)))
        step = _MAX_WORD_LANGUAGE_PAIRS // len(self.languages)
        for start in range(0, len(words.distinct), step):
            lattice = Lattice(words.distinct[start : start + step], self.trie)
            word_scores[:, start : start + step] = np.log(
                lattice.likelihoods(self.probabilities)
            ).T
        return np.column_stack(
            [words.total(lang_scores) for lang_scores in word_scores]
        )


def model_words(texts: pa.StringArray) -> Words:
    """Split texts into lowercase words with a leading space, as byte-level vocabularies expect."""
    words = split_words(pc.utf8_lower(texts))
    prefixed = pc.binary_replace_slice(words.distinct, 0, 0, " ")
    return split_long_words(words._replace(distinct=prefixed), _MAX_WORD_BYTES)


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: str = "byte_bpe_multi_50k.tiktoken",
    max_texts_per_language: int = 2000,
    iterations: int = 4,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Samples up to ``max_texts_per_language`` distinct, untruncated texts per language. Sampling is
    hash-based, so row order and duplicates do not affect it. ``vocabulary`` is a ``.tiktoken``
    file. If there are no usable rows, the model has no languages.
    """
    spark = prepare_session(labelled_docs.sparkSession)
    trie = PieceTrie(list(parse_ranks(read_vocabulary(vocabulary))))
    languages, sample = _sample_per_language(labelled_docs, max_texts_per_language)
    probabilities = np.full((len(trie.pieces), len(languages)), 1 / len(trie.pieces))
    if languages:
        word_counts = _word_counts(sample)
        shared_trie = WorkerSingleton(spark, lambda: trie)
        for _ in range(iterations):
            counts = _expected_counts(word_counts, shared_trie, probabilities)
            freqs = counts / counts.sum(axis=0).clip(1)
            probabilities = (1 - _SMOOTHING_WEIGHT) * freqs + _SMOOTHING_WEIGHT / len(
                trie.pieces
            )
    return LanguageModel(languages, trie, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` for each row of ``docs``.

    Uses a uniform prior over languages and breaks ties alphabetically. Texts that are null or
    contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Long texts are not truncated and duplicate rows are preserved. Only ``doc_id`` and ``text`` are
    read, and empty input produces empty output.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    prediction = apply_text_udf(
        clean_text(),
        lambda texts: _predict(texts, shared_model.get()),
        "lang_pred string, score double",
    )
    return (
        spread(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def _predict(texts: pa.StringArray, model: LanguageModel) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    scores = model.log_likelihoods(texts)
    preds = np.array(model.languages, dtype=object)[scores.argmax(axis=1)]
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
    return {
        "lang_pred": np.where(has_letter, preds, UNDETERMINED),
        "score": posterior * has_letter,
    }


def _sample_per_language(
    docs: DataFrame, max_texts: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Sample up to ``max_texts`` distinct texts per language, taking the lowest hashes.

    Returns the sorted languages and a DataFrame of ``language`` index and ``text``.
    """
    df = docs.filter(isnotnull("lang") & isnotnull("text"))
    df = df.select(col("lang").cast("string"), clean_text().alias("text"))
    df = df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
    hashes = materialize(df.select("lang", "draw").distinct())
    lang_counts = dict(
        hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def lookup_by_lang(mapping: dict) -> Column:
        keys = lit(list(mapping)).cast("array<string>")
        return map_from_arrays(keys, lit(list(mapping.values())))[col("lang")]

    # Pre-filter to an oversample so the window does not send all of a language's texts to one task.
    fractions = {
        lang: (2 * max_texts + 100) / count for lang, count in lang_counts.items()
    }
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = hashes.filter(col("draw") < lookup_by_lang(fractions)).withColumn(
        "place", rank
    )
    cutoffs = dict(
        ranked.filter(col("place") <= max_texts).groupBy("lang").max("draw").collect()
    )
    languages = tuple(sorted(cutoffs))
    sample = df.filter(col("draw") <= lookup_by_lang(cutoffs)).dropDuplicates(
        ["lang", "draw"]
    )
    lang_index = lookup_by_lang({lang: index for index, lang in enumerate(languages)})
    return languages, sample.select(lang_index.cast("long").alias("language"), "text")


def _word_counts(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for words in map(model_words, iter_text_chunks(batch["text"])):
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                columns = [np.full(len(counts), language), words.distinct, counts]
                yield pa.record_batch(columns, ["language", "word", "n"])

    partial_counts = sample.mapInArrow(
        count_words, "language long, word string, n long"
    )
    return materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )


def _expected_counts(
    words: DataFrame, trie: WorkerSingleton[PieceTrie], probs: np.ndarray
) -> np.ndarray:
    """Run one E-step. The result has the model's shape, regardless of corpus size."""
    shared_probs = WorkerSingleton(words.sparkSession, lambda: probs)
    shape = probs.shape

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for language, batch in _split_by_language(batches):
            lattice = Lattice(batch["word"], trie.get())
            lang_probs = np.ascontiguousarray(shared_probs.get()[:, language])
            counts[:, language] += lattice.expected_counts(
                lang_probs, batch["n"].to_numpy()
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    totals = (
        words.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)
