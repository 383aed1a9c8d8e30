"""Find and remove documents that contain passages of an evaluation benchmark.

This is a prefix-filtered set join. The first pass counts the corpus frequency of each benchmark
shingle. Each window of an item is then indexed by only its rarest shingles, at least one of which
must appear in any match. The second pass joins document shingles with these prefixes, prunes
candidates by position and length, and verifies the rest word by word.

Documents are never shuffled. A benchmark larger than ``block_bytes`` is processed block by block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cardscreen.llm import ragged
from cardscreen.llm.documents import document_key, spread, clean_text
from cardscreen.llm.window_index import WindowIndex, split_normalised_words
from cardscreen.llm.workers import WorkerSingleton, iter_text_chunks, apply_text_udf
from cardscreen.operators.keyed import lookup_join
from cardscreen.storage.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HIT_FIELDS = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching parameters and threshold for benchmark contamination.

    Attributes:
        window_words: The number of consecutive item words a document must match. A shorter,
            non-empty item must match in full.
        max_changed: The maximum number of word substitutions in a window.
        min_percent: A document is contaminated if at least this percentage of its words match.
        block_bytes: The maximum benchmark text broadcast at once. Does not affect the result.
    """

    window_words: int = 13
    max_changed: int = 0
    min_percent: float = 5
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.block_bytes) < 1 or self.max_changed < 0:
            raise ValueError(
                "sizes must be positive, and max_changed must not be negative"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Match ``docs`` (``doc_id``, ``text``) against ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``spans``
    (their word offsets, end exclusive), ``item_ids`` (sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words; long texts are not truncated. A null item ID
    becomes an empty string, and items that share an ID count as one. Duplicate documents are kept.
    Other columns are ignored. An empty benchmark produces no matches.
    """
    return _with_hits(docs.select("doc_id", "text"), benchmark, config).select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return (
        _with_hits(docs, benchmark, config).filter(~col("contaminated")).select("row.*")
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    docs = spread(docs)
    *earlier_blocks, last_block = _split_benchmark(benchmark, config.block_bytes)
    matches = [
        materialize(_find_matching_docs(docs, block, config))
        for block in earlier_blocks
    ]
    hits = _find_block_hits(docs, last_block, config).alias("hits")
    df = docs.select(struct("*").alias("row"), document_key().alias("key"), hits)
    if matches:
        df = _merge_hits(df, reduce(DataFrame.union, matches))

    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    meets_threshold = 100 * col("n_hit") >= config.min_percent * col("n_words")
    item_ids = sort_array(array_distinct("item_ids"))
    hit_stats = df.select("row", "hits.*").withColumns(
        {"n_hit": n_hit, "item_ids": item_ids}
    )
    return hit_stats.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks that each fit ``block_bytes`` without their largest item."""
    items = benchmark.select(
        clean_text("item_id").alias("item_id"), clean_text().alias("text")
    )
    items = materialize(items.distinct())
    size = octet_length("item_id") + octet_length("text")
    n_blocks = 1
    while True:
        block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_block_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_block_size <= block_bytes:
            return [items.filter(block == block_id) for block_id in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_block_size / block_bytes)


def _find_block_hits(
    docs: DataFrame, block: DataFrame, config: ContaminationConfig
) -> Column:
    """Return a ``_HIT_FIELDS`` struct of each document's matches against one benchmark block."""
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    index = WindowIndex(texts, config.window_words, config.max_changed)
    index.choose_prefixes(_count_shingle_frequencies(docs, index))
    shared = WorkerSingleton(docs.sparkSession, lambda: (index, item_ids))
    return apply_text_udf(
        clean_text(), lambda texts: _search_index(texts, *shared.get()), _HIT_FIELDS
    )


def _count_shingle_frequencies(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """Count the occurrences of each indexed shingle across all documents."""
    shared = WorkerSingleton(docs.sparkSession, lambda: index)
    n_shingles = index.n_shingles

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_shingles, dtype=np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                np.add.at(
                    counts,
                    shared.get().shingles_in(split_normalised_words(texts))[1],
                    1,
                )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partials = docs.select(clean_text().alias("text")).mapInArrow(
        count, "shingle long, n long"
    )
    totals = partials.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(n_shingles, dtype=np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _search_index(
    texts: pa.StringArray, index: WindowIndex, item_ids: pa.StringArray
) -> dict:
    words = split_normalised_words(texts)
    word_to_doc = ragged.parent_indices(words.offsets)
    is_hit = np.zeros(len(words.codes), dtype=bool)
    doc_item_pairs = np.empty(0, dtype=np.int64)
    for starts, windows in index.occurrences(words):
        is_hit |= ragged.coverage_mask(starts, index.lengths[windows], len(is_hit))
        doc_window_pairs = np.unique(word_to_doc[starts] << 32 | windows)
        items, counts = index.items_of(doc_window_pairs & 0xFFFFFFFF)
        doc_item_pairs = np.union1d(
            doc_item_pairs, np.repeat(doc_window_pairs >> 32, counts) << 32 | items
        )

    # Insert a gap between documents so that a matched span cannot cross a document boundary.
    hit_indices = np.flatnonzero(is_hit)
    run_starts = np.flatnonzero(
        np.diff(hit_indices + word_to_doc[hit_indices], prepend=-2) > 1
    )
    span_to_doc = word_to_doc[hit_indices[run_starts]]
    starts = hit_indices[run_starts] - words.offsets[span_to_doc]
    ends = starts + np.diff(run_starts, append=len(hit_indices))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    doc_idx = np.arange(len(texts) + 1)
    hit_ids = item_ids.take(doc_item_pairs & 0xFFFFFFFF)
    return {
        "n_words": words.counts,
        "spans": ragged.to_list_array(spans, np.searchsorted(span_to_doc, doc_idx)),
        "item_ids": ragged.to_list_array(
            hit_ids, np.searchsorted(doc_item_pairs >> 32, doc_idx)
        ),
    }


def _find_matching_docs(
    docs: DataFrame, block: DataFrame, config: ContaminationConfig
) -> DataFrame:
    df = docs.select(
        document_key().alias("key"), _find_block_hits(docs, block, config).alias("hits")
    )
    return df.filter(F.size("hits.spans") > 0).dropDuplicates(["key"])


def _merge_hits(df: DataFrame, other_hits: DataFrame) -> DataFrame:
    """Merge each row's ``hits`` with those from other blocks (at most one per key and block)."""
    hits_by_key = other_hits.groupBy("key").agg(collect_list("hits").alias("others"))
    all_hits = coalesce(array_append("others", col("hits")), array("hits"))

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = last.withField("end", greatest(last.end, span.end))
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return when(span.start <= last.end, extended).otherwise(array_append(acc, span))

    spans = aggregate(
        sort_array(flatten(all_hits["spans"])), array().cast(_SPANS_TYPE), merge_span
    )
    merged = col("hits").withField("spans", spans)
    merged = merged.withField("item_ids", flatten(all_hits["item_ids"]))
    return lookup_join(df, hits_by_key, "key").withColumn("hits", merged)
