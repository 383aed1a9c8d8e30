"""Helpers for reading documents and applying an operator's sparse results to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from cardscreen.llm.workers import prepare_session

_SMALL_TABLE_BYTES = 64 << 20
_BITMAP_WORDS = 1 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return prepare_session(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table with too few files to parallelise expensive downstream work."""
    cores = prepare_session(df.sparkSession).sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size <= _SMALL_TABLE_BYTES and 0 < len(df.inputFiles()) < min(cores, size >> 18):
        return df.repartition(min(cores, size >> 18))
    return df


def clean_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents with null or duplicate IDs."""
    return struct("doc_id", xxhash64(col("text").cast("string")).alias("text_hash"))


def join_document_text(docs: DataFrame, df: DataFrame) -> DataFrame:
    """Join document ``text`` onto ``df``, whose ``key`` is a :func:`document_key`."""
    keyed = docs.select(document_key().alias("key"), clean_text().alias("text"))
    candidates, _ = _split_by_bloom_filter(keyed, df)
    return df.join(candidates.dropDuplicates(["key"]), "key")


def apply_findings(
    docs: DataFrame, findings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``docs`` after applying ``transform`` to drop or update those with ``findings``.

    ``findings`` has one row per ``key`` (see :func:`document_key`) and should be cheap to read
    twice. ``transform`` receives the ``findings`` columns and each document, nested in the struct
    ``row`` to avoid name collisions. It must leave rows with null findings unchanged.
    """
    keyed = docs.select(struct("*").alias("row"), document_key().alias("key"))
    candidates, unmatched = _split_by_bloom_filter(keyed, findings)
    transformed = transform(candidates.join(findings, "key", "left"))
    return unmatched.select("row.*").union(transformed.select("row.*"))


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and non-matches, which need no shuffle.

    The Bloom filter is a broadcast bitmap of at most 2**20 words. It saturates beyond roughly ten
    million keys, sending more false positives through the regular join.
    """
    word_idx = pmod(xxhash64("key"), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, pmod(hash(key), 64))")
    bitmap = keys.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    joined = df.withColumn("word", word_idx).join(broadcast(bitmap), "word", "left")
    may_match = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)
