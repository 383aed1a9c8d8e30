"""Pack documents into fixed-length token sequences, with similar documents next to each other.

Each document's token counts are feature-hashed, randomly projected to a few dimensions and mapped
to a Hilbert index. Documents are concatenated in Hilbert order and the token stream is split every
``length`` tokens, so only the last sequence needs padding. Texts are tokenized once, the sort
shuffles only keys and lengths, and the result does not depend on the input partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from cardscreen.llm import ragged
from cardscreen.llm.documents import spread, clean_text
from cardscreen.llm.hilbert import hilbert_index
from cardscreen.llm.prefix_sums import with_prefix_sum
from cardscreen.llm.vocabularies import TextEncoder, read_vocabulary
from cardscreen.llm.workers import WorkerSingleton, apply_text_udf
from cardscreen.storage.scratch import materialize

# Token ids are stored as little-endian uint32, the format that training loaders memory-map.
ID_TYPE = np.dtype("<u4")

_FEATURE_BITS = 8
_FEATURE_HASH = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        tokenizer: Path to a ``tokenizers`` JSON file, absolute or relative to ``$TOKENIZER_DIR``.
        length: Tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        dimensions: Number of dimensions of the Hilbert curve.
        seed: Seed for the random projection.
    """

    tokenizer: str = "word_bpe_49k.json"
    length: int = 4096
    end_id: int = 2
    dimensions: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or not 2 <= self.dimensions <= 31:
            raise ValueError("length must be positive, and dimensions between 2 and 31")


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into chunks and assign each a sequence and offset.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``token_ids`` (binary, see ``ID_TYPE``), ``doc_tokens``, ``sequence_id`` and ``offset`` (both
    zero-based, without gaps), and the document's ``curve_key``.

    A null or empty text encodes to just ``end_id``, and a long one spans as many sequences as
    needed. Ties on ``curve_key`` are broken by ``doc_id``, nulls first. Every row is packed,
    including duplicates. Other columns are ignored, and empty input gives empty output.
    """
    encoded = materialize(_encode(docs, config), compression="zstd")
    return _split_at_sequence_boundaries(
        encoded.join(_compute_token_offsets(encoded), "serial"), config.length
    )


def assemble_sequences(
    chunks: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Merge chunks into rows of ``sequence_id``, ``token_ids``, ``n_tokens`` and ``boundaries``.

    ``token_ids`` is padded to ``length``, which also bounds the size of each group. ``boundaries``
    lists the start offset of each chunk, for masking attention between documents.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(token_ids, length * ID_TYPE.itemsize, padding).alias("token_ids"),
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
    )


def compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Return the Hilbert index of each list of token ids. Lists must be non-empty."""
    n_features = 1 << _FEATURE_BITS
    bits = 63 // config.dimensions
    bins = ragged.parent_indices(offsets) << _FEATURE_BITS
    bins |= ids * _FEATURE_HASH >> 32 - _FEATURE_BITS
    counts = np.bincount(bins, minlength=(len(offsets) - 1) * n_features).reshape(
        -1, n_features
    )
    # Square-rooted frequencies form a unit vector, so each projected coordinate is standard normal.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    directions = np.random.RandomState(config.seed).normal(
        size=(config.dimensions, n_features)
    )
    points = np.column_stack(
        [(vectors * direction).sum(axis=1) for direction in directions]
    )
    normalized = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_index(
        np.minimum(normalized * 2**bits, 2**bits - 1).astype(np.int64), bits
    )


def _encode(docs: DataFrame, config: PackingConfig) -> DataFrame:
    encoder = WorkerSingleton(
        docs.sparkSession, TextEncoder, read_vocabulary(config.tokenizer)
    )

    def encode_batch(texts: pa.StringArray) -> dict:
        ids, offsets = encoder.get().encode(texts)
        ids = np.insert(ids.astype(ID_TYPE), offsets[1:], config.end_id)
        offsets = offsets + np.arange(len(offsets))
        return {
            "curve_key": compute_hilbert_keys(ids, offsets, config),
            "doc_tokens": np.diff(offsets),
            "token_ids": ragged.from_byte_buffers(
                ids, offsets * ID_TYPE.itemsize, pa.binary()
            ),
        }

    encoded = apply_text_udf(
        clean_text(), encode_batch, "curve_key long, doc_tokens long, token_ids binary"
    )
    df = spread(docs).select("doc_id", encoded.alias("encoded"))
    return df.select(
        "doc_id",
        "encoded.*",
        xxhash64("encoded.token_ids").alias("ids_hash"),
        monotonically_increasing_id().alias("serial"),
    )


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Return each document's global token offset in Hilbert order, keyed by ``serial``."""
    sort_cols = ["curve_key", "doc_id", "ids_hash", "serial"]
    partitioned = encoded.select(*sort_cols, "doc_tokens").repartitionByRange(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize once to keep partition ids stable across reads.
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    positions = with_prefix_sum(
        partitioned, "position", "doc_tokens", "range", sort_cols
    )
    return positions.select("serial", "position")


def _split_at_sequence_boundaries(docs: DataFrame, length: int) -> DataFrame:
    seq_ids = expr(
        f"sequence(position DIV {length}, (position + doc_tokens - 1) DIV {length})"
    )
    position = col("position")
    sequence_start = col("sequence_id") * length
    start = greatest(position, sequence_start)
    end = least(position + col("doc_tokens"), sequence_start + length)
    first_byte = (start - position) * ID_TYPE.itemsize + 1
    n_bytes = (end - start) * ID_TYPE.itemsize
    return docs.withColumn("sequence_id", explode(seq_ids)).select(
        "doc_id",
        (start - position).alias("start"),
        (end - start).alias("length"),
        substring("token_ids", first_byte.cast("int"), n_bytes.cast("int")).alias(
            "token_ids"
        ),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
        "curve_key",
    )
