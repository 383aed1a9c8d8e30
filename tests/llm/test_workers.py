"""Tests that workers process input in bounded chunks and release memory between chunks."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from cardscreen.llm.tiles import map_tiles
from cardscreen.llm.workers import iter_text_chunks, apply_text_udf

MEGABYTE = 1 << 20


def test_chunks_are_bounded_and_never_split_texts():
    texts = [*("word " * 20_000 for _ in range(100)), "x" * 9 * MEGABYTE, "", "last"]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 4 * MEGABYTE for chunk in chunks)


def test_text_udf_uses_system_memory_pool(spark):
    def get_pool_backend(texts):
        return {"heap": [pa.default_memory_pool().backend_name] * len(texts)}

    result_df = spark.range(1).select(
        apply_text_udf(lit("text"), get_pool_backend, "heap string")["heap"]
    )
    assert result_df.first()[0] == "system"


def test_large_tiles_are_batched_without_dropping_pairs(spark):
    def compute_batch_stats(tiles):
        n_pairs = sum(len(left) for left, _ in tiles.pairs())
        return pa.record_batch({"n_bytes": [tiles.rows.nbytes], "n_pairs": [n_pairs]})

    df = spark.range(700).selectExpr(
        "id DIV 7 AS group",
        "0L AS block",
        "array(0L) AS meets",
        "repeat('x', 20000) AS text",
    )
    batch_stats = map_tiles(
        df, "meets", compute_batch_stats, "n_bytes long, n_pairs long"
    ).collect()
    n_bytes, n_pairs = np.array(batch_stats).T
    assert n_pairs.sum() == 100 * 21
    assert n_bytes.max() < 3 * MEGABYTE
