"""Link large clusters of near-duplicates without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance of
one shingle set form a clique, and their link counts follow from its size. That set is the majority
consensus of a small sample from an oversized bucket. The choice of set does not affect correctness;
a poor one only leaves more pairs to compare.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, row_number, sequence, xxhash64

from cardscreen.llm import minhash
from cardscreen.llm.documents import join_document_text
from cardscreen.llm.minhash import SimilarityConfig
from cardscreen.llm.tiles import Tiles, map_tiles
from cardscreen.operators.keyed import lookup_join

NO_CLIQUE = 0

_CONSENSUS_SAMPLE_SIZE = 15
_CONSENSUS_SAMPLE_BLOCK = -1


def find_cliques(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``variant``, ``copies`` and ``clique`` for the bucket ``members`` near a consensus.

    Each row is in one ``block`` of the ``n_blocks`` in its ``group``. The clique ID is a hash of
    the consensus, so groups holding parts of the same near-duplicate cluster agree on the ID.
    """
    row_num = row_number().over(Window.partitionBy("group").orderBy(xxhash64("key")))
    sample = (
        members.withColumn("place", row_num)
        .filter(col("place") <= _CONSENSUS_SAMPLE_SIZE)
        .drop("place")
    )
    sample = sample.withColumns(
        {
            "block": lit(_CONSENSUS_SAMPLE_BLOCK),
            "meets": sequence(lit(0), col("n_blocks") - 1),
        }
    )
    df = members.withColumn("meets", array(lit(_CONSENSUS_SAMPLE_BLOCK))).unionByName(
        sample
    )
    df = join_document_text(
        docs, df.select("key", "variant", "copies", "group", "block", "meets")
    )
    match_fn = partial(_match_consensus, similarity=similarity)
    return map_tiles(df, "meets", match_fn, "variant long, copies long, clique long")


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each ``variant`` with its clique's ``root`` and its ``n_links`` to other members."""
    totals = cliques.groupBy("clique").agg(
        F.min("variant").alias("root"), F.sum("copies").alias("all_copies")
    )
    members = lookup_join(cliques, totals, "clique").filter("all_copies > copies")
    return members.selectExpr("variant", "root", "all_copies - copies AS n_links")


def _match_consensus(tiles: Tiles, similarity: SimilarityConfig) -> pa.RecordBatch:
    words = minhash.tokenize_for_similarity(tiles.rows["text"])
    shingles, offsets = minhash.shingle_hashes(words, similarity.shingle_words)
    sets = [
        np.unique(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
    is_sample = tiles.column("block") == _CONSENSUS_SAMPLE_BLOCK
    cliques = np.full(len(sets), NO_CLIQUE)
    for start, end in zip(tiles.offsets, tiles.offsets[1:]):
        n_sample = is_sample[start:end].sum()
        hashes, freq = np.unique(
            np.concatenate(sets[start : start + n_sample]), return_counts=True
        )
        consensus = hashes[2 * freq > n_sample]
        clique_id = xxhash.xxh3_64_intdigest(consensus) >> 1 | 1
        for row in range(start + n_sample, end):
            intersection_size = len(
                np.intersect1d(sets[row], consensus, assume_unique=True)
            )
            union_size = len(sets[row]) + len(consensus) - intersection_size
            if 2 * intersection_size >= (1 + similarity.threshold) * union_size:
                cliques[row] = clique_id
    result = tiles.rows.select(["variant", "copies"]).append_column(
        "clique", pa.array(cliques)
    )
    return result.filter(cliques != NO_CLIQUE)
