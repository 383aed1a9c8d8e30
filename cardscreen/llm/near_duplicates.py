"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles.

1. Collapse documents with the same words into one *variant*, so exact duplicates add no more work.
2. Generate candidate pairs from variants that match on an LSH band of their MinHash signatures.
3. Compare candidates on progressively more MinHash values, pruning them once the posterior
   probability of reaching the threshold is below the tolerance. No text has been shuffled so far.
4. Verify the remaining pairs on their exact shingle sets.

Steps 3 and 4 run in bounded tiles and emit results per variant, not per pair. A large cluster of
near-duplicates is therefore spread over many tasks, and its links are counted without being
materialised. Pairs that are guaranteed to be linked, because both texts are close to their group's
consensus, skip both steps.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cardscreen.llm import minhash, ragged
from cardscreen.llm.cliques import NO_CLIQUE, find_cliques, count_clique_links
from cardscreen.llm.documents import (
    document_key,
    apply_findings,
    spread,
    clean_text,
    join_document_text,
)
from cardscreen.llm.minhash import Signatures, SimilarityConfig
from cardscreen.llm.tiles import Tiles, map_tiles
from cardscreen.llm.words import ngram_codes
from cardscreen.llm.workers import apply_text_udf
from cardscreen.operators.graph import connected_components
from cardscreen.operators.keyed import first_per_key, lookup_join
from cardscreen.storage.scratch import materialize

BLOCK_ROWS = 2048

# Above this size, comparing a bucket's pairs costs more than an extra pass over its texts.
_LARGE_GROUP_ROWS = 512
_BLOCK_WORDS = 500_000
_BITSET_WORDS_PER_BATCH = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``), returning ``class_id`` and ``n_links`` per row.

    Two rows are linked if their similarity reaches the threshold; ``n_links`` counts a row's links,
    including those to exact duplicates. A cluster is a connected component, and ``class_id`` is its
    minimum ``doc_id``. ``block_rows`` controls task size and does not affect the result.

    Texts that are null or have no words get no links, and long texts are not truncated. Duplicate
    rows are preserved and linked to each other. ``class_id`` is null only if every id in the
    cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity, block_rows).select(
        "key.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns of the row with the minimum id in each cluster.

    Clusters are those of :func:`cluster_near_duplicates`, so rows without words are always kept.
    Ties between rows with the same id and text are broken by the remaining columns.
    """
    linked = _assign_clusters(docs, similarity, block_rows).filter("n_links > 0")
    findings = materialize(
        linked.selectExpr("key", "key <=> leader AS leads").distinct()
    )

    def keep_representatives(rows: DataFrame) -> DataFrame:
        representatives = first_per_key(
            rows.filter("leads"), ["key"], "CAST(row AS STRING)"
        )
        return representatives.union(rows.filter("leads IS NULL"))

    return apply_findings(docs, findings, keep_representatives)


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each row's ``key``, its cluster representative's key (``leader``) and ``n_links``."""
    sketch_fn = partial(minhash.sketch, similarity=similarity)
    sketch_col = apply_text_udf(clean_text(), sketch_fn, minhash.SKETCH_FIELDS)
    sketches = spread(docs).select(
        document_key().alias("key"), sketch_col.alias("sketch")
    )
    sketches = materialize(sketches.select("key", "sketch.*"))
    variants = materialize(_group_exact_duplicates(sketches))
    members = materialize(_find_lsh_collisions(variants, similarity))
    links = materialize(
        _find_similarity_links(docs, variants, members, similarity, block_rows)
    )
    clustered = lookup_join(
        sketches.select("key", "digest"), _cluster_variants(variants, links), "digest"
    )
    return clustered.select(
        "key",
        coalesce("leader", "key").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _min_document_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    grouped = sketches.filter("n_words > 0").groupBy("digest", "n_words", "signature")
    variants = grouped.agg(count("*").alias("copies"), _min_document_key().alias("key"))
    return variants.withColumn("variant", monotonically_increasing_id())


def _find_lsh_collisions(
    variants: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``variant``, ``band``, ``bucket`` and ``size`` for buckets with multiple variants."""
    band_bytes = similarity.band_values * minhash.VALUE_TYPE.itemsize
    bands = variants.withColumn(
        "band", expr(f"explode(sequence(0, {similarity.bands - 1}))")
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    bands = bands.select("variant", "band", bucket.alias("bucket"))
    bucket_sizes = (
        bands.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(bands, bucket_sizes, "bucket", how="inner")


def _find_similarity_links(
    docs: DataFrame,
    variants: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Return rows of ``variant``, a partial ``n_links`` count and a ``root`` it is connected to."""
    # Texts are shuffled in groups, and any grouping is correct. Grouping by a variant's largest
    # bucket co-locates near-duplicates, so most texts go to one tile however many bands they share.
    groups = members.groupBy("variant").agg(
        F.max(struct("size", "bucket")).alias("home")
    )
    groups = groups.selectExpr("variant", "home.bucket AS group", "home.size")
    candidates = materialize(variants.drop("digest").join(groups, "variant"))

    large_groups = candidates.drop("signature").filter(
        col("size") > min(block_rows, _LARGE_GROUP_ROWS)
    )
    if large_groups.isEmpty():
        cliques = large_groups.selectExpr("variant", "copies", "group AS clique").limit(
            0
        )
    else:
        large_groups = materialize(_assign_blocks(large_groups, block_rows))
        cliques = materialize(find_cliques(docs, large_groups, similarity))

    candidates = candidates.join(cliques.drop("copies"), "variant", "left")
    grouped = _assign_blocks(
        candidates.withColumn("group", coalesce("clique", "group")), block_rows
    )
    text_block = xxhash64("group", "block").alias("text_block")
    candidates = grouped.select(
        "variant", "key", "copies", "signature", "clique", text_block
    )
    candidates = materialize(candidates.fillna(NO_CLIQUE, ["clique"]))

    block_pairs = _meetings(members, cliques, block_rows)
    to_verify = materialize(_prune_candidates(candidates, block_pairs, similarity))
    return _verify_candidates(join_document_text(docs, to_verify), similarity).union(
        count_clique_links(cliques)
    )


def _assign_blocks(variants: DataFrame, block_rows: int) -> DataFrame:
    """Hash each variant to a ``block`` in its ``group``; row and word counts set ``n_blocks``."""
    blocks_needed = greatest(count("*") / block_rows, F.sum("n_words") / _BLOCK_WORDS)
    block_counts = variants.groupBy("group").agg(ceil(blocks_needed).alias("n_blocks"))
    block = pmod(xxhash64("variant"), "n_blocks")
    return lookup_join(variants, block_counts, "group").withColumn("block", block)


def _meetings(members: DataFrame, cliques: DataFrame, block_rows: int) -> DataFrame:
    """Assign each bucket member a ``block`` and list the blocks to compare it with (``meets``).

    The bucket's largest clique occupies the last blocks, which are not compared with each other.
    """
    members = members.join(cliques.drop("copies"), "variant", "left")
    clique_sizes = (
        members.filter(isnotnull("clique")).groupBy("bucket", "clique").count()
    )
    largest = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("largest")
    )
    clique_size = coalesce("largest.count", lit(0))
    clique_blocks = ceil(clique_size / block_rows)
    other_blocks = ceil((col("size") - clique_size) / block_rows)
    in_clique = col("clique") == col("largest.clique")
    salt = xxhash64("variant")
    block = when(in_clique, other_blocks + pmod(salt, clique_blocks)).otherwise(
        pmod(salt, other_blocks)
    )
    targets = sequence(
        lit(0),
        when(in_clique, other_blocks).otherwise(other_blocks + clique_blocks) - 1,
    )
    rows = (
        lookup_join(members, largest, "bucket")
        .filter(other_blocks > 0)
        .withColumnRenamed("bucket", "group")
    )
    return rows.select(
        "variant", "band", "group", block.alias("block"), targets.alias("meets")
    )


def _iter_non_clique_pairs(tiles: Tiles, rows: slice = slice(None)) -> Iterator[tuple]:
    """Yield the row pairs in ``tiles``, skipping pairs within the same clique."""
    cliques = tiles.column("clique")
    for left, right in tiles.pairs(rows):
        needs_check = (cliques[left] != cliques[right]) | (cliques[left] == NO_CLIQUE)
        yield left[needs_check], right[needs_check]


def _prune_candidates(
    candidates: DataFrame, block_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidates in pairs that survive pruning, with their neighbours' ``blocks``."""
    targets = map_tiles(
        block_pairs.join(candidates.drop("key", "copies"), "variant"),
        "meets",
        partial(_prune_tiles, similarity=similarity),
        "variant long, blocks array<long>",
    )
    blocks = array_distinct(flatten(collect_set("blocks")))
    return candidates.join(
        targets.groupBy("variant").agg(blocks.alias("blocks")), "variant"
    )


def _prune_tiles(tiles: Tiles, similarity: SimilarityConfig) -> pa.RecordBatch:
    signatures = Signatures(tiles.rows["signature"], similarity)
    bands = tiles.column("band")
    blocks, block_indices = np.unique(tiles.column("text_block"), return_inverse=True)
    row_block_keys = []
    for left, right in _iter_non_clique_pairs(tiles):
        # A pair that shares several buckets is tested only in the first.
        is_first_band = signatures.first_shared_band(left, right) == bands[left]
        left, right = signatures.prune(left[is_first_band], right[is_first_band])
        rows = np.concatenate([left, right])
        neighbours = np.concatenate([right, left])
        row_block_keys.append(np.unique(rows * len(blocks) + block_indices[neighbours]))
    rows, target_indices = np.divmod(
        np.unique(np.concatenate(row_block_keys)), len(blocks)
    )
    rows, counts = np.unique(rows, return_counts=True)
    block_lists = ragged.to_list_array(
        blocks[target_indices], ragged.offsets_from_counts(counts)
    )
    return pa.record_batch(
        {"variant": tiles.column("variant")[rows], "blocks": block_lists}
    )


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact similarity, returning ``n_links`` and ``root`` per tile and linked variant."""
    rows = candidates.withColumnRenamed("text_block", "block").withColumn(
        "group", lit(0)
    )
    verify_fn = partial(_verify_tiles, similarity=similarity)
    schema = "variant long, root long, n_links long"
    return map_tiles(rows.drop("key"), "blocks", verify_fn, schema)


def _verify_tiles(tiles: Tiles, similarity: SimilarityConfig) -> pa.RecordBatch:
    signatures = Signatures(tiles.rows["signature"], similarity)
    copies = tiles.column("copies")
    words = minhash.tokenize_for_similarity(tiles.rows["text"])
    starts, offsets = minhash.shingle_starts(words, similarity.shingle_words)
    shingles = ngram_codes(
        words, similarity.shingle_words, ragged.parent_indices(tiles.offsets)
    )[starts]

    n_links = np.zeros(len(copies), dtype=np.int64)
    roots = np.arange(len(copies))
    for start, end in zip(tiles.offsets, tiles.offsets[1:]):
        sets = _ShingleSets(
            shingles[offsets[start] : offsets[end]], offsets[start : end + 1]
        )
        tile_roots = np.arange(end - start)
        for left, right in _iter_non_clique_pairs(tiles, slice(start, end)):
            is_candidate = signatures.first_shared_band(left, right) >= 0
            left, right = signatures.prune(left[is_candidate], right[is_candidate])
            is_similar = (
                sets.jaccard(left - start, right - start) >= similarity.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            tile_roots = _merge_components(tile_roots, left - start, right - start)
        roots[start:end] = start + tile_roots

    variants = tiles.column("variant")
    links = pa.record_batch(
        {"variant": variants, "root": variants[roots], "n_links": n_links}
    )
    return links.filter(n_links > 0)


class _ShingleSets:
    """Shingle sets for one tile, stored as bitsets over the shingles found in more than one set."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        n_sets = len(offsets) - 1
        entries = np.sort(shingles * n_sets + ragged.parent_indices(offsets))
        shingles, set_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], n_sets)
        self._sizes = np.bincount(set_ids, minlength=n_sets)
        is_first = np.diff(shingles, prepend=-1) > 0
        is_shared = ~(is_first & np.append(is_first[1:], True))
        cols = np.cumsum(is_first[is_shared], dtype=np.uint64)
        self._bits = np.zeros(
            (n_sets, int(cols.max(initial=0)) // 64 + 1), dtype=np.uint64
        )
        np.bitwise_or.at(
            self._bits, (set_ids[is_shared], cols >> 6), np.uint64(1) << (cols & 63)
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair."""
        intersection_sizes = np.empty(len(left), dtype=np.int64)
        batch_size = max(1, _BITSET_WORDS_PER_BATCH // self._bits.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection = self._bits[left[batch]] & self._bits[right[batch]]
            intersection_sizes[batch] = np.bitwise_count(intersection).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find ``roots`` and return each row's minimum connected index."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _cluster_variants(variants: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster representative (``leader``) and ``n_links`` per linked ``digest``."""
    edges = links.selectExpr(
        "CAST(variant AS STRING) AS a", "CAST(root AS STRING) AS b"
    )
    components = connected_components(edges.filter("a != b"))
    components = components.selectExpr("CAST(node AS LONG) AS variant", "component")
    degrees = links.groupBy("variant").agg(F.sum("n_links").alias("to_others"))
    clustered = variants.join(degrees.join(components, "variant"), "variant", "left")
    n_links = col("copies") - 1 + coalesce("to_others", lit(0))
    cluster_id = coalesce(col("component").cast("long"), "variant")
    clustered = clustered.select(
        "digest", "key", cluster_id.alias("component"), n_links.alias("n_links")
    )
    clustered = materialize(clustered.filter("n_links > 0"))
    representatives = clustered.groupBy("component").agg(
        _min_document_key().alias("leader")
    )
    return lookup_join(clustered, representatives, "component").select(
        "digest", "leader", "n_links"
    )
