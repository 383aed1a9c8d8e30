"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.timelines import group_row_limit
from cardscreen.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the string columns ``a`` and ``b`` to its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the lowest-ranked node reachable within
    any one edge partition. Ranks are reseeded each iteration, so a constant fraction of the nodes
    is eliminated even on path graphs. A high-degree node's edges are spread across partitions.
    """
    mappings: list[DataFrame] = []
    while True:
        edges = materialize(edges.select("a", "b").distinct())
        n_edges = edges.count()
        n_partitions = max(
            1, math.ceil(n_edges / group_row_limit(edges.sparkSession, n_edges))
        )
        mapping = materialize(
            _merge_neighbours(edges, n_partitions, seed=len(mappings))
        )
        mappings.append(mapping)
        if n_partitions == 1:
            break
        for side in ("a", "b"):
            edges = lookup_join(
                edges, mapping.withColumnRenamed("node", side), side, how="inner"
            )
            edges = edges.drop(side).withColumnRenamed("component", side)
        endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        edges = edges.filter(col("a") != col("b")).select(*endpoints)

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components) if mappings else components


def with_component_totals(
    df: DataFrame, *agg_exprs: Column, over: DataFrame | None = None
) -> DataFrame:
    """Add per-``component`` aggregates to each row, computed from ``over`` if given, else ``df``.

    Uses a join instead of a window to avoid skew, since one component often holds most of a graph.
    """
    source = df if over is None else over
    return lookup_join(df, source.groupBy("component").agg(*agg_exprs), "component")


def _merge_neighbours(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    ranks = {f"{side}_rank": xxhash64(lit(seed), side) for side in ("a", "b")}
    partitioned = edges.repartitionByRange(n_partitions, "a", "b").withColumns(ranks)
    roots = partitioned.mapInArrow(
        _find_partition_roots, "node string, root string, rank long"
    )
    return roots.groupBy("node").agg(min_by("root", "rank").alias("component"))


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within this partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in batches]
    )
    ranks = np.concatenate(
        [batch[f"{side}_rank"] for side in ("a", "b") for batch in batches]
    )

    # Assign node IDs in rank order, so that the lowest ID has the lowest rank.
    by_rank = np.argsort(ranks)
    encoded = endpoints.take(by_rank).dictionary_encode()
    node_ids = np.empty(len(endpoints), dtype=np.int64)
    node_ids[by_rank] = encoded.indices
    nodes = encoded.dictionary
    node_ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
    node_ranks[node_ids] = ranks

    a, b = np.split(node_ids, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch(
        [nodes, nodes.take(root), node_ranks[root]], ["node", "root", "rank"]
    )
