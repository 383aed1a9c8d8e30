"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardscreen.llm import near_duplicates
from cardscreen.llm.minhash import Signatures, SimilarityConfig, sketch
from cardscreen.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.building import collect_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def brute_force_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple]:
    words = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    cluster_ids, n_links = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        ):
            n_links.update([a, b])
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [(i, cluster_ids[i], n_links[i]) for i in range(len(texts))]


def make_near_duplicate_texts() -> list[str | None]:
    original = generate_text(0, 200)
    long_words = generate_text(1, 400).split()
    boundary_words = generate_text(2, 105).split()
    return [
        *(replace_random_words(original, seed, seed % 6) for seed in range(70)),
        *(" ".join(long_words[start : start + 100]) for start in range(0, 300, 8)),
        # The first text has 80 shingles: Jaccard is exactly 0.8 with the second, just under with the third.
        *(" ".join(boundary_words[:end]) for end in (84, 104, 105)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 30)}"
            for seed in range(10, 30)
        ),
        original.upper().replace(" ", "\n"),
        *(
            "two words",
            "Two  words",
            "two words more",
            "a a a a a",
            "a a a a a a a",
            "",
            " ",
            None,
        ),
    ]


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_clusters_and_link_counts_match_brute_force(spark, small_groups, block_rows):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), block_rows=block_rows
    )
    assert collect_tuples(clusters_df) == brute_force_clusters(texts)


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, monkeypatch):
    original, captured_dfs = generate_text(0, 300), []
    similar_texts = [
        replace_random_words(original, seed, 1 + seed % 3) for seed in range(400)
    ]
    texts = [
        *similar_texts,
        *similar_texts[:5],
        *(replace_random_words(original, seed, 5) for seed in range(400, 405)),
    ]
    plan_comparisons = near_duplicates._meetings
    monkeypatch.setattr(
        near_duplicates,
        "_meetings",
        lambda *args: captured_dfs.append(plan_comparisons(*args)) or captured_dfs[0],
    )
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, texts), block_rows=20)
    ) == brute_force_clusters(texts)
    assert captured_dfs[0].selectExpr("median(size(meets))").first()[0] == 1


def test_tiles_can_span_arrow_batches(spark):
    texts = make_near_duplicate_texts()
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 11)
    try:
        actual = collect_tuples(
            cluster_near_duplicates(
                documents(spark, texts), SimilarityConfig(0.9), block_rows=20
            )
        )
    finally:
        spark.conf.unset(conf_key)
    assert actual == brute_force_clusters(texts, 0.9)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for n_matches in (12, 25, 32):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        tail_prob = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posteriors(32)[n_matches] == pytest.approx(
            tail_prob, rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    word_lists = [generate_text(seed, 104).split() for seed in range(300)]
    texts = [" ".join(words[:end]) for end in (104, 84, 44) for words in word_lists]
    signatures = Signatures(
        sketch(pa.array(texts), SimilarityConfig())["signature"], SimilarityConfig()
    )
    full_text_indices = np.arange(300)
    assert len(signatures.prune(full_text_indices, full_text_indices + 300)[0]) == 300
    assert len(signatures.prune(full_text_indices, full_text_indices + 600)[0]) == 0


def test_every_edge_case_row_is_assigned_a_cluster(spark):
    actual = Counter(
        map(tuple, cluster_near_duplicates(make_edge_case_documents(spark)).collect())
    )
    singletons = {(doc_id, doc_id, 0): 1 for doc_id in (1, 2, 3, 4, 5, 6, 7, -8)}
    assert actual == {**singletons, (5, 5, 1): 2, (None, None, 0): 2}


def test_deduplication_keeps_lowest_id_per_cluster(spark):
    texts = make_near_duplicate_texts()
    expected_ids = sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(texts)}
    )
    assert (
        collect_tuples(drop_near_duplicates(documents(spark, texts)), "doc_id")
        == expected_ids
    )


def test_deduplicates_identical_rows_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(map(str, deduped_df.collect())) == sorted(
        set(map(str, docs_df.collect()))
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplication_plan_is_deterministic_for_task_retries(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c"), (2, "a b c"), (3, "d")], "doc_id long, text string"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df._jdf.queryExecution().optimizedPlan().deterministic()
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
