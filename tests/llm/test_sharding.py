"""Tests for the external shuffle: Fisher-Yates correctness, row integrity and balanced shards."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardscreen.llm import sharding
from cardscreen.llm.sharding import (
    ShardingConfig,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.building import make_df, collect_tuples
from tests.llm.corpus import documents, make_edge_case_documents, get_physical_plan


def apply_swaps_sequentially(swaps: list[int]) -> list[int]:
    values = list(range(len(swaps)))
    for i in reversed(range(len(swaps))):
        values[i], values[swaps[i]] = values[swaps[i]], values[i]
    return values


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [
        list(s) for n in range(1, 6) for s in product(*(range(i + 1) for i in range(n)))
    ]
    cases += [[rng.randint(0, i) for i in range(n)] for n in (17, 64, 3000)]
    longest_chain = [max(i - 1, 0) for i in range(257)]
    df = make_df(
        spark, "swaps array<int>", [(swaps,) for swaps in [*cases, longest_chain]]
    )
    for swaps, result in df.select("swaps", fisher_yates(col("swaps"))).collect():
        assert result == apply_swaps_sequentially(swaps)


@pytest.mark.parametrize("n_rows, shards", [(1000, 24), (48, 24), (5, 24), (7, 1)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, n_rows, shards):
    docs = documents(spark, ["a copy"] * n_rows)
    sharded_df = shuffle_into_shards(docs, ShardingConfig(shards, bucket_rows=100))
    rows = collect_tuples(sharded_df, "shard", "slot", "record.doc_id")
    sizes = map(len, np.array_split(range(n_rows), shards))
    assert [row[:2] for row in rows] == [
        (s, i) for s, n in enumerate(sizes) for i in range(n)
    ]
    assert sorted(row[2] for row in rows) == list(range(n_rows))


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, map(str, range(600)))

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, ShardingConfig(3, seed, bucket_rows=100))
        return [
            row[2]
            for row in collect_tuples(sharded_df, "shard", "slot", "record.doc_id")
        ]

    baseline = get_shuffled_ids(docs, 1)
    assert get_shuffled_ids(docs.repartition(7), 1) == baseline
    correlations = np.corrcoef([range(600), baseline, get_shuffled_ids(docs, 2)])
    assert abs(correlations[np.triu_indices(3, 1)]).max() < 0.15


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    written_df = write_shards(
        docs, str(tmp_path / "shards"), ShardingConfig(4, bucket_bytes=100_000)
    )
    assert Counter(map(str, written_df.select("record.*").collect())) == Counter(
        map(str, docs.collect())
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs = make_df(spark, "doc_id long, text string", [(1, "again")] * 1000)
    _, bucket_counts = sharding._assign_random_buckets(
        docs, n_buckets=10, mean_rows=100, seed=0
    )
    assert max(count for _, count in bucket_counts.collect()) < 150
    sharded_df = shuffle_into_shards(docs, ShardingConfig(2, bucket_rows=100))
    assert collect_tuples(sharded_df, "shard", "slot") == list(
        product(range(2), range(500))
    )


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_plan_has_no_extra_shuffle_or_python_udfs(spark):
    plan = get_physical_plan(
        shuffle_into_shards(documents(spark, "abcdefgh"), ShardingConfig(bucket_rows=2))
    )
    assert "Exchange" not in plan[: plan.index("collect_list(struct(draw")]
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
