"""Tests for the skew-handling operators that spread a hot key across multiple tasks."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardscreen.operators.graph import connected_components
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.timelines import Timelines
from tests.building import collect_by_seq, make_df, collect_tuples


def test_non_hot_keys_are_not_sliced(spark):
    assert not Timelines.of(
        spark.range(500).withColumn("key", lit(1)), ["key"], ["id"]
    ).sliced


def test_slices_are_bounded_and_running_values_propagate_across_slices(
    spark, small_groups
):
    # Use sparse values so that some slices have no non-null value to carry forward.
    values = [seq if seq % 150 == 20 else None for seq in range(400)]
    rows = [("hot", seq, value) for seq, value in enumerate(values)] + [
        ("cold", 400, 7)
    ]
    timelines = Timelines.of(
        make_df(spark, "key string, seq int, v int", rows), ["key"], ["seq"]
    )
    slice_sizes = collect_tuples(
        timelines.rows.groupBy(*timelines.group).count(), "count"
    )
    assert max(slice_sizes)[0] <= small_groups

    result = timelines.with_previous(before=col("v"))
    result = result.with_running_sums(including_row=True, total=col("v")).rows
    expected_previous = accumulate(
        [None, *values[:-1]], lambda acc, value: value or acc
    )
    assert collect_by_seq(result, "before") == [*expected_previous, None]
    assert collect_by_seq(result, "total") == [
        *accumulate(value or 0 for value in values),
        7,
    ]


def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(30_000, numPartitions=6).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    joined_df = (
        lookup_join(df, counts_df, "key")
        .groupBy("key")
        .agg(F.max(col("id") * col("count")))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("in_many_tasks", [False, True])
def test_connected_components_of_long_path_star_and_isolated_node(
    spark, request, in_many_tasks
):
    if in_many_tasks:
        request.getfixturevalue("small_groups")
    path = [f"p{n}" for n in range(150)]
    leaves = [f"s{n}" for n in range(100)]
    Random(0).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *[("hub", leaf) for leaf in leaves * 2],
        ("lone", "lone"),
    ]

    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(["hub", *leaves]),
        ["lone"],
        sorted(path),
    ]
