"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import lit

from cardscreen.config import DEFAULT_RULES
from cardscreen.learning.features import compute_baselines
from cardscreen.operators.limits import card_limits
from cardscreen.operators.postcodes import with_place_names
from cardscreen.plans.ledger import load_history_files
from cardscreen.plans.screening import screen_batch
from cardscreen.queries.workbench import QueryContext
from cardscreen.streaming.model_scoring import with_batch_features


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_filtered_before_shuffle(plan: str, table: str) -> bool:
    """Return whether the first join or exchange above the table's scan is a broadcast semi join."""
    nodes = [
        (re.search(r"\w", line).start(), line) for line in plan.splitlines() if line
    ]
    (scan_index,) = [i for i, (_, line) in enumerate(nodes) if f"/{table}/v0" in line]
    depth = nodes[scan_index][0]
    for indent, line in reversed(nodes[:scan_index]):
        if indent < depth and re.search("Join|Exchange", line):
            return bool(re.search("BroadcastHashJoin.*LeftSemi", line))
        depth = min(depth, indent)
    return False


@pytest.fixture
def data(spark, dirty_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return QueryContext(session, dirty_folder)


def test_messages_are_parsed_once_without_shuffle(data):
    plan = get_executed_plan(data.payments())
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<seq:bigint,msg_value:string>" in plan


def test_ledger_is_partially_deduplicated_before_single_shuffle(data):
    plan = get_executed_plan(data.ledger())
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_limits_use_column_pruning_filter_pushdown_and_partial_top_n(data):
    plan = get_executed_plan(card_limits(data.ledger_warehouse().ledger()))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*10, Partial", plan)
    assert re.search(r"PushedFilters: .*\(status,GENUINE\)", plan)
    assert (
        "struct<card_id:string,transaction_dt:timestamp,amount:double,status:string>"
        in plan
    )


def test_month_filter_prunes_ledger_partitions(data):
    plan = get_executed_plan(
        data.ledger_warehouse().ledger().filter("month = DATE '2023-09-01'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2023-09-01", plan)


def test_scoring_does_not_force_broadcast_and_shuffles_by_card_only_for_join(data):
    assert "Broadcast" not in get_executed_plan(data.profiles())
    plan = get_executed_plan(data.verdicts())
    assert plan.count("MapInArrow") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(card_id", plan)) == 2
    assert not re.search("Broadcast|Cartesian|EvalPython|SinglePartition", plan)


def test_profiles_join_combined_member_data_to_limit_shuffles(data):
    assert get_executed_plan(data.profiles()).count("Exchange") <= 9


def test_delivery_provenance_uses_single_join_on_affected_months(data):
    plan = get_executed_plan(
        load_history_files(data.delivered_lines(), data.ledger_warehouse())
    )
    assert plan.count("Join") == 1


def test_screen_batch_does_not_shuffle_full_profile_table(data):
    warehouse = data.idle_screening_consumer().warehouse
    plans = []
    batch_df = data.messages().withColumn("arrival", lit(0))
    screen_batch(
        batch_df,
        warehouse,
        lambda df: plans.append(get_executed_plan(df)),
        DEFAULT_RULES,
    )
    assert is_filtered_before_shuffle(plans[0], "profiles")
    assert plans[0].count("MapInArrow") == 1


def test_model_scoring_batch_does_not_shuffle_full_feature_tables(data):
    warehouse = data.empty_warehouse()
    sources = compute_baselines(with_place_names(data.ledger(), data.postcodes()))
    sources["scores"] = data.scores()
    tables = {
        name: warehouse.table(name, df.schema).replace(df)
        for name, df in sources.items()
    }
    batch_df = data.payments()
    lookup_tables = tables | {"postcodes": data.postcodes()}
    plan = get_executed_plan(
        with_batch_features(batch_df, batch_df.count(), lookup_tables)
    )
    assert all(is_filtered_before_shuffle(plan, name) for name in tables)
